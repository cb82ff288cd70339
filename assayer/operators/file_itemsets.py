"""Per-file frequent itemset counts and top itemsets for many uploaded files.

Enumerating every itemset is infeasible: a file in which 300 items always co-occur has 2^300 of
them. Instead, itemsets are counted by cover (the set of records that contain them), and only the
reported ones are materialized. Each upload is stored as a single value, so the covers of its
frequent items fit in one task, where each is represented as an integer bitset.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, isnull

from assayer.operators.group_models import fit_each

_IsFrequent = Callable[[int], bool]


def count_itemsets(covers: Mapping[str, int], is_frequent: _IsFrequent) -> int:
    """Count non-empty frequent itemsets. Runtime scales with the number of closed itemsets."""
    counts_by_cover = Counter({-1: 1})
    for cover, num_items in Counter(covers.values()).items():
        for existing_cover, count in list(counts_by_cover.items()):
            if is_frequent(existing_cover & cover):
                counts_by_cover[existing_cover & cover] += count * (2**num_items - 1)
    return counts_by_cover.total() - 1


def ranked_itemsets(
    covers: Mapping[str, int], is_frequent: _IsFrequent
) -> Iterator[tuple[list[str], int]]:
    """Yield frequent itemsets ordered by descending frequency, then by comma-joined items.

    An extended itemset never sorts before its prefix, so the next result is always on the heap.
    """
    items, heap = sorted(covers), []
    itemset, cover, next_index = [], -1, 0
    while True:
        for index in range(next_index, len(items)):
            if is_frequent(new_cover := cover & covers[items[index]]):
                extended = [*itemset, items[index]]
                entry = (
                    -new_cover.bit_count(),
                    ",".join(extended),
                    extended,
                    new_cover,
                    index + 1,
                )
                heapq.heappush(heap, entry)
        if not heap:
            return
        *_, itemset, cover, next_index = heapq.heappop(heap)
        yield itemset, cover.bit_count()


def summarize_files(
    baskets: DataFrame, key: str, min_support: float, limit: int
) -> DataFrame:
    """Return ``num_transactions``, ``num_itemsets`` and the top ``limit`` itemsets for each file.

    ``baskets`` must have the file's key and ``row_count``, plus ``record_no`` and ``items``. The
    top itemsets are in ``leading``. ``num_itemsets`` is a double and becomes infinity on overflow.
    """

    def summarize_file(items: pa.Table) -> tuple:
        total = items["row_count"][0].as_py()
        covers = {
            item.as_py(): int.from_bytes(
                np.packbits(np.bincount(records.values, minlength=total))
            )
            for item, records in zip(items["item"], items["records"])
            if item.is_valid
        }

        def is_frequent(cover: int) -> bool:
            return cover.bit_count() / total >= min_support

        count = count_itemsets(covers, is_frequent)
        ranked = enumerate(islice(ranked_itemsets(covers, is_frequent), limit), start=1)
        top_itemsets = [(rank, *itemset) for rank, itemset in ranked]
        return (
            total,
            float(count) if count <= sys.float_info.max else math.inf,
            top_itemsets,
        )

    # Add a null sentinel item so that files with no frequent items still produce an output row.
    item_sql = "explode(array_distinct(if(record_no = 0, array_append(items, string(NULL)), items)))"
    frequent_df = (
        baskets.selectExpr(key, "row_count", "record_no", f"{item_sql} AS item")
        .groupBy(key, "row_count", "item")
        .agg(collect_list("record_no").alias("records"))
        .filter(isnull("item") | (expr("size(records) / row_count") >= min_support))
    )
    output_schema = (
        "num_transactions bigint, num_itemsets double, "
        "leading array<struct<item_rank: int, items: array<string>, frequency: bigint>>"
    )
    return fit_each(frequent_df, key, summarize_file, output_schema)

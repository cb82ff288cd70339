"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

The algorithm depends only on piece lengths, which take at most ``capacity`` distinct values. It
therefore runs once on the length histogram of the whole corpus, and each piece is assigned a slot
by its rank among pieces of the same length. The result matches single-machine packing at any scale.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from assayer.execution import create_local_df, stage
from assayer.llm.batches import Batches, lengths_to_offsets, slice_batches, to_binary
from assayer.llm.corpus import text_or_empty
from assayer.llm.tokenizer import broadcast_tokenizer

CAPACITY = 1024

_PIECES_PER_RANK_PARTITION = 1000
_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, "
    "per_sequence bigint, first_offset bigint"
)


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). Every piece after a document's first has exactly ``capacity`` tokens. A null or empty
    text produces only the end token. Rows with a null or duplicate ID each produce their own
    pieces. Empty input returns no rows.
    """
    load_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def split_into_pieces(batches: Batches) -> Batches:
        tokenizer = load_tokenizer()
        for batch in slice_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            n_full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
            first_piece = lengths_to_offsets(n_full_pieces + 1)[doc_idx]
            piece_idx = np.arange(len(doc_idx)) - first_piece
            lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - piece_offsets[first_piece],
                    "length": lengths,
                    "ids": to_binary(ids, piece_offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(
        split_into_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, payload: str = "ids"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Returns those columns along with ``doc_id``, ``piece``, ``start``, ``length`` and the
    ``payload`` column. Pieces of equal length are ordered by their column values, so the result
    does not depend on the input file layout. Raises ``ValueError`` if a length is not between 1 and
    ``capacity``, inclusive.
    """
    columns = ["doc_id", "piece", "start", "length", payload]
    pieces = stage(pieces.select(*columns))
    histogram = dict(
        pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    slots = create_local_df(
        pieces.sparkSession, _plan_slots(histogram, capacity), _SLOT_SCHEMA
    )
    with_slots = (
        _rank_within_length(pieces, histogram, payload)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return with_slots.select(
        *columns,
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and its number of consecutive repeats."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        available = remaining.copy()
        greedy = _fill_gap(available, capacity)
        pattern = greedy
        if len(greedy) > 1:
            pair = _find_best_fit_pair(available, capacity - sum(greedy[:-1]))
            if sum(pair) > greedy[-1]:
                pattern = [*greedy[:-1], *pair]
        # The pattern repeats while both its pieces and those of the greedy pass remain available.
        used = Counter(pattern)
        required = used | Counter(greedy)
        repeats = int(min((remaining[n] - required[n]) // used[n] + 1 for n in used))
        for length, count in used.items():
            remaining[length] -= count * repeats
        yield used, repeats


def _fill_gap(available: np.ndarray, gap: int) -> list[int]:
    """Greedily remove the longest pieces that fit from ``available`` and return their lengths."""
    lengths = []
    while len(candidate_lengths := np.flatnonzero(available[: gap + 1])):
        longest = int(candidate_lengths[-1])
        lengths.append(longest)
        available[longest] -= 1
        gap -= longest
    return lengths


def _find_best_fit_pair(available: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the two piece lengths that best fill ``gap``, breaking ties to save short pieces."""
    lengths = np.repeat(np.arange(gap), np.minimum(available[:gap], 2))
    partner_idx = np.searchsorted(lengths, gap - lengths, side="right") - 1
    shorter_idx = np.flatnonzero(partner_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return ()
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[partner_idx[shorter_idx]])
    ]
    return int(lengths[partner_idx[best_idx]]), int(lengths[best_idx])


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Map each length's rank ranges to slots. The row count is bounded by ``capacity`` alone."""
    ranks: Counter = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, ranks[length], ranks[
                length
            ] + count * repeats, sequence_id, count, offset
            ranks[length] += count * repeats
            offset += length * count
        sequence_id += repeats


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], payload: str
) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window to handle skewed lengths."""
    # Cap at the square root so that both the size and the number of partitions stay small.
    splits = [
        (length, min(count // _PIECES_PER_RANK_PARTITION + 1, int(count**0.5)))
        for length, count in histogram.items()
    ]
    salt_counts = broadcast(
        create_local_df(pieces.sparkSession, splits, "length bigint, parts bigint")
    )
    salt = pmod(xxhash64("doc_id", "piece", payload), col("parts"))
    pieces = pieces.join(salt_counts, "length").withColumn("part", salt)
    base_rank = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - col(
        "count"
    )
    base_ranks = (
        pieces.groupBy("length", "part")
        .count()
        .select("length", "part", base_rank.alias("base"))
    )
    window = Window.partitionBy("length", "part").orderBy(
        "doc_id", "piece", "start", payload
    )
    return pieces.join(base_ranks.hint("shuffle_hash"), ["length", "part"]).withColumn(
        "rank", col("base") + row_number().over(window) - 1
    )

"""Corpus-wide token counts, and a subset of the most frequent tokens small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, octet_length

from assayer.llm.batches import Batches, Tokens, slice_batches

HEAD_BYTES = 16 << 20

_ENTRY_BYTES = 16
_LEVELS_PER_DOUBLING = 8
_MAX_BUFFERED_ROWS = 1_000_000


def _sum_counts(batches: list[pa.RecordBatch]) -> Batches:
    table = pa.Table.from_batches(batches)
    key = table.column_names[0]
    sums = table.group_by(key, use_threads=False).aggregate([("count", "sum")])
    return (
        sums.select([key, "count_sum"])
        .rename_columns([key, "count"])
        .to_batches(100_000)
    )


def combine_counts(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Partially aggregate ``count`` by key within a task (map-side combine), in bounded memory."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
            yield from _sum_counts(buffer)
            buffer = []
    if buffer:
        yield from _sum_counts(buffer)


def token_frequencies(
    texts: DataFrame, tokenize: Callable[[Iterable[pa.Array]], Iterable[Tokens]]
) -> DataFrame:
    """Tokenize the ``text`` column and return each distinct ``token`` with its ``count``."""

    def count_tokens(batches: Batches) -> Batches:
        for tokens in tokenize(batch["text"] for batch in slice_batches(batches)):
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.index)}
            )

    partial_counts = texts.select("text").mapInArrow(
        lambda batches: combine_counts(count_tokens(batches)),
        "token string, count bigint",
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def frequent_head(vocabulary: DataFrame, max_bytes: int = HEAD_BYTES) -> pa.Table:
    """Collect the most frequent entries of a materialized vocabulary, up to ``max_bytes``.

    Tasks look these tokens up locally. The remaining tokens go through a shuffle join, which then
    has few rows and no hot keys.
    """
    bucket_expr = floor(log2("count") * _LEVELS_PER_DOUBLING)
    bucket_sizes = (
        vocabulary.groupBy(bucket_expr)
        .agg(F.sum(octet_length("token") + _ENTRY_BYTES))
        .collect()
    )
    cutoff, total_bytes = -1, 0
    for bucket, size in sorted(bucket_sizes, reverse=True):
        total_bytes += size
        if total_bytes > max_bytes:
            cutoff = bucket
            break
    return vocabulary.filter(bucket_expr > cutoff).toArrow().combine_chunks()

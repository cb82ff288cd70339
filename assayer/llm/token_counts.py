"""Exact token counting that runs tokenizer merges once per distinct pre-token in the corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assayer.execution import stage
from assayer.llm.batches import Batches, from_binary, slice_batches
from assayer.llm.corpus import texts_with_row_ids
from assayer.llm.tokenizer import TwoStepTokenizer, broadcast_tokenizer
from assayer.llm.vocabulary import HEAD_BYTES, frequent_head, token_frequencies


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without BOS or EOS tokens.

    Each document's pre-token frequencies are joined to the piece count per pre-token and summed, so
    its token IDs are never materialized. The most frequent pre-tokens, up to ``head_bytes``, use a
    broadcast join and the rest use a shuffle join. This threshold does not affect the result.

    A null or empty text has no tokens, and special-token strings are counted according to the
    tokenizer library's defaults. Rows with a null or duplicate ID are counted independently. Empty
    input returns no rows. See ``broadcast_tokenizer`` for the supported tokenizer files.
    """
    spark = docs.sparkSession
    load_tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    texts = texts_with_row_ids(docs)
    piece_counts = stage(_count_pieces_per_pre_token(texts, load_tokenizer))
    head = spark.sparkContext.broadcast(
        frequent_head(piece_counts, head_bytes).drop_columns("count")
    )
    joined = stage(_join_head(texts, load_tokenizer, head))
    rare_counts = (
        joined.join(piece_counts.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(F.sum(col("amount") * col("pieces")).alias("rare_tokens"))
    )
    totals = joined.filter("token IS NULL").join(
        rare_counts.hint("shuffle_hash"), "row", "left"
    )
    return totals.selectExpr(
        "doc_id", "n_bytes", "amount + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _count_pieces_per_pre_token(
    texts: DataFrame, load_tokenizer: Callable[[], TwoStepTokenizer]
) -> DataFrame:
    def count_pieces(batches: Batches) -> Batches:
        tokenizer = load_tokenizer()
        for batch in slice_batches(batches, "token"):
            yield batch.append_column(
                "pieces", tokenizer.pieces(batch["token"]).value_lengths()
            )

    frequencies = token_frequencies(
        texts, lambda arrays: map(load_tokenizer().pre_tokens, arrays)
    )
    return frequencies.mapInArrow(
        count_pieces, "token string, count bigint, pieces int"
    )


def _join_head(
    texts: DataFrame, load_tokenizer: Callable[[], TwoStepTokenizer], head: Broadcast
) -> DataFrame:
    """Join each document's pre-token frequencies to the broadcast piece counts.

    Each document produces one row with a null ``token``, whose ``amount`` is the total piece count
    of the matched pre-tokens, and one row per unmatched pre-token, whose ``amount`` is its
    frequency.
    """
    columns = ["row", "token", "amount", "doc_id", "n_bytes"]

    def join_batches(batches: Batches) -> Batches:
        tokenizer = load_tokenizer()
        for batch in slice_batches(batches):
            tokens = tokenizer.pre_tokens(batch["text"])
            pairs = tokens.text_numbers() << 32 | tokens.index
            pairs, frequency = np.unique(pairs, return_counts=True)
            doc_idx = pairs >> 32
            token_idx = pairs & 0xFFFFFFFF
            head_idx = tokens.find(head.value["token"])[token_idx]
            piece_counts = np.append(head.value["pieces"].to_numpy(), 0)[head_idx]

            totals = np.bincount(doc_idx, frequency * piece_counts, len(batch)).astype(
                np.int64
            )
            n_bytes = np.diff(from_binary(batch["text"])[1])
            null_tokens = pa.nulls(len(batch), pa.string())
            yield pa.record_batch(
                [batch["row"], null_tokens, totals, batch["doc_id"], n_bytes], columns
            )

            unmatched = np.flatnonzero(head_idx == len(head.value))
            keys = batch["row"].take(doc_idx[unmatched]), tokens.distinct.take(
                token_idx[unmatched]
            )
            nulls = pa.nulls(len(unmatched), pa.int64())
            yield pa.record_batch([*keys, frequency[unmatched], nulls, nulls], columns)

    schema = "row bigint, token string, amount bigint, doc_id bigint, n_bytes bigint"
    return texts.mapInArrow(join_batches, schema)

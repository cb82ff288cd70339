"""Score documents with a class-based n-gram model (Brown et al., 1992).

    P(word | history) = P(class of the word | classes of the history) * P(word | its class)

Emission probabilities use add-one smoothing over the vocabulary plus one unknown token. Transition
probabilities are recursively interpolated with lower orders, down to the add-one unigram model.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit

from assayer.execution import stage
from assayer.llm.batches import (
    Batches,
    from_binary,
    slice_batches,
    split_words,
    to_binary,
)
from assayer.llm.corpus import texts_with_row_ids
from assayer.llm.vocabulary import HEAD_BYTES, frequent_head
from assayer.llm.word_classes import (
    ClusteringConfig,
    cluster_words,
    count_cells,
    encode_with_end_tokens,
)

_MAX_TRANSITIONS = 1 << 22
_DOCUMENT_FIELDS = {
    "doc_id": "bigint",
    "held_out": "boolean",
    "n_known": "bigint",
    "log_counts": "double",
    "classes": "binary",
}
_DOCUMENT_SCHEMA = ", ".join(map(" ".join, _DOCUMENT_FIELDS.items()))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    clustering: ClusteringConfig = ClusteringConfig(),
    order: int = 3,
    prior_tokens: float = 200.0,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Each text is tokenized into ASCII-lowercased words plus one end token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's
    log10 probability under the unigram model (``base_score``) and under the class model of the
    given ``order`` (``score``), and the class model's ``perplexity``. ``prior_tokens`` is the
    pseudo-count weight of the lower-order model. ``head_bytes`` does not affect the result.

    Null or empty texts contain only the end token, and a null ``held_out`` is treated as false. Rows
    with null or duplicate ids are trained on and scored individually. Empty input produces no rows.
    """
    if order < 1 or clustering.size**order > _MAX_TRANSITIONS:
        raise ValueError(
            f"The order must give from 1 to {_MAX_TRANSITIONS} class n-grams"
        )
    texts = texts_with_row_ids(docs, coalesce(held_out, lit(False)).alias("held_out"))
    vocab = stage(cluster_words(texts.filter("NOT held_out"), clustering))
    encoded = stage(_encode(texts, vocab, clustering, head_bytes))
    ngram_counts = _count_class_ngrams(
        encoded.filter("NOT held_out"), clustering, order
    )
    n_train_tokens = int(ngram_counts.sum())
    n_train_texts = int(ngram_counts[..., clustering.end].sum())

    class_mass = np.zeros(clustering.size)
    class_mass[[clustering.rare, clustering.end]] = 1, n_train_texts + 1
    class_totals = vocab.groupBy("word_class").agg(expr("sum(count + 1)"))
    for word_class, smoothed_count in class_totals.collect():
        class_mass[word_class] += smoothed_count
    # With no training data, the end token is also unknown and has no vocabulary entry of its own.
    unigram_mass = class_mass.sum() - (n_train_texts == 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        log_factors = np.log10(
            transition_probabilities(
                ngram_counts, class_mass / class_mass.sum(), prior_tokens
            )
            / class_mass
        )

    scored = _sum_over_tokens(encoded, log_factors, clustering)
    log_counts = col("log_counts") + math.log10(n_train_texts + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + int(n_train_texts > 0)).alias("n_known"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(unigram_mass)).alias("base_score"),
        (log_counts + col("log_factors")).alias("score"),
    ).withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def transition_probabilities(
    counts: np.ndarray, unigram_probs: np.ndarray, prior_tokens: float
) -> np.ndarray:
    """Return the interpolated probability of each n-gram's last class given its history."""
    if counts.ndim == 1:
        return unigram_probs
    lower_order_probs = transition_probabilities(
        counts.sum(axis=0), unigram_probs, prior_tokens
    )
    return (counts + prior_tokens * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + prior_tokens
    )


def _encode(
    texts: DataFrame, vocab: DataFrame, clustering: ClusteringConfig, head_bytes: int
) -> DataFrame:
    """Encode each text as one class byte per token and sum log10(count + 1) over its known words."""
    head_broadcast = texts.sparkSession.sparkContext.broadcast(
        frequent_head(vocab, head_bytes)
    )
    head_encoded = stage(_encode_head(texts, head_broadcast, clustering))
    correction = expr(
        f"if(word_class = {clustering.rare}, NULL, position * 256 + word_class)"
    )
    corrections = (
        head_encoded.select("row", "token", "position")
        .join(vocab.hint("shuffle_hash"), "token")
        .repartition("row")
        .groupBy("row")
        .agg(
            expr("count(*) AS more_known"),
            expr("sum(log10(count + 1)) AS more_log_counts"),
            collect_list(correction).alias("corrections"),
        )
    )
    joined = (
        head_encoded.filter("token IS NULL")
        .join(corrections, "row", "left")
        .selectExpr(
            "doc_id",
            "held_out",
            "n_known + coalesce(more_known, 0) AS n_known",
            "log_counts + coalesce(more_log_counts, 0) AS log_counts",
            "classes",
            "corrections",
        )
    )

    def apply_corrections(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "classes"):
            classes, offsets = from_binary(batch["classes"])
            corrections_per_text = (
                pc.list_value_length(batch["corrections"]).fill_null(0).to_numpy()
            )
            position, word_class = np.divmod(
                batch["corrections"].flatten().to_numpy(), 256
            )
            classes = classes.copy()
            classes[np.repeat(offsets[:-1], corrections_per_text) + position] = (
                word_class
            )
            doc_stats = batch.drop_columns(["classes", "corrections"])
            yield doc_stats.append_column("classes", to_binary(classes, offsets))

    return joined.mapInArrow(apply_corrections, _DOCUMENT_SCHEMA)


def _encode_head(
    texts: DataFrame, head_broadcast: Broadcast, clustering: ClusteringConfig
) -> DataFrame:
    """Emit one row per text with its frequent words encoded, plus one row per tail word occurrence."""

    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            head_vocab = head_broadcast.value
            vocab_idx = words.find(head_vocab["token"])
            text_idx = words.text_numbers()
            classes = np.append(head_vocab["word_class"].to_numpy(), clustering.rare)[
                vocab_idx
            ]
            classes = encode_with_end_tokens(
                words, classes.astype(np.uint8), clustering.end
            )
            log_counts = np.log10(
                np.append(head_vocab["count"].to_numpy(), 0)[vocab_idx] + 1
            )
            tail_idx = np.flatnonzero(vocab_idx[words.index] == len(head_vocab))
            tail_counts = np.bincount(text_idx[tail_idx], minlength=len(batch))
            log_count_sums = np.bincount(text_idx, log_counts[words.index], len(batch))
            head_encoded = pa.record_batch(
                {
                    "row": batch["row"],
                    "token": pa.nulls(len(batch), pa.string()),
                    "position": pa.nulls(len(batch), pa.int64()),
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_known": np.diff(words.offsets) - tail_counts,
                    "log_counts": log_count_sums.astype(float),
                    "classes": to_binary(
                        classes, words.offsets + np.arange(len(batch) + 1)
                    ),
                }
            )
            yield head_encoded
            keys = batch["row"].take(text_idx[tail_idx]), words.distinct.take(
                words.index[tail_idx]
            )
            null_columns = (
                pa.nulls(len(tail_idx), head_encoded[name].type)
                for name in _DOCUMENT_FIELDS
            )
            position = tail_idx - words.offsets[text_idx[tail_idx]]
            yield pa.record_batch(
                [*keys, position, *null_columns], schema=head_encoded.schema
            )

    return texts.mapInArrow(
        encode_partition,
        f"row bigint, token string, position bigint, {_DOCUMENT_SCHEMA}",
    )


def _ngram_indices(
    classes: np.ndarray, clustering: ClusteringConfig, order: int
) -> np.ndarray:
    """Return the flat index of the n-gram ending at each token, left-padding texts with end tokens."""
    indices = classes.astype(np.int32)
    lagged_classes = classes
    for lag in range(1, order):
        at_start = lagged_classes == clustering.end if lag > 1 else False
        lagged_classes = np.where(at_start, clustering.end, np.roll(classes, lag))
        indices += lagged_classes.astype(np.int32) * clustering.size**lag
    return indices


def _count_class_ngrams(
    encoded: DataFrame, clustering: ClusteringConfig, order: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "classes"):
            counts = np.bincount(
                _ngram_indices(from_binary(batch["classes"])[0], clustering, order)
            )
            indices = np.flatnonzero(counts)
            yield pa.record_batch({"cell": indices, "count": counts[indices]})

    return count_cells(
        encoded.select("classes"), count_partition, (clustering.size,) * order
    )


def _sum_over_tokens(
    encoded: DataFrame, log_factors: np.ndarray, clustering: ClusteringConfig
) -> DataFrame:
    order = log_factors.ndim
    factors_broadcast = encoded.sparkSession.sparkContext.broadcast(log_factors.ravel())

    def sum_log_factors(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "classes"):
            classes, offsets = from_binary(batch["classes"])
            terms = factors_broadcast.value[_ngram_indices(classes, clustering, order)]
            token_counts = np.diff(offsets)
            sums = np.add.reduceat(terms, offsets[:-1])
            doc_stats = batch.drop_columns("classes").append_column(
                "n_tokens", pa.array(token_counts)
            )
            yield doc_stats.append_column("log_factors", pa.array(sums))

    schema = (
        encoded.drop("classes").schema.toDDL() + ", n_tokens bigint, log_factors double"
    )
    return encoded.mapInArrow(sum_log_factors, schema)

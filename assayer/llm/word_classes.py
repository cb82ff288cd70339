"""Word class induction by exchange clustering (Brown et al., 1992; Kneser and Ney, 1993).

The most frequent words form a core vocabulary with a fixed-size bigram count matrix. Core words are
moved between classes until no move improves the likelihood of the class bigram model. All other
words are then assigned in parallel, each to the class that best fits the classes of its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length

from assayer.execution import create_local_df, repartition_by_keys
from assayer.llm.batches import (
    Batches,
    Tokens,
    from_binary,
    lengths_to_offsets,
    slice_batches,
    split_words,
    to_binary,
)
from assayer.llm.vocabulary import combine_counts, token_frequencies

_MAX_CORE_WORD_BYTES = 256


@dataclass(frozen=True)
class ClusteringConfig:
    """Hyperparameters for word clustering.

    Two reserved classes follow the learned ones: ``rare`` for words with fewer than ``min_count``
    occurrences, too few to classify reliably, and ``end`` for the end-of-text token.
    """

    classes: int = 32
    core_words: int = 1000
    max_sweeps: int = 20
    min_count: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= 254:
            raise ValueError(
                "A class is stored in one byte, so there can be 1 to 254 of them"
            )

    @property
    def rare(self) -> int:
        return self.classes

    @property
    def end(self) -> int:
        return self.classes + 1

    @property
    def size(self) -> int:
        return self.classes + 2


def cluster_words(texts: DataFrame, config: ClusteringConfig) -> DataFrame:
    """Return ``token``, ``count`` and ``word_class`` for every word in the ``text`` column."""
    texts = texts.select("text")
    core_counts = (
        token_frequencies(texts, partial(map, split_words))
        .filter(octet_length("token") <= _MAX_CORE_WORD_BYTES)
        .orderBy(desc("count"), "token")
        .limit(config.core_words)
        .collect()
    )
    core_vocab = pa.array([word for word, _ in core_counts], pa.string())
    bigrams = _count_core_bigrams(texts, core_vocab)
    assignments = exchange_clustering(bigrams, config)
    non_core_df = _assign_non_core_words(
        texts, core_vocab, assignments, class_bigrams(bigrams, assignments), config
    )
    core_rows = (
        (*row, word_class) for row, word_class in zip(core_counts, assignments.tolist())
    )
    return non_core_df.union(
        create_local_df(texts.sparkSession, core_rows, non_core_df.schema.toDDL())
    )


def encode_with_end_tokens(
    words: Tokens, codes: np.ndarray, end_code: int
) -> np.ndarray:
    """Encode the texts using one code per distinct word, appending ``end_code`` to each text."""
    return np.insert(codes[words.index], words.offsets[1:], end_code)


def class_bigrams(bigrams: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(assignments.max() + 1)[assignments]
    return one_hot.T @ bigrams @ one_hot


def exchange_clustering(bigrams: np.ndarray, config: ClusteringConfig) -> np.ndarray:
    """Assign a class to each row. The last two rows (non-core words, end of text) stay fixed."""
    num_core = len(bigrams) - 2
    assignments = np.append(
        np.arange(num_core) % config.classes, [config.rare, config.end]
    )
    pair_counts = class_bigrams(bigrams, assignments)
    for _ in range(config.max_sweeps):
        previous = assignments.copy()
        for word_id, old_class in enumerate(previous[:num_core]):
            self_count = bigrams[word_id, word_id]
            right_counts = np.bincount(assignments, bigrams[word_id], config.size)
            left_counts = np.bincount(assignments, bigrams[:, word_id], config.size)
            right_counts[old_class] -= self_count
            left_counts[old_class] -= self_count
            _add_bigram_counts(
                pair_counts, old_class, -left_counts, -right_counts, -self_count
            )
            gains = _log_likelihood_gains(
                pair_counts, left_counts, right_counts, self_count
            )[: config.classes]
            if gains.max() > gains[old_class]:
                assignments[word_id] = gains.argmax()
            _add_bigram_counts(
                pair_counts, assignments[word_id], left_counts, right_counts, self_count
            )
        if np.array_equal(assignments, previous):
            break
    return assignments


def _add_bigram_counts(
    pair_counts: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    pair_counts[:, class_id] += left_counts
    pair_counts[class_id] += right_counts
    pair_counts[class_id, class_id] += self_count


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Compute the increase in n log n, in a form that is numerically stable for large counts."""
    increment_term = increment * np.log(np.maximum(counts + increment, 1))
    return increment_term + counts * np.log1p(increment / np.maximum(counts, 1))


def _log_likelihood_gains(
    pair_counts: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood change of adding a word with these context counts to each class."""
    diagonal = pair_counts.diagonal()
    return (
        _n_log_n_delta(pair_counts, right_counts).sum(axis=1)
        + _n_log_n_delta(pair_counts.T, left_counts).sum(axis=1)
        + _n_log_n_delta(diagonal, left_counts + right_counts + self_count)
        - _n_log_n_delta(diagonal, left_counts)
        - _n_log_n_delta(diagonal, right_counts)
        - 2
        * _n_log_n_delta(
            pair_counts.sum(axis=1) + left_counts, right_counts.sum() + self_count
        )
    )


def _count_core_bigrams(texts: DataFrame, core_vocab: pa.Array) -> np.ndarray:
    """Count all bigrams, mapping every non-core word to a single shared symbol."""
    num_symbols = len(core_vocab) + 2

    def count_bigrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            symbols = encode_with_end_tokens(
                words, words.find(core_vocab).astype(np.int64), num_symbols - 1
            )
            cells, counts = np.unique(
                np.roll(symbols, 1) * num_symbols + symbols, return_counts=True
            )
            yield pa.record_batch({"cell": cells, "count": counts})

    return count_cells(texts, count_bigrams, (num_symbols, num_symbols))


def count_cells(
    df: DataFrame, count_fn: Callable[[Batches], Batches], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``count_fn`` and sum its ``count`` output by flat ``cell`` index into a dense array."""
    partial_counts = df.mapInArrow(
        lambda batches: combine_counts(count_fn(batches)), "cell bigint, count bigint"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.flat[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return counts


def _assign_non_core_words(
    texts: DataFrame,
    core_vocab: pa.Array,
    assignments: np.ndarray,
    pair_counts: np.ndarray,
    config: ClusteringConfig,
) -> DataFrame:
    """Assign classes to all non-core words in a single exchange step.

    Such a word's counts are small relative to a class, so its gain is linear in its context counts.
    """
    num_classes = config.classes
    num_features = 2 * config.size
    smoothed = np.vstack([pair_counts, pair_counts.T])[:, :num_classes] + 0.5
    context_log_probs = np.log(smoothed / smoothed.sum(axis=0))

    def extract_contexts(batches: Batches) -> Batches:
        """Yield each occurrence's left and right class as a byte pair, grouped by slice and word."""
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            core_ids = words.find(core_vocab)
            classes = encode_with_end_tokens(
                words, assignments[core_ids].astype(np.uint8), config.end
            )
            positions = np.flatnonzero(classes == config.rare)
            word_ids = words.index[core_ids[words.index] == len(core_vocab)]
            positions = (
                np.sort(word_ids.astype(np.int64) << 32 | positions) & 0xFFFFFFFF
            )
            context_classes = np.column_stack(
                [classes[positions - 1], classes[positions + 1]]
            ).ravel()
            non_core_ids = np.flatnonzero(core_ids == len(core_vocab))
            contexts = to_binary(
                context_classes,
                2 * lengths_to_offsets(np.bincount(word_ids)[non_core_ids]),
            )
            yield pa.record_batch(
                {"token": words.distinct.take(non_core_ids), "contexts": contexts}
            )

    def assign_classes(tokens: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        occurrences = counts.sum(axis=1) // 2
        word_classes = np.full(len(counts), config.rare, np.int32)
        is_frequent = occurrences >= config.min_count
        word_classes[is_frequent] = (counts[is_frequent] @ context_log_probs).argmax(
            axis=1
        )
        return pa.record_batch(
            {"token": tokens, "count": occurrences, "word_class": word_classes}
        )

    def classify_partition(batches: Batches) -> Batches:
        """Classify rows sorted by word. A slice's last word carries over, as it may span slices."""
        carry_word = pa.array([], pa.string())
        carry_counts = np.zeros((0, num_features), np.int64)
        for batch in slice_batches(batches, "contexts"):
            words = pa.concat_arrays([carry_word, batch["token"].cast(pa.string())])
            tokens = words.dictionary_encode()
            context_classes, offsets = from_binary(batch["contexts"])
            cells = np.repeat(
                tokens.indices.to_numpy()[len(carry_word) :] * num_features,
                np.diff(offsets),
            )
            cells += context_classes
            cells[1::2] += config.size
            counts = np.bincount(
                cells, minlength=len(tokens.dictionary) * num_features
            ).reshape(-1, num_features)
            counts[: len(carry_word)] += carry_counts
            yield assign_classes(tokens.dictionary[:-1], counts[:-1])
            carry_word = tokens.dictionary[-1:]
            carry_counts = counts[-1:]
        yield assign_classes(carry_word, carry_counts)

    contexts = texts.mapInArrow(extract_contexts, "token string, contexts binary")
    sorted_contexts = repartition_by_keys(contexts, "token").sortWithinPartitions(
        "token"
    )
    return sorted_contexts.mapInArrow(
        classify_partition, "token string, count bigint, word_class int"
    )

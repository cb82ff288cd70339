"""Detect benchmark items in training documents, including edited or partly reworded copies.

Seeds are item n-grams that are unlikely to occur by chance, given the corpus word frequencies.
Passages around seed hits are joined to the items, and each pair is scored by local alignment
(Smith and Waterman, 1981). Rarity is estimated from word counts rather than n-gram counts, so an
item that leaked into thousands of documents keeps its seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log2,
    percent_rank,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from assayer.execution import repartition_by_keys, stage
from assayer.llm.batches import (
    SMALL_SLICE_BYTES,
    Batches,
    from_binary,
    hash_words,
    ngram_hashes,
    slice_batches,
    to_binary,
)
from assayer.llm.corpus import (
    DOC_FIELD,
    document_key,
    map_to_rows,
    text_or_empty,
    exclude_documents,
)
from assayer.llm.vocabulary import combine_counts
from assayer.operators.lookup import Lookup

MATCH, MISMATCH, GAP = 2, -1, -1

# Added to the corpus size so that a few occurrences never make a word look common.
_SMOOTHING_WORDS = 1_000_000
_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SYMBOL = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for seed selection and passage matching.

    An n-gram of ``seed_words`` words is a seed if its total surprisal is at least ``seed_bits``,
    or if it is among the rarest ``min_seed_share`` of its item's n-grams.

    A passage matches if it scores at least as high as an exact match of ``enough_words`` words. For
    short items, the threshold drops to ``min_similarity`` times the item's maximum score, floored
    at the score of ``min_words`` matching words. Items shorter than that must match in full.
    """

    seed_words: int = 3
    seed_bits: float = 26.0
    min_seed_share: float = 0.25
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity``
    (0 to 1), ``start_word`` and exclusive ``end_word``. Ties resolve to the earliest alignment.
    Words are runs of letters and digits, compared case-insensitively.

    Null or empty texts and items shorter than a seed never match. Null ids are treated as regular
    ids, and rows are deduplicated by id and text. Empty inputs produce no rows.
    """
    leaks = _find_best_matches(docs, items, criteria)
    return leaks.select(col("doc.id").alias("doc_id"), *leaks.drop("doc").columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, _find_best_matches(docs, items, criteria))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the item and the passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``hash_words`` after lowercasing and replacing punctuation with spaces."""
    data, offsets = from_binary(texts)
    cleaned_bytes = np.frombuffer(
        data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES), np.uint8
    )
    texts = to_binary(cleaned_bytes, offsets).view(pa.string())
    return hash_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL, " "))
    )


class _HashFilter:
    """A broadcast Bloom-style filter mapping each 64-bit ``key`` to an upper bound on its ``level``.

    Uses at most 64 MiB. Nearly all absent keys map to 0, so tasks can prefilter the exact join.
    """

    _SHIFTS = (0, 19, 38)

    def __init__(self, entries: DataFrame) -> None:
        self._mask = (1 << min((entries.count() * 256).bit_length(), 26)) - 1
        slots = (
            shiftrightunsigned("key", shift).bitwiseAND(self._mask)
            for shift in self._SHIFTS
        )
        slot_levels = (
            entries.select(
                explode(array(*slots).cast("array<int>")).alias("slot"), "level"
            )
            .groupBy("slot")
            .agg(F.max("level").cast("tinyint").alias("level"))
            .toArrow()
        )
        table = np.zeros(self._mask + 1, np.int8)
        table[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
        self._table = entries.sparkSession.sparkContext.broadcast(table)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and levels of the keys that may be in the filter."""
        table = self._table.value
        indices = np.flatnonzero(table.take(keys.view(np.int64) & self._mask))
        slots = [keys[indices] >> shift & self._mask for shift in self._SHIFTS]
        levels = table[np.array(slots)].min(axis=0)
        return indices[levels > 0], levels[levels > 0].astype(np.int64)


def _find_best_matches(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    texts = docs.select(document_key(docs).alias("doc"), text_or_empty())
    items = stage(_hash_items(items, criteria))
    seeds = Lookup(_select_rare_seeds(items, texts, criteria), ["seed"])
    passages = stage(_extract_passages(texts, seeds.frame, criteria))
    hits = passages.select("doc", "anchor", explode("seeds").alias("seed"))
    pairs = seeds.attach(hits, "item").drop("seed").distinct()
    pairs = repartition_by_keys(pairs, "doc", "anchor").join(
        passages.drop("seeds"), ["doc", "anchor"]
    )
    pairs = Lookup(items.drop("ngrams"), ["item"]).attach(pairs, "item_id", "words")
    alignment = struct(-col("score"), "start_word", "end_word", "score", "similarity")
    best = (
        _align_and_filter(pairs, criteria)
        .groupBy("doc", "item_id")
        .agg(F.min(alignment).alias("best"))
    )
    alignment_fields = ("score", "similarity", "start_word", "end_word")
    return best.select("doc", "item_id", *(f"best.{name}" for name in alignment_fields))


def _hash_items(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    def hash_partition(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, max_bytes=SMALL_SLICE_BYTES):
            words, offsets = _hash_normalized_words(batch["text"])
            for item_id, hashes in zip(
                batch["item_id"].to_pylist(), np.split(words, offsets[1:-1])
            ):
                ngrams = ngram_hashes(hashes, criteria.seed_words)
                yield item_id, hashes.view(np.int64), ngrams.view(np.int64)

    texts = items.select(col("item_id").cast("bigint"), text_or_empty())
    hashed = map_to_rows(
        texts,
        hash_partition,
        "item_id bigint, words array<bigint>, ngrams array<bigint>",
    )
    return hashed.distinct().withColumn("item", xxhash64("item_id", "words"))


def _count_words(texts: DataFrame, words: DataFrame) -> tuple[DataFrame, int]:
    """Return the corpus frequency of each given word and the corpus's total word count."""
    word_filter = _HashFilter(words.selectExpr("word AS key", "1 AS level").distinct())

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=SMALL_SLICE_BYTES):
            hashes, _ = _hash_normalized_words(batch["text"])
            matched_hashes, counts = np.unique(
                hashes[word_filter.find(hashes)[0]], return_counts=True
            )
            yield pa.record_batch(
                {"word": matched_hashes.view(np.int64), "count": counts}
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [len(hashes)]}
            )

    partial_counts = texts.select("text").mapInArrow(
        lambda batches: combine_counts(count_partition(batches)),
        "word bigint, count bigint",
    )
    counts = stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    return counts, counts.filter("word IS NULL").agg(F.sum("count")).first()[0] or 0


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return ``seed``, ``item`` and ``level``, where a match ends within 2**level words of the seed."""
    item_words = items.selectExpr(
        "item",
        "ceil(log2(size(words))) + 1 AS level",
        "posexplode(arrays_zip(words, ngrams))",
    ).selectExpr("item", "level", "pos", "col.words AS word", "col.ngrams AS seed")
    counts, total_words = _count_words(texts, item_words)
    surprisal = log2(
        lit(total_words + _SMOOTHING_WORDS) / (coalesce("count", lit(0)) + 1)
    )
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("pos").rowsBetween(0, criteria.seed_words - 1)
    return (
        Lookup(counts, ["word"])
        .attach(item_words, "count", how="left")
        .withColumn("bits", F.sum(surprisal).over(ngram_window))
        .filter("seed IS NOT NULL")
        .withColumn("rarer", percent_rank().over(item_window.orderBy(desc("bits"))))
        .filter(
            (col("bits") >= criteria.seed_bits)
            | (col("rarer") <= criteria.min_seed_share)
        )
        .select("seed", "item", "level")
        .distinct()
    )


def cluster_seeds(
    positions: np.ndarray, levels: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, int, int]]:
    """Cluster sorted seed positions, yielding (text index, positions, passage start, passage end).

    Seeds in a cluster share a level and span fewer than 2**level words. This limits each passage to
    a few times the length of its candidate items, even if a document contains a whole benchmark.
    """
    for level in np.unique(levels):
        pending = positions[levels == level]
        radius = 1 << level
        while len(pending):
            text_idx = np.searchsorted(offsets, pending[0], side="right") - 1
            text_start, text_end = offsets[text_idx : text_idx + 2]
            cluster, pending = np.split(
                pending, [np.searchsorted(pending, min(pending[0] + radius, text_end))]
            )
            yield text_idx, cluster, max(cluster[0] - radius, text_start), min(
                cluster[-1] + radius, text_end
            )


def _extract_passages(
    texts: DataFrame, seeds: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Extract the passage around each candidate seed cluster; ``anchor`` is its first seed position."""
    seed_filter = _HashFilter(seeds.selectExpr("seed AS key", "level"))

    def extract_from_partition(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, max_bytes=SMALL_SLICE_BYTES):
            hashes, offsets = _hash_normalized_words(batch["text"])
            ngrams = ngram_hashes(hashes, criteria.seed_words)
            for text_idx, positions, start, end in cluster_seeds(
                *seed_filter.find(ngrams), offsets
            ):
                yield (
                    batch["doc"][text_idx].as_py(),
                    positions[0] - offsets[text_idx],
                    start - offsets[text_idx],
                    hashes[start:end].tobytes(),
                    np.unique(ngrams[positions]).view(np.int64),
                )

    return map_to_rows(
        texts,
        extract_from_partition,
        f"{DOC_FIELD}, anchor bigint, start bigint, passage binary, seeds array<bigint>",
    )


def _align_and_filter(pairs: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Align each passage with its item and keep the pairs that meet the score threshold."""

    def score_pairs(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "passage"):
            for pair in batch.to_pylist():
                item = np.array(pair["words"])
                passage = np.frombuffer(pair["passage"], np.int64)
                required_words = min(
                    criteria.min_similarity * len(item), criteria.enough_words
                )
                score, item_end, end = align(item, passage)
                if score >= MATCH * max(
                    required_words, min(criteria.min_words, len(item))
                ):
                    length = align(item[:item_end][::-1], passage[:end][::-1])[2]
                    end += pair["start"]
                    similarity = score / (MATCH * len(item))
                    yield pair["doc"], pair[
                        "item_id"
                    ], score, similarity, end - length, end

    alignment_schema = (
        "score bigint, similarity double, start_word bigint, end_word bigint"
    )
    return map_to_rows(
        pairs, score_pairs, f"{DOC_FIELD}, item_id bigint, {alignment_schema}"
    )

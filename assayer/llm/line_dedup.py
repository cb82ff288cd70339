"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

A run is eligible if it has at least ``min_lines`` lines or ``min_words`` words. Each eligible run of
at most ``min_lines`` lines is a window, and its minimum line hash is a fingerprint. Identical windows
select the same line, so duplicates of an eligible run always share fingerprints. Positions are
joined on fingerprint and extended in both directions, and overlapping matches cover the whole run.

Extensions are matched by grouping rather than pairwise comparison, so a line shared by a third of
all documents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from assayer.execution import evaluate_once, stage
from assayer.functions.columns import let, quote
from assayer.llm.corpus import WORD_PATTERN, document_key, with_group_aggregates
from assayer.operators.lookup import materialize_with_join_hint

MIN_LINES = 3
MIN_WORDS = 50

_INLINE_WHITESPACE = " \t\x0b\x0c\r"


def deduplicate(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and zero-based ``removed_lines`` for every row.

    A line is removed if and only if it is in an eligible run that also starts earlier, either in a
    document with a smaller id or in the same document. Lines are trimmed before comparison. Blank
    lines neither count toward nor break a run, and are removed only from inside a window.

    Null and empty texts are unchanged. Null ids sort first, and different texts with the same id
    are ordered by hash. Rows with the same id and text are treated as one document and get the same
    result. Empty input produces no rows.
    """
    docs = docs.select("doc_id", "text")
    joined, text, removed_lines = _with_removals(docs, min_lines, min_words)
    return joined.select(
        "doc_id", text, coalesce(removed_lines, array()).alias("removed_lines")
    )


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs as in ``deduplicate``, preserving all input columns.

    Documents that lose all their words are dropped. If present, ``n_chars`` is recomputed for
    modified texts.
    """
    joined, text, removed_lines = _with_removals(docs, min_lines, min_words)
    updated_columns = {"text": text}
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(
            removed_lines.isNull(), docs["n_chars"]
        ).otherwise(n_chars)
    columns = (
        updated_columns.get(name, docs[quote(name)]).alias(name)
        for name in docs.columns
    )
    return joined.filter(removed_lines.isNull() | text.rlike(WORD_PATTERN)).select(
        *columns
    )


def find_repeated_windows(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each duplicate window's ``doc``, ``first_line``, ``last_line`` and ``original`` position."""
    fingerprints = stage(_compute_fingerprints(docs, min_lines, min_words))
    shared_fingerprints = with_group_aggregates(
        fingerprints,
        ["fingerprint"],
        ["doc"],
        col("positions") > 1,
        positions=F.count("*"),
    )
    extended = stage(
        shared_fingerprints.select("doc", "fingerprint", inline("extensions"))
    )
    position = struct("doc", "first_line")
    matched = with_group_aggregates(
        extended,
        ["fingerprint", "extension"],
        ["doc"],
        col("copies") > 1,
        copies=F.count("*"),
        original=F.min(position),
    )
    duplicates = matched.filter(position > col("original"))
    return duplicates.select("doc", "first_line", "last_line", "original")


def _compute_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per line that has a window's minimum hash, with the windows that select it."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(btrim(line, lit(_INLINE_WHITESPACE))).alias("hash"),
            regexp_count(line, lit(WORD_PATTERN)).alias("words"),
        )

    def extend_to_window(line: Column, index: Column, span: Column) -> Column:
        offset, length = span[0], span[1]
        run = F.slice("lines", index - offset + 1, length)
        in_bounds = (index >= offset) & (index - offset + length <= size("lines"))
        word_count = aggregate(run["words"], lit(0), lambda total, count: total + count)
        is_first_minimum = (array_min(run["hash"]) == line["hash"]) & (
            array_position(run["hash"], line["hash"]) == offset + 1
        )
        window = struct(
            xxhash64(run["hash"]).alias("extension"),
            run[0]["number"].alias("first_line"),
            run[length - 1]["number"].alias("last_line"),
        )
        is_eligible = (length >= min_lines) | (word_count >= min_words)
        return when(in_bounds, when(is_first_minimum & is_eligible, window))

    def build_fingerprint(line: Column, index: Column) -> Column:
        windows = array_compact(
            transform(spans, lambda span: extend_to_window(line, index, span))
        )
        return struct(line["hash"].alias("fingerprint"), windows.alias("extensions"))

    spans = lit([[offset, n] for n in range(1, min_lines + 1) for offset in range(n)])
    lines = F.filter(
        transform(split("text", "\n"), build_line_struct),
        lambda line: line["words"] > 0,
    )
    hashed = evaluate_once(
        docs.select(document_key(docs).alias("doc"), "text"), lines=lines
    )
    fingerprints = hashed.select("doc", inline(transform("lines", build_fingerprint)))
    return fingerprints.filter("size(extensions) > 0")


def _with_removals(
    docs: DataFrame, min_lines: int, min_words: int
) -> tuple[DataFrame, Column, Column]:
    """Return ``docs`` joined to its removals, the deduplicated text and the removed line numbers."""
    removals = materialize_with_join_hint(
        find_repeated_windows(docs, min_lines, min_words)
        .select("doc", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("doc")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )
    removed_lines = removals["removed"]

    def concat_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return concat_ws("\n", transform(retained_indices, lambda index: lines[index]))

    deduplicated_text = let(split(docs["text"], "\n"), concat_retained_lines)
    text = (
        when(removed_lines.isNull(), docs["text"])
        .otherwise(deduplicated_text)
        .alias("text")
    )
    return (
        docs.join(removals, document_key(docs) == removals["doc"], "left"),
        text,
        removed_lines,
    )

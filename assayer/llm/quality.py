"""Heuristic quality filtering with threshold rules compiled into a single expression per text.

Only row-level built-in functions are used, so the query plan is a scan and a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from assayer.functions.columns import let
from assayer.llm.corpus import WORD_PATTERN

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count from ``text_counts``, or on the ratio of two counts.

    A ratio with a zero denominator is undefined and never violates the rule.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = counts[self.count]
        if self.per:
            value = try_divide(value, counts[self.per])
        out_of_bounds = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(out_of_bounds, lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("letterless_words", "n_letterless_words", "n_words", at_most=0.3),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("repeated_line_text", "dup_line_chars", "line_chars", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def assess(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns ``doc_id``, the fields of ``text_counts``, ``broken_rules`` and ``kept``. All counts are
    zero for a null or empty text. Each row is evaluated independently on its full text, even if its
    ID is null or duplicated. Empty input returns no rows.
    """
    counts = col("counts")
    return (
        docs.select("doc_id", text_counts(col("text"), stop_words).alias("counts"))
        .select(
            "doc_id", "counts.*", _violated_rules(counts, rules).alias("broken_rules")
        )
        .withColumn("kept", size("broken_rules") == 0)
    )


def keep_good(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess`` marks as kept, with all columns unchanged."""
    violations = let(
        text_counts(col("text"), stop_words),
        lambda counts: _violated_rules(counts, rules),
    )
    return docs.filter(size(violations) == 0)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the text metrics that rules can reference.

    Words are delimited by ASCII whitespace. Lines are split on line feeds and counted only if they
    contain a word. A line is a duplicate if it equals an earlier one. Lengths are in code points.
    """
    text = coalesce(text, lit(""))

    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_matching(strings: Column, pattern: str) -> Column:
        return size(F.filter(strings, lambda string: string.rlike(pattern)))

    def build_counts(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": count_chars(words),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_letterless_words": size(words) - count_matching(words, r"\p{L}"),
            "n_lines": size(lines),
            "line_chars": count_chars(lines),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
            "n_bullet_lines": count_matching(lines, r"\A\s*[-*•‣◦]"),
            "n_ellipsis_lines": count_matching(lines, r"[.…](?<=\.\.\.|…)\s*\z"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _violated_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    names = (when(rule.is_broken(counts), rule.name) for rule in rules)
    return array_compact(array(*names).cast("array<string>"))


def _count_repeated_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting makes identical n-grams adjacent, so the cost is O(n log n) for any text.
    """
    n_ngrams = size(words) - ngram_size + 1
    fields = [f"word{shift}" for shift in range(ngram_size)]
    shifted = (
        F.slice(words, shift + 1, n_ngrams).alias(name)
        for shift, name in enumerate(fields)
    )
    sorted_ngrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_ngrams).alias("start"))
    )

    def count_covered_words(ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            is_equal = lit(True)
            for name in fields:
                is_equal &= ngrams[i][name] == ngrams[i - 1][name]
            return is_equal

        def get_positions(i: Column) -> Column:
            return sequence(ngrams[i]["start"], ngrams[i]["start"] + ngram_size - 1)

        repeats = F.filter(sequence(lit(1), n_ngrams - 1), equals_previous)
        positions = transform(
            repeats, lambda i: concat(get_positions(i - 1), get_positions(i))
        )
        return size(array_distinct(flatten(positions)))

    return when(n_ngrams > 1, let(sorted_ngrams, count_covered_words)).otherwise(0)

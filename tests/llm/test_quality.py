"""Tests for the quality rules against a pure-Python reference and ground-truth labels."""

import random
import re
from collections import Counter

import pytest

from assayer.llm import quality, queries
from assayer.queries.tables import load
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    generate_sentence,
    split_words,
)
from tests.support import assert_rows_equal, collect_by_key, read_table_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAb#  \n\r", k=n)) for n in range(80)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "a a a a", "a b " * 40_000, generate_sentence(1, 30_000)]),
    ]
    expected = [(doc_id, *expected_base_counts(text)) for doc_id, text in rows]
    assert_rows_equal(
        quality.assess(make_documents_df(spark, rows)).select(BASE_COLUMNS), expected
    )


def test_each_rule_flags_only_its_target_case(spark):
    words = generate_words(1, 120)
    lines = [generate_sentence(n, 12) for n in range(10)]
    cases = {
        "": " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "word_length": " ".join(word * 4 if len(word) == 6 else word for word in words),
        "symbols": " ".join(word + "#" * (len(word) == 6) for word in words),
        "letterless_words": " ".join(f"{word} {n:04}" for n, word in enumerate(words)),
        "few_stop_words": " ".join(word for word in words if len(word) == 6),
        "repeated_lines": " ".join(words) + "\nhome" * 5,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    rows_by_id = collect_by_key(
        quality.assess(make_documents_df(spark, enumerate(cases.values()))), "doc_id"
    )
    assert [",".join(rows_by_id[n].broken_rules) for n in range(len(cases))] == list(
        cases
    )
    assert [n for n, row in rows_by_id.items() if row.kept] == [0]


def test_bounds_are_inclusive_and_filtering_keeps_all_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c a b c d e f g h i"), (2, "a b c a b c d e f g h"), (3, None)]
    )
    rules = [quality.Rule("short", "n_words", at_least=11), quality.BASE_RULES[1]]
    assert_rows_equal(
        quality.keep_good(docs_df, rules), docs_df.filter("doc_id = 1").collect()
    )
    assert quality.assess(docs_df.limit(0)).count() == 0


def test_plan_is_map_only_and_splits_each_text_once(spark, sf_dir, capsys):
    for transform in (quality.assess, quality.keep_good):
        transform(load(spark, sf_dir, "documents")).explain("formatted")
        plan = capsys.readouterr().out
        operators = set(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
        assert operators <= {"Scan", "ColumnarToRow", "Project", "Filter"}
        assert plan.count("sort_array") == 1


def test_quality_verdicts_query_matches_reference_and_labels(spark, sf_dir):
    rows_by_id = collect_by_key(queries.quality_verdicts(spark, sf_dir), "doc_id")
    for doc in read_table_rows(sf_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert row[1:6] == expected_base_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        rows_by_id[label["doc_id"]].kept == label["quality"]
        for label in read_table_rows(sf_dir, "labels")
        if label["quality"] is not None and not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(label_matches) / len(label_matches) == pytest.approx(1, abs=0.03)

"""Tests for line deduplication against a brute-force reference implementation."""

import random

import pytest

from assayer.llm import line_dedup, queries
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_sentence,
    split_words,
)
from tests.support import assert_rows_equal, collect_by_key, read_table_rows


def expected_line_dedup(rows, min_lines=3, min_words=50, max_run_length=8):
    seen = set()
    for doc_id, text in sorted(rows):
        raw_lines = (text or "").split("\n")
        lines = [
            (n, line.strip(" \t\x0b\x0c\r"))
            for n, line in enumerate(raw_lines)
            if split_words(line)
        ]
        removed = set()
        for start in range(len(lines)):
            for end in range(start + 1, min(start + max_run_length, len(lines)) + 1):
                line_numbers, run = zip(*lines[start:end])
                meets_threshold = (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                )
                if meets_threshold and run in seen:
                    span_with_blanks = range(line_numbers[0], line_numbers[-1] + 1)
                    removed.update(
                        line_numbers if len(run) > min_lines else span_with_blanks
                    )
                seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(raw_lines) if n not in removed
        )
        yield doc_id, text and deduped_text, sorted(removed)


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 9), (1, 50)])
def test_removes_only_duplicate_runs(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", " a\r", "b b", "c c c c c", "d", "e e e", "f", "g"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(80)]
    result_df = line_dedup.deduplicate(
        make_documents_df(spark, rows), min_lines, min_words
    )
    assert_rows_equal(result_df, expected_line_dedup(rows, min_lines, min_words))


def test_keeps_short_common_line_unless_part_of_duplicate_run(spark):
    passage = generate_sentence("passage", 51)
    long_text = "\n".join(map(str, range(20_000)))
    rows = [(n, f"cookie notice\n{generate_sentence(n, 5)}") for n in range(300)]
    rows += [
        (400, f"x\n{passage}"),
        (401, f"{passage}\ny"),
        (500, long_text),
        (501, f"z\n{long_text}"),
    ]
    rows += [(600, "again\n" * 5)]
    modified_docs = collect_by_key(
        line_dedup.deduplicate(make_documents_df(spark, rows)).filter(
            "size(removed_lines) > 0"
        ),
        "doc_id",
    )
    assert {n: row.text for n, row in modified_docs.items()} == {
        401: "y",
        501: "z",
        600: "again\n",
    }


def test_drop_repeated_runs_preserves_edge_case_rows_and_schema(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "a\nb\nc"),
        (1, "a\nb\nc\n"),
        (2, "a\nb\nc\nnew"),
    ]

    def make_docs(doc_rows):
        return make_documents_df(spark, doc_rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )

    result_df = line_dedup.drop_repeated_runs(make_docs(rows))
    expected_df = make_docs([*rows[:-2], (2, "new")])
    assert result_df.dtypes == expected_df.dtypes
    assert_rows_equal(result_df, expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.deduplicate(make_documents_df(spark, [])).count() == 0


def test_deduplicated_lines_query_matches_reference(spark, sf_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sf_dir, "documents")
    ]
    assert_rows_equal(
        queries.deduplicated_lines(spark, sf_dir), expected_line_dedup(rows)
    )

"""Tests for decontamination, using injected benchmark items and a reference local alignment."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm import decontamination, queries
from assayer.llm.decontamination import GAP, MATCH, MISMATCH
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    generate_sentence,
)
from tests.support import assert_rows_equal, make_df, read_table_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=15)


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def make_items_df(spark, *rows):
    return make_df(spark, "item_id bigint, text string", *rows)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_matches_smith_waterman_reference(item, passage):
    assert decontamination.align(np.array(item), np.array(passage))[
        0
    ] == best_alignment_score(item, passage)


def test_detects_edited_copies_without_false_positives(spark, either_join):
    item = generate_words("item", 40)
    filler = [f"filler{n}" for n in range(50_000)]
    contaminated_docs = {
        1: item,
        2: [f"“{word.upper()},”" for word in item],
        3: ["other" if i % 5 == 2 else word for i, word in enumerate(item)],
        4: [*item[:10], "some", "new", "words", *item[10:25], *item[28:]],
    }
    clean_docs = {
        5: item[:12],
        6: item[::-1],
        7: [word for word in item for word in (word, "x", "y")],
    }
    rows = [
        (doc_id, " ".join([*filler[:7], *words, *filler[:9]]))
        for doc_id, words in (contaminated_docs | clean_docs).items()
    ]
    rows += [
        (8, " ".join([*filler, *item, "and", *item])),
        (None, " ".join(item)),
        rows[0],
        *make_edge_case_rows(),
    ]
    rows += [
        (9, " ".join(item[:12])),
        (10, " ".join(item[12:24])),
        (11, " ".join(item[20:33])),
    ]
    text = " ".join(item)
    items_df = make_items_df(
        spark,
        (1, text),
        (1, text),
        (2, None),
        (3, "one"),
        (None, generate_sentence("absent", 30)),
    )
    expected = [
        (1, 1, 80, 1.0, 7, 47),
        (2, 1, 80, 1.0, 7, 47),
        (3, 1, 56, 0.7, 7, 47),
        (4, 1, 68, 0.85, 7, 47),
        (8, 1, 80, 1.0, 50_000, 50_040),
        (11, 1, 26, 0.325, 0, 13),
        (None, 1, 80, 1.0, 0, 40),
    ]
    assert_rows_equal(
        decontamination.find_leaks(make_documents_df(spark, rows), items_df), expected
    )


def test_drops_documents_contaminated_by_high_frequency_item(spark):
    item = generate_sentence("hot", 12)
    clean_rows = [
        *make_edge_case_rows(first_id=10_000),
        (-1, generate_sentence("clean", 20)),
    ]
    docs_df = make_documents_df(
        spark, [*((n, f"{n} {item}") for n in range(4000)), *clean_rows]
    )
    result_df = decontamination.drop_contaminated(
        docs_df, make_items_df(spark, (1, item))
    )
    assert_rows_equal(result_df, make_documents_df(spark, clean_rows).collect())


def test_finds_all_benchmark_items_in_single_document(spark):
    items = [(n, generate_sentence(f"item {n}", 30)) for n in range(2000)]
    docs_df = make_documents_df(spark, [(1, "\n".join(text for _, text in items))])
    expected = [(1, n, 60, 1.0, 30 * n, 30 * n + 30) for n, _ in items]
    assert_rows_equal(
        decontamination.find_leaks(docs_df, make_items_df(spark, *items)), expected
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 199), st.integers(1, 5)))
def test_passages_cover_every_seed_window_with_bounded_length(level_by_pos):
    positions = np.array(sorted(level_by_pos), int)
    offsets = np.array([0, 60, 60, 200])
    levels = np.array([level_by_pos[pos] for pos in positions], int)
    clustered = []
    for doc_idx, seeds, start, end in decontamination.cluster_seeds(
        positions, levels, offsets
    ):
        for pos in seeds:
            radius = 1 << level_by_pos[pos]
            assert (
                offsets[doc_idx] <= start <= max(pos - radius, offsets[doc_idx]) <= pos
            )
            assert (
                pos
                < min(pos + radius, offsets[doc_idx + 1])
                <= end
                <= offsets[doc_idx + 1]
            )
            assert end - start < 3 * radius
            clustered.append(pos)
    assert sorted(clustered) == sorted(level_by_pos)


def test_empty_benchmark_returns_no_leaks(spark):
    assert (
        decontamination.find_leaks(
            make_documents_df(spark, make_edge_case_rows()), make_items_df(spark)
        ).count()
        == 0
    )


def test_benchmark_leaks_query_matches_reference(spark, sf_dir):
    def read_words_by_id(table, id_col):
        rows = read_table_rows(sf_dir, table)
        return {
            row[id_col]: re.findall(r"[^\W_]+", (row["text"] or "").lower())
            for row in rows
        }

    docs = read_words_by_id("documents", "doc_id")
    items = read_words_by_id("benchmark", "item_id")
    phrases = {
        item_id: f" {' '.join(words)} " for item_id, words in items.items() if words
    }
    texts = {doc_id: f" {' '.join(words)} " for doc_id, words in docs.items()}
    exact_matches = {
        (doc, item) for doc in texts for item in phrases if phrases[item] in texts[doc]
    }
    leaks = queries.benchmark_leaks(spark, sf_dir).collect()
    assert exact_matches and exact_matches == {
        leak[:2] for leak in leaks if leak.similarity == 1
    }
    for leak in leaks:
        passage = docs[leak.doc_id][leak.start_word : leak.end_word]
        assert best_alignment_score(items[leak.item_id], passage) == leak.score

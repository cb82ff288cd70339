"""Tests for the class-based language model, using a Python reference and held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from assayer.llm import queries
from assayer.llm.corpus import text_or_empty
from assayer.llm.language_model import score_documents
from assayer.llm.word_classes import (
    ClusteringConfig,
    class_bigrams,
    cluster_words,
    exchange_clustering,
)
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, read_table_rows

END_TOKEN = None
GRAMMAR = [
    [f"{kind}{n}" for n in range(size)]
    for kind, size in (("art", 3), ("noun", 9), ("verb", 9))
]


def generate_grammatical_text(seed, num_sentences):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(num_sentences) for words in GRAMMAR
    )


def tokenize(text):
    return [*split_lowercase_words(text), END_TOKEN]


def expected_unigram_stats(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        yield doc_id, is_held_out(doc_id), len(freqs), np.count_nonzero(
            freqs
        ).item(), total, score


def log_likelihood(bigrams, assignments):
    def sum_n_log_n(counts):
        return (counts * np.log(np.maximum(counts, 1))).sum()

    class_bigram_counts = class_bigrams(bigrams, assignments)
    return sum_n_log_n(class_bigram_counts) - 2 * sum_n_log_n(
        class_bigram_counts.sum(axis=1)
    )


def test_exchange_clustering_converges_to_local_optimum():
    symbols = np.random.default_rng(0).integers(0, 22, 600)
    bigrams = np.zeros((22, 22))
    np.add.at(bigrams, (np.roll(symbols, 1), symbols), 1)
    assignments = exchange_clustering(bigrams, ClusteringConfig(classes=4))
    final_log_likelihood = log_likelihood(bigrams, assignments)
    for word in range(20):
        for target_class in range(4):
            reassigned = np.where(np.arange(22) == word, target_class, assignments)
            assert log_likelihood(bigrams, reassigned) <= final_log_likelihood + 1e-9


def test_word_classes_match_grammar_and_scores_match_reference(spark):
    rows = [
        *((n, generate_grammatical_text(n, 30)) for n in range(40)),
        (41, generate_grammatical_text(41, 9000)),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    config = ClusteringConfig(classes=3, core_words=17, min_count=50)

    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 5 == 0

    train_df = docs_df.filter("NOT doc_id % 5 <=> 0").select(text_or_empty())
    class_by_word = {
        row.token: row.word_class for row in cluster_words(train_df, config).collect()
    }
    assert sorted(
        tuple({class_by_word[word] for word in words}) for words in GRAMMAR
    ) == [(0,), (1,), (2,)]

    def get_trigrams(text):
        classes = [
            class_by_word.get(word, config.rare) for word in split_lowercase_words(text)
        ]
        classes = [config.end, config.end, *classes, config.end]
        return list(zip(classes, classes[1:], classes[2:]))

    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    word_counts = Counter(token for text in train_texts for token in tokenize(text))
    ngram_counts = Counter(
        gram[skip:]
        for text in train_texts
        for gram in get_trigrams(text)
        for skip in (0, 1)
    )
    context_counts = Counter(gram[:-1] for gram in ngram_counts.elements())
    class_counts = Counter({config.rare: 1})
    for word, count in word_counts.items():
        class_counts[class_by_word.get(word, config.end)] += count + 1

    def log_probability(word, trigram):
        prob = class_counts[trigram[-1]] / class_counts.total()
        for ngram in (trigram[1:], trigram):
            prob = (ngram_counts[ngram] + 200 * prob) / (
                context_counts[ngram[:-1]] + 200
            )
        return math.log10(prob * (word_counts[word] + 1) / class_counts[trigram[-1]])

    expected = [
        (*stats, sum(map(log_probability, tokenize(text), get_trigrams(text))))
        for stats, (_, text) in zip(expected_unigram_stats(rows, is_held_out), rows)
    ]
    scored_df = score_documents(docs_df, col("doc_id") % 5 == 0, config, head_bytes=100)
    assert_rows_equal(scored_df.drop("perplexity"), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b"), (2, None)]], ids=["no rows", "all held out"]
)
def test_handles_empty_training_set(spark, rows):
    scored_rows = score_documents(make_documents_df(spark, rows), lit(True)).collect()
    assert sorted(row[:6] for row in scored_rows) == list(
        expected_unigram_stats(rows, lambda _: True)
    )
    assert all(-math.inf < row.score <= 0 for row in scored_rows)


def test_class_model_query_matches_unigram_stats_and_beats_baseline(spark, sf_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sf_dir, "documents")
    ]
    expected = expected_unigram_stats(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    scored_df = queries.class_model_scores(spark, sf_dir)
    assert_rows_equal(scored_df.drop("score", "perplexity"), expected)
    gain = (
        scored_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.05

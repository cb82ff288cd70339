"""Tests for URL filter rules, word segmentation and classification. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from assayer.llm import queries, url_filter
from assayer.llm.url_filter import NaiveBayes, Unigrams, viterbi
from tests.support import assert_rows_equal, collect_by_key, make_df, read_table_rows

SCHEMA = "page_id bigint, url string, html string"
SPAM_WORDS = "casino poker bonus jackpot lucky spin".split()
BENIGN_WORDS = "garden recipe library museum weather school".split()
NEUTRAL_WORDS = "best online daily world".split()


def expected_rule_match(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def select_rule_verdicts(classified_df):
    return classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.integers(1, 50)),
)
def test_viterbi_finds_optimal_segmentation(name, counts):
    def score(words):
        return sum(
            math.log(counts.get(word, 26.0 ** -len(word)) / 1001) for word in words
        )

    split_masks = product([False, True], repeat=len(name) - 1)
    segmentations = (
        [0, *(pos for pos, is_split in enumerate(mask, 1) if is_split), len(name)]
        for mask in split_masks
    )
    best_score = max(
        score(name[start:end] for start, end in pairwise(bounds))
        for bounds in segmentations
    )
    words = viterbi(name, counts, 1000)
    assert ("".join(words), score(words)) == (name, pytest.approx(best_score))


def test_naive_bayes_matches_reference_and_classifies_unseen_hosts(spark, either_join):
    rng = random.Random(6)
    html = f"<p>{' '.join(SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS)} test</p><script>bestonline</script>"
    words = [
        [
            rng.choice(NEUTRAL_WORDS),
            *rng.sample(SPAM_WORDS if n % 3 == 0 else BENIGN_WORDS, 3),
        ]
        for n in range(150)
    ]
    rows = [
        (n, f"http://{''.join(w[:3])}.test/{w[3]}/7?casino", html)
        for n, w in enumerate(words)
    ]
    pages_df = make_df(spark, SCHEMA, *rows)
    urls_df = url_filter.tokenize(pages_df, Unigrams.of_pages(pages_df))
    model = NaiveBayes.fit(urls_df, expr("if(page_id < 100, page_id % 3 = 0, NULL)"))
    rows_by_id = collect_by_key(model.score(urls_df), "page_id")

    spam_counts, benign_counts = (
        Counter(
            w
            for n in range(100)
            if (n % 3 == 0) == is_spam
            for w in [*words[n], "test"]
        )
        for is_spam in (True, False)
    )
    vocab_size = len(spam_counts | benign_counts)
    for n, row in rows_by_id.items():
        assert (row.host_words, row.path_words) == (
            [*words[n][:3], "test"],
            words[n][3:],
        )
        assert (row.log_odds > 0) == (n % 3 == 0)
        likelihood_ratios = (
            (spam_counts[w] + 1)
            / (spam_counts.total() + vocab_size)
            / (benign_counts[w] + 1)
            * (benign_counts.total() + vocab_size)
            for w in [*words[n], "test"]
        )
        assert row.log_odds == pytest.approx(
            math.log(35 / 67 * math.prod(likelihood_ratios))
        )


def test_rule_matching_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "http://example.com",
        "http://Example.COM/en/x?a#b",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://É.net/fr/\n://x",
        "http://a.net/FR/",
        "http://net/es/",
        "http://a.net?/es/",
        f"http://{'ab' * 2000}.org/{'1/' * 20_000}",
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (4, urls[4], "<"),
        (None, urls[5], ""),
    ]
    pages_df = make_df(spark, SCHEMA, *rows).selectExpr(
        "*", "1 AS host", "2 AS row", "3 AS word"
    )
    classified_df = url_filter.classify_urls(pages_df, queries.URL_RULES)
    assert_rows_equal(
        select_rule_verdicts(classified_df),
        [(page_id, *expected_rule_match(url)) for page_id, url, _ in rows],
    )
    assert classified_df.filter("rule IS NULL AND verdict != 'allow'").isEmpty()


def test_empty_table(spark):
    assert url_filter.classify_urls(make_df(spark, SCHEMA)).count() == 0


def test_url_verdicts_query_matches_rules_and_block_terms(spark, sf_dir):
    classified_df = queries.url_verdicts(spark, sf_dir)
    assert_rows_equal(
        select_rule_verdicts(classified_df),
        [
            (p["page_id"], *expected_rule_match(p["url"]))
            for p in read_table_rows(sf_dir, "pages")
        ],
    )
    block_terms = set(url_filter.BLOCK_TERMS)
    label_matches = [
        (row.verdict == "block")
        == bool(block_terms.intersection(re.split(r"\W", row.host)))
        for row in classified_df.filter("rule IS NULL").collect()
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)

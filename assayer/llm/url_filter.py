"""URL filtering with explicit rules, falling back to a classifier over the words in the URL.

Names such as ``bestonlinecasino`` are segmented into words with a unigram model and the Viterbi
algorithm. Multinomial naive Bayes then scores the host and path words. Both models are tables
applied through joins, so their vocabulary size is unbounded.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    get,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from assayer.execution import create_local_df, stage
from assayer.llm.batches import Batches, batches_to_rows
from assayer.llm.corpus import map_to_rows
from assayer.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
BLOCK_TERMS = """
    bets betting casino gambling jackpot poker
    adult escort porn xxx
    pills viagra
    ads adserver
    spam warez
""".split()

_LETTERS = r"\p{L}+"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^<>]*>|&\w+;"
_MAX_WORD_CHARS = 24
# Per-letter penalty for an out-of-vocabulary segment, on top of the penalty for an unseen word.
_UNKNOWN_LETTER_LOG_PROB = -math.log(26)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Unigrams:
    """A unigram model: ``word`` and ``count`` for each run of letters, plus the total count."""

    counts: DataFrame
    total: int

    @classmethod
    def of_pages(cls, pages: DataFrame, extra_words: Sequence[str] = ()) -> Unigrams:
        """Count words in the visible text of ``html``, adding one occurrence per extra word."""
        visible_text = regexp_replace("html", _MARKUP, " ")
        words = pages.select(
            explode(_extract_letter_runs(visible_text)).alias("word")
        ).union(create_local_df(pages.sparkSession, zip(extra_words), "word string"))
        counts = stage(words.groupBy("word").count())
        return cls(counts, counts.agg(F.sum("count")).first()[0] or 0)

    def segment(self, names: DataFrame) -> DataFrame:
        """Segment each distinct ``name`` into its most likely ``words``."""
        distinct_names = (
            names.select("name").distinct().withColumn("key", xxhash64("name"))
        )
        lookahead_pattern = lit(f"(?=(.{{1,{_MAX_WORD_CHARS}}})).")
        prefixes = "transform(sequence(1, length(ahead)), n -> left(ahead, n))"
        lookahead = explode(regexp_extract_all("name", lookahead_pattern)).alias(
            "ahead"
        )
        substrings = distinct_names.select("key", lookahead).selectExpr(
            "key", f"explode({prefixes}) AS word"
        )
        count_lookup = Lookup(
            self.counts.join(substrings.select("word").distinct(), "word"), ["word"]
        )
        count_map = map_from_entries(collect_set(struct("word", "count"))).alias(
            "counts"
        )
        counts_by_key = (
            count_lookup.attach(substrings, "count").groupBy("key").agg(count_map)
        )
        total = self.total

        def segment_names(batches: Batches) -> Iterator[tuple]:
            for name, counts in batches_to_rows(batches):
                yield name, viterbi(name, dict(counts or ()), total)

        candidates = distinct_names.join(counts_by_key, "key", "left").select(
            "name", "counts"
        )
        return map_to_rows(
            candidates, segment_names, "name string, words array<string>"
        )


@dataclass(frozen=True)
class NaiveBayes:
    """A model of the log odds of blocking: a prior plus a ``weight`` per ``word`` occurrence."""

    prior: float
    weights: Lookup

    @classmethod
    def fit(cls, urls: DataFrame, is_blocked: Column) -> NaiveBayes:
        """Fit the model with add-one smoothing on the labelled rows of ``tokenize`` output.

        If either class has no examples, no weights are learned and only the prior is used.
        """
        labelled = urls.withColumn("blocked", is_blocked).filter("blocked IS NOT NULL")
        count_exprs = count_if("blocked").alias("bad"), count_if(~col("blocked")).alias(
            "good"
        )
        num_blocked, num_allowed = labelled.agg(*count_exprs).first()
        words = labelled.select("blocked", _explode_url_words()).filter(
            lit(num_blocked * num_allowed > 0)
        )
        counts = stage(words.groupBy("word").agg(*count_exprs))
        blocked_total, allowed_total = counts.selectExpr(
            "sum(bad + 1)", "sum(good + 1)"
        ).first()
        weight = log((col("bad") + 1) / lit(blocked_total)) - log(
            (col("good") + 1) / lit(allowed_total)
        )
        weights = Lookup(counts.select("word", weight.alias("weight")), ["word"])
        return cls(math.log((num_blocked + 1) / (num_allowed + 1)), weights)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``log_odds`` to ``tokenize`` output. Words unseen in training have zero weight."""
        word_weights = self.weights.attach(
            urls.select("row", _explode_url_words()), "weight"
        )
        weight_sums = word_weights.groupBy("row").agg(F.sum("weight").alias("log_odds"))
        log_odds = coalesce("log_odds", lit(0.0)) + self.prior
        return urls.join(weight_sums, "row", "left").withColumn("log_odds", log_odds)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    block_terms: Sequence[str] = BLOCK_TERMS,
) -> DataFrame:
    """Return an allow or block ``verdict`` for every row, with the supporting evidence.

    The output also has ``page_id``, ``host``, ``path``, ``rule``, ``host_words`` and ``log_odds``.
    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its log odds are positive. The classifier needs no labels: hosts containing one of
    the ``block_terms`` serve as positive examples, from which it learns co-occurring words. To
    train on your own labels, use ``tokenize`` and ``NaiveBayes``.

    A URL that is null or lacks ``://`` has an empty host and path, and null html has no words. Rows
    with null or duplicate ids are classified individually. Empty input returns no rows.
    """
    urls = tokenize(pages, Unigrams.of_pages(pages, block_terms))
    model = NaiveBayes.fit(
        urls, exists("host_words", lambda word: word.isin(*block_terms))
    )
    matched_rule = _best_matching_rule(rules)
    prediction = when(col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    return model.score(urls).select(
        "page_id",
        "host",
        "path",
        get(matched_rule, 0).alias("rule"),
        coalesce(get(matched_rule, 1), prediction).alias("verdict"),
        "host_words",
        "log_odds",
    )


def tokenize(pages: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Parse each row's URL and segment its host and path into words.

    Returns ``row``, ``page_id``, ``host``, ``path``, ``host_words`` and ``path_words``. The host
    runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    urls = stage(
        pages.select(
            monotonically_increasing_id().alias("row"),
            "page_id",
            translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
                "host"
            ),
            path.alias("path"),
        )
    )
    names = urls.selectExpr(
        "row", "stack(2, true, host, false, path) AS (in_host, part)"
    ).select(
        "row",
        "in_host",
        posexplode(_extract_letter_runs(col("part"))).alias("place", "name"),
    )
    segmented = Lookup(unigrams.segment(names), ["name"]).attach(names, "words")

    def collect_ordered_words(condition: Column) -> Column:
        parts = sort_array(collect_list(when(condition, struct("place", "words"))))
        return flatten(parts["words"])

    word_exprs = {
        "host_words": collect_ordered_words(col("in_host")),
        "path_words": collect_ordered_words(~col("in_host")),
    }
    words = segmented.groupBy("row").agg(
        *(expr.alias(name) for name, expr in word_exprs.items())
    )
    joined = urls.join(words, "row", "left")
    return stage(
        joined.withColumns({name: coalesce(name, array()) for name in word_exprs})
    )


def viterbi(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely split of a name into known words and out-of-vocabulary segments."""
    unseen_log_prob = -math.log(total + 1)
    best = [(0.0, 0)]
    best_unknown = (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(
            best_unknown,
            (best[-1][0] + unseen_log_prob, end - 1),
            key=lambda candidate: candidate[0],
        )
        best_unknown = score + _UNKNOWN_LETTER_LOG_PROB, start
        known_candidates = (
            (
                best[start][0] + math.log(counts[name[start:end]]) + unseen_log_prob,
                start,
            )
            for start in range(max(end - _MAX_WORD_CHARS, 0), end)
            if name[start:end] in counts
        )
        best.append(max([best_unknown, *known_candidates]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _extract_letter_runs(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_LETTERS), 0)


def _explode_url_words() -> Column:
    return explode(concat("host_words", "path_words")).alias("word")


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    best_match = when(lit(False), lit(["", ""]))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = in_domain & col("path").startswith(rule.path)
        best_match = best_match.when(
            is_match, lit([rule.host + rule.path, rule.verdict])
        )
    return best_match

"""Tests for frequent itemsets and association rules, checked against brute force and MLlib."""

import random

import pytest
from pyspark.ml.fpm import FPGrowth

from assayer.execution import materialize
from assayer.operators import itemsets
from assayer.operators.lookup import Lookup
from assayer.plans.algorithms import Settings, fpgrowth_mining
from assayer.queries.tables import load
from tests import brute_force as brute
from tests.support import assert_rows_equal, make_df


def mine_itemsets(spark, transactions, min_support):
    df = make_df(spark, "transactions string", *zip(transactions))
    return fpgrowth_mining(df, Settings(min_support=min_support))


def test_association_rules_on_small_dataset(spark):
    df = make_df(spark, "basket string", *zip(["a,b,c", "b,a", "a,c", "b", "a,b,d"]))
    itemsets_df = itemsets.frequent_itemsets(
        itemsets.baskets_from_text(df, "basket"), 0.3
    )
    assert_rows_equal(
        itemsets.association_rules(materialize(itemsets_df), 0.5),
        [
            ("a", "b", 3, 0.75, 0.9375, 0.6),
            ("b", "a", 3, 0.75, 0.9375, 0.6),
            ("a", "c", 2, 0.5, 1.25, 0.4),
            ("c", "a", 2, 1.0, 1.25, 0.4),
        ],
    )


def test_basket_items_are_not_normalized(spark):
    actual = mine_itemsets(spark, ["a,a", "a, a", "A,", "", None], 0.4)
    assert_rows_equal(actual, [("", 1, 2, 2, 5), ("a", 2, 2, 2, 5)])


def test_trim_option_strips_whitespace(spark):
    df = make_df(spark, "basket string", ("a,\tb ",))
    assert itemsets.baskets_from_text(df, "basket", trim=True).first().items == [
        "a",
        "b",
    ]


def test_pair_itemsets_merges_items_across_columns_and_counts_empty_baskets(spark):
    df = make_df(
        spark, "p string, q string", ("a", "a"), ("b", "a"), ("a", "b"), (None, None)
    )
    expected = [(["a"], 3, 4), (["b"], 2, 4), (["a", "b"], 2, 4)]
    assert_rows_equal(itemsets.pair_itemsets(df, "p", "q", 0.5), expected)


def test_min_support_is_inclusive(spark):
    assert 0.07 * 100 > 7
    assert_rows_equal(
        mine_itemsets(spark, ["a"] * 7 + ["b"] * 6 + [None] * 87, 0.07),
        [("a", 1, 7, 1, 100)],
    )


@pytest.mark.parametrize("texts", [[], [None], list("abcd")])
def test_returns_no_rows_without_frequent_itemsets(spark, texts):
    assert mine_itemsets(spark, texts, 0.3).count() == 0


def test_non_string_and_missing_basket_columns(spark):
    df = make_df(spark, "code int", (12,), (12,), (None,))
    assert_rows_equal(
        fpgrowth_mining(df, Settings(basket="code")), [("12", 1, 2, 1, 3)]
    )
    assert fpgrowth_mining(df).first().error == "Columns not found: transactions"


@pytest.mark.parametrize("longest_enumerated", [3, 16], ids=["by levels", "at once"])
def test_grouped_itemsets_match_brute_force(
    spark, monkeypatch, either_join, longest_enumerated
):
    monkeypatch.setattr(itemsets, "_MAX_ENUMERATED_ITEMS", longest_enumerated)
    rng = random.Random(0)
    groups = {
        key: [rng.sample("abcdefgé", rng.randrange(9)) for _ in range(size)]
        for key, size in {None: 300, 1: 11, 2: 40, 3: 10}.items()
    }
    rows = [(key, basket, 1) for key, baskets in groups.items() for basket in baskets]
    baskets = make_df(spark, "g int, items array<string>, weight bigint", *rows)
    expected = [
        (key, list(items), frequency, len(groups[key]))
        for key in (None, 1, 2)
        for items, frequency in brute.find_frequent_itemsets(groups[key], 0.18).items()
    ]
    assert_rows_equal(
        itemsets.frequent_itemsets(baskets, 0.18, by=["g"], min_baskets=11), expected
    )


def test_low_support_itemsets_match_mllib(spark, sf_dir):
    baskets = itemsets.baskets_from_text(
        load(spark, sf_dir, "observations"), "transactions"
    )
    distinct_items = baskets.selectExpr("array_distinct(items) AS items")
    expected = FPGrowth(minSupport=0.00301).fit(distinct_items).freqItemsets.collect()
    actual = itemsets.frequent_itemsets(baskets, 0.00301).drop("basket_count")
    assert_rows_equal(
        actual, [(sorted(items), frequency) for items, frequency in expected]
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS key"
    )
    lookup_df = spark.range(-1, 500).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS double"
    )
    salted_df = Lookup(lookup_df, ["key"], max_broadcast_bytes=0).attach(
        skewed_df, "double"
    )
    assert_rows_equal(
        salted_df, Lookup(lookup_df, ["key"]).attach(skewed_df, "double").collect()
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        key_partitions = salted_df.selectExpr(
            "key", "spark_partition_id() AS part"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len({partition_id for key, partition_id in key_partitions if key is None}) == 8
    )

"""Queries for frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_join, array_size, col, expr, row_number

from assayer.execution import materialize, new_work_dir
from assayer.functions.columns import string_columns
from assayer.operators import itemsets, timeseries
from assayer.operators.lookup import Lookup
from assayer.operators.selection import MIN_ROWS, choose_inputs
from assayer.plans import algorithms
from assayer.plans.auto_analysis import MIN_CONFIDENCE, MIN_SUPPORT
from assayer.queries.tables import OBSERVATION_SETTINGS, load, load_all
from assayer.storage.tables import Table


def _itemsets_sql(baskets_sql: str, min_support: float, min_frequency: int = 1) -> str:
    """Build an ``itemsets`` CTE from a query that returns ``basket_group`` and ``basket``.

    The SQL enumerates and counts every subset of each basket's frequent items.
    """
    return f"""
    WITH RECURSIVE baskets AS (
        SELECT *, count(*) OVER (PARTITION BY basket_group) AS basket_count FROM ({baskets_sql})
    ), frequent AS (
        SELECT basket_group, list(item) AS items FROM (
            SELECT basket_group, item
            FROM (SELECT *, unnest(list_distinct(basket)) AS item FROM baskets)
            GROUP BY basket_group, item HAVING count(*) / max(basket_count) >= {min_support}
        ) GROUP BY basket_group
    ), subsets AS (
        SELECT b.basket_group, basket_count, []::VARCHAR[] AS items,
               list_sort(list_intersect(basket, f.items)) AS rest, count(*) AS weight
        FROM baskets b JOIN frequent f ON b.basket_group IS NOT DISTINCT FROM f.basket_group
        GROUP BY ALL
        UNION ALL
        SELECT basket_group, basket_count, list_append(items, rest[i]), rest[i + 1:], weight
        FROM (SELECT *, unnest(generate_series(1, len(rest))) AS i FROM subsets)
    ), itemsets AS (
        SELECT basket_group, basket_count, items, sum(weight)::BIGINT AS frequency,
               sum(weight) / basket_count AS support
        FROM subsets WHERE len(items) > 0 GROUP BY basket_group, basket_count, items
        HAVING support >= {min_support} AND frequency >= {min_frequency}
    )
    """


def _rules_sql(min_confidence: float) -> str:
    return f"""
    SELECT array_to_string(a.items, ',') AS antecedent, consequent, whole.frequency,
           whole.frequency / a.frequency AS confidence, confidence / c.support AS lift,
           whole.support
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets) whole
    JOIN itemsets a ON a.items = list_filter(whole.items, lambda item: item != consequent)
    JOIN itemsets c ON c.items = [consequent]
    WHERE confidence >= {min_confidence}
    """


_OBSERVATION_BASKETS_SQL = (
    "SELECT 0 AS basket_group, split(transactions, ',') AS basket FROM observations"
)
_CONTACT_BASKETS_SQL = (
    "SELECT 0 AS basket_group, [job, marital] AS basket FROM bank_contacts"
)


def itemset_mining_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most frequent itemsets in the observation baskets at 30% minimum support."""
    return algorithms.fpgrowth_mining(
        load(spark, sf_dir, "observations"), OBSERVATION_SETTINGS
    )


TOP_ITEMSETS_SQL = f"""
{_itemsets_sql(_OBSERVATION_BASKETS_SQL, 0.3)}
SELECT text AS items, row_number() OVER (ORDER BY frequency DESC, text)::INT AS item_rank,
       frequency, count(*) OVER () AS num_itemsets, basket_count AS num_transactions
FROM (SELECT *, array_to_string(items, ',') AS text FROM itemsets) QUALIFY item_rank <= 50
"""


def _mine_low_support_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    baskets = itemsets.baskets_from_text(
        load(spark, sf_dir, "observations"), "transactions"
    )
    return itemsets.frequent_itemsets(baskets, 0.02, min_frequency=MIN_ROWS)


def basket_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observation itemsets with at least 2% support and a frequency above ten."""
    return _mine_low_support_itemsets(spark, sf_dir).selectExpr(
        "array_join(items, ',') AS items",
        "frequency",
        "frequency / basket_count AS support",
    )


BASKET_ITEMSETS_SQL = f"""
{_itemsets_sql(_OBSERVATION_BASKETS_SQL, 0.02, 11)}
SELECT array_to_string(items, ',') AS items, frequency, support FROM itemsets
"""


def basket_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the observation itemsets at 2% minimum support and return their association rules."""
    itemsets_table = Table(spark, new_work_dir(spark, "itemsets"))
    itemsets_table.replace(_mine_low_support_itemsets(spark, sf_dir))
    return itemsets.association_rules(itemsets_table.read(), MIN_CONFIDENCE)


BASKET_RULES_SQL = _itemsets_sql(_OBSERVATION_BASKETS_SQL, 0.02, 11) + _rules_sql(0.5)


def itemsets_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine itemsets per month at 30% minimum support to reveal seasonal patterns."""
    observations = load(spark, sf_dir, "observations")
    with_month_df = observations.withColumns(
        timeseries.period_keys(observations, "timestamp", "monthly")
    )
    baskets = itemsets.baskets_from_text(with_month_df, "transactions", by=["month"])
    return itemsets.frequent_itemsets(
        baskets, 0.3, by=["month"], min_baskets=MIN_ROWS
    ).selectExpr(
        "month",
        "array_join(items, ',') AS items",
        "frequency",
        "basket_count AS num_transactions",
    )


_MONTHLY_BASKETS_SQL = """
SELECT date_trunc('month', "timestamp")::DATE AS basket_group, split(transactions, ',') AS basket
FROM observations QUALIFY count(*) OVER (PARTITION BY basket_group) > 10
"""
MONTHLY_ITEMSETS_SQL = f"""
{_itemsets_sql(_MONTHLY_BASKETS_SQL, 0.3)}
SELECT basket_group AS month, array_to_string(items, ',') AS items, frequency,
       basket_count AS num_transactions
FROM itemsets
"""


def _mine_contact_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    contacts = load(spark, sf_dir, "bank_contacts")
    return itemsets.pair_itemsets(
        contacts, *choose_inputs(contacts).string_pair, MIN_SUPPORT
    )


def column_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequent values and value pairs in the contacts' first two string columns."""
    return _mine_contact_itemsets(spark, sf_dir).selectExpr(
        "get(items, 0) AS item_1",
        "get(items, 1) AS item_2",
        "frequency",
        "frequency / basket_count AS support",
    )


CONTACT_ITEMSETS_SQL = f"""
{_itemsets_sql(_CONTACT_BASKETS_SQL, 0.2)}
SELECT items[1] AS item_1, items[2] AS item_2, frequency, support FROM itemsets
"""


def column_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the association rules between values in the contacts' first two string columns."""
    itemsets_df = materialize(_mine_contact_itemsets(spark, sf_dir))
    rules_df = itemsets.association_rules(itemsets_df, MIN_CONFIDENCE)
    # At most five pairs can reach 20% support, so the unpartitioned window has at most ten rules.
    rank = (
        row_number()
        .over(Window.orderBy(*itemsets.rule_sort_order()))
        .alias("rule_rank")
    )
    return rules_df.select("antecedent", "consequent", rank, *itemsets.RULE_MEASURES)


CONTACT_RULES_SQL = f"""
{_itemsets_sql(_CONTACT_BASKETS_SQL, 0.2)}
SELECT * EXCLUDE (frequency),
       row_number() OVER (ORDER BY confidence DESC, antecedent, consequent)::INT AS rule_rank
FROM ({_rules_sql(0.5)})
"""


def category_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine itemsets across all of the contacts' string columns at 20% minimum support."""
    contacts = load(spark, sf_dir, "bank_contacts")
    string_cols = string_columns(contacts)
    baskets = itemsets.baskets_from_columns(contacts, string_cols, labelled=True)
    return itemsets.frequent_itemsets(baskets, MIN_SUPPORT).select(
        array_join(
            itemsets.sort_by_column_order(col("items"), string_cols), " & "
        ).alias("items"),
        array_size("items").alias("item_count"),
        "frequency",
        expr("frequency / basket_count AS support"),
    )


_LABELLED_CONTACT_BASKETS_SQL = """
SELECT 0 AS basket_group,
       ['0job=' || job, '1marital=' || marital, '2education=' || education,
        '3defaulted=' || defaulted, '4housing=' || housing, '5loan=' || loan,
        '6contact=' || contact, '7month=' || month, '8poutcome=' || poutcome, '9y=' || y] AS basket
FROM bank_contacts
"""
CATEGORY_ITEMSETS_SQL = f"""
{_itemsets_sql(_LABELLED_CONTACT_BASKETS_SQL, 0.2)}
SELECT array_to_string(list_transform(items, lambda item: item[2:]), ' & ') AS items,
       len(itemsets.items)::INT AS item_count, frequency, support
FROM itemsets
"""


def order_basket_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules between product types purchased in the same order."""
    lineitem, part = load_all(spark, sf_dir, "lineitem", "part").values()
    type_lookup = Lookup(
        part.selectExpr("p_partkey AS l_partkey", "p_type"), ["l_partkey"]
    )
    order_lines = type_lookup.attach(
        lineitem.select("l_orderkey", "l_partkey"), "p_type", how="left"
    )
    baskets = itemsets.baskets_from_lines(order_lines, "l_orderkey", "p_type")
    return itemsets.association_rules(
        materialize(itemsets.frequent_itemsets(baskets, 0.05)), 0.3
    )


_ORDER_BASKETS_SQL = """
SELECT 0 AS basket_group, list(p_type) AS basket
FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey
"""
ORDER_RULES_SQL = _itemsets_sql(_ORDER_BASKETS_SQL, 0.05) + _rules_sql(0.3)

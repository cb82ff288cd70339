"""Frequent itemset and association rule mining, over a whole table or per group.

A basket DataFrame has ``items``, an array without nulls in which duplicates count once, and
``weight``, the number of rows the basket represents.

Mining uses pattern growth over a ``(prefix, items, weight)`` table, which pairs each frequent
itemset with its projected baskets: the remaining items of the baskets that contain it. Each level
counts the items that extend a prefix, prunes the infrequent ones and merges identical baskets, so
the table size soon depends on the patterns rather than the input row count. Once the projected
baskets are short enough, all their subsets are counted in one step. Every step is a partial
aggregation or a checked lookup; the baskets of a group or item are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    lit,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.types import StringType

from assayer.errors import InputError
from assayer.execution import evaluate_once, materialize, repartition_by_keys, union_all
from assayer.functions.columns import column, require_columns, string_sql, to_string_sql
from assayer.functions.text import strip
from assayer.operators.grouping import top_n_with_rank
from assayer.operators.lookup import Lookup, attach_single_row

# Enumerate all subsets in one step when no basket exceeds this length and the subset count
# is within either the total or the per-basket budget.
_MAX_ENUMERATED_ITEMS = 16
_SUBSET_BUDGET = 1_000_000
_SUBSET_BUDGET_PER_BASKET = 16

RULE_MEASURES = ("confidence", "lift", "support")


def split_basket(text: Column, trim: bool = False) -> Column:
    """Split text on commas, optionally trimming each item. Null becomes an empty basket."""
    items = coalesce(split(text, ","), array())
    return transform(items, strip) if trim else items


def baskets_from_text(
    df: DataFrame, col_name: str, by: Sequence[str] = (), trim: bool = False
) -> DataFrame:
    """Build one basket per row from comma-separated text. A non-string value becomes one item."""
    require_columns(df, [col_name])
    field = df.schema[col_name]
    if isinstance(field.dataType, StringType):
        items = split_basket(column(col_name), trim)
    else:
        items = expr(f"array_compact(array({to_string_sql(field)}))")
    return df.select(*by, items.alias("items"), expr("1L AS weight"))


def baskets_from_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    labelled: bool = False,
) -> DataFrame:
    """Build baskets from each row's non-null ``columns``, as ``column=value`` if ``labelled``."""
    require_columns(df, columns)
    aliases = {f"value{index}": name for index, name in enumerate(columns)}
    string_cols = (
        expr(f"{to_string_sql(df.schema[name])} AS {alias}")
        for alias, name in aliases.items()
    )
    counts_df = df.select(*by, *string_cols).groupBy(*by, *aliases).count()
    items = (
        f"{string_sql(name + '=')} || {alias}" if labelled else alias
        for alias, name in aliases.items()
    )
    basket_sql = f"array_distinct(array_compact(array({', '.join(items)}))) AS items"
    return materialize(counts_df.selectExpr(*by, basket_sql, "count AS weight"))


def sort_by_column_order(items: Column, columns: Sequence[str]) -> Column:
    """Sort ``column=value`` items by the order of their source columns."""
    labels = lit([f"{name}=" for name in columns])
    by_label = transform(
        labels, lambda label: F.filter(items, lambda i: startswith(i, label))
    )
    return array_distinct(flatten(by_label))


def baskets_from_lines(lines: DataFrame, key: str, item_col: str) -> DataFrame:
    """Group line items into one basket of distinct non-null items per key.

    Items are deduplicated before the shuffle, so basket size is bounded by the number of distinct
    items rather than the number of lines.
    """
    items = sort_array(collect_set(column(item_col).cast("string")))
    baskets = lines.groupBy(column(key).alias("key")).agg(items.alias("items"))
    return materialize(baskets.groupBy("items").agg(count("*").alias("weight")))


def basket_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``basket_count``, including empty baskets."""
    return baskets.groupBy(*by).agg(expr("coalesce(sum(weight), 0) AS basket_count"))


def _make_basket_count_adder(
    totals_df: DataFrame, by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each group's ``basket_count`` onto a DataFrame."""
    if not by:
        return lambda df: attach_single_row(df, totals_df)
    lookup = Lookup(totals_df, by)
    return lambda df: lookup.attach(df, "basket_count")


def _count_items(projected_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the frequency of every single-item extension of each prefix."""
    items_df = projected_df.selectExpr(
        *keys, "explode(array_distinct(items)) AS item", "weight"
    )
    return items_df.groupBy(*keys, "item").agg(expr("sum(weight) AS frequency"))


def _list_extensions(frequent_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the ``frequent`` items that extend each prefix, along with their ``counts``.

    The minimum support bounds the size of these lists. Items are sorted by ascending frequency,
    so the longest projections come from the fewest baskets.
    """
    counts = expr("sort_array(collect_list(struct(frequency, item))) AS counts")
    return (
        frequent_counts.groupBy(*keys)
        .agg(counts)
        .selectExpr("*", "counts.item AS frequent")
    )


def _keep_frequent(projected_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune projected baskets to their ``frequent`` items, in that order, and merge duplicates."""
    pruned_df = evaluate_once(
        projected_df, kept=expr("array_intersect(frequent, items)")
    )
    return (
        pruned_df.filter("array_size(kept) > 1")
        .groupBy(*keys, expr("kept AS items"))
        .agg(expr("sum(weight) AS weight"))
    )


def _next_level(projected_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Extend the prefix with each item in turn, keeping only the items that follow it."""
    return (
        repartition_by_keys(projected_df, *by, "prefix", "items")
        .selectExpr("*", "posexplode(items) AS (index, item)")
        .filter("index < size(items) - 1")
        .selectExpr(
            *by,
            "array_append(prefix, item) AS prefix",
            "slice(items, index + 2, size(items)) AS items",
            "weight",
        )
    )


def _can_enumerate_subsets(projected_df: DataFrame) -> bool:
    num_baskets, num_subsets, max_basket_size = projected_df.selectExpr(
        "count(*)", "sum(pow(2, size(items)))", "max(size(items))"
    ).first()
    if num_baskets == 0:
        return True
    budget = max(_SUBSET_BUDGET, _SUBSET_BUDGET_PER_BASKET * num_baskets)
    return max_basket_size <= _MAX_ENUMERATED_ITEMS and num_subsets <= budget


def _count_subsets(projected_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the frequency of every extension of each prefix by two or more items."""
    masks_df = repartition_by_keys(projected_df, *keys, "items").selectExpr(
        "*", "explode(sequence(3, shiftleft(1, size(items)) - 1)) AS mask"
    )
    subset = expr("filter(items, (item, index) -> getbit(mask, index) = 1) AS added")
    subsets_df = masks_df.filter("bit_count(mask) > 1").select(*keys, subset, "weight")
    return subsets_df.groupBy(*keys, "added").agg(F.sum("weight").alias("frequency"))


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    *,
    by: Sequence[str] = (),
    min_frequency: int = 1,
    min_baskets: int = 1,
) -> DataFrame:
    """Mine all non-empty itemsets that occur in at least ``min_support`` of a group's baskets.

    Returns the group columns, sorted ``items``, ``frequency`` and the group's ``basket_count``.
    Groups with fewer than ``min_baskets`` baskets are skipped.
    """
    if not 0 < min_support <= 1:
        raise InputError("min_support must be above 0 and at most 1")
    frequency = col("frequency")
    support = try_divide(frequency, "basket_count")
    is_frequent = (support >= min_support) & (frequency >= min_frequency)
    keys = [*by, "prefix"]
    keys_with_count = [*keys, "basket_count"]

    totals_df = basket_counts(baskets, by).filter(f"basket_count >= {min_baskets}")
    add_basket_count = _make_basket_count_adder(totals_df, by)
    projected_df = baskets.withColumn("prefix", expr("CAST(array() AS array<string>)"))
    results = []
    while True:
        counts_df = add_basket_count(_count_items(projected_df, keys)).filter(
            is_frequent
        )
        # Every prefix is empty at the first level, so the group columns alone form the join key.
        extensions = Lookup(
            _list_extensions(counts_df, keys_with_count), keys if results else by
        )
        items_df = extensions.frame.selectExpr(*keys_with_count, "inline(counts)")
        results.append(
            items_df.selectExpr(*keys_with_count, "array(item) AS added", "frequency")
        )

        joined_df = extensions.attach(projected_df, "frequent", "basket_count")
        projected_df = materialize(_keep_frequent(joined_df, keys_with_count))
        if _can_enumerate_subsets(projected_df):
            break
        projected_df = _next_level(projected_df, by)
    results.append(_count_subsets(projected_df, keys_with_count).filter(is_frequent))
    return union_all(results).selectExpr(
        *by, "sort_array(concat(prefix, added)) AS items", "frequency", "basket_count"
    )


def pair_itemsets(
    df: DataFrame, first: str, second: str, min_support: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``frequent_itemsets`` for baskets built from two columns, without iterating.

    A two-item basket has only three non-empty subsets, so all are counted in one step.
    """
    baskets = baskets_from_columns(df, [first, second], by)
    subsets_sql = (
        "array_union(transform(items, item -> array(item)), array(sort_array(items)))"
    )
    counts_df = (
        baskets.filter("size(items) > 0")
        .selectExpr(*by, f"explode({subsets_sql}) AS items", "weight")
        .groupBy(*by, "items")
        .agg(expr("sum(weight) AS frequency"))
    )
    add_basket_count = _make_basket_count_adder(basket_counts(baskets, by), by)
    return add_basket_count(counts_df).filter(
        expr("frequency / basket_count") >= min_support
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Generate single-consequent association rules from stored or checkpointed itemsets.

    ``antecedent`` is a comma-separated string of items in code point order.
    """
    rules_df = (
        itemsets.filter("size(items) > 1")
        .selectExpr("*", "explode(items) AS consequent")
        .withColumn("antecedent", expr("array_remove(items, consequent)"))
    )
    antecedents_df = itemsets.selectExpr(
        f"struct({', '.join([*by, 'items AS antecedent'])}) AS known",
        "frequency antecedent_frequency",
    )
    confident_df = (
        rules_df.join(antecedents_df, struct(*by, "antecedent") == col("known"))
        .withColumn("confidence", expr("frequency / antecedent_frequency"))
        .filter(col("confidence") >= min_confidence)
    )
    # This join key is skewed: a common item is the consequent of a large fraction of the rules.
    consequents_df = itemsets.filter("size(items) = 1").selectExpr(
        *by, "items[0] AS consequent", "frequency AS consequent_frequency"
    )
    joined_df = Lookup(consequents_df, [*by, "consequent"]).attach(
        confident_df, "consequent_frequency"
    )
    return joined_df.selectExpr(
        *by,
        "array_join(antecedent, ',') AS antecedent",
        "consequent",
        "frequency",
        "confidence",
        "confidence / (consequent_frequency / basket_count) AS lift",
        "frequency / basket_count AS support",
    )


def leading_itemsets(itemsets: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent itemsets with ``item_rank`` and comma-separated ``items``."""
    formatted_df = itemsets.withColumn("items", array_join("items", ","))
    return top_n_with_rank(
        formatted_df, [desc("frequency"), "items"], limit, "item_rank"
    )


def rule_sort_order() -> list[Column]:
    """Return the sort expressions used to rank association rules."""
    return [desc("confidence"), asc("antecedent"), asc("consequent")]

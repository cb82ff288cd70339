"""Tests for the helpers shared by the corpus operators."""

import pytest
from pyspark.sql.functions import count

from assayer.llm.corpus import with_group_aggregates


@pytest.fixture
def fixed_plans(spark):
    """Disable adaptive query execution so that physical plan metrics can be inspected."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def count_generated_rows(plan):
    num_rows = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "Generate"
        else 0
    )
    children = plan.children()
    return num_rows + sum(
        count_generated_rows(children.apply(i)) for i in range(children.size())
    )


def test_aggregates_are_replicated_only_for_salts_present_in_group(spark, fixed_plans):
    df = spark.range(6000).selectExpr("id", "least(id, 1000) AS key")
    result_df = with_group_aggregates(df, ["key"], ["id"], members=count("*"))
    singletons = [(n, n, 1) for n in range(1000)]
    hot_key_rows = [(1000, n, 5000) for n in range(1000, 6000)]
    assert sorted(result_df.collect()) == singletons + hot_key_rows
    assert (
        count_generated_rows(result_df._jdf.queryExecution().executedPlan())
        == len(singletons) + 64
    )

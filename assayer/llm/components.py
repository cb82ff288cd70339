"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from assayer.execution import materialize
from assayer.llm.corpus import with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its ``root``, given edges between ``a`` and ``b``.

    The root is the smallest node in the component. No step increases the edge count or collects a
    node's neighbours, and a path graph converges in a logarithmic number of steps.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _is_star_forest(edges: DataFrame) -> bool:
    aggregates = count("*").alias("n"), F.min("root").alias("least")
    degrees = _symmetrize_edges(edges).groupBy("node").agg(*aggregates)
    return degrees.filter("n > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], ["root"], smallest=F.min("root")
    )
    return neighbours.filter("root > node").selectExpr(
        "root AS node", "least(node, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["node"], ["root"], smallest=F.min("root")
    )
    return neighbours.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )

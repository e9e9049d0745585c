"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration at
least halves the length of a chain, and the edge list never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(node, other)`` with the smallest node in its ``component``."""
    edges = _materialize_edges(
        input_edges.selectExpr(
            "greatest(node, other) AS high", "least(node, other) AS low"
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    roots = edges.selectExpr("low AS high", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high != low").distinct(), "edges")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = lookup(edges, min_neighbours, "low", spread_by="high")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _find_min_neighbours(edges), "high", spread_by="low")
    return joined_df.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()

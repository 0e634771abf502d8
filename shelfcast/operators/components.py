"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NotConvergedError
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize, short_lived_results

MAX_PASSES = 100


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``a`` and ``b``.

    The root is the smallest node in the component and has no row of its own.
    """
    spark = raw_edges.sparkSession
    oriented = raw_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with short_lived_results(spark) as keep_result:
        edges = materialize(oriented.distinct())
        for _ in range(MAX_PASSES):
            if _is_star_forest(edges):
                return keep_result(edges.selectExpr("high AS node", "low AS root"))
            with short_lived_results(spark) as keep_edges:
                edges = keep_edges(_small_star(_large_star(edges)))
    raise NotConvergedError(f"components were still merging after {MAX_PASSES} passes")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    return (
        join_lookup(edges, _find_min_neighbours(edges), ["high"], "inner")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()

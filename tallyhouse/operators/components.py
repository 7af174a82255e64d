"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
A chain of n nodes needs about log n passes, and no step collects a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import lookup_join
from tallyhouse.sources.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the undirected edges ``(a, b)``. Node ids may be of any type.

    The root is the minimum node in the component. Roots have no row of their own.
    """
    graph = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    graph = stage(graph.distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(_large_star(graph)))
    return graph.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("leaf")
    )
    return degrees.filter(F.col("leaf") & (F.col("links") > 1)).isEmpty()

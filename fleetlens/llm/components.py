"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import Materializer


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Label every connected ``node`` with its ``component``, identified by the component's smallest node.

    ``input_edges`` holds materialized ``(node, other)`` pairs. Both steps preserve connectivity and redirect edges
    towards smaller nodes, until each component is a star rooted at its smallest node. This converges in a logarithmic
    number of iterations, each materialized by ``materializer``. Neighbours are only ever aggregated to their minimum,
    so the edges of a high-degree node are never collected in one task.
    """
    directed = input_edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges = directed.filter("high != low")
    while not _is_star_forest(edges):
        edges = materializer(_large_star(_small_star(edges)).distinct())
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = skew_safe_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), "low", how="left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("smallest")), "high"
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return (
        endpoints.groupBy("node")
        .agg((F.min("low") == F.max("low")).alias("settled"))
        .filter("NOT settled")
        .count()
        == 0
    )

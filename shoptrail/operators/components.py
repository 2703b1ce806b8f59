"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a path of n nodes converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup
from shoptrail.storage import Workspace


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each node in the (``item``, ``other``) pairs with its component's smallest node."""
    non_roots = non_root_components(pairs)
    roots = non_roots.select(F.col("component").alias("item"), "component").distinct()
    return non_roots.unionByName(roots)


def non_root_components(pairs: DataFrame) -> DataFrame:
    """Return materialized component labels, excluding each component's root (its smallest node)."""
    edges = pairs.filter(F.col("item") != F.col("other")).select(
        F.greatest("item", "other").alias("high"), F.least("item", "other").alias("low")
    )
    workspace = Workspace()
    while True:
        edges = workspace.store(_small_star(_large_star(edges)), "component-edges")
        if _is_star_forest(edges):
            return edges.toDF("item", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _min_neighbours(edges), "high")
        .select(source.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()

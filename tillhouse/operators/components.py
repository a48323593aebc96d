"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of a component's size, not with its
diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tillhouse.operators.balance import skew_safe_join
from tillhouse.sources.scratch import ScratchFolder, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes have no row in the result.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.filter(col("high") != col("low")).distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
        return materialize(edges.toDF("node", "root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _get_min_neighbours(edges)
    rewired_edges = (
        skew_safe_join(edges, min_neighbours, "high")
        .filter(col("low") != col("least"))
        .select("low", "least")
    )
    return min_neighbours.union(rewired_edges).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return node_degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()

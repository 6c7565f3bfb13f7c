"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step preserves
the components without increasing the edge count. After a logarithmic number of steps, each
component is a star around its minimum node. Neighbours are aggregated to their minimum before the
shuffle, so the adjacency list of a high-degree node is never collected.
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
    when,
)

from mastbook.operators.joins import lookup_join
from mastbook.storage.scratch import drop_staged_tables, staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``least``.

    The minimum node of each component has no output row of its own.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("least")
    )
    edges = staged(edges.where(col("node") != col("least")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = staged(_small_star(_large_star(edges)))
        drop_staged_tables(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("least")).agg(
        F.min("least").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["least"])
    return joined.select("node", coalesce("lowest", "least").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("least").alias("lowest"))
    source = when(col("least") == col("lowest"), col("node")).otherwise(col("least"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(source.alias("node"), col("lowest").alias("least")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "least")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.where((col("side") == 0) & (col("edges") > 1)).isEmpty()

"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in path length. Neighbourhoods are reduced
with aggregations, so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from marginwise.operators.joins import lookup_join
from marginwise.session import materialize_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum id in its component.

    The minimum-id node of each component has no row in the result.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    edges = materialize_table(edges.filter(col("node") != col("lower")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("lower", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = lookup_join(edges, min_neighbours, ["lower"])
    return joined.select("node", coalesce("lowest", "lower").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum of those neighbours."""
    node = col("node")
    lower = col("lower")
    lowest = col("lowest")
    new_src = when(lower == lowest, node).otherwise(lower)
    neighbours = lookup_join(edges, _min_neighbours(edges), ["node"])
    return neighbours.select(new_src.alias("node"), lowest.alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.unpivot([], ["node", "lower"], "side", "id")
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("side") == "node").alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter(col("points_down") & (col("degree") > 1)).isEmpty()

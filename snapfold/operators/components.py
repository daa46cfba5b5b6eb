"""Connected components by alternating large-star and small-star passes.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each pass roughly
halves a path's length, the edge count never grows, and no component is collected into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from snapfold.operators.joins import null_safe_join
from snapfold.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with ``component``, its component's smallest node.

    Add a self-loop to include an isolated node in the result.
    """
    endpoint_columns = edge_list.columns
    pairs = edge_list.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    pairs = materialize(pairs.distinct(), "links")
    edges = pairs.filter(col("high") != col("low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "stars")
    nodes = pairs.select(explode(array("high", "low")).alias("high")).distinct()
    return nodes.join(edges, "high", "left").select(
        col("high").alias("node"), coalesce("low", "high").alias("component")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = null_safe_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()

"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    `input_edges` has two columns, one per endpoint. Each iteration reconnects nodes to the smallest
    nearby node until every component is a star. The iteration count is logarithmic in path length,
    the edge count never grows, and high-degree nodes are aggregated, never collected in one task.
    """
    edges = materialize(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from `high` to `low`, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return oriented.filter(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    low, lowest = col("low"), col("lowest")
    source = when(low == lowest, col("high")).otherwise(low)
    new_edges = null_safe_join(edges, _min_neighbours(edges), ["high"]).select(
        source.alias("moved"), lowest
    )
    return _orient_edges(new_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return degrees.filter((col("hangs") == 1) & (col("links") > 1)).isEmpty()

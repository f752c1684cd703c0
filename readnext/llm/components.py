"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from readnext.llm.blocks import settle
from readnext.operators.skew import aggregate_for_skew_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where a root is the smallest node in its component.

    ``input_edges`` has two integer columns. The number of iterations is logarithmic in practice, even for long chains.
    Each uses partial aggregations and joins that Spark can split, so no single task collects all neighbours of a
    high-degree node.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = settle(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def extend_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with ``new_edges``, whose endpoints must be roots or unseen nodes.

    Only the new edges are processed iteratively. All other nodes are relabelled in one join, which Spark can split.
    """
    new_components = connected_components(new_edges)
    joined = components.join(new_components.toDF("root", "new_root"), "root", "left")
    return joined.select("node", coalesce("new_root", "root").alias("root")).union(
        new_components
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    new_edges = edges.join(_find_min_neighbours(edges), "node").select(
        src.alias("node"), col("least").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select("node", lit(True).alias("upper")).union(
        edges.select("root", lit(False))
    )
    return (
        nodes.groupBy("node")
        .agg((bool_or("upper") & (count("*") > 1)).alias("open"))
        .where("open")
        .count()
        == 0
    )

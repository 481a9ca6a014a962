"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)`` with the smallest node of their component.

    Returns ``(node, component)`` for every node that has an edge to another one.  Each
    round hangs every node's neighbours below the smallest node in its sight, first the
    larger neighbours and then the smaller ones, until each component is a star around
    its smallest node.  The number of rounds grows with the logarithm of the longest
    path.  Edges with a null end and from a node to itself are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = links.distinct().checkpoint()
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = _hang_smaller(_hang_larger(links)).checkpoint()
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    upward = links.select(F.col("low").alias("node"), "high")
    return (upward.join(smallest, "node", "left")
            .select("high", F.coalesce("root", "node").alias("low")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = (links.join(smallest, "high").where("low != root")
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.union(smallest.select("high", F.col("root").alias("low"))).distinct()

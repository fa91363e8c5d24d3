"""Connected components of a graph given as pairs of numbers.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014): every node hands its neighbours to
the smallest one it knows, until each component is a star around its smallest
node.  Both steps are aggregates joined back, so a node with very many links is
combined before the shuffle and split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    return (
        both.join(least, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def _is_settled(edges: DataFrame) -> bool:
    """True when every node has one parent and no parent has one of its own."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select(F.col("low"), F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node that is not itself the smallest.

    Nodes are never-null longs.  Repeated pairs and pairs of a node with itself
    change nothing.  An empty table of pairs gives an empty result.
    """
    edges = reliable_checkpoint(
        edges.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .distinct()
    )
    while not _is_settled(edges):
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def label_groups(members: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` of all members whose ``node`` is reachable over ``links``.

    ``links`` holds pairs ``first, second`` of nodes.  Many members may share a node.
    """
    distinct = members.groupBy(node).agg(F.min("doc_id").alias("least"))
    groups = connected_components(links, "first", "second").withColumnRenamed("node", node)
    placed = distinct.join(groups, node, "left").select(node, "least", F.coalesce("component", node).alias("component"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return members.join(placed.join(named, "component").select(node, "component_id"), node)

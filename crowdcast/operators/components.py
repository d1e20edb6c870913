"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdcast.session import reliable_checkpoint


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of each node to the least node among them and itself."""
    both = edges if larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # rows are (a, b) with a the neighbour and b the node whose neighbours are joined
    # written first, so that the join can split a node with very many neighbours (it cannot behind an aggregate)
    least = reliable_checkpoint(both.groupBy("b").agg(F.least(F.min("a"), F.col("b")).alias("least")))
    joined = both.join(least, "b")
    if larger_only:
        joined = joined.select(F.explode(F.array("a", "b")).alias("node"), "least")
    else:
        joined = joined.where(F.col("a") > F.col("b")).select(F.col("a").alias("node"), "least")
    return joined.where("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node with an edge.

    ``edges`` has two columns of one orderable type; loops and repeated edges
    are ignored.  Alternates two steps that keep the number of edges in bounds:
    first each node hands its larger neighbours to its least neighbour, then
    its smaller ones.  Each round is written to the shared checkpoint folder.
    """
    first, second = edges.columns
    edges = edges.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    edges = reliable_checkpoint(edges.where("a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = reliable_checkpoint(_point_to_least(_point_to_least(edges, False), True))
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())

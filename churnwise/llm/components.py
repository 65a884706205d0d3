"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace


def _star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node, and in the second half the node itself, to the
    smallest node around it (edges run from the larger node ``a`` to the smaller ``b``)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.where("a != b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return (small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")).distinct())


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that ``links`` names.

    Links are pairs of integers ``a`` and ``b``; their order, repeats, nulls and self-links don't
    matter. Rounds of star contraction, each stored in the workspace, end when every node links to
    its smallest one; long chains halve from round to round. Minima are combined before the
    shuffle and joins are plain equi-joins, so Spark splits nodes with many links.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, n = work.store(edges, "links-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, n = state, n + 1
        edges = work.store(_star(edges), f"links-{n}")
        work.discard(f"links-{n - 1}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Connected components over an edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import stage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, the smallest node it is linked to.

    Each pass links every node to the smallest node in its neighbourhood (first
    over larger neighbours, then over smaller ones), until every component is one
    star around its smallest node. The number of passes grows with the logarithm
    of the longest chain. Neighbourhood minima are aggregated before the join, so
    a hub costs one row per task there, and adaptive execution may split its join.
    Edges with a null end and loops on one node link nothing; a node with only
    such edges is left out. No edges give no rows.
    """
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    edges, before = stage(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stage(small.where("a <> b").distinct(), "edges")
        # Equal edge sets have equal counts and sums of bounded hashes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

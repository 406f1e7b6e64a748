"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest of them, so paths shrink by half or more.  Node ids are longs;
    self-links and repeated links are allowed; no links give no rows.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = (both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        edges = checkpointed(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

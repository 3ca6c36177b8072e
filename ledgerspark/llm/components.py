"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id, component``: the smallest id each linked node ``a`` or ``b`` reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest.
    Links thereby shrink to stars around the smallest nodes, in a number of
    rounds that grows with the logarithm of the longest chain. Each step adds up
    minima before the shuffle, so a node with a large share of all links is no
    bottleneck, and each round is written down.
    """
    greater, lesser = F.greatest("a", "b"), F.least("a", "b")
    edges = links.where("a <> b").select(greater.alias("a"), lesser.alias("b")).distinct()
    edges, at, before = scratch.keep(edges, "links-0"), 0, None
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        least = least.union(edges.select("b", "b").distinct().toDF("a", "m")).groupBy("a").agg(F.min("m").alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        joined = stars.join(least, "a")
        edges_next = (
            joined.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), "m")
            .toDF("a", "b").where("a <> b").distinct()
        )
        at += 1
        edges_next = scratch.keep(edges_next, f"links-{at}")
        # Equal counts and sums of hashes: no link changed.
        now = edges_next.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(f"links-{at - 1}")
        edges = edges_next
        if now == before:
            break
        before = now
    ids = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ids.union(edges.select("b", "b").distinct().toDF("id", "component"))

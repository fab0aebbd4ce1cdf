"""Connected components of large graphs of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node in ``links`` (a, b); component is the smallest id reachable.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. A node's neighbours are only ever reduced to
    their minimum, so a node linked with a third of all others needs no large group.
    """
    with Scratch(links.sparkSession, "components") as scratch:
        edges = scratch.write(links.where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        state = None
        while True:
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
            large = scratch.write(both.where("b > a").join(low, "a").select(
                F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
            low = large.groupBy("a").agg(F.min("b").alias("low"))
            small = large.join(low, "a").select(F.explode(F.array(
                F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            edges = scratch.write(small.select("e.*").where("a <> b").distinct())
            now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == state:
                break
            state = now
        roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
        return scratch.write(edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                             .unionByName(roots), keep=True)

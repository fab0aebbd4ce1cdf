"""Group records that belong together because they share values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def linked_groups(holdings: DataFrame) -> DataFrame:
    """(id, group) of every id in ``holdings`` (id, value); group is the smallest id reachable.

    Two ids are linked when they hold the same value. Pairs of ids are never formed: a value tells
    its holders only the smallest group among them, so a value held by a third of all ids costs no
    more than its holders. Every round each id also takes over the group of its group, which
    shortens long chains by half or more, so the rounds grow with the logarithm of their length.
    Rows with a null value link nothing.
    """
    with Scratch(holdings.sparkSession, "linked-groups") as scratch:
        held = scratch.write(holdings.where("value is not null").distinct())
        shared = held.groupBy("value").count().where("count > 1").select("value")
        links = scratch.write(held.join(shared, "value").select("id", "value"))
        groups = scratch.write(links.select("id").distinct().withColumn("group", F.col("id")))
        changed, nothing = not groups.isEmpty(), F.lit(None).cast(groups.schema["group"].dataType)
        while changed:
            above = groups.select(F.col("id").alias("group"), F.col("group").alias("top"))
            known = scratch.write(groups.join(above, "group").select("id", "group", "top"))
            smallest = links.join(known, "id").groupBy("value").agg(F.min("top").alias("least"))
            offered = links.join(smallest, "value").groupBy("id").agg(F.min("least").alias("least"))
            moves = known.join(offered, "id").select(F.explode(F.array(
                F.struct("id", F.least("least", "top").alias("to"), F.col("group").alias("old")),
                # The id that stood for this group so far joins the smaller group too.
                F.struct(F.col("group").alias("id"), F.col("least").alias("to"), nothing.alias("old")))).alias("m"))
            moved = scratch.write(moves.groupBy("m.id").agg(F.min("m.to").alias("group"), F.max("m.old").alias("old")))
            changed = not moved.where(F.col("group") != F.col("old")).isEmpty()
            groups = moved.select("id", "group")
        alone = holdings.select("id").distinct().join(groups.select("id"), "id", "left_anti").withColumn("group", F.col("id"))
        return scratch.write(groups.unionByName(alone), keep=True)

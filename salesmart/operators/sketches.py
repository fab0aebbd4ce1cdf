"""Approximate aggregates with mergeable, bounded-size partial states.

Each is a built-in Spark aggregate whose partial state is combined map-side, so no group
is ever gathered whole into one task: HyperLogLog++ for distinct counts, the
Greenwald-Khanna digest behind ``percentile_approx`` for quantiles (it returns values that
occur in the data), and exact counting for heavy hitters (the number of products is small
next to the number of lines, and partial counts are combined before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import with_scalar


def approx_distinct_by(df: DataFrame, group: str, value: str, name: str,
                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def approx_quantiles_by(df: DataFrame, group: str, value: str, probabilities: list[float],
                        names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and estimated quantiles of ``value`` per group, as doubles.

    The rank error is at most 1/accuracy of the group's size."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("_n"),
        F.percentile_approx(F.col(value).cast("double"), probabilities, accuracy).alias("_q"))
    return agg.select(group, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys whose share of all rows is at least ``min_share``, with that share."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    shared = with_scalar(counts, total)
    return (shared.select(key, (F.col("_n") / F.col("_total")).cast("double").alias("est_share"))
            .filter(F.col("est_share") >= min_share))

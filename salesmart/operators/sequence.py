"""Global sequences without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task. These
operators number rows, or accumulate running totals, over a global order in parallel:

1. range-partition the rows on the order and sort each partition;
2. write the sorted rows, each with its partition id and its position within the
   partition, as a Parquet table in the shared checkpoint folder: lineage is cut there,
   the upstream plan (joins included) runs once, and positions stay fixed even if an
   executor is lost later;
3. aggregate one small row per partition (row count and sums) and turn those into
   offsets; this table has exactly one row per range partition, so it is broadcast;
4. add each row's position within its partition to its partition's offset.

Rows that tie on the whole order always land in the same partition, so exact repeats
receive consecutive numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch, scratch_path

_PID, _IDX, _ROW_MASK = "_seq_pid", "_seq_idx", (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, order_by: list[Column | str], partitions: int | None,
            scratch: Scratch | None = None) -> DataFrame:
    """The rows range-partitioned and sorted on the order, written with their partition id
    and position within the partition, and read back."""
    # Range partitioning samples its input before shuffling it. With AQE the upstream
    # shuffles (the fact's join) are materialised once as query stages and read by both the
    # sampling pass and the shuffle, so only the last stage runs twice; caching the whole
    # input instead would pin it in executor storage.
    return positions(df.repartitionByRange(_partitions(df, partitions), *order_by).sortWithinPartitions(*order_by), scratch)


def positions(placed: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Rows that lie in order (range-partitioned, and sorted within partitions), written with their partition
    id and their position there, and read back for ``number``."""
    placed = (placed.withColumn(_PID, F.spark_partition_id())
              .withColumn(_IDX, F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))))
    return scratch.write(placed) if scratch else materialize(placed, "sequence")


def assign_surrogate_key(df: DataFrame, name: str, order_by: list[Column | str],
                         partitions: int | None = None, scratch: Scratch | None = None) -> DataFrame:
    """Add a dense key 1..N in the given order, computed in parallel.

    The order should be total up to exact repeats; repeats get consecutive numbers. With ``scratch``,
    the sorted rows behind the result are deleted when that block ends, so write the result before.
    """
    return number(_ranged(df, order_by, partitions, scratch), name)


def number(ranged: DataFrame, name: str) -> DataFrame:
    """Add a dense key 1..N to rows from ``positions``, or to those that lead every partition of them."""
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: the only unpartitioned window here runs over this table.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), _PID)
    return (keyed.withColumn(name, (F.col("_offset") + F.col(_IDX) + 1).cast("bigint"))
            .drop(_PID, _IDX, "_offset"))


def running_totals(df: DataFrame, order_by: list[Column | str], values: list[str],
                   position: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the position 1..N in the given order and, per value column, the running sum of
    this and all earlier rows (``cum_<col>``) and the grand total (``total_<col>``)."""
    ranged = _ranged(df, order_by, partitions)
    stats = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"),
                                     *[F.sum(v).alias(f"_s_{v}") for v in values])
    # One row per range partition: the only unpartitioned windows here run over this table.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = stats.select(
        _PID,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_s_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(f"_s_{v}").over(everything).alias(f"total_{v}") for v in values],
    )
    within = Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), _PID).withColumns({
        position: (F.col("_offset") + F.row_number().over(within)).cast("bigint"),
        **{f"cum_{v}": F.col(f"_o_{v}") + F.sum(v).over(within) for v in values},
    })
    return out.drop(_PID, _IDX, "_offset", *[f"_o_{v}" for v in values])


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Use it for an intermediate that several branches of a plan read, so its upstream
    (scans, joins, aggregations) runs once; it also cuts the lineage there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def value_ranks(df: DataFrame, value: str, larger: bool, name: str,
                total: str = "_rows") -> DataFrame:
    """One row per distinct ``value``: how many rows of ``df`` have a strictly larger (or
    smaller) value, and the total row count. Rows are first reduced to one row per distinct
    value, so no window ever sees more than that."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_vn"))
    order = [F.desc(value)] if larger else [F.asc(value)]
    cum = running_totals(counts, order, ["_vn"], position="_vpos")
    return cum.select(value, (F.col("cum__vn") - F.col("_vn")).cast("bigint").alias(name),
                      F.col("total__vn").cast("bigint").alias(total))


def count_beyond(df: DataFrame, value: str, larger: bool, name: str,
                 total: str = "_rows") -> DataFrame:
    """Add, per row, how many rows have a strictly larger (or smaller) ``value``, and the
    total row count. Equal values get equal counts, so this is ``rank() - 1`` without a
    single-partition window."""
    return df.join(value_ranks(df, value, larger, name, total), value, "left")

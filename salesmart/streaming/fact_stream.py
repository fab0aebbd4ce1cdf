"""Incremental fact loading and incremental report tables with Structured Streaming.

``start_fact_stream`` reads order lines and order headers as two file streams. A line may arrive
long before or after its header, and nothing is ever dropped as late, so every row has to be kept
for later matches. Each micro-batch therefore stores what it received as a Parquet folder beside the
query's progress, and joins new lines with all headers so far and earlier lines with new headers.
These are ordinary batch joins over columnar files: no row passes through a keyed state store, and
memory doesn't grow with the history.

The stored rows and the matched lines of a micro-batch each appear as one folder, complete or not at
all, and are never replaced. A micro-batch that is replayed after a failure finds its folders and
leaves them, so every match is in the fact table exactly once.

The two report tables read the fact table as a stream (only complete micro-batches are seen) and,
in ``foreachBatch``, recompute just the partitions the micro-batch touched and overwrite
those partitions (dynamic partition overwrite): the daily table from the fact's touched
order months, the per-customer table from order-level partial sums kept per customer
bucket. Recomputing is idempotent, so a micro-batch replayed after a failure writes the
same result, and distinct-order counts stay exact even when an order's lines arrive in
different batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import date_of_key, small_integer
from ..plans.warehouse import fact_lines
from ..schemas import FACT_VENTES, SOURCE_SCHEMAS
from ..session import open_partitions
from ..sources.files import file_system, is_directory, path_exists

STREAM_FACT_COLUMNS = [c for c in FACT_VENTES.names if c not in ("VenteID", "DateChargement")]
YEAR_COLUMN = "order_year"     # partitions of the incremental fact table
MONTH_COLUMN = "order_month"   # partitions of the daily table (yyyymm)
BUCKET_COLUMN = "bucket"
BATCH_COLUMN = "batch"         # micro-batches of the incremental fact table and of the received rows
_LINE, _HEADER = "order_details", "order_headers"
RECEIVED_SCHEMA = T.StructType([T.StructField(_LINE, SOURCE_SCHEMAS[_LINE]), T.StructField(_HEADER, SOURCE_SCHEMAS[_HEADER]),
                                T.StructField(BATCH_COLUMN, T.LongType())])


def read_table_stream(spark: SparkSession, location: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a file stream with its declared schema.

    ``location`` holds either a folder per table (new files land there) or the table's
    ``<table>.parquet`` file(s) directly."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = location.rstrip("/")
    for folder in (f"{base}/{table}", f"{base}/{table}.parquet"):
        if is_directory(spark, folder):
            return reader.load(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").load(base)


def fact_line_rows(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Fact lines (without key and load time), computed as in the batch load."""
    lines = fact_lines(order_details, order_headers).withColumn(
        "SourceSystem", F.lit(FACT_VENTES.source_system)).withColumn("Quantite", small_integer("Quantite"))
    return lines.select(*STREAM_FACT_COLUMNS,
                        (F.col("TempsID") / 10000).cast("int").alias(YEAR_COLUMN))


def _write_once(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of a micro-batch as one folder of a table, unless an earlier attempt did."""
    folder = f"{table}/{BATCH_COLUMN}={batch_id}"
    if path_exists(df.sparkSession, folder):
        return
    hidden = f"{table}/.loading-{uuid.uuid4().hex}"
    with open_partitions(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(hidden)
    fs, source = file_system(df.sparkSession, hidden)
    if not fs.rename(source, file_system(df.sparkSession, folder)[1]):
        raise OSError(f"{folder} could not be published")


def _in_reach(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The rows within the range of the others' order numbers; Parquet skips most of the rest."""
    first, last = others.agg(F.min("OrderID"), F.max("OrderID")).first()
    return rows.where(F.col("OrderID").between(F.lit(first), F.lit(last)))


def start_fact_stream(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the incremental fact load; returns the StreamingQuery.

    ``checkpoint`` holds the query's progress and the rows received so far.
    """
    received_path, fact_path = f"{checkpoint.rstrip('/')}/received", fact_path.rstrip("/")

    def side(table: str) -> DataFrame:
        columns = {table: F.struct("*")}
        return read_table_stream(spark, source, table, max_files_per_trigger).select(
            *[columns.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in RECEIVED_SCHEMA if f.name != BATCH_COLUMN])

    def match(batch: DataFrame, batch_id: int) -> None:
        _write_once(batch, received_path, batch_id)
        received = spark.read.schema(RECEIVED_SCHEMA).parquet(received_path)

        def rows(table: str, when) -> DataFrame:
            # Rows without an order number match nothing, and rows of the other table have none here.
            return received.where(when & F.col(f"{table}.OrderID").isNotNull()).select(f"{table}.*")

        new, earlier = F.col(BATCH_COLUMN) == batch_id, F.col(BATCH_COLUMN) < batch_id
        matched = fact_line_rows(rows(_LINE, new), rows(_HEADER, new))
        if batch_id > 0:
            matched = matched.unionByName(fact_line_rows(
                rows(_LINE, new), _in_reach(rows(_HEADER, earlier), rows(_LINE, new)))).unionByName(fact_line_rows(
                    _in_reach(rows(_LINE, earlier), rows(_HEADER, new)), rows(_HEADER, new)))
        _write_once(matched, fact_path, batch_id, (YEAR_COLUMN,))

    writer = (side(_LINE).unionByName(side(_HEADER)).writeStream
              .foreachBatch(match).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def fact_stream_schema() -> T.StructType:
    fields = [f for f in FACT_VENTES.schema.fields if f.name in STREAM_FACT_COLUMNS]
    return T.StructType(fields + [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(YEAR_COLUMN, T.IntegerType())])


def read_stream_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The rows of the incremental fact table (partition columns dropped)."""
    if not path_exists(spark, fact_path):
        return spark.createDataFrame([], fact_stream_schema()).select(*STREAM_FACT_COLUMNS)
    return spark.read.schema(fact_stream_schema()).parquet(fact_path).select(*STREAM_FACT_COLUMNS)


def _month_of(temps_id: str = "TempsID"):
    return (F.col(temps_id) / 100).cast("int")


def _daily(fact: DataFrame) -> DataFrame:
    return fact.groupBy(date_of_key("TempsID").alias("order_day"), _month_of().alias(MONTH_COLUMN)).agg(
        F.sum("MontantVente").cast("decimal(29,4)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("OrderID").cast("bigint").alias("orders"))


def start_daily_revenue(spark: SparkSession, fact_path: str, daily_path: str, checkpoint: str,
                        available_now: bool = True):
    """Keep a per-order-day revenue table current from the fact stream; lines without a day have none."""
    schema = fact_stream_schema()

    def refresh_months(batch: DataFrame, batch_id: int) -> None:
        # One value per calendar month touched: bounded by the date range, not the data.
        months = [r[0] for r in batch.where("TempsID is not null").select(_month_of()).distinct().collect()]
        if not months:
            return
        # The year partitions prune the files; the month test keeps only touched months.
        touched = F.col(YEAR_COLUMN).isin(sorted({m // 100 for m in months})) & _month_of().isin(months)
        current = spark.read.schema(schema).parquet(fact_path).filter(touched)
        # A month holds at most 31 daily rows: one file per touched month.
        (_daily(current).repartition(MONTH_COLUMN).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN).parquet(daily_path))

    # A micro-batch only tells which months to refresh, so no other column of it is read.
    writer = (spark.readStream.schema(schema).parquet(fact_path).select("TempsID").writeStream
              .foreachBatch(refresh_months).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_revenue(spark: SparkSession, daily_path: str) -> DataFrame:
    schema = "order_day date, revenue decimal(29,4), lines bigint, orders bigint, order_month int"
    if not path_exists(spark, daily_path):
        return spark.createDataFrame([], schema).drop(MONTH_COLUMN)
    return spark.read.schema(schema).parquet(daily_path).drop(MONTH_COLUMN)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("CustomerID"), F.lit(buckets)).cast("int")


def start_customer_upsert(spark: SparkSession, fact_path: str, table_path: str, checkpoint: str,
                          buckets: int = 16, available_now: bool = True):
    """Keep a per-customer-code totals table current from the fact stream.

    Each micro-batch first stores its per-(customer, order) partial sums in a table
    partitioned by customer hash bucket and batch id; a replayed batch overwrites its own
    partition, so nothing is counted twice. The totals of every customer in the touched
    buckets are then recomputed from those order-level partials (only the touched bucket
    partitions are read) and the touched buckets of the totals table are overwritten, so
    codes are inserted or updated and all other buckets stay as they are. Distinct orders
    stay exact when an order's lines arrive in different batches."""
    partials_path = f"{table_path.rstrip('/')}_order_partials"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        partials = (batch.groupBy("CustomerID", "OrderID").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.sum("MontantVente").cast("decimal(29,4)").alias("revenue"),
            F.max(date_of_key("TempsID")).alias("last_order_day"))
            .withColumns({BUCKET_COLUMN: _bucket(buckets), "batch_id": F.lit(batch_id).cast("long")}))
        (partials.repartition(BUCKET_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET_COLUMN, "batch_id").parquet(partials_path))
        # At most ``buckets`` values: a bounded list for partition pruning.
        stored = spark.read.schema(PARTIALS_SCHEMA).parquet(partials_path).where(F.col("batch_id") == batch_id)
        touched = [r[0] for r in stored.select(BUCKET_COLUMN).distinct().collect()]
        if not touched:
            return
        current = (spark.read.schema(PARTIALS_SCHEMA).parquet(partials_path)
                   .filter(F.col(BUCKET_COLUMN).isin(touched)))
        totals = current.groupBy(BUCKET_COLUMN, "CustomerID").agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.count_distinct("OrderID").cast("bigint").alias("orders"),
            F.sum("revenue").cast("decimal(29,4)").alias("revenue"),
            F.max("last_order_day").alias("last_order_day"))
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET_COLUMN).parquet(table_path))

    writer = (spark.readStream.schema(fact_stream_schema()).parquet(fact_path).writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


PARTIALS_SCHEMA = ("CustomerID string, OrderID bigint, lines bigint, revenue decimal(29,4), "
                   "last_order_day date, bucket int, batch_id long")


def read_customer_totals(spark: SparkSession, table_path: str) -> DataFrame:
    schema = ("CustomerID string, lines bigint, orders bigint, revenue decimal(29,4), "
              "last_order_day date, bucket int")
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema).drop(BUCKET_COLUMN)
    return spark.read.schema(schema).parquet(table_path).drop(BUCKET_COLUMN)

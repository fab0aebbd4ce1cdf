"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import logging
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Settings every job relies on: zone-free timestamps are read as stored, AQE re-plans joins
# and shuffles at run time (broadcasts small sides it has measured, splits skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "salesmart", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Taken from the context's checkpoint directory, else from ``spark.checkpoint.dir``. Without
    either, a local session gets a temporary folder, and a cluster, whose executors could not
    read one, gets an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="salesmart-")
        log.warning("spark.checkpoint.dir is unset; checkpointing under %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# Drop the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one job in the shared checkpoint folder.

    Writing a table cuts its lineage: a lost executor costs a re-read, not a re-computation.
    The shuffles behind a written table are not needed again, so within the ``with`` block their
    files go when the write ends, not when the driver happens to collect garbage. Leaving the
    block deletes the tables written in it, except those written with ``keep=True``, which back
    the DataFrame that the job returns.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, []

    def write(self, df: DataFrame, keep: bool = False) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        if not keep:
            self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        self.cleanup = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *_) -> None:
        self.spark.conf.set(SHUFFLE_CLEANUP, self.cleanup)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Change a setting of the session within a ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def open_partitions(spark: SparkSession):
    """Let a write by partition column keep a file open per value, up to 16 in a task, instead of sorting its rows first."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16")


def partitions_for(df: DataFrame, rows: int = 1_000_000) -> int:
    """How many partitions hold about ``rows`` rows each, so that a task's memory doesn't grow with the table.

    At least the session's shuffle partitions. Counting a stored table reads its Parquet footers only.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows))


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcasting if it holds at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df

"""Reading source tables and reading/writing the warehouse store.

A store is either a folder of Parquet tables (one sub-folder or ``<name>.parquet`` per
table) or a JDBC database (``jdbc:`` URL plus connection properties). Sources are always
read with their declared schema, and only the declared columns are selected, so Parquet
scans prune every other column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import (EXTRA_SCHEMAS, FACT_PARTITION_COLUMN, SOURCE_SCHEMAS, WAREHOUSE_SPECS)
from .files import path_exists
from .versions import Version, VersionedStore


FACT_TABLE = "Fact_Ventes"


@dataclass(frozen=True)
class Store:
    """Where tables live: a Parquet root folder, or a JDBC URL with its properties."""

    location: str
    properties: dict = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.location.startswith("jdbc:")

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"


def as_store(store: Store | str) -> Store:
    return store if isinstance(store, Store) else Store(store)


def _parquet_path(spark: SparkSession, store: Store, table: str) -> str:
    """``<root>/<table>.parquet`` when such a file or folder exists, else ``<root>/<table>``."""
    candidate = store.path(table) + ".parquet"
    return candidate if path_exists(spark, candidate) else store.path(table)


def read_source(spark: SparkSession, store: Store | str, table: str) -> DataFrame:
    """One source table with its declared schema, unfiltered."""
    store = as_store(store)
    schema = SOURCE_SCHEMAS.get(table) or EXTRA_SCHEMAS[table]
    if store.is_jdbc:
        reader = spark.read.format("jdbc").option("url", store.location).option("dbtable", table)
        for key, value in store.properties.items():
            reader = reader.option(key, value)
        df = reader.load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.read.schema(schema).parquet(_parquet_path(spark, store, table))


def read_sources(spark: SparkSession, store: Store | str, tables=None) -> dict[str, DataFrame]:
    return {t: read_source(spark, store, t) for t in (tables or SOURCE_SCHEMAS)}


def store_table(df: DataFrame, store: Store | str, name: str, batch_size: int = 1000) -> dict[str, str]:
    """Write a warehouse table into new folders of a Parquet store, the fact by order year.

    Readers don't see it before its parts are published (``VersionedStore.publish``). Each task
    writes its own files; no shuffle is added, because the keyed fact is already range-partitioned on
    OrderID, which rises with the order date, so each task holds few years. In a JDBC store the table
    is replaced at once, in batches of ``batch_size`` rows, and has no parts.
    """
    store = as_store(store)
    if store.is_jdbc:
        _write_jdbc(df, store, name, batch_size)
        return {}
    versions = VersionedStore(df.sparkSession, store.location)
    if name != FACT_TABLE:
        return versions.write(df, name)
    with_year = df.withColumn(FACT_PARTITION_COLUMN, (F.col("TempsID") / 10000).cast("int"))
    return versions.write(with_year, name, FACT_PARTITION_COLUMN)


def publish_tables(spark: SparkSession, store: Store | str, tables: dict[str, dict[str, str]], as_of="",
                   seconds: float = 0.0) -> Version | None:
    """Make stored tables visible to readers, all at the same moment. JDBC tables already are."""
    store = as_store(store)
    return None if store.is_jdbc else VersionedStore(spark, store.location).publish(as_of, tables, seconds)


def write_dimension(df: DataFrame, store: Store | str, name: str) -> None:
    """Full refresh of a dimension: the table is replaced, so a rerun never duplicates rows."""
    publish_tables(df.sparkSession, store, {name: store_table(df, store, name)})


def write_fact(df: DataFrame, store: Store | str, name: str = FACT_TABLE, batch_size: int = 1000) -> None:
    """Full refresh of the fact; years absent from this load vanish too."""
    publish_tables(df.sparkSession, store, {name: store_table(df, store, name, batch_size)})


def _write_jdbc(df: DataFrame, store: Store, name: str, batch_size: int = 1000) -> None:
    writer = (df.write.format("jdbc").mode("overwrite").option("url", store.location)
              .option("dbtable", name).option("batchsize", batch_size))
    for key, value in store.properties.items():
        writer = writer.option(key, value)
    writer.save()


def read_warehouse(spark: SparkSession, store: Store | str, name: str, version: Version | None = None) -> DataFrame:
    """A loaded warehouse table with its declared schema, by default as of the latest version."""
    store = as_store(store)
    spec = WAREHOUSE_SPECS.get(name)
    if store.is_jdbc:
        reader = spark.read.format("jdbc").option("url", store.location).option("dbtable", name)
        for key, value in store.properties.items():
            reader = reader.option(key, value)
        df = reader.load()
    else:
        df = VersionedStore(spark, store.location).read(name, spec.schema if spec else None, version)
    if spec is None:
        return df
    return df.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns])


def list_tables(spark: SparkSession, store: Store | str) -> list[str]:
    """Names of the tables in the latest version of a Parquet store."""
    store = as_store(store)
    if store.is_jdbc:
        raise ValueError("listing is supported for Parquet stores; pass the table names")
    latest = VersionedStore(spark, store.location).latest()
    return sorted(latest.tables) if latest else []

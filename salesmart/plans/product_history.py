"""A dated history of the product dimension, built from nightly snapshots of the catalogue."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import date_literal
from ..schemas import MONEY, B, Col, DT, L, S, TableSpec
from ..session import Scratch
from ..sources.versions import Version, VersionedStore

TABLE = "Dim_Produit_Historique"
TRACKED = ("ProductName", "SupplierID", "CategoryID", "UnitPrice", "Discontinued")
HISTORY = TableSpec(TABLE, (Col("ProductID", L), Col("ProductName", S), Col("SupplierID", L), Col("CategoryID", L),
                            Col("UnitPrice", MONEY), Col("Discontinued", B), Col("DateDebut", DT), Col("DateFin", DT),
                            Col("Actif", B)))
_OPEN = "open"


class SnapshotOutOfOrder(ValueError):
    """Raised when a snapshot is older than one that the history already holds."""


def load_snapshot(products: DataFrame, store: VersionedStore, day: date) -> Version:
    """Compare a snapshot of the catalogue with the open versions and store what changed.

    A product whose tracked attributes differ closes its version on ``day``, on which that version
    no longer holds, and opens another. A product missing from the snapshot closes its version; when
    it returns, it opens a new one. Text compares exactly, and NULL equals NULL. A second snapshot of
    the same day corrects the first: it replaces the versions that were opened on that day.

    Open versions are stored apart from closed ones, which are written once and never read again by
    a load. A snapshot without changes publishes nothing.
    """
    began, spark, last = monotonic(), products.sparkSession, store.latest()
    parts = dict(last.tables.get(TABLE, {})) if last else {}
    if last and last.as_of > day.isoformat():
        raise SnapshotOutOfOrder(f"the history already holds the snapshot of {last.as_of}")
    now = products.select("ProductID", F.struct(*TRACKED).alias("now"))
    before = store.read(TABLE, HISTORY.schema, last, {_OPEN}).select(
        "ProductID", F.struct(*TRACKED).alias("before"), "DateDebut")
    held = F.col("before").isNotNull() & F.col("now").isNotNull()
    same = held & reduce(and_, (F.col(f"before.{c}").eqNullSafe(F.col(f"now.{c}")) for c in TRACKED))
    with Scratch(spark, "product-history") as scratch:
        compared = scratch.write(before.join(now, "ProductID", "full").withColumn("same", same))
        if parts and compared.where("not same").isEmpty():
            return last
        attributes = [F.col(f"kept.{c}").alias(c) for c in TRACKED]
        current = compared.where("now is not null").select(
            "ProductID", F.when(F.col("same"), F.col("before")).otherwise(F.col("now")).alias("kept"),
            F.when(F.col("same"), F.col("DateDebut")).otherwise(date_literal(day)).alias("DateDebut")).select(
            "ProductID", *attributes, "DateDebut", F.lit(None).cast("date").alias("DateFin"), F.lit(True).alias("Actif"))
        closed = compared.where(F.col("before").isNotNull() & ~F.col("same") & (F.col("DateDebut") < date_literal(day))).select(
            "ProductID", F.col("before").alias("kept"), "DateDebut").select(
            "ProductID", *attributes, "DateDebut", date_literal(day).alias("DateFin"), F.lit(False).alias("Actif"))
        parts[_OPEN] = store.write(current, TABLE)[""]
        if not closed.isEmpty():
            # A corrected snapshot adds a second folder for the same day.
            parts[f"closed {day.isoformat()} {len(parts)}"] = store.write(closed, TABLE)[""]
    return store.publish(day.isoformat(), {TABLE: parts}, monotonic() - began)


def read_history(store: VersionedStore, version: Version | None = None) -> DataFrame:
    """All versions of all products."""
    return store.read(TABLE, HISTORY.schema, version)

"""Load the sales fact from the good order lines and set the bad ones aside.

The full refresh refuses a load for one bad value. This load splits the lines instead: good ones
become fact rows, bad ones go to a quarantine table with every reason that holds.
"""

from __future__ import annotations

from datetime import datetime
from time import monotonic

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import conform_schema
from ..operators.joins import HEADER_COLUMNS, lines_in_order
from ..operators.sequence import number, positions
from ..schemas import FACT_VENTES, SMALLINT_RANGE, SOURCE_SCHEMAS
from ..session import Scratch, partitions_for
from ..sources.store import store_table
from ..sources.versions import Version, VersionedStore
from .warehouse import LINE_ORDER, stamped_fact

TABLE = "Quarantaine_Ventes"
REQUIRED_HEADER_VALUES = ("OrderDate", "EmployeeID", "ShipVia", "Freight")
_LINE = SOURCE_SCHEMAS["order_details"]
QUARANTINE = T.StructType([*_LINE.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def reasons(known: Column) -> Column:
    """Why a line can't become a fact row, in a fixed order; empty for a good line.

    'header': the order has no header. A column's name: the header lacks that value, or the
    quantity doesn't fit a small integer. ``known`` says whether the header exists.
    """
    low, high = SMALLINT_RANGE
    missing = [F.when(known & F.col(c).isNull(), F.lit(c)) for c in REQUIRED_HEADER_VALUES]
    return F.array_compact(F.array(F.when(~known, F.lit("header")), *missing,
                                   F.when(~F.col("Quantity").between(low, high), F.lit("Quantity"))))


def load_with_quarantine(order_details: DataFrame, order_headers: DataFrame, store: VersionedStore,
                         as_of: datetime) -> Version:
    """Write the fact and the quarantine, and publish both as one version.

    Every order line ends up in exactly one of the two tables; repeated lines stay separate rows.
    """
    began = monotonic()
    headers = order_headers.select(*HEADER_COLUMNS, F.lit(True).alias("known"))
    joined = lines_in_order(order_details.select(*_LINE.names), headers, LINE_ORDER, partitions_for(order_details),
                            ("known",), orphans=True)
    split = joined.withColumn("reasons", reasons(F.coalesce("known", F.lit(False)))).drop("known")
    with Scratch(order_details.sparkSession, "order-lines") as scratch:
        # Good lines lead every partition, so that their positions have no gaps.
        lines = positions(split.sortWithinPartitions(F.size("reasons") > 0, "OrderID", *LINE_ORDER), scratch)
        good = number(lines.where(F.size("reasons") == 0), FACT_VENTES.surrogate_key)
        fact = conform_schema(stamped_fact(good, as_of), FACT_VENTES)
        bad = lines.where(F.size("reasons") > 0).select(*QUARANTINE.names)
        tables = {FACT_VENTES.name: store_table(fact, store.root, FACT_VENTES.name), TABLE: store.write(bad, TABLE)}
    return store.publish(as_of, tables, monotonic() - began)


def read_quarantine(store: VersionedStore, version: Version | None = None) -> DataFrame:
    """The lines set aside, as stored in the source, with their reasons."""
    return store.read(TABLE, QUARANTINE, version)

"""Customer accounts that belong to one business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.linked_groups import linked_groups

LINKING_COLUMNS = ("CompanyName", "Phone", "Fax")


def link_accounts(customers: DataFrame) -> DataFrame:
    """The group of each account: all accounts that share a company name, phone or fax, or are
    connected through others that do.

    Values compare in lower case and without spaces at either end; NULL and empty ones link nothing,
    and a phone never links to a fax. ``group_id`` is the group's smallest customer code.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("text")) for c in LINKING_COLUMNS]))
    value = F.when(F.col("v.text") != "", F.concat_ws(":", "v.kind", "v.text"))
    groups = linked_groups(customers.select("CustomerID", values.alias("v")).select(F.col("CustomerID").alias("id"), value.alias("value")))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "group").select(F.col("id").alias("CustomerID"), F.col("group").alias("group_id"), "accounts")

"""Data-quality lists and counts over the source tables and the fact.

They report what the load silently drops or merges (orphan lines, unmatched fact lines,
namesakes) and what breaks the source model (dangling references, repeated lines, ships
before orders). All are joins and aggregations; keys compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import floored_days, small_integer
from ..operators.conform import union_all
from ..operators.joins import orphan_lines
from ..operators.sequence import materialize
from ..session import partitions_for, setting

ORDER_LINE_COLUMNS = ("OrderID", "ProductID", "UnitPrice", "Quantity", "Discount")


def orphan_order_lines(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Order lines whose order header does not exist, repeats as stored."""
    return orphan_lines(order_details, order_headers).select(*ORDER_LINE_COLUMNS).withColumn("Quantity", small_integer("Quantity"))


def duplicate_order_lines(order_details: DataFrame) -> DataFrame:
    """Order lines stored more than once (all five columns equal, NULL equal to NULL).

    Few lines repeat, so counting them before they are shuffled would only fill the memory of a task.
    """
    return (order_details.repartition(partitions_for(order_details), "OrderID").groupBy(*ORDER_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .filter(F.col("copies") >= 2).withColumn("Quantity", small_integer("Quantity")))


def impossible_ship_dates(order_headers: DataFrame) -> DataFrame:
    """Orders shipped before they were ordered, with the floored days early."""
    return (order_headers.filter(F.col("ShippedDate") < F.col("OrderDate"))
            .select("OrderID", "OrderDate", "ShippedDate",
                    floored_days("ShippedDate", "OrderDate").alias("days_early")))


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Company names held by two or more customer accounts, with their sorted codes."""
    return (customers.groupBy("CompanyName")
            .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"),
                 F.array_sort(F.collect_list("CustomerID")).alias("customer_ids"))
            .filter(F.col("accounts") >= 2))


def unmatched_fact_lines(fact: DataFrame, dim_client: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Fact lines the star join drops, with the reason: customer, product or both."""
    clients = dim_client.select("CustomerID", F.lit(True).alias("_client"))
    products = dim_produit.select("ProductID", F.lit(True).alias("_product"))
    flagged = (fact.select("VenteID", "OrderID", "CustomerID", "ProductID", "MontantVente")
               .join(clients, "CustomerID", "left").join(products, "ProductID", "left"))
    no_client, no_product = F.col("_client").isNull(), F.col("_product").isNull()
    reason = (F.when(no_client & no_product, F.lit("both"))
              .when(no_client, F.lit("customer")).otherwise(F.lit("product")))
    return (flagged.filter(no_client | no_product)
            .select("VenteID", "OrderID", "CustomerID", "ProductID", "MontantVente", reason.alias("reason")))


# (relation name, child table, child column, parent table, parent key)
RELATIONS = (
    ("products.SupplierID->suppliers", "products", "SupplierID", "suppliers", "SupplierID"),
    ("products.CategoryID->categories", "products", "CategoryID", "categories", "CategoryID"),
    ("order_headers.CustomerID->customers", "order_headers", "CustomerID", "customers", "CustomerID"),
    ("order_headers.EmployeeID->employees", "order_headers", "EmployeeID", "employees", "EmployeeID"),
    ("order_headers.ShipVia->shippers", "order_headers", "ShipVia", "shippers", "ShipperID"),
    ("order_details.OrderID->order_headers", "order_details", "OrderID", "order_headers", "OrderID"),
    ("order_details.ProductID->products", "order_details", "ProductID", "products", "ProductID"),
    ("employees.ReportsTo->employees", "employees", "ReportsTo", "employees", "EmployeeID"),
)


def referential_integrity_report(src: dict[str, DataFrame]) -> DataFrame:
    """Per reference between source tables: child rows, NULL keys and dangling keys."""
    frames = []
    for relation, child, column, parent, key in RELATIONS:
        # Child rows are counted per key first (combined map-side, so a hot key costs
        # nothing extra); the join then sees one row per distinct key.
        children, owners = src[child].select(F.col(column).alias("_key")), src[parent].select(F.col(key).alias("_key"))
        if column == key == "OrderID":
            # An order has few lines: counted first, they would fill a task's memory with as many keys as rows.
            partitions = partitions_for(src[child])
            children, owners = children.repartition(partitions, "_key"), owners.repartition(partitions, "_key")
        per_key = children.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
        parents = owners.distinct().withColumn("_found", F.lit(True))
        rows = per_key.join(parents, "_key", "left")
        frames.append(rows.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                       F.lit(0)).cast("bigint").alias("dangling"),
        ).select(F.lit(relation).alias("relation"), "rows", "nulls", "dangling"))
    return union_all(frames)


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, rows of the most frequent one, longest text.

    Rows are spread by their first column, about a million to a task, and counted there per column and value, so a value that fills a
    third of the table is one row per task, and no value is ever held in a list. Text compares exactly; an empty table has a
    row per column too.
    """
    schema = df.schema.fields
    held = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f.name).cast("string").alias("value")) for i, f in enumerate(schema)]))
    spread = df.repartition(partitions_for(df), df.columns[0])
    counts = spread.select(held.alias("c")).groupBy("c.i", "c.value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    found = counts.groupBy("i").agg(
        F.sum("n").alias("rows_count"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(known).alias("distinct_values"), F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("top_count"),
        F.max(F.char_length("value")).alias("longest"))
    names = [F.struct(F.lit(i).alias("i"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.typeName() == "string").alias("text"))
             for i, f in enumerate(schema)]
    columns = df.sparkSession.range(1).select(F.inline(F.array(*names)))
    return columns.join(found, "i", "left").select(
        F.lit(table).alias("table_name"), "column_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                          for c in ("rows_count", "nulls", "distinct_values", "top_count")),
        F.when(F.col("text"), F.col("longest")).cast("int").alias("max_length"))


def profile_sources(src: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of the source tables before a load. The profile is written once."""
    spark = next(iter(src.values())).sparkSession
    # Values are counted in as many tasks as the largest table needs.
    with setting(spark, "spark.sql.shuffle.partitions", str(max(map(partitions_for, src.values())))):
        return materialize(union_all([profile_table(df, table) for table, df in src.items()]), "profile")

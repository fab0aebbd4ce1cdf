"""The equi-joins of the warehouse and the reports.

No join here forces a broadcast of a table that grows with the data: Spark's planner and
AQE broadcast a side only after measuring it against ``spark.sql.autoBroadcastJoinThreshold``
and otherwise sort-merge join it, splitting skewed partitions (a customer that places a
large share of orders, a product on a large share of lines) at run time. The category
table is the exception: it is a fixed reference list of a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER_COLUMNS = ("OrderID", "CustomerID", "EmployeeID", "OrderDate", "RequiredDate",
                  "ShippedDate", "ShipVia", "Freight")


def enrich_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with CategoryName and SupplierName added by left lookups.

    Products with a NULL or dangling key survive with a NULL name.
    """
    cats = categories.select("CategoryID", "CategoryName")
    sups = suppliers.select("SupplierID", F.col("CompanyName").alias("SupplierName"))
    return (products.join(F.broadcast(cats), "CategoryID", "left")
            .join(sups, "SupplierID", "left"))


def join_order_lines(order_details: DataFrame, order_headers: DataFrame,
                     more_columns: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with their header fields copied on; orphan lines and line-less orders vanish."""
    headers = order_headers.select(*HEADER_COLUMNS, *more_columns)
    return order_details.join(headers, "OrderID", "inner")


def lines_in_order(order_details: DataFrame, order_headers: DataFrame, line_order: tuple[str, ...], partitions: int,
                   more_columns: tuple[str, ...] = (), orphans: bool = False) -> DataFrame:
    """The rows of ``join_order_lines``, with ``orphans`` also the lines without a header, range-partitioned
    by order and sorted by order and ``line_order``.

    Lines and headers are dealt to the ranges together, so each row is shuffled once, where a join followed
    by a global sort would shuffle the lines twice. Within its range, each line takes the headers before it.
    """
    header = [c for c in (*HEADER_COLUMNS, *more_columns) if c != "OrderID"]
    line = [c for c in order_details.columns if c != "OrderID"]
    rows = (order_headers.select("OrderID", F.lit(False).alias("_line"), *header)
            .unionByName(order_details.select("OrderID", F.lit(True).alias("_line"), *line), allowMissingColumns=True)
            .repartitionByRange(partitions, "OrderID"))
    before = (Window.partitionBy("OrderID").orderBy("_line", *line_order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # An order number that is missing matches nothing.
    headers = F.collect_list(F.when(~F.col("_line") & F.col("OrderID").isNotNull(), F.struct(*header))).over(before)
    return rows.select("OrderID", "_line", *line, headers.alias("_headers")).where("_line").select(
        "OrderID", *line, (F.inline_outer if orphans else F.inline)("_headers"))


def orphan_lines(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Order lines whose order header does not exist (the lines the fact load drops)."""
    return order_details.join(order_headers.select("OrderID"), "OrderID", "left_anti")


def join_clients(rows: DataFrame, dim_client: DataFrame, client_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a known customer code, with CompanyName added as Client and Country as Pays.

    Codes compare exactly (binary), so lower-case or padded codes do not match.
    """
    clients = dim_client.select("CustomerID", F.col("CompanyName").alias("Client"),
                                F.col("Country").alias("Pays"), *client_columns)
    return rows.join(clients, "CustomerID", "inner")


def join_products(rows: DataFrame, dim_produit: DataFrame, product_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a known product, with ProductName added as Produit and CategoryName as Categorie."""
    products = dim_produit.select("ProductID", F.col("ProductName").alias("Produit"),
                                  F.col("CategoryName").alias("Categorie"), *product_columns)
    return rows.join(products, "ProductID", "inner")


def join_sales_star(fact: DataFrame, dim_client: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Stored fact lines joined to the customer and product dimensions on natural keys.

    Lines with an unknown customer code or product vanish.
    """
    return join_products(join_clients(fact, dim_client), dim_produit)


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a grand total, a count) to every row.

    The one-row side is broadcast: its size is fixed by construction, and the large side
    is streamed without a shuffle.
    """
    return (df.withColumn("_scalar_key", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_scalar_key", F.lit(1))), "_scalar_key")
            .drop("_scalar_key"))

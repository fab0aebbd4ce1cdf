"""Stock against sales: how long it lasts, and which open order lines it can serve."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import small_integer


def stock_cover(products: DataFrame, fact: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Days that the stock of each active product lasts at its pace of the last ``days`` days.

    ``available`` counts units in stock and on order. The days before ``as_of`` count, not that day
    itself. ``cover_days`` is NULL for products without recent sales.
    """
    first, last = as_of - timedelta(days=days), as_of - timedelta(days=1)
    recent = fact.where(F.col("TempsID").between(int(first.strftime("%Y%m%d")), int(last.strftime("%Y%m%d"))))
    sold = recent.groupBy("ProductID").agg(F.sum("Quantite").alias("units_sold"))
    available = F.coalesce("UnitsInStock", F.lit(0)) + F.coalesce("UnitsOnOrder", F.lit(0))
    active = products.where("not Discontinued").select("ProductID", "ProductName", available.cast("int").alias("available"))
    return active.join(sold, "ProductID", "left").select(
        "ProductID", "ProductName", "available", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.when(F.col("units_sold") > 0, F.col("available") * float(days) / F.col("units_sold")).alias("cover_days"))


def allocate_stock(products: DataFrame, order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Share out each product's stock among the order lines that wait for it.

    Lines of unshipped orders are served by required date, unknown dates last, then by order. Each
    gets what the stock still holds, in part if need be. Discontinued products count like others;
    units on order haven't arrived. Lines without a positive quantity wait for nothing.

    Lines are first added up by product and required date. A running total over those few sums says
    where each day's lines begin, so only lines of one product and day are ever put in order together.
    """
    waiting = order_headers.where("ShippedDate is null").select("OrderID", "RequiredDate")
    lines = order_details.where("Quantity > 0").select("OrderID", "ProductID", "Quantity").join(waiting, "OrderID")
    by_day = Window.partitionBy("ProductID").orderBy(F.col("RequiredDate").asc_nulls_last())
    earlier = F.sum("units").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = lines.groupBy("ProductID", "RequiredDate").agg(F.sum("Quantity").alias("units")).select(
        F.col("ProductID").alias("day_product"), F.col("RequiredDate").alias("day"), F.coalesce(earlier, F.lit(0)).alias("before"))
    stock = products.select(F.col("ProductID").alias("stock_product"), F.greatest(F.coalesce("UnitsInStock", F.lit(0)), F.lit(0)).alias("stock"))
    within = Window.partitionBy("ProductID", "RequiredDate").orderBy("OrderID").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = lines.withColumn("through", F.sum("Quantity").over(within))
    placed = placed.join(days, (F.col("ProductID") == F.col("day_product")) & F.col("RequiredDate").eqNullSafe(F.col("day")))
    placed = placed.join(stock, F.col("ProductID") == F.col("stock_product"), "left")
    left = F.coalesce("stock", F.lit(0)) - (F.col("before") + F.col("through") - F.col("Quantity"))
    allocated = F.greatest(F.least(left, F.col("Quantity")), F.lit(0))
    return placed.select("OrderID", "ProductID", "RequiredDate", small_integer("Quantity").alias("Quantity"),
                         allocated.cast("int").alias("allocated"), (F.col("Quantity") - allocated).cast("int").alias("short"))

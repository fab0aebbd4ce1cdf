"""Sales analyses over the fact, its orders and its star lines.

Inputs are lazy DataFrames: ``fact`` is fact lines (``plans.warehouse.fact_lines`` or the
loaded Fact_Ventes), ``star`` is star lines (``operators.joins.join_sales_star``),
``orders`` is ``order_totals``. Every analysis aggregates before it shuffles where it can;
global orderings and ranks use the parallel operators in ``operators.sequence`` rather than
single-partition windows, and per-group top-k uses a row-number filter that Spark
pre-limits within each partition before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (FREIGHT_TAX_THRESHOLD, date_of_key, date_literal, delivery_delay, floored_days, freight_tax,
                                     gross_amount, is_delivered, date_key, month_start, small_integer,
                                     net_amount, rounded_discount, safe_ratio, year_of_key)
from ..operators.joins import with_scalar
from ..operators.sequence import count_beyond, materialize, running_totals, value_ranks
from ..operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from ..session import broadcast_if_small, partitions_for

MONEY_SUM = "decimal(29,4)"


def _revenue(col: str = "MontantVente") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def order_day(temps_id: str = "TempsID") -> Column:
    return date_of_key(temps_id)


def dated(rows: DataFrame) -> DataFrame:
    """Lines or orders with an order day. Analyses by calendar period leave the others out."""
    return rows.where("TempsID is not null")


# ---------------------------------------------------------------- orders
def order_totals(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """One row per order with fact lines: line count, quantity and net amount, and the
    order-level freight, tax and delivery values counted once.

    Lines are aggregated per order before the join, so the join and its shuffle see one
    row per order instead of one per line."""
    per_order = order_details.groupBy("OrderID").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum(net_amount("Quantity", "UnitPrice", "Discount")).cast(MONEY_SUM).alias("net_amount"))
    headers = order_headers.select(
        "OrderID", "CustomerID", "EmployeeID", F.col("ShipVia").alias("ShipperID"),
        date_key("OrderDate").alias("TempsID"), F.col("Freight").alias("FraisTransport"),
        freight_tax("Freight").alias("TaxeTransport"),
        is_delivered("ShippedDate").alias("EstLivree"),
        delivery_delay("ShippedDate", "RequiredDate").alias("DelaiLivraison"))
    return per_order.join(headers, "OrderID").select(
        "OrderID", "CustomerID", "EmployeeID", "ShipperID", "TempsID", "lines", "quantity",
        "net_amount", "FraisTransport", "TaxeTransport", "EstLivree", "DelaiLivraison")


def _late() -> Column:
    return F.col("EstLivree") & (F.col("DelaiLivraison") > 0)


def freight_tax_by_shipper(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Freight and freight tax per carrier id, each order once; unknown ids kept."""
    per = orders.groupBy("ShipperID").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        _revenue("FraisTransport").alias("freight"),
        _revenue("TaxeTransport").alias("tax"),
        F.count_if(F.col("FraisTransport") >= F.lit(FREIGHT_TAX_THRESHOLD)).cast("bigint").alias("taxed_orders"))
    names = shippers.select("ShipperID", "CompanyName")
    return per.join(F.broadcast(names), "ShipperID", "left").select(
        "ShipperID", "CompanyName", "orders", "freight", "tax", "taxed_orders")


def delivery_performance_by_shipper(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per carrier id: orders, delivered, late, on-time rate and mean delay of delivered orders."""
    per = orders.groupBy("ShipperID").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if("EstLivree").cast("bigint").alias("delivered"),
        F.count_if(_late()).cast("bigint").alias("late"),
        F.avg(F.when(F.col("EstLivree"), F.col("DelaiLivraison"))).cast("double").alias("mean_delay"))
    names = shippers.select("ShipperID", "CompanyName")
    return per.join(F.broadcast(names), "ShipperID", "left").select(
        "ShipperID", "CompanyName", "orders", "delivered", "late",
        safe_ratio(F.col("delivered") - F.col("late"), F.col("delivered")).alias("on_time_rate"),
        "mean_delay")


def delivery_delay_distribution(orders: DataFrame) -> DataFrame:
    """Delivered orders per whole-day delay (negative: early)."""
    return (orders.filter("EstLivree").groupBy(F.col("DelaiLivraison").alias("delay_days"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


def fulfilment_lead_time(order_headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per carrier and order month, how many orders took how many whole days from order to shipment.

    Days are floored, so an hour before the order is -1. Orders without lines count too; an unknown
    carrier has no name.
    """
    shipped = order_headers.where("OrderDate is not null and ShippedDate is not null").groupBy(
        F.col("ShipVia").alias("ShipperID"), month_start("OrderDate").alias("month_start"),
        floored_days("OrderDate", "ShippedDate").alias("lead_days")).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("ShipperID", "month_start"))
    return shipped.withColumn("share", F.col("orders") / total).join(
        F.broadcast(shippers.select("ShipperID", "CompanyName")), "ShipperID", "left").select(
        "ShipperID", "CompanyName", "month_start", "lead_days", "orders", "share")


def late_orders_by_month(orders: DataFrame) -> DataFrame:
    """Per order month: orders, delivered, late and late rate."""
    per = dated(orders).groupBy(month_start(order_day()).alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if("EstLivree").cast("bigint").alias("delivered"),
        F.count_if(_late()).cast("bigint").alias("late"))
    return per.withColumn("late_rate", safe_ratio(F.col("late"), F.col("delivered")))


def country_delivery_delay(orders: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Per customer country: delivered orders, mean delay and share delivered late.

    Orders whose customer code matches no customer exactly are left out."""
    delivered = orders.filter("EstLivree").select("CustomerID", "DelaiLivraison")
    with_country = delivered.join(dim_client.select("CustomerID", "Country"), "CustomerID")
    return with_country.groupBy("Country").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered"),
        F.avg("DelaiLivraison").cast("double").alias("mean_delay"),
        F.avg((F.col("DelaiLivraison") > 0).cast("double")).alias("late_share"))


def order_size_distribution(orders: DataFrame) -> DataFrame:
    """How many orders have each number of lines."""
    return orders.groupBy("lines").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per order year: exact order count and estimated median, 90th and 99th percentile of
    the order net amount."""
    q = approx_quantiles_by(dated(orders).withColumn("year", year_of_key("TempsID")), "year",
                            "net_amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)
    return q.select("year", F.col("_n").alias("orders"), "p50", "p90", "p99")


# ---------------------------------------------------------------- customers
def customer_activity(star: DataFrame) -> DataFrame:
    """Per customer account: name, first and last order day, distinct orders, revenue."""
    return star.groupBy("CustomerID").agg(
        F.any_value("Client").alias("Client"),
        F.min(order_day()).alias("first_order_day"),
        F.max(order_day()).alias("last_order_day"),
        F.count_distinct("OrderID").cast("bigint").alias("orders"),
        _revenue().alias("revenue"))


def customer_lifetime(star: DataFrame) -> DataFrame:
    """Per account: first and last order day, orders, revenue and active span in days."""
    return customer_activity(star).withColumn(
        "span_days", F.datediff("last_order_day", "first_order_day").cast("int"))


def dormant_customers(star: DataFrame, as_of: date, days: int = 180) -> DataFrame:
    """Accounts whose latest order day is more than ``days`` days before ``as_of``."""
    since = F.datediff(date_literal(as_of), F.col("last_order_day")).cast("int")
    return (customer_activity(star).select("CustomerID", "Client", "last_order_day",
                                           since.alias("days_since"))
            .filter(F.col("days_since") > days))


def monthly_new_customers(star: DataFrame) -> DataFrame:
    """Accounts per month of their first order day."""
    first = star.groupBy("CustomerID").agg(F.min(order_day()).alias("first_day"))
    return first.groupBy(month_start("first_day").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_customers"))


def customer_cohort_retention(star: DataFrame) -> DataFrame:
    """Per (cohort month, months since): accounts active again, cohort size, retention.

    Lines without an order date belong to no month."""
    active = star.select("CustomerID", month_start(order_day()).alias("month")).where("month is not null").distinct()
    cohorts = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(cohorts, "CustomerID")
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("active")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size",
        safe_ratio(F.col("active"), F.col("cohort_size")).alias("retention"))


def repeat_purchase_interval(star: DataFrame) -> DataFrame:
    """Median and mean days between an account's consecutive order days.

    Several orders on one day count once. Accounts with a single order day have no interval and no
    row. Lines without an order day don't count.
    """
    days = dated(star).select("CustomerID", order_day().alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day"))
    gaps = days.select("CustomerID", F.date_diff("day", before).alias("gap")).where("gap is not null")
    return gaps.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("intervals"), F.median("gap").alias("median_days"),
                                          F.avg("gap").alias("mean_days"))


def customer_rfm(star: DataFrame, as_of: date) -> DataFrame:
    """Recency, frequency and monetary value per account, with 1-5 scores by rank.

    A score is 1 + floor(5 x accounts strictly worse / all accounts); equal values share
    a score. An account without any order date has no recency and no score for it."""
    base = materialize(star.groupBy("CustomerID").agg(
        F.datediff(date_literal(as_of), F.max(order_day())).cast("int").alias("recency_days"),
        F.count_distinct("OrderID").cast("bigint").alias("frequency"),
        _revenue().alias("monetary")), "rfm")
    # One small table per measure (a row per distinct value), joined back to the accounts.
    accounts = base.count()
    scored = (base.join(value_ranks(base, "recency_days", True, "_r").drop("_rows"), "recency_days", "left")
              .join(value_ranks(base, "frequency", False, "_f").drop("_rows"), "frequency", "left")
              .join(value_ranks(base, "monetary", False, "_m").drop("_rows"), "monetary", "left"))

    def score(c):
        return (1 + F.floor(5 * F.col(c) / F.lit(accounts))).cast("int")

    return scored.select("CustomerID", "recency_days", "frequency", "monetary",
                         score("_r").alias("r_score"), score("_f").alias("f_score"),
                         score("_m").alias("m_score"))


def _cumulative_share(per_key: DataFrame, key: str) -> DataFrame:
    """Rank by revenue descending (ties by key), with cumulative and preceding revenue."""
    ranked = running_totals(per_key, [F.desc("revenue"), F.asc(key)], ["revenue"], position="rank")
    total = F.col("total_revenue")
    return ranked.withColumns({
        "cumulative_share": F.when(total != 0, F.col("cum_revenue").cast("double") / total.cast("double")),
        "_before": F.col("cum_revenue") - F.col("revenue"),
    })


def customer_pareto(star: DataFrame) -> DataFrame:
    """Accounts ranked by revenue with cumulative share; core marks the fewest accounts
    that reach 80% of revenue."""
    per = star.groupBy("CustomerID").agg(_revenue().alias("revenue"))
    ranked = _cumulative_share(per, "CustomerID")
    core = (F.col("total_revenue") != 0) & (F.col("_before") < F.col("total_revenue") * F.lit(0.8).cast("decimal(2,1)"))
    return ranked.select("CustomerID", "revenue", "rank", "cumulative_share", core.alias("core"))


def _product_totals(lines: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Revenue and quantity per known product and category.

    Lines are summed before the catalogue is joined, so a product on a large share of all lines
    is one row by then. A product listed more than once counts once for each listing.
    """
    sold = lines.groupBy("ProductID").agg(_revenue().alias("revenue"), F.sum("Quantite").cast("bigint").alias("quantity"))
    listed = dim_produit.groupBy("ProductID", F.col("CategoryName").alias("Categorie")).agg(
        F.min("ProductName").alias("Produit"), F.count(F.lit(1)).alias("_listings"))
    return sold.join(listed, "ProductID").withColumns({
        "revenue": (F.col("revenue") * F.col("_listings")).cast(sold.schema["revenue"].dataType),
        "quantity": F.col("quantity") * F.col("_listings")}).drop("_listings")


def product_abc_classes(lines: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Sold products classed A (first 80% of revenue), B (to 95%) or C."""
    totals = _product_totals(lines, dim_produit)
    per = totals.groupBy("ProductID").agg(F.sum("revenue").cast(totals.schema["revenue"].dataType).alias("revenue"))
    ranked = _cumulative_share(per, "ProductID")
    total = F.col("total_revenue")
    before = F.col("_before")
    cls = (F.when(before < total * F.lit(0.8).cast("decimal(2,1)"), F.lit("A"))
           .when(before < total * F.lit(0.95).cast("decimal(3,2)"), F.lit("B"))
           .otherwise(F.lit("C")))
    return ranked.select("ProductID", "revenue", "rank", "cumulative_share", cls.alias("abc_class"))


def customers_without_orders(dim_client: DataFrame, fact: DataFrame) -> DataFrame:
    """Customer accounts no fact line refers to (codes compared exactly)."""
    return (dim_client.select("CustomerID", "CompanyName", "Country")
            .join(fact.select("CustomerID").distinct(), "CustomerID", "left_anti"))


def top_customers_per_country(star: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue accounts of each country (NULL country a group of its own)."""
    per = star.groupBy("Pays", "CustomerID").agg(
        F.any_value("Client").alias("Client"), _revenue().alias("revenue"),
        F.count_distinct("OrderID").cast("bigint").alias("orders"))
    w = Window.partitionBy("Pays").orderBy(F.desc("revenue"), F.asc("CustomerID"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("Pays", "rank", "CustomerID", "Client", "revenue", "orders"))


def approx_distinct_customers_by_month(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts buying in each order month."""
    return approx_distinct_by(dated(star).withColumn("month_start", month_start(order_day())),
                              "month_start", "CustomerID", "est_customers", rsd)


def revenue_by_region(star: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct accounts per (country, region) of the customer,
    the region after its default; a level between country and customer."""
    return star.groupBy("Pays", "Region").agg(
        _revenue().alias("revenue"),
        F.count_distinct("OrderID").cast("bigint").alias("orders"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"))


# ---------------------------------------------------------------- products
def products_never_sold(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Catalogue products no fact line refers to."""
    return (products.select("ProductID", "ProductName",
                            F.coalesce("Discontinued", F.lit(False)).alias("Discontinued"))
            .join(fact.select("ProductID").distinct(), "ProductID", "left_anti"))


def reorder_alerts(dim_produit: DataFrame) -> DataFrame:
    """Active products whose stock plus units on order is at or below the reorder level."""
    stock = F.col("UnitsInStock").cast("int") + F.col("UnitsOnOrder").cast("int")
    level = F.col("ReorderLevel").cast("int")
    return (dim_produit.filter(~F.col("Discontinued") & (stock <= level))
            .select("ProductID", "ProductName", "SupplierName",
                    *[small_integer(c).alias(c) for c in ("UnitsInStock", "UnitsOnOrder", "ReorderLevel")], F.greatest(level - stock, F.lit(0)).cast("int").alias("shortfall")))


def top_products_per_category(lines: DataFrame, dim_produit: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of each category by revenue, ranked per product id."""
    per = _product_totals(lines, dim_produit)
    w = Window.partitionBy("Categorie").orderBy(F.desc("revenue"), F.asc("ProductID"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("Categorie", "rank", "ProductID", "Produit", "revenue", "quantity"))


def supplier_revenue(star: DataFrame) -> DataFrame:
    """Revenue, quantity and distinct products per supplier id of the product dimension."""
    return star.groupBy("SupplierID").agg(
        F.any_value("SupplierName").alias("SupplierName"), _revenue().alias("revenue"),
        F.sum("Quantite").cast("bigint").alias("quantity"),
        F.count_distinct("ProductID").cast("bigint").alias("products"))


def discount_impact(star: DataFrame) -> DataFrame:
    """Per category: gross value before discount, net revenue, discount given, discount
    rate and the number of discounted lines."""
    per = star.groupBy("Categorie").agg(
        F.sum(gross_amount("Quantite", "PrixUnitaire")).cast("decimal(38,4)").alias("gross"),
        _revenue().alias("net"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(rounded_discount("Remise") > 0).cast("bigint").alias("discounted_lines"))
    amount = (F.col("gross") - F.col("net")).cast("decimal(38,4)")
    return per.select("Categorie", "gross", "net", amount.alias("discount_amount"),
                      safe_ratio(amount, F.col("gross")).alias("discount_rate"),
                      "lines", "discounted_lines")


def list_price_drift(fact: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Per sold product: line prices against the current list price.

    Lines are first counted per (product, price); there are few distinct prices per
    product, so the join with the catalogue sees a small input."""
    prices = fact.groupBy("ProductID", "PrixUnitaire").agg(F.count(F.lit(1)).alias("_n"))
    listed = dim_produit.select("ProductID", F.col("UnitPrice").alias("list_price"))
    joined = prices.join(listed, "ProductID")
    ratio = F.when((F.col("list_price").isNotNull()) & (F.col("list_price") != 0),
                   F.col("PrixUnitaire").cast("double") / F.col("list_price").cast("double"))
    per = joined.groupBy("ProductID").agg(
        F.any_value("list_price").alias("list_price"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("PrixUnitaire") < F.col("list_price"), F.col("_n")).otherwise(0)).cast("bigint").alias("below_list"),
        F.sum(F.when(F.col("PrixUnitaire") > F.col("list_price"), F.col("_n")).otherwise(0)).cast("bigint").alias("above_list"),
        F.sum(ratio * F.col("_n")).alias("_ratio_sum"))
    return per.select("ProductID", "list_price", "lines", "below_list", "above_list",
                      (F.col("_ratio_sum") / F.col("lines")).cast("double").alias("mean_ratio"))


def category_price_index(star: DataFrame) -> DataFrame:
    """Per (category, order month): lines, quantity and the price index, the quantity-weighted
    charged price over the quantity-weighted current list price (NULL when that is 0).
    Lines of products without a list price are left out of the index."""
    priced = F.col("UnitPrice").isNotNull()
    return star.groupBy("Categorie", month_start(order_day()).alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("Quantite").cast("bigint").alias("quantity"),
        F.sum(F.when(priced, gross_amount("Quantite", "PrixUnitaire"))).alias("_charged"),
        F.sum(F.when(priced, gross_amount("Quantite", "UnitPrice"))).alias("_listed"),
    ).select("Categorie", "month_start", "lines", "quantity",
             safe_ratio(F.col("_charged"), F.col("_listed")).alias("price_index"))


def discontinued_product_sales(star: DataFrame) -> DataFrame:
    """Per order year: revenue, revenue of now-discontinued products and its share."""
    per = dated(star).groupBy(year_of_key("TempsID").alias("year")).agg(
        _revenue().alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("Discontinued"), F.col("MontantVente"))), F.lit(0))
         .cast(MONEY_SUM).alias("discontinued_revenue"))
    return per.withColumn("share", safe_ratio(F.col("discontinued_revenue"), F.col("revenue")))


def approx_heavy_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all fact lines, with their share."""
    return heavy_hitters(fact, "ProductID", min_share)


def product_pairs(fact: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of products bought on the same order, with support and confidences.

    A pair can only reach ``min_support`` if both of its products do, so orders are first
    reduced to their frequent products before pairs are formed within each order. There
    are at most (mean products per order) / min_support frequent products, which also
    bounds the pairs formed per order. Orders are spread by number, about a million rows to a
    task, before they are paired."""
    # The (order, product) set feeds four branches below: compute it once, each order's first product marked.
    first = F.row_number().over(Window.partitionBy("OrderID").orderBy("ProductID")) == 1
    held = materialize(fact.select("OrderID", "ProductID").distinct().withColumn("_first", first), "order-products")
    n_orders = held.agg(F.count_if("_first").alias("_N"))
    per_product = held.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = materialize(with_scalar(per_product, n_orders)
                           .filter(F.col("_orders") >= F.col("_N") * F.lit(min_support))
                           .select("ProductID", "_orders"), "frequent-products")
    kept = held.join(broadcast_if_small(frequent.select("ProductID")), "ProductID", "left_semi").repartition(
        partitions_for(held), "OrderID")
    a = kept.select("OrderID", F.col("ProductID").alias("product_a"))
    b = kept.select("OrderID", F.col("ProductID").alias("product_b"))
    pairs = (a.join(b, "OrderID").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders_both")))
    pairs = with_scalar(pairs, n_orders).filter(F.col("orders_both") >= F.col("_N") * F.lit(min_support))
    fa = frequent.select(F.col("ProductID").alias("product_a"), F.col("_orders").alias("_na"))
    fb = frequent.select(F.col("ProductID").alias("product_b"), F.col("_orders").alias("_nb"))
    return pairs.join(fa, "product_a").join(fb, "product_b").select(
        "product_a", "product_b", "orders_both",
        (F.col("orders_both") / F.col("_N")).cast("double").alias("support"),
        (F.col("orders_both") / F.col("_na")).cast("double").alias("confidence_ab"),
        (F.col("orders_both") / F.col("_nb")).cast("double").alias("confidence_ba"))


# ---------------------------------------------------------------- time and geography
def revenue_by_country_year(star: DataFrame) -> DataFrame:
    """Per (country, order year): revenue, distinct orders and distinct accounts."""
    return dated(star).groupBy("Pays", year_of_key("TempsID").alias("year")).agg(
        _revenue().alias("revenue"),
        F.count_distinct("OrderID").cast("bigint").alias("orders"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"))


def revenue_by_category_year(star: DataFrame) -> DataFrame:
    """Per (category, order year): revenue, quantity and share of the year's revenue."""
    per = dated(star).groupBy("Categorie", year_of_key("TempsID").alias("year")).agg(
        _revenue().alias("revenue"), F.sum("Quantite").cast("bigint").alias("quantity"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per.withColumn("share", safe_ratio(F.col("revenue"), year_total))


def weekday_revenue(star: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per ISO weekday (1 Monday .. 7 Sunday)."""
    return dated(star).groupBy((F.weekday(order_day()) + 1).cast("int").alias("weekday")).agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("OrderID").cast("bigint").alias("orders"))


def _calendar(star: DataFrame, unit: str, name: str) -> DataFrame:
    """Every month (or year) from the earliest to the latest order day, gaps included.

    Built from one min/max row, so its size depends on the date range, not the data."""
    if unit == "month":
        bounds = star.agg(month_start(F.min(order_day())).alias("_lo"),
                          month_start(F.max(order_day())).alias("_hi"))
        return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(name))
    bounds = star.agg(F.min(year_of_key("TempsID")).alias("_lo"), F.max(year_of_key("TempsID")).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(name)).withColumn(name, F.col(name).cast("int"))


def monthly_revenue_trend(star: DataFrame) -> DataFrame:
    """Revenue per order month (gaps as 0), running total, previous month and growth."""
    per = star.groupBy(month_start(order_day()).alias("month_start")).agg(_revenue().alias("revenue"))
    months = _calendar(star, "month", "month_start")
    filled = months.join(per, "month_start", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM))
    # One row per calendar month: a bounded input for these ordered windows.
    ordered = Window.orderBy("month_start")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("revenue").over(ordered)
    return filled.select(
        "month_start", "revenue",
        F.sum("revenue").over(running).cast("decimal(38,4)").alias("cumulative_revenue"),
        prev.alias("prev_revenue"),
        safe_ratio(F.col("revenue") - prev, prev).alias("growth"))


def yearly_revenue_growth(star: DataFrame) -> DataFrame:
    """Revenue and real distinct orders per order year (gaps as 0), with growth."""
    per = star.groupBy(year_of_key("TempsID").alias("year")).agg(
        _revenue().alias("revenue"), F.count_distinct("OrderID").cast("bigint").alias("orders"))
    years = _calendar(star, "year", "year")
    filled = years.join(per, "year", "left").select(
        "year", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    prev = F.lag("revenue").over(Window.orderBy("year"))
    return filled.withColumn("growth", safe_ratio(F.col("revenue") - prev, prev))


def revenue_change_drivers(star: DataFrame) -> DataFrame:
    """Each year's change in revenue, split into new and lost products, quantities and prices.

    One row per calendar year after the first one with sales, gaps included. A product sold in both
    years contributes its change in quantity at last year's mean price as volume, the rest as price,
    so the four parts add up to the change. Lines without an order day are left out.

    Every product and year counts once as this year and once as the year before the next, so both
    sides meet in one aggregation instead of a self-join.
    """
    sold = dated(star).withColumn("year", year_of_key("TempsID")).groupBy("ProductID", "year").agg(F.sum("MontantVente").alias("r"), F.sum("Quantite").alias("q"))
    sides = F.explode(F.array(F.struct("year", F.lit(True).alias("now")), F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("now"))))
    now, before = F.col("side.now"), ~F.col("side.now")
    per = sold.select("ProductID", "r", "q", sides.alias("side")).groupBy("ProductID", "side.year").agg(
        *(F.sum(F.when(side, F.col(c))).alias(f"{c}{n}") for n, side in ((1, now), (0, before)) for c in ("r", "q")),
        F.bool_or(now).alias("now"), F.bool_or(before).alias("before"))
    volume = F.when(F.col("now") & F.col("before") & (F.col("q0") != 0),
                    (F.col("q1") - F.col("q0")) * F.col("r0").cast("double") / F.col("q0"))
    parts = {"previous_revenue": F.sum("r0"), "revenue": F.sum("r1"), "new_products": F.sum(F.when(~F.col("before"), F.col("r1"))),
             "lost_products": -F.sum(F.when(~F.col("now"), F.col("r0")))}
    yearly = per.groupBy("year").agg(
        *(F.coalesce(total, F.lit(0)).cast(MONEY_SUM).alias(name) for name, total in parts.items()),
        F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume_effect"), F.bool_or("now").alias("now"))
    # One row per calendar year: they fit into one map, and the years between are read from it.
    names = [*parts, "volume_effect"]
    years = yearly.agg(F.min("year").alias("lo"), F.max(F.when(F.col("now"), F.col("year"))).alias("hi"),
                       F.map_from_entries(F.collect_list(F.struct("year", F.struct(*names)))).alias("found"))
    filled = years.where("hi > lo").select(F.explode(F.sequence(F.col("lo") + 1, "hi")).alias("year"), "found").select(
        F.col("year").cast("int").alias("year"), F.try_element_at("found", F.col("year")).alias("y")).select("year", "y.*").fillna(0)
    known = F.col("new_products") + F.col("lost_products")
    change = (F.col("revenue") - F.col("previous_revenue") - known).cast("double")
    return filled.withColumn("price_effect", change - F.col("volume_effect"))


def revenue_cube(star: DataFrame) -> DataFrame:
    """Revenue and lines for all eight groupings of (year, country, category).

    ``rollup`` is the bit mask of the columns rolled up: 4 year, 2 country, 1 category."""
    return (star.withColumn("year", year_of_key("TempsID"))
            .cube("year", "Pays", "Categorie")
            .agg(F.grouping_id().cast("int").alias("rollup"), _revenue().alias("revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("lines"))
            .select("year", "Pays", "Categorie", "rollup", "revenue", "lines"))


# ---------------------------------------------------------------- employees
def employee_sales_leaderboard(fact: DataFrame, dim_employe: DataFrame) -> DataFrame:
    """Revenue, orders and lines per employee id on fact lines; equal revenues share a rank."""
    per = fact.groupBy("EmployeeID").agg(
        _revenue().alias("revenue"), F.count_distinct("OrderID").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    ranked = count_beyond(per, "revenue", larger=True, name="_higher")
    names = dim_employe.select("EmployeeID", "LastName", "FirstName")
    return ranked.join(names, "EmployeeID", "left").select(
        "EmployeeID", "LastName", "FirstName", "revenue", "orders", "lines",
        (F.col("_higher") + 1).cast("bigint").alias("rank"))


def employee_delivery_performance(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee id on orders: orders, delivered, late, late share and mean delay of the
    delivered orders, with the employee's name when the employee exists."""
    per = orders.groupBy("EmployeeID").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if("EstLivree").cast("bigint").alias("delivered"),
        F.count_if(_late()).cast("bigint").alias("late"),
        F.avg(F.when(F.col("EstLivree"), F.col("DelaiLivraison"))).cast("double").alias("mean_delay"))
    names = employees.select("EmployeeID", "LastName", "FirstName")
    return per.join(names, "EmployeeID", "left").select(
        "EmployeeID", "LastName", "FirstName", "orders", "delivered", "late",
        safe_ratio(F.col("late"), F.col("delivered")).alias("late_share"), "mean_delay")


def manager_team_revenue(team: DataFrame, employees: DataFrame, fact: DataFrame) -> DataFrame:
    """Per employee: team size, own revenue and the revenue of the whole team.

    ``team`` is (manager, member) pairs from ``operators.hierarchy.team_membership``."""
    own = fact.groupBy("EmployeeID").agg(_revenue().alias("own"))
    members = team.join(own.withColumnRenamed("EmployeeID", "member"), "member", "left")
    per = members.groupBy(F.col("manager").alias("EmployeeID")).agg(
        F.count(F.lit(1)).cast("bigint").alias("team_size"), _revenue("own").alias("team_revenue"))
    return (employees.select("EmployeeID").join(per, "EmployeeID", "left")
            .join(own, "EmployeeID", "left")
            .select("EmployeeID", F.coalesce("team_size", F.lit(1)).cast("bigint").alias("team_size"),
                    F.coalesce("own", F.lit(0)).cast(MONEY_SUM).alias("own_revenue"),
                    F.coalesce("team_revenue", F.lit(0)).cast(MONEY_SUM).alias("team_revenue")))

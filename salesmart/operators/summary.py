"""Report operators over star lines and over the summary they aggregate to.

The summary groups star lines by period and by customer, country, product and category
*name*, as the report always has: names compare exactly (binary), namesakes merge and NULL
is a group of its own. The report reads the summary, written once (see ``plans.report``);
a breakdown that is wanted alone can read star lines instead, with the same result.

Ties are broken by name ascending with NULLs last, so every top-k is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (month_name, month_of_key, safe_ratio, year_of_key)
from ..schemas import OVERALL_GROUPS, SUMMARY_GROUPS
from .sequence import assign_surrogate_key, materialize

REVENUE = "ChiffreAffaires"
BIG_MONEY = "decimal(38,4)"


def _measures() -> list[Column]:
    return [
        F.sum("MontantVente").cast("decimal(29,4)").alias("ChiffreAffaires"),
        F.sum("Quantite").cast("bigint").alias("QuantiteVendue"),
        F.count_distinct("OrderID").cast("bigint").alias("NombreCommandes"),
    ]


def with_period(star: DataFrame, period: str = "load") -> DataFrame:
    """Add Annee, Mois and NomMois from the load time (``load``) or the order day (``order``)."""
    if period == "load":
        annee, mois = F.year("DateChargement"), F.month("DateChargement")
    elif period == "order":
        annee, mois = year_of_key("TempsID"), month_of_key("TempsID")
    else:
        raise ValueError(f"unknown period {period!r}; use 'load' or 'order'")
    return star.withColumns({"Annee": annee.cast("int"), "Mois": mois.cast("int")}) \
        .withColumn("NomMois", month_name("Mois"))


def monthly_sales_summary(star: DataFrame, period: str = "load") -> DataFrame:
    """Revenue, quantity and distinct orders per (Annee, Mois, NomMois, Client, Pays,
    Produit, Categorie). No row cap."""
    # The month's name follows from its number, so it needn't travel with the lines.
    summed = with_period(star, period).groupBy(*[c for c in SUMMARY_GROUPS if c != "NomMois"]).agg(*_measures())
    return summed.withColumn("NomMois", month_name("Mois")).select(*SUMMARY_GROUPS, REVENUE, "QuantiteVendue", "NombreCommandes")


def summary_by_order(star: DataFrame, period: str = "load") -> DataFrame:
    """Revenue per summary group and order. Its totals are those of the summary, whose order count
    counts an order once per group; lines that lie together by order needn't be shuffled for it."""
    groups = [c for c in SUMMARY_GROUPS if c != "NomMois"]
    return with_period(star, period).groupBy(*groups, "OrderID").agg(
        F.sum("MontantVente").cast("decimal(29,4)").alias(REVENUE), F.lit(1).alias("NombreCommandes"))


def number_names(dimension: DataFrame, names: tuple[str, str], number: str) -> DataFrame:
    """The dimension, written once, with the place of each row's two names among all such pairs in ``summary_order``.

    Namesakes share a number, so numbers group and sort order lines as the names do but are shorter to shuffle.
    """
    first, second = names
    pairs = dimension.select(F.col(first).alias("_first"), F.col(second).alias("_second")).distinct()
    places = assign_surrogate_key(pairs, number, [F.asc_nulls_last("_first"), F.asc_nulls_last("_second")])
    same = F.col(first).eqNullSafe(F.col("_first")) & F.col(second).eqNullSafe(F.col("_second"))
    return materialize(dimension.join(places, same).drop("_first", "_second"), "names")


def leading_summary_rows(star: DataFrame, clients: DataFrame, products: DataFrame, period: str, n: int, partitions: int) -> DataFrame:
    """The first n rows of ``monthly_sales_summary``, whole summary computed, in the order of ``summary_order``.

    ``star`` holds the numbers that ``number_names`` gave to clients (_client) and products (_produit). Sums per
    order are made where its lines lie, so a group of any size reaches its task as one short row per order.
    """
    groups = ["Annee", "Mois", "_client", "_produit"]
    by_order = with_period(star, period).groupBy(*groups, "OrderID").agg(
        F.sum("MontantVente").alias("_revenue"), F.sum("Quantite").alias("_quantity"))
    summary = by_order.repartition(partitions, "_client", "_produit").groupBy(*groups).agg(
        F.sum("_revenue").cast("decimal(29,4)").alias(REVENUE), F.sum("_quantity").cast("bigint").alias("QuantiteVendue"),
        F.count("OrderID").cast("bigint").alias("NombreCommandes"))
    rows = summary.orderBy(F.desc_nulls_last("Annee"), F.desc_nulls_last("Mois"), "_client", "_produit").limit(n)
    for names, number in ((clients.select("_client", F.col("CompanyName").alias("Client"), F.col("Country").alias("Pays")), "_client"),
                          (products.select("_produit", F.col("ProductName").alias("Produit"), F.col("CategoryName").alias("Categorie")), "_produit")):
        # Only n rows are left to name.
        rows = names.join(F.broadcast(rows), number).distinct()
    return rows.withColumn("NomMois", month_name("Mois")).select(*SUMMARY_GROUPS, REVENUE, "QuantiteVendue", "NombreCommandes")


def overall_sales_summary(star: DataFrame) -> DataFrame:
    """The same measures per (Client, Pays, Produit, Categorie) over all time, highest
    revenue first."""
    return (star.groupBy(*OVERALL_GROUPS).agg(*_measures())
            .orderBy(F.desc(REVENUE), *[F.asc_nulls_last(c) for c in OVERALL_GROUPS]))


def summary_order(summary: DataFrame) -> list[Column]:
    """Newest period first, then names ascending with NULLs last (a total order)."""
    names = [F.asc_nulls_last(c) for c in OVERALL_GROUPS]
    if "Annee" in summary.columns:
        return [F.desc_nulls_last("Annee"), F.desc_nulls_last("Mois"), *names]
    return [F.desc(REVENUE), *names]


def summary_profile(summary: DataFrame) -> DataFrame:
    """One row: summary rows, first and last year, distinct customer and product names
    (a NULL name counts as one value) and total revenue."""
    has_year = "Annee" in summary.columns
    year = F.col("Annee") if has_year else F.lit(None).cast("int")
    return summary.agg(
        F.count(F.lit(1)).cast("bigint").alias("summary_rows"),
        F.min(year).cast("int").alias("first_year"),
        F.max(year).cast("int").alias("last_year"),
        F.count_distinct(F.struct("Client")).cast("bigint").alias("customers"),
        F.count_distinct(F.struct("Produit")).cast("bigint").alias("products"),
        F.coalesce(F.sum(REVENUE), F.lit(0)).cast(BIG_MONEY).alias("total_revenue"),
    )


def sales_kpis(summary: DataFrame) -> DataFrame:
    """One row: total revenue, the order count as the summary sums it (an order counts
    once per summary group it falls in) and the average basket, 0 without orders."""
    totals = summary.agg(
        F.coalesce(F.sum(REVENUE), F.lit(0)).cast(BIG_MONEY).alias("total_ca"),
        F.coalesce(F.sum("NombreCommandes"), F.lit(0)).cast("bigint").alias("total_commandes"))
    return totals.withColumn("moyenne_panier",
                             safe_ratio(F.col("total_ca"), F.col("total_commandes"), 0.0))


def revenue_by(summary: DataFrame, *keys: str) -> DataFrame:
    return summary.groupBy(*keys).agg(F.sum(REVENUE).cast(BIG_MONEY).alias(REVENUE))


def revenue_by_year(summary: DataFrame) -> DataFrame:
    """Revenue per Annee, years ascending; revenue without an order date belongs to no year."""
    return revenue_by(summary.where("Annee is not null"), "Annee").orderBy("Annee")


def revenue_by_customer(summary: DataFrame) -> DataFrame:
    """Revenue per customer name."""
    return revenue_by(summary, "Client")


def revenue_by_category(summary: DataFrame) -> DataFrame:
    """Revenue per category name, highest first."""
    return revenue_by(summary, "Categorie").orderBy(F.desc(REVENUE), F.asc_nulls_last("Categorie"))


def revenue_by_geography(summary: DataFrame) -> DataFrame:
    """Revenue per (Pays, Client) at level 'client', plus per-country subtotals at level
    'country' (Client NULL there). One shuffle: both levels come from one grouping-sets pass."""
    grouped = summary.groupingSets([["Pays", "Client"], ["Pays"]], "Pays", "Client").agg(
        F.sum(REVENUE).cast(BIG_MONEY).alias(REVENUE), F.grouping("Client").alias("_g"))
    return grouped.select(
        "Pays", "Client",
        F.when(F.col("_g") == 1, F.lit("country")).otherwise(F.lit("client")).alias("level"),
        REVENUE)


def top_by_revenue(df: DataFrame, name: str, k: int) -> DataFrame:
    """The k rows with the highest revenue, ties by ``name`` ascending, NULL last."""
    return df.orderBy(F.desc(REVENUE), F.asc_nulls_last(name)).limit(k)


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue customer names with their share of the top-k total."""
    top = top_by_revenue(revenue_by_customer(summary), "Client", k)
    # At most k rows remain, so these windows run over a bounded input.
    order = Window.orderBy(F.desc(REVENUE), F.asc_nulls_last("Client"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "Client", REVENUE,
        safe_ratio(F.col(REVENUE), F.sum(REVENUE).over(Window.partitionBy())).alias("share"))


def best_customer(summary: DataFrame) -> DataFrame:
    """The customer name with the highest revenue; no row for an empty summary."""
    return top_by_revenue(revenue_by_customer(summary), "Client", 1)


def best_country(summary: DataFrame) -> DataFrame:
    """The country with the highest revenue; no row for an empty summary."""
    return top_by_revenue(revenue_by(summary, "Pays"), "Pays", 1)


def latest_summary_rows(summary: DataFrame, n: int = 1000) -> DataFrame:
    """The first n summary rows, newest period first, with a total tie-break."""
    return summary.orderBy(*summary_order(summary)).limit(n)


def preview_summary(summary: DataFrame, rows: int = 10, columns: int = 6) -> DataFrame:
    """The leading rows and columns of the ordered summary, numbered from 1."""
    order = summary_order(summary)
    head = summary.orderBy(*order).limit(rows)
    kept = summary.columns[:columns]
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       *kept)


def _best(level: Column, name: str) -> Column:
    """The name with the highest revenue among rows of one grouping level; ties go to the
    smallest name, NULL last."""
    ranking = F.struct((-F.col("_ca")).alias("r"), F.col(name).isNull().alias("n"),
                       F.col(name).alias("v"))
    return F.min_by(F.col(name), F.when(level, ranking))


def report_headline(summary: DataFrame) -> DataFrame:
    """One row: summary_rows, total_ca, total_commandes, moyenne_panier, best_customer and
    best_country, from a single grouping-sets pass over the summary (no join)."""
    per = summary.groupingSets([["Client"], ["Pays"]], "Client", "Pays").agg(
        F.sum(REVENUE).alias("_ca"), F.count(F.lit(1)).alias("_rows"),
        F.sum("NombreCommandes").alias("_orders"), F.grouping("Pays").alias("_by_client"))
    by_client = F.col("_by_client") == 1
    head = per.agg(
        F.coalesce(F.sum(F.when(by_client, F.col("_rows"))), F.lit(0)).cast("bigint").alias("summary_rows"),
        F.coalesce(F.sum(F.when(by_client, F.col("_ca"))), F.lit(0)).cast(BIG_MONEY).alias("total_ca"),
        F.coalesce(F.sum(F.when(by_client, F.col("_orders"))), F.lit(0)).cast("bigint").alias("total_commandes"),
        _best(by_client, "Client").alias("best_customer"),
        _best(~by_client, "Pays").alias("best_country"),
    )
    return head.select("summary_rows", "total_ca", "total_commandes",
                       safe_ratio(F.col("total_ca"), F.col("total_commandes"), 0.0).alias("moyenne_panier"),
                       "best_customer", "best_country")


def real_average_basket(star: DataFrame, kpis: DataFrame) -> DataFrame:
    """The basket over real distinct orders next to the report's basket.

    Both inputs reduce to one row, so they are put side by side by a join on a constant
    key of a one-row table."""
    real = star.agg(F.count_distinct("OrderID").cast("bigint").alias("orders"),
                    F.coalesce(F.sum("MontantVente"), F.lit(0)).cast("decimal(29,4)").alias("revenue"))
    real = real.withColumn("avg_basket", safe_ratio(F.col("revenue"), F.col("orders"), 0.0))
    report = kpis.select(F.col("total_commandes").alias("report_orders"),
                         F.col("moyenne_panier").alias("report_basket"))
    return (real.withColumn("_k", F.lit(1))
            .join(F.broadcast(report.withColumn("_k", F.lit(1))), "_k")
            .select("orders", "revenue", "avg_basket", "report_orders", "report_basket"))

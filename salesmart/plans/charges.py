"""Amounts of the fact put on a comparable footing: spread charges, euros, valid list prices.

``fact`` is fact lines (``plans.warehouse.stage_fact_ventes`` or the loaded Fact_Ventes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import date_of_key, small_integer
from ..schemas import MONEY

EURO = "EUR"


def _money(value: Column) -> Column:
    return F.round(value, 4).cast(MONEY)


def freight_by_product(fact: DataFrame) -> DataFrame:
    """Revenue of each product with the freight and freight tax that its lines cause.

    The fact repeats an order's charges on every line. Here they count once per order and are spread
    over its lines by their amounts, or evenly where the amounts add up to 0. Over all products they
    add up to the charges of all orders. NULL charges count as 0.
    """
    order = Window.partitionBy("OrderID")
    amount, total = F.coalesce("MontantVente", F.lit(0)).cast("double"), F.sum("MontantVente").over(order)
    part = F.when(F.coalesce(total, F.lit(0)) == 0, 1 / F.count(F.lit(1)).over(order)).otherwise(amount / total.cast("double"))
    lines = fact.select("ProductID", "MontantVente", "FraisTransport", "TaxeTransport", part.alias("part"))
    return lines.groupBy("ProductID").agg(
        F.coalesce(F.sum("MontantVente"), F.lit(0)).cast("decimal(29,4)").alias("revenue"),
        *(F.sum(F.col("part") * F.coalesce(c, F.lit(0)).cast("double")).alias(name)
          for c, name in (("FraisTransport", "freight"), ("TaxeTransport", "freight_tax"))))


def convert_to_euro(fact: DataFrame, order_currencies: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Every fact line with its amounts in euros, at the last rate published by the order day.

    Orders without a currency are in euros. Lines stay, with NULL euro amounts, when their currency
    has no rate by then or the order has no date.

    Rates are stretched over the days on which they hold, so the join needs equal keys only; its size
    follows the published period, which is short. Days after the last rate use the last one.
    """
    rates = exchange_rates.select("Currency", "RateDate", "EuroRate").distinct()
    by_date = Window.partitionBy("Currency").orderBy("RateDate")
    until = F.coalesce(F.date_sub(F.lead("RateDate").over(by_date), 1), F.col("RateDate"))
    daily = rates.withColumn("until", until).select(
        "Currency", "RateDate", "EuroRate", F.explode(F.sequence("RateDate", "until")).alias("rate_day"))
    last = rates.groupBy("Currency").agg(F.max("RateDate").alias("last_rate"))
    currencies = order_currencies.select("OrderID", "Currency").join(last, "Currency", "left")
    lines = fact.select("OrderID", "ProductID", "TempsID", "MontantVente", "FraisTransport").join(currencies, "OrderID", "left")
    lines = lines.withColumns({"Currency": F.coalesce("Currency", F.lit(EURO)),
                               # least() would skip a NULL order day.
                               "rate_day": F.when(F.col("TempsID").isNotNull(), F.least(date_of_key("TempsID"), "last_rate"))})
    priced = lines.join(daily, ["Currency", "rate_day"], "left")
    rate = F.when(F.col("Currency") == EURO, F.lit(1)).otherwise(F.col("EuroRate")).cast("decimal(19,6)")
    date_used = F.when(F.col("Currency") != EURO, F.col("RateDate"))
    return priced.select("OrderID", "ProductID", "TempsID", "MontantVente", "FraisTransport", "Currency",
                         date_used.alias("RateDate"), rate.alias("EuroRate"),
                         _money(F.col("MontantVente") * rate).alias("MontantEuro"),
                         _money(F.col("FraisTransport") * rate).alias("FraisEuro"))


def audit_charged_prices(fact: DataFrame, product_prices: DataFrame) -> DataFrame:
    """Fact lines charged at another price than the list price of their order day.

    The valid price is the product's latest one that began on or before that day. Lines whose
    product had no price yet are listed with NULLs. ``difference`` is quantity times the price
    difference, before discount: below 0 when too little was charged.

    Each price is given the day on which the next one begins, so exactly one price matches a line.
    """
    prices = product_prices.select("ProductID", F.col("ValidFrom").alias("valid_from"), F.col("UnitPrice").alias("valid_price")).distinct()
    upcoming = F.lead("valid_from").over(Window.partitionBy("ProductID").orderBy("valid_from"))
    prices = prices.withColumn("next_from", upcoming).withColumnRenamed("ProductID", "priced_product")
    lines = fact.where("TempsID is not null").select("OrderID", "ProductID", date_of_key("TempsID").alias("order_day"),
                                                     small_integer("Quantite").alias("Quantite"), "PrixUnitaire")
    valid = ((F.col("ProductID") == F.col("priced_product")) & (F.col("valid_from") <= F.col("order_day"))
             & (F.col("next_from").isNull() | (F.col("order_day") < F.col("next_from"))))
    checked = lines.join(prices, valid, "left").where(F.col("valid_price").isNull() | (F.col("valid_price") != F.col("PrixUnitaire")))
    difference = F.col("Quantite").cast("decimal(9,0)") * (F.col("PrixUnitaire") - F.col("valid_price"))
    return checked.select("OrderID", "ProductID", "order_day", "Quantite", "PrixUnitaire", "valid_from", "valid_price",
                          difference.cast("decimal(29,4)").alias("difference"))

"""How likely each customer account is to order again soon, learned from its past orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import date_literal, date_of_key
from ..session import Scratch

FEATURES = ("recency", "order_days", "last_90", "last_180", "last_365", "tenure", "overdue")
PERIODS = 4     # earlier periods to learn from


def purchase_history(star: DataFrame, starts: list[date], days: int) -> DataFrame:
    """What each account had ordered before each of several dates, and whether it ordered within
    ``days`` days from then on.

    One row per account and date, for accounts with an earlier order day. Several orders on one day
    count once. All dates are evaluated in one aggregation.
    """
    ordered = star.where("TempsID is not null").select("CustomerID", date_of_key("TempsID").alias("day")).distinct()
    start = F.explode(F.array(*[date_literal(s) for s in starts])).alias("start")
    age = F.date_diff("start", "day")
    rows = ordered.select("CustomerID", "day", start).withColumn("age", age).where(F.col("age") > -days)
    before = F.when(F.col("age") > 0, F.col("age"))
    found = rows.groupBy("CustomerID", "start").agg(
        F.min(before).alias("last"), F.max(before).alias("first"), F.count(before).alias("n"),
        *(F.count_if(F.col("age").between(1, d)).alias(f"n{d}") for d in (90, 180, 365)),
        F.bool_or(F.col("age") <= 0).alias("ordered_again")).where("n > 0")
    usual_gap = (F.col("first") - F.col("last")) / F.greatest(F.col("n") - 1, F.lit(1))
    return found.select("CustomerID", "start", "ordered_again", F.log1p("last").alias("recency"), F.log1p("n").alias("order_days"),
                        *(F.log1p(f"n{d}").alias(f"last_{d}") for d in (90, 180, 365)), F.log1p("first").alias("tenure"),
                        F.log1p(F.col("last") / (usual_gap + 1)).alias("overdue"))


def reorder_probability(star: DataFrame, cutoff: date, days: int = 90) -> DataFrame:
    """The chance that each account orders within ``days`` days from ``cutoff``, and whether it did.

    A logistic regression learns from the periods before ``cutoff``: what accounts had ordered at the
    start of each, and whether they ordered during it. Later lines never touch a probability. Where
    the past holds no example of both outcomes, every account gets the share seen, or 0.5.
    """
    starts = [cutoff - timedelta(days=days * i) for i in range(PERIODS + 1)]
    with Scratch(star.sparkSession, "reorder") as scratch:
        history = scratch.write(purchase_history(star, starts, days))
        label = F.col("ordered_again").cast("double")
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        past = assembler.transform(history.where(F.col("start") < date_literal(cutoff)).withColumn("label", label))
        now = history.where(F.col("start") == date_literal(cutoff))
        share, least, most = past.agg(F.avg("label"), F.min("label"), F.max("label")).first()
        if least == most:
            probability, scored = F.lit(0.5 if share is None else share), now
        else:
            model = LogisticRegression(regParam=1e-3, maxIter=60).fit(past.select("features", "label"))
            scored, probability = model.transform(assembler.transform(now)), vector_to_array("probability")[1]
        return scratch.write(scored.select("CustomerID", probability.alias("probability"), "ordered_again"), keep=True)

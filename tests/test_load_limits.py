"""Values outside the warehouse's ranges and lines without an order date."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_data import ORDER_DETAILS, write_edge_store
from salesmart import jobs
from salesmart.plans import analytics as A
from salesmart.streaming.fact_stream import read_stream_fact, start_fact_stream

AS_OF = datetime(2024, 6, 15, 12, 0, 0)


def test_stream_stops_at_a_large_quantity(spark, scratch):
    lines = [*ORDER_DETAILS, (1, 1, Decimal("10.0000"), 40_000, 0.0)]
    bad = write_edge_store(spark, os.path.join(scratch, "bad"), {"order_details": lines})
    fact = os.path.join(scratch, "fact")
    with pytest.raises(Exception, match="smallint range"):
        start_fact_stream(spark, bad, fact, os.path.join(scratch, "chk")).awaitTermination()
    assert read_stream_fact(spark, fact).where("Quantite < 0").count() == 0


def test_accounts_without_an_order_date(spark):
    star = spark.createDataFrame(
        [("A", 1, 20240101, Decimal("10.0000")), ("A", 2, 20240301, Decimal("10.0000")), ("B", 3, None, Decimal("50.0000"))],
        "CustomerID string, OrderID bigint, TempsID int, MontantVente decimal(19,4)").withColumn("Quantite", F.lit(1))
    scores = {r.CustomerID: (r.recency_days, r.r_score, r.f_score, r.m_score)
              for r in A.customer_rfm(star, date(2024, 3, 31)).collect()}
    assert scores["B"] == (None, None, 1, 3)
    assert scores["A"][2:] == (3, 1)
    cohorts = {tuple(r)[:4] for r in A.customer_cohort_retention(star).collect()}
    assert cohorts == {(date(2024, 1, 1), 0, 1, 1), (date(2024, 1, 1), 2, 1, 1)}


def test_report_tables_are_written(spark, scratch, monkeypatch):
    source = write_edge_store(spark, os.path.join(scratch, "src"))
    monkeypatch.setattr(jobs, "scratch_path", lambda *_: os.path.join(scratch, "dwh"))
    headline = jobs.sales_report(spark, source).collect()[0]
    years = spark.read.parquet(os.path.join(scratch, "dwh", "report", "revenue_by_category"))
    assert years.agg(F.sum("ChiffreAffaires")).first()[0] == headline.total_ca
    assert "top_customers" in os.listdir(os.path.join(scratch, "dwh", "report"))

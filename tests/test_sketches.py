"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import jobs


@pytest.fixture(scope="module")
def src(spark, sf_medium):
    return jobs.sources(spark, sf_medium)


def test_distinct_customers_within_five_percent(spark, sf_medium, src):
    est = {r.month_start: r.est_customers for r in jobs.approx_distinct_customers_by_month(spark, sf_medium).collect()}
    star = jobs.star(src)
    exact = {r.m: r.n for r in star.groupBy(F.trunc(jobs.A.order_day(), "month").alias("m"))
             .agg(F.count_distinct("CustomerID").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, sf_medium, src):
    orders = jobs.A.order_totals(src["order_details"], src["order_headers"])
    values = {}
    for r in orders.select((F.col("TempsID") / 10000).cast("int").alias("y"), "net_amount").collect():
        values.setdefault(r.y, []).append(float(r.net_amount))
    for r in jobs.approx_order_value_quantiles(spark, sf_medium).collect():
        vals = values[r.year]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_heavy_products(spark, sf_medium, src):
    got = {r.ProductID: r.est_share for r in jobs.approx_heavy_products(spark, sf_medium).collect()}
    fact = jobs.fact(src)
    total = fact.count()
    shares = {r.ProductID: r.n / total for r in fact.groupBy("ProductID").agg(F.count("*").alias("n")).collect()}
    assert all(p in got for p, s in shares.items() if s >= 0.01)
    assert all(shares[p] >= 0.009 and abs(got[p] - shares[p]) <= 0.001 for p in got)
    assert max(got.values()) > 0.05

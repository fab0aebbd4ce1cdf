"""The fact load shuffles order lines once, whichever job runs it, and matches them as a join does."""

from __future__ import annotations

import os

import pytest

from edge_data import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS, edge_sources, write_edge_store
from salesmart import jobs
from salesmart.operators.joins import join_order_lines, lines_in_order
from salesmart.session import Scratch


@pytest.mark.parametrize("name", ["load_fact_ventes", "quarantine_order_lines", "refresh_warehouse", "warehouse_readiness"])
def test_lines_are_shuffled_once(spark, scratch, monkeypatch, name):
    source, plans, write = write_edge_store(spark, os.path.join(scratch, "src")), [], Scratch.write

    def watched(self, df, keep=False):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, keep)

    monkeypatch.setattr(Scratch, "write", watched)
    getattr(jobs, name)(spark, source)
    loads = [plan for plan in plans if "order_details" in plan]
    assert loads and all(plan.count("Exchange ") == 1 for plan in loads)


@pytest.mark.parametrize("orphans", [False, True])
def test_lines_in_order_match_like_a_join(spark, orphans):
    # Made-up repeats and missing order numbers on both sides.
    lines = [*ORDER_DETAILS, ORDER_DETAILS[0], (None, *ORDER_DETAILS[0][1:])]
    headers = [*ORDER_HEADERS, ORDER_HEADERS[0], (None, *ORDER_HEADERS[0][1:])]
    src = edge_sources(spark, {"order_details": lines, "order_headers": headers})
    found = lines_in_order(src["order_details"], src["order_headers"], ("ProductID",), 3, orphans=orphans)
    expected = (src["order_details"].join(src["order_headers"], "OrderID", "left") if orphans
                else join_order_lines(src["order_details"], src["order_headers"]))
    assert sorted(map(str, found.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))


def test_star_lines_are_never_shuffled_by_customer_or_product(spark, scratch):
    source = write_edge_store(spark, os.path.join(scratch, "src"), {"customers": [*CUSTOMERS, CUSTOMERS[0]]})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = jobs.sales_star_lines(spark, source)
        plan = star._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(CustomerID" not in plan and "hashpartitioning(ProductID" not in plan
        # Customer A is stored twice, and the unknown code Z holds key 5.
        assert sorted((r.VenteID, r.Client) for r in star.collect()) == [
            (1, "Alpha"), (1, "Alpha"), (2, "Alpha"), (2, "Alpha"), (3, "Beta"), (4, "Gamma"), (6, "Alpha"), (6, "Alpha")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

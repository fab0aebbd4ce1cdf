"""Physical plans: no Python on the row path, pruned scans, no fact-sized single partition."""

from __future__ import annotations

import os

import pytest

from edge_data import CUSTOMERS, ORDER_DETAILS, ORDER_HEADERS, write_edge_store
from salesmart import jobs
from salesmart.operators import summary as S
from salesmart.operators.sequence import materialize
from salesmart.plans import analytics as A
from salesmart.plans import quality as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_sales_summary", "order_totals", "customer_rfm",
                                  "product_pairs", "revenue_cube", "top_customers_per_country"])
def test_no_python_udf(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.monthly_sales_summary(spark, sf_small))
    customers_scan = [line for line in plan.splitlines() if "customers" in line and "ReadSchema" in line]
    assert customers_scan, plan
    assert all("Fax" not in line and "Phone" not in line for line in customers_scan)


def test_fact_numbering_has_no_single_partition_window(spark, sf_small):
    # The only single-partition step allowed is over the per-partition row counts
    # (one row per range partition), never over the fact rows themselves.
    lines = _plan(jobs.load_fact_ventes(spark, sf_small)).splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "HashAggregate(keys=[_seq_pid" in lines[i + 1], "\n".join(lines[i - 2:i + 3])


def _above(plan: str, leaf: str) -> list[str]:
    """The operators above the scan whose line contains ``leaf``, from the scan upwards."""
    lines = [(min(x for x in (line.find("+-"), line.find(":-"), len(line)) if x >= 0), line) for line in plan.splitlines()]
    at = next(i for i, (_, line) in enumerate(lines) if "FileScan" in line and leaf in line)
    depth, found = lines[at][0], []
    for indent, line in reversed(lines[:at]):
        if indent < depth:
            depth = indent
            found.append(line)
    return found


@pytest.mark.parametrize("per, shuffles", [("product", 1), ("customer", 2)])
def test_lines_are_never_shuffled_by_customer_before_they_are_summed(spark, sf_small, per, shuffles):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        source = jobs.sources(spark, sf_small)
        if per == "product":
            totals = A.top_products_per_category(jobs.customer_lines(source), jobs._products(source))
        else:
            totals = jobs.star(source).groupBy("CustomerID").sum("MontantVente")
        above = _above(_plan(totals), "order_details")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    first_sum = next(i for i, line in enumerate(above) if "Aggregate" in line)
    exchanges = [line for line in above[:first_sum] if "Exchange" in line]
    assert len(exchanges) == shuffles and not any("CustomerID" in line.split("ENSURE")[0] for line in exchanges)


@pytest.mark.parametrize("name, shuffles", [("order_month_sales_summary", 3), ("monthly_sales_summary", 3),
                                            ("overall_sales_summary", 3), ("sales_kpis", 2)])
def test_distinct_orders_need_no_shuffle_of_their_own(spark, sf_small, name, shuffles):
    # Lines are shuffled by product, by order and, unless only totals are wanted, by summary group.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        above = _above(_plan(getattr(jobs, name)(spark, sf_small)), "order_details")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len([line for line in above if "Exchange hashpartitioning" in line]) == shuffles


@pytest.mark.parametrize("name", ["duplicate_order_lines", "referential_integrity_report"])
def test_lines_are_spread_by_order_before_they_are_counted(spark, sf_small, name):
    # Counted where they are scanned, almost every line would be an entry of its own in a task's memory.
    for leaf in ("order_details",) if name == "duplicate_order_lines" else ("order_details", "order_headers"):
        lines = _plan(getattr(jobs, name)(spark, sf_small)).splitlines()
        scans = [i for i, line in enumerate(lines) if "FileScan" in line and leaf in line and "ReadSchema: struct<OrderID" in line]
        assert scans
        for at in scans:
            above = next(line for line in reversed(lines[:at]) if "Exchange" in line or "Aggregate" in line)
            assert "Exchange" in above and "REPARTITION_BY_NUM" in above


@pytest.mark.parametrize("name", ["latest_summary_rows", "preview_summary"])
def test_leading_summary_rows_are_found_without_shuffling_names(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    lines = [line for line in _above(plan, "order_details") if "Aggregate" in line and "OrderID" in line]
    assert lines and not any("CompanyName" in line or "Client#" in line for line in lines)


@pytest.mark.parametrize("period", ["load", "order"])
def test_leading_summary_rows_are_those_of_the_whole_summary(spark, scratch, period):
    # Made-up namesakes, one of them without a country.
    namesakes = [("N1", *CUSTOMERS[0][1:]), ("N2", CUSTOMERS[0][1], *[None] * (len(CUSTOMERS[0]) - 2))]
    orders = [(100 + i, code, *ORDER_HEADERS[0][2:]) for i, code in enumerate(("N1", "N2", "N1"))]
    details = [(100 + i, *ORDER_DETAILS[0][1:]) for i in (0, 0, 1, 2)]
    src = jobs.sources(spark, write_edge_store(spark, os.path.join(scratch, "src"), {
        "customers": [*CUSTOMERS, *namesakes], "order_headers": [*ORDER_HEADERS, *orders], "order_details": [*ORDER_DETAILS, *details]}))
    whole = S.monthly_sales_summary(jobs.star_by_order(src), period)
    for n in (2, 100):
        found = S.latest_summary_rows(jobs._first_summary_rows(src, period, n), n)
        assert found.dtypes == whole.dtypes and found.collect() == S.latest_summary_rows(whole, n).collect()


@pytest.mark.parametrize("name, module", [("product_pairs", A), ("profile_sources", Q)])
def test_lines_are_spread_before_their_values_are_grouped(spark, sf_small, monkeypatch, name, module):
    plans = []
    monkeypatch.setattr(module, "materialize", lambda df, label: plans.append(_plan(df)) or materialize(df, label))
    getattr(jobs, name)(spark, sf_small)
    assert "REPARTITION_BY_NUM" in next(line for line in _above(plans[0], "order_details") if "Exchange" in line or "Aggregate" in line)

"""Lines of orders without a date belong to no calendar period. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from edge_data import ORDER_DETAILS, ORDER_HEADERS, write_edge_store
from salesmart import jobs

PERIODS = {"late_orders_by_month": "month_start", "approx_distinct_customers_by_month": "month_start", "weekday_revenue": "weekday",
           "approx_order_value_quantiles": "year", "revenue_by_country_year": "year", "revenue_by_category_year": "year",
           "discontinued_product_sales": "year", "streaming_daily_revenue": "order_day", "revenue_change_drivers": "year"}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    undated = (7, "A", 1, None, None, None, 1, Decimal("1.0000"))
    return write_edge_store(spark, str(tmp_path_factory.mktemp("undated")), {
        "order_headers": [*ORDER_HEADERS, undated], "order_details": [*ORDER_DETAILS, (7, 1, Decimal("9.0000"), 1, 0.0)]})


@pytest.mark.parametrize("name", PERIODS)
def test_no_row_without_a_period(spark, store, name):
    rows = getattr(jobs, name)(spark, store).collect()
    assert rows and all(r[PERIODS[name]] is not None for r in rows)


def test_drivers_add_up(spark, store):
    (row,) = jobs.revenue_change_drivers(spark, store).collect()
    # 2023: tea 50 + 90, jam 30; 2024: tea 10 and jam 0.5001, the unknown customer's tea left out.
    assert (row.year, row.previous_revenue, row.revenue) == (2024, Decimal("170.0000"), Decimal("10.5001"))
    assert row.new_products + row.lost_products == 0
    assert row.volume_effect == pytest.approx((1 - 15) * 140 / 15 + (1 - 2) * 30 / 2)
    assert row.volume_effect + row.price_effect == pytest.approx(10.5001 - 170)

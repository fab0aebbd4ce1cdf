"""A small hand-built source data set covering the edge cases of the load and the reports.

All rows are made up for the tests: the freight tax threshold (499.99, exactly 500, 750),
floored delays (one hour early), an unknown customer code, a customer with no country, a
product with no category, a dangling supplier and NULL stock, an order without lines and a
line without an order.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from salesmart.schemas import SOURCE_SCHEMAS


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


CUSTOMERS = [
    ("A", "Alpha", "Ann", "Owner", "1 Rue", "Paris", None, "75001", "France", "01", None),
    ("B", "Beta", "Bob", "Buyer", "2 St", "Boston", "MA", "02101", "USA", "02", "03"),
    ("C", "Gamma", None, None, None, None, None, None, None, None, None),
]
CATEGORIES = [(1, "Drinks", "Beverages")]
SUPPLIERS = [(1, "Supplier One", None, None, None)]
PRODUCTS = [
    (1, "Tea", 1, 1, "10 boxes", Decimal("10.0000"), 5, 0, 10, False),
    (2, "Jam", -9, None, None, Decimal("20.0000"), None, None, None, None),
]
EMPLOYEES = [
    (1, "Smith", "Sam", "Sales", "Mx.", date(1980, 1, 1), date(2010, 1, 1), "x", "Lyon", None,
     "69000", "France", "04", "12", None, "notes"),
]
SHIPPERS = [(1, "Fast Freight", "05")]
ORDER_HEADERS = [
    (1, "A", 1, ts("2023-01-05 00:00:00"), ts("2023-01-20 00:00:00"), ts("2023-01-10 00:00:00"), 1, Decimal("499.9900")),
    (2, "B", 1, ts("2023-12-31 00:00:00"), ts("2024-01-10 00:00:00"), ts("2024-01-13 00:00:00"), 1, Decimal("500.0000")),
    (3, "C", 1, ts("2024-02-29 00:00:00"), ts("2024-03-10 00:00:00"), None, 1, Decimal("750.0000")),
    (4, "Z", 1, ts("2024-03-01 00:00:00"), ts("2024-03-05 10:00:00"), ts("2024-03-05 09:00:00"), 1, Decimal("0.0000")),
    (5, "A", 1, ts("2024-03-02 00:00:00"), None, ts("2024-03-04 00:00:00"), 1, Decimal("10.0000")),
    (6, "A", 1, ts("2024-03-03 00:00:00"), None, None, 1, Decimal("5.0000")),
]
ORDER_DETAILS = [
    (1, 1, Decimal("10.0000"), 5, 0.0),
    (1, 2, Decimal("20.0000"), 2, 0.25),
    (2, 1, Decimal("10.0000"), 10, 0.10000000149011612),
    (3, 2, Decimal("1.0001"), 1, 0.5),
    (4, 1, Decimal("10.0000"), 1, 0.0),
    (5, 1, Decimal("10.0000"), 1, 0.0),
    (99, 1, Decimal("10.0000"), 1, 0.0),
]

TABLES = {
    "customers": CUSTOMERS, "categories": CATEGORIES, "suppliers": SUPPLIERS,
    "products": PRODUCTS, "employees": EMPLOYEES, "shippers": SHIPPERS,
    "order_headers": ORDER_HEADERS, "order_details": ORDER_DETAILS,
}


def edge_sources(spark, overrides: dict | None = None) -> dict:
    rows = {**TABLES, **(overrides or {})}
    return {t: spark.createDataFrame(r, SOURCE_SCHEMAS[t]) for t, r in rows.items()}


def write_edge_store(spark, folder: str, overrides: dict | None = None) -> str:
    for name, df in edge_sources(spark, overrides).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

"""Boundary cases of the fact's column expressions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.expressions import (date_key, delivery_delay, freight_tax, month_name,
                                             net_amount)


def test_expressions(spark):
    rows = [(Decimal("499.9999"), Decimal("1.0001"), 1, 0.5, datetime(2024, 3, 5, 9), datetime(2024, 3, 5, 10), 1),
            (Decimal("500.0000"), Decimal("10.0000"), 3, 0.15000000596046448, datetime(2024, 3, 5, 10), datetime(2024, 3, 4, 11), 12),
            (Decimal("500.1235"), Decimal("0.3333"), 7, 0.25, None, datetime(2024, 3, 4), None),
            (Decimal("0.0000"), Decimal("2.5000"), 2, 0.0, datetime(2024, 3, 5, 23, 59), datetime(2024, 3, 5), 13)]
    df = spark.createDataFrame(rows, "freight decimal(19,4), price decimal(19,4), qty smallint, disc double, "
                                     "shipped timestamp_ntz, required timestamp_ntz, m int")
    out = df.select(freight_tax("freight").alias("tax"), net_amount("qty", "price", "disc").alias("net"),
                    delivery_delay("shipped", "required").alias("delay"), month_name("m").alias("name"),
                    date_key(F.col("required")).alias("key")).collect()
    assert [r.tax for r in out] == [Decimal("0.0000"), Decimal("50.0000"), Decimal("50.0124"), Decimal("0.0000")]
    # 1.0001 x 0.5 = 0.50005 rounds half up; 3 x 10 x 0.85; 7 x 0.3333 x 0.75 = 1.749825.
    assert [r.net for r in out] == [Decimal("0.5001"), Decimal("25.5000"), Decimal("1.7498"), Decimal("5.0000")]
    # One hour early floors to -1, 23 hours late to 0, unknown ship date to 0.
    assert [r.delay for r in out] == [-1, 0, 0, 0]
    assert [r.name for r in out] == ["janvier", "décembre", None, None]
    assert [r.key for r in out] == [20240305, 20240304, 20240304, 20240305]

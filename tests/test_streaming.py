"""The incremental fact load equals the batch load whatever the arrival order and restarts."""

from __future__ import annotations

import os
from datetime import datetime

from edge_data import ORDER_DETAILS, ORDER_HEADERS
from salesmart.plans.warehouse import stage_fact_ventes
from salesmart.schemas import SOURCE_SCHEMAS
from salesmart.streaming import fact_stream as ST

AS_OF = datetime(2024, 6, 15, 12, 0, 0)


def _land(spark, landing, table, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append") \
        .parquet(os.path.join(landing, table))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_stream_with_late_headers_and_restarts(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    fact_path, daily_path, cust_path = f"{out}/fact", f"{out}/daily", f"{out}/customers"

    def run_all():
        ST.start_fact_stream(spark, landing, fact_path, f"{out}/ck/fact").awaitTermination()
        ST.start_daily_revenue(spark, fact_path, daily_path, f"{out}/ck/daily").awaitTermination()
        ST.start_customer_upsert(spark, fact_path, cust_path, f"{out}/ck/cust").awaitTermination()

    # Lines of orders 1 and 2 (and an orphan) arrive first; only header 2 is there yet.
    lines_first = [r for r in ORDER_DETAILS if r[0] in (1, 2, 99)]
    _land(spark, landing, "order_details", lines_first)
    _land(spark, landing, "order_headers", [h for h in ORDER_HEADERS if h[0] == 2])
    run_all()
    assert {r.OrderID for r in ST.read_stream_fact(spark, fact_path).collect()} == {2}
    # The other headers arrive, then the remaining lines, each followed by a restart.
    _land(spark, landing, "order_headers", [h for h in ORDER_HEADERS if h[0] != 2])
    run_all()
    _land(spark, landing, "order_details", [r for r in ORDER_DETAILS if r not in lines_first])
    run_all()
    run_all()   # nothing new: no duplicates

    src_lines = spark.createDataFrame(ORDER_DETAILS, SOURCE_SCHEMAS["order_details"])
    src_headers = spark.createDataFrame(ORDER_HEADERS, SOURCE_SCHEMAS["order_headers"])
    batch = stage_fact_ventes(src_lines, src_headers, AS_OF).drop("DateChargement")
    streamed = ST.read_stream_fact(spark, fact_path)
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))

    daily = {str(r.order_day): (str(r.revenue), r.lines, r.orders) for r in ST.read_daily_revenue(spark, daily_path).collect()}
    assert daily["2023-01-05"] == ("80.0000", 2, 1)
    assert len(daily) == 5
    customers = {r.CustomerID: (str(r.revenue), r.lines, r.orders) for r in ST.read_customer_totals(spark, cust_path).collect()}
    assert customers == {"A": ("90.0000", 3, 2), "B": ("90.0000", 1, 1), "C": ("0.5001", 1, 1), "Z": ("10.0000", 1, 1)}


def _run_again(query_dir):
    """Make the last micro-batch of a stopped query look unfinished, as after a crash."""
    commits = os.path.join(query_dir, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_rows_wait_in_files_and_a_replay_adds_nothing(spark, scratch):
    landing, fact_path = os.path.join(scratch, "landing"), os.path.join(scratch, "fact")
    daily_path, cust_path, progress = (os.path.join(scratch, name) for name in ("daily", "customers", "ck"))

    def run_all():
        load = ST.start_fact_stream(spark, landing, fact_path, f"{progress}/fact")
        load.awaitTermination()
        ST.start_daily_revenue(spark, fact_path, daily_path, f"{progress}/daily").awaitTermination()
        ST.start_customer_upsert(spark, fact_path, cust_path, f"{progress}/customers").awaitTermination()
        return load, [_rows(df) for df in (ST.read_stream_fact(spark, fact_path), ST.read_daily_revenue(spark, daily_path),
                                           ST.read_customer_totals(spark, cust_path))]

    _land(spark, landing, "order_details", ORDER_DETAILS)
    _land(spark, landing, "order_headers", ORDER_HEADERS)
    load, before = run_all()
    assert load.lastProgress["stateOperators"] == []
    for name in ("fact", "daily", "customers"):
        _run_again(f"{progress}/{name}")
    assert before[0] and run_all()[1] == before

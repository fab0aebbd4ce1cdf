"""Dense keys, running totals and ranks computed in parallel equal their serial definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.sequence import assign_surrogate_key, count_beyond, running_totals


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # A third of the rows share one leading key; some rows are exact repeats.
        key = 5 if i % 3 == 0 else rnd.randint(0, 400)
        rows.append((key, rnd.randint(0, 3), float(rnd.randint(0, 50))))
    rows += rows[:40]
    rows.append((None, 1, 1.0))
    return spark.createDataFrame(rows, "k int, sub int, v double")


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_key_matches_row_number(skewed, partitions):
    keyed = assign_surrogate_key(skewed.repartition(7), "id", ["k", "sub", "v"], partitions)
    got = sorted((r.k if r.k is not None else -1, r.sub, r.v, r.id) for r in keyed.collect())
    assert [g[3] for g in sorted(got, key=lambda g: g[3])] == list(range(1, skewed.count() + 1))
    w = Window.orderBy("k", "sub", "v")
    expected = skewed.withColumn("id", F.row_number().over(w))
    # Repeats may swap numbers among themselves, so compare the key ranges per value.
    def spans(rows):
        out = {}
        for k, s, v, i in rows:
            out.setdefault((k, s, v), []).append(i)
        return {key: sorted(ids) for key, ids in out.items()}
    exp = sorted((r.k if r.k is not None else -1, r.sub, r.v, r.id) for r in expected.collect())
    assert spans(got) == spans(exp)


def test_running_totals(skewed):
    out = running_totals(skewed, [F.desc("v"), F.asc("k"), F.asc("sub")], ["v"], partitions=5)
    rows = sorted(out.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    acc = 0.0
    for r in rows:
        acc += r.v
        assert r.cum_v == pytest.approx(acc)
    assert rows[-1].total_v == pytest.approx(acc)


def test_count_beyond_is_rank_minus_one(skewed):
    data = skewed.filter(F.col("k").isNotNull())
    got = count_beyond(data, "k", larger=True, name="higher")
    expected = data.withColumn("r", F.rank().over(Window.orderBy(F.desc("k"))) - 1)
    assert sorted((r.k, r.higher) for r in got.collect()) == sorted((r.k, r.r) for r in expected.collect())
    assert {r._rows for r in got.collect()} == {data.count()}

"""Reorder chances depend on earlier lines only and rank accounts by activity. All sales are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

from salesmart.plans.reorder import reorder_probability

CUTOFF = date(2024, 3, 15)


def test_learned_from_the_past_only(spark):
    rng, rows = random.Random(1), []
    for account in range(300):
        gap = 20 if account % 2 else 400
        day = CUTOFF - timedelta(days=900 - rng.randrange(gap))
        while day < CUTOFF + timedelta(days=90):
            rows.append((f"C{account:03d}", int(day.strftime("%Y%m%d"))))
            day += timedelta(days=rng.randrange(gap // 2, 2 * gap))
    schema = "CustomerID string, TempsID int"

    def chances(kept):
        return {r.CustomerID: (round(r.probability, 9), r.ordered_again)
                for r in reorder_probability(spark.createDataFrame([*kept, ("NEW", 20240401), ("C000", None)], schema), CUTOFF).collect()}

    found, past = chances(rows), chances([r for r in rows if r[1] < 20240315])
    assert {c: p for c, (p, _) in found.items()} == {c: p for c, (p, _) in past.items()} and "NEW" not in found
    assert {c for c, (_, again) in past.items() if again} <= {"C000"} and any(again for _, again in found.values())
    yes, no = ([p for p, again in found.values() if again is wanted] for wanted in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) > 0.8 * len(yes) * len(no)
    assert abs(sum(p for p, _ in found.values()) / len(found) - len(yes) / len(found)) < 0.1


def test_one_outcome_only(spark):
    rows = spark.createDataFrame([("A", 20230101)], "CustomerID string, TempsID int")
    assert [tuple(r) for r in reorder_probability(rows, CUTOFF).collect()] == [("A", 0.0, False)]

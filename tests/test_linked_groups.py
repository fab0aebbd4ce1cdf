"""Accounts are grouped through any chain of shared values. All rows are made up for the tests."""

from __future__ import annotations

import random

from salesmart.operators.linked_groups import linked_groups
from salesmart.plans.accounts import link_accounts


def _union_find(rows) -> dict[str, str]:
    parent, holder = {i: i for i, _ in rows}, {}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, value in rows:
        a, b = top(i), top(holder.setdefault(value, i) if value is not None else i)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in parent}


def test_long_chain_shared_value_and_random_links(spark):
    rng = random.Random(8)
    names = rng.sample([f"{i:04d}" for i in range(3000)], 2400)
    rows = [(names[i], f"chain{i + j}") for i in range(300) for j in (0, 1)]        # a chain in random order
    rows += [(name, "shared") for name in names[600:1400]]                          # a third of all accounts
    rows += [(rng.choice(names[1400:]), rng.choice([None, f"r{rng.randrange(900)}"])) for _ in range(1200)]
    found = linked_groups(spark.createDataFrame(rows, "id string, value string"))
    assert {r.id: r.group for r in found.collect()} == _union_find(rows)


def test_accounts(spark):
    rows = [("B", " Café Nord ", "1", None), ("C", "café nord", "2", ""), ("A", "Other", " 2", " "), ("D", "Cafe Nord", None, "1"),
            ("E", "Solo", "", None), ("F", "Solo 2", "", " ")]
    found = link_accounts(spark.createDataFrame(rows, "CustomerID string, CompanyName string, Phone string, Fax string"))
    assert sorted(map(tuple, found.collect())) == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1), ("F", "F", 1)]
    assert link_accounts(spark.createDataFrame([], "CustomerID string, CompanyName string, Phone string, Fax string")).collect() == []

"""Management chains: heads, long chains, dangling managers, cycles and team revenue."""

from __future__ import annotations

from decimal import Decimal

from salesmart.operators.hierarchy import resolve_hierarchy, team_membership
from salesmart.plans.analytics import manager_team_revenue

SCHEMA = "EmployeeID bigint, ReportsTo bigint"


def _employees(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 2), (5, 77),      # 5 names a deleted manager
            (6, 7), (7, 6), (8, 6),                            # 6 and 7 name each other; 8 leads into them
            (9, 9)]                                            # 9 names itself
    # A chain of 60 employees below employee 1.
    rows += [(100, 1)] + [(100 + i, 100 + i - 1) for i in range(1, 60)]
    return spark.createDataFrame(rows, SCHEMA)


def test_resolve_hierarchy(spark):
    got = {r.EmployeeID: r for r in resolve_hierarchy(_employees(spark)).collect()}
    assert (got[1].level, got[1].head_id, got[1].chain) == (0, 1, [1])
    assert (got[3].level, got[3].head_id, got[3].chain) == (2, 1, [3, 2, 1])
    for broken in (5, 6, 7, 8, 9):
        assert (got[broken].level, got[broken].head_id, got[broken].chain) == (None, None, None)
    deepest = got[159]
    assert deepest.level == 60 and deepest.head_id == 1
    assert deepest.chain == list(range(159, 99, -1)) + [1]


def test_team_membership_and_revenue(spark):
    employees = _employees(spark)
    team = {(r.manager, r.member) for r in team_membership(employees).collect()}
    assert {m for mgr, m in team if mgr == 2} == {2, 3, 4}
    assert {m for mgr, m in team if mgr == 6} == {6, 7, 8}
    assert {m for mgr, m in team if mgr == 7} == {6, 7, 8}
    assert {m for mgr, m in team if mgr == 5} == {5}
    fact = spark.createDataFrame(
        [(3, Decimal("10.0000")), (4, Decimal("5.0000")), (4, Decimal("1.0000")), (8, Decimal("2.0000"))],
        "EmployeeID bigint, MontantVente decimal(19,4)")
    rows = {r.EmployeeID: r for r in manager_team_revenue(team_membership(employees), employees, fact).collect()}
    assert (rows[2].team_size, rows[2].own_revenue, rows[2].team_revenue) == (3, 0, Decimal("16.0000"))
    assert rows[1].team_revenue == Decimal("16.0000")
    assert rows[1].team_size == 4 + 60
    assert (rows[7].team_size, rows[7].team_revenue) == (3, Decimal("2.0000"))
    assert rows[9].team_size == 1 and rows[9].team_revenue == 0
    assert len(rows) == employees.count()

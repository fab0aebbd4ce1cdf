"""Management hierarchy: walking ReportsTo chains with pointer doubling.

Each employee keeps the path of employees visited so far and the next employee to visit.
In every round an unfinished employee joins the state of that next employee and takes over
its path, so path lengths double: any chain is resolved in O(log depth) rounds, each one
distributed join. A walk ends at a head (ReportsTo NULL), at a manager id with no employee
row (dangling) or when it revisits an employee (a cycle). The state is written to the
shared checkpoint folder every round, so lineage stays short and a lost executor costs at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence import materialize

OPEN, HEAD, DANGLING, CYCLE = "open", "head", "dangling", "cycle"


def walk_up(employees: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per employee: EmployeeID, ReportsTo, ``visited`` (the employees met walking up, in
    order, starting with the employee itself) and ``outcome`` (head, dangling or cycle)."""
    emp = employees.select("EmployeeID", "ReportsTo")
    known = emp.select(F.col("EmployeeID").alias("_known"))
    start = emp.join(known, emp["ReportsTo"] == known["_known"], "left")
    state = start.select(
        "EmployeeID", "ReportsTo",
        F.array("EmployeeID").alias("path"),
        F.col("ReportsTo").alias("next"),
        F.when(F.col("ReportsTo").isNull(), F.lit(HEAD))
         .when(F.col("_known").isNull(), F.lit(DANGLING))
         .when(F.col("ReportsTo") == F.col("EmployeeID"), F.lit(CYCLE))
         .otherwise(F.lit(OPEN)).alias("outcome"),
    )
    state = materialize(state, "hierarchy")

    for _ in range(max_rounds):
        if state.filter(F.col("outcome") == OPEN).isEmpty():
            break
        ahead = state.select(F.col("EmployeeID").alias("next"), F.col("path").alias("a_path"),
                             F.col("next").alias("a_next"), F.col("outcome").alias("a_outcome"))
        joined = state.join(ahead, "next", "left")
        is_open = F.col("outcome") == OPEN
        merged = F.concat("path", "a_path")
        a_done = F.col("a_outcome") != OPEN
        revisits = (F.size(F.array_distinct(merged)) < F.size(merged)) | \
            F.coalesce(F.array_contains(merged, F.col("a_next")), F.lit(False))
        state = joined.select(
            "EmployeeID", "ReportsTo",
            F.when(is_open, F.array_distinct(merged)).otherwise(F.col("path")).alias("path"),
            F.when(is_open & ~a_done, F.col("a_next")).otherwise(F.col("next")).alias("next"),
            F.when(~is_open, F.col("outcome"))
             .when(a_done, F.col("a_outcome"))
             .when(revisits, F.lit(CYCLE))
             .otherwise(F.lit(OPEN)).alias("outcome"),
        )
        state = materialize(state, "hierarchy")
    else:
        raise RuntimeError(f"hierarchy not resolved in {max_rounds} rounds")
    return state.select("EmployeeID", "ReportsTo", F.col("path").alias("visited"), "outcome")


def resolve_hierarchy(employees: DataFrame) -> DataFrame:
    """Per employee: level (steps to the head), head_id and the management chain from the
    employee to its head; all three NULL when the chain is dangling or cyclic."""
    walked = walk_up(employees)
    resolved = F.col("outcome") == HEAD
    return walked.select(
        "EmployeeID", "ReportsTo",
        F.when(resolved, F.size("visited") - 1).cast("int").alias("level"),
        F.when(resolved, F.element_at("visited", -1)).cast("bigint").alias("head_id"),
        F.when(resolved, F.col("visited")).alias("chain"),
    )


def team_membership(employees: DataFrame) -> DataFrame:
    """(manager, member) pairs: a member belongs to the team of every employee its walk up
    the hierarchy passes, itself included; inside a cycle every member reaches the others."""
    walked = walk_up(employees)
    return walked.select(F.explode("visited").alias("manager"),
                         F.col("EmployeeID").alias("member")).distinct()

"""Conforming operators: renaming, NULL defaults, audit stamps, casting and load rules."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import date_literal, ntz_literal, small_integer
from ..schemas import SMALLINT_RANGE, TableSpec


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to warehouse names; unmapped columns keep their names."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs per column by a default value. Empty strings are left alone."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    if not present:
        return df
    return df.withColumns({
        name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
        for name, value in present.items()
    })


def stamp_dimension(df: DataFrame, as_of: datetime, source_system: str) -> DataFrame:
    """Add the audit columns of a dimension: DateDebut, Actif and SourceSystem."""
    return df.withColumns({
        "DateDebut": date_literal(as_of),
        "Actif": F.lit(True),
        "SourceSystem": F.lit(source_system),
    })


def stamp_fact(df: DataFrame, as_of: datetime, source_system: str) -> DataFrame:
    """Add the load time shared by every row of the run, and SourceSystem."""
    return df.withColumns({
        "DateChargement": ntz_literal(as_of),
        "SourceSystem": F.lit(source_system),
    })


def conform_schema(df: DataFrame, spec: TableSpec, null_text: str | None = None) -> DataFrame:
    """Order the columns as the table declares them and cast each to its declared type.

    ``null_text`` replaces NULL strings by a fixed text, for stores that cannot hold NULLs.
    """
    cols = []
    for c in spec.columns:
        value = small_integer(c.name) if c.ranged else F.col(c.name).cast(c.dtype)
        if null_text is not None and isinstance(c.dtype, T.StringType):
            value = F.coalesce(value, F.lit(null_text))
        cols.append(value.alias(c.name))
    return df.select(*cols)


def load_rule_checks(spec: TableSpec, df: DataFrame) -> list[tuple[str, str, Column]]:
    """The (column, rule, violation-count expression) triples of a staged table.

    width: strings longer than the declared width; range: small integers outside the
    smallint range (tested on the value before it is cast); required: NULLs.
    NULL never counts as a width or range violation.
    """
    lo, hi = SMALLINT_RANGE
    checks = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        col = F.col(c.name)
        if c.width is not None:
            checks.append((c.name, "width", F.count_if(F.char_length(col) > c.width)))
        if c.ranged:
            wide = col.cast("decimal(38,0)") if not isinstance(df.schema[c.name].dataType, T.StringType) \
                else F.try_cast(col, "decimal(38,0)")
            checks.append((c.name, "range", F.count_if((wide < lo) | (wide > hi))))
        if c.required:
            checks.append((c.name, "required", F.count_if(col.isNull())))
    return checks


def check_load_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of the load rules of one staged table.

    One row per (table_name, column_name, rule), also when the count is 0, computed in a
    single aggregation pass over the table.
    """
    checks = load_rule_checks(spec, df)
    if not checks:
        schema = "table_name string, column_name string, rule string, violations bigint"
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, (name, rule, _) in enumerate(checks)
    ])
    return (counts.select(F.inline(rows))
            .select(F.lit(spec.name).alias("table_name"), "column_name", "rule", "violations"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)

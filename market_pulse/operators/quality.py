"""Data-quality checks. Each check returns its violations or a failure count.

A declared suite is evaluated with one aggregate per table for the row
checks (not-null, range, accepted values) and one grouping per key check,
all unioned into ``(table_name, check_name, failures)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_combination(df: DataFrame, columns: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values held by more than one row, with their row count; nulls group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def unique(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Single-column uniqueness: non-null values held by more than one row."""
    return unique_combination(df.filter(F.col(column).isNotNull()), [column], count_col)


def value_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose non-null value lies outside ``[low, high]``."""
    return df.filter(_out_of_range(F.col(column), low, high))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is null."""
    return df.filter(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose non-null value is not one of ``values`` (exact, case-sensitive)."""
    return df.filter(_not_accepted(F.col(column), list(values)))


def relationship(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-null value is missing from ``parent``."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return df.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def _out_of_range(c: Column, low: float, high: float) -> Column:
    return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))


def _not_accepted(c: Column, values: list[str]) -> Column:
    return c.isNotNull() & ~c.isin(values)


@dataclass
class Check:
    """One declared check on a table."""

    kind: str  # not_null | range | accepted | unique | relationship
    columns: tuple[str, ...]
    low: float | None = None
    high: float | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None

    @property
    def name(self) -> str:
        if self.kind == "relationship":
            return f"relationship:{self.columns[0]}"
        if self.kind == "unique":
            return "unique:" + "+".join(self.columns)
        return f"{self.kind}:{self.columns[0]}"


@dataclass
class TableChecks:
    table_name: str
    checks: list[Check] = field(default_factory=list)


def row_failures(checks: Sequence[Check]) -> dict[str, Column]:
    """An aggregate for each check that looks at one row at a time, by the check's name: the number of rows that fail it."""
    found = {}
    for c in checks:
        col = F.col(c.columns[0])
        if c.kind == "not_null":
            found[c.name] = F.count_if(col.isNull())
        elif c.kind == "range":
            found[c.name] = F.count_if(_out_of_range(col, c.low, c.high))
        elif c.kind == "accepted":
            found[c.name] = F.count_if(_not_accepted(col, list(c.values)))
    return found


def evaluate(suite: Sequence[TableChecks], tables: dict[str, DataFrame]) -> DataFrame:
    """Failure counts of every check, as ``(table_name, check_name, failures)``.

    Failures: unique, key groups with over one row (nulls group together,
    a single column ignores nulls); not_null, null rows; range and accepted,
    non-null values outside; relationship, rows with a non-null value
    missing from the parent.
    """
    parts: list[DataFrame] = []
    for tc in suite:
        df = tables[tc.table_name]
        row_checks = row_failures(tc.checks)
        if row_checks:
            counts = df.agg(*[failures.alias(f"c{i}") for i, failures in enumerate(row_checks.values())])
            stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(row_checks))
            parts.append(
                counts.selectExpr(f"stack({len(row_checks)}, {stack}) as (check_name, failures)")
                .select(F.lit(tc.table_name).alias("table_name"), "check_name", F.col("failures").cast("bigint"))
            )
        for c in tc.checks:
            if c.kind == "unique":
                if len(c.columns) == 1:
                    viol = unique(df, c.columns[0])
                else:
                    viol = unique_combination(df, list(c.columns))
                failures = viol.agg(F.count(F.lit(1)).alias("failures"))
            elif c.kind == "relationship":
                viol = relationship(df, c.columns[0], tables[c.parent], c.parent_column)
                failures = viol.agg(F.count(F.lit(1)).alias("failures"))
            else:
                continue
            parts.append(
                failures.select(
                    F.lit(tc.table_name).alias("table_name"), F.lit(c.name).alias("check_name"),
                    F.col("failures").cast("bigint"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ChecksFailed(RuntimeError):
    """Raised when checks report failures; names each of them."""

    def __init__(self, failed: list[tuple[str, str, int]]):
        self.failed = failed
        names = ", ".join(f"{t}.{c} ({n})" for t, c, n in failed)
        super().__init__(f"data-quality checks failed: {names}")

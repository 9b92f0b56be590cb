"""Schema-agnostic cleaning operators over DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """A column reference that is safe for any name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_present(columns: Iterable[str]) -> Column:
    """True when none of the columns is NULL (one conjunction, pushed to the scan)."""
    tests = [qcol(c).isNotNull() for c in columns]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep the rows in which no column (or no column of ``subset``) is NULL.

    Unlike ``dropna`` this keeps NaN, and it is one filter that Catalyst can
    push into a Parquet scan as ``IsNotNull`` predicates. Applying it twice
    gives the same result.
    """
    return df.filter(all_present(list(subset) if subset is not None else df.columns))


def impute_sentinel(df: DataFrame, column: str, rule: Column, sentinel: str = "NA") -> DataFrame:
    """Replace the exact ``sentinel`` text in ``column`` by the value of ``rule``.

    The comparison is exact and case-sensitive; every other value, NULL
    included, is kept. The column keeps its position.
    """
    c = qcol(column)
    return df.withColumn(column, F.when(c == F.lit(sentinel), rule).otherwise(c))


def cast_columns(df: DataFrame, spec: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply a conversion per column in one projection; absent columns are skipped."""
    present = {c: fn(qcol(c)) for c, fn in spec.items() if c in df.columns}
    return df.withColumns(present) if present else df


def null_columns(columns: Iterable[str]) -> Column:
    """Array of the names of the NULL columns of a row, in the order given."""
    return F.filter(
        F.array(*[F.when(qcol(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )

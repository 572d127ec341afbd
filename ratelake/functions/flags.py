"""Null-safe flags and cleaning of measures.

A comparison with a missing value is false here, never null, and NaN is treated as
missing: Spark orders NaN above every number, so ``NaN >= cutoff`` would be true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, with NaN turned into null."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True when the value is null or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def code_is(c: str | Column, code: str) -> Column:
    """True exactly when the code equals ``code``; null gives false."""
    return col_of(c).eqNullSafe(F.lit(code))


def at_least(c: str | Column, cutoff: float) -> Column:
    """``c >= cutoff``, false for null or NaN."""
    c = col_of(c)
    return F.coalesce(~F.isnan(c) & (c >= F.lit(cutoff)), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))

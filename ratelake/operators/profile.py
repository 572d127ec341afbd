"""Profiles: group counts, frequencies, distinct summaries and null profiles.

Profiles keep null keys as their own groups (``groupBy`` does), unlike rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.flags import count_where, is_missing


def group_counts(df: DataFrame, keys: list[str | Column], name: str = "n") -> DataFrame:
    """Rows per key combination, nulls included as groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, column: str, name: str = "n", dropna: bool = False) -> DataFrame:
    """Frequencies of one column, most frequent first, then by value."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    return (group_counts(src, [column], name)
            .orderBy(F.desc(name), F.asc_nulls_last(column)))


def distinct_summary(df: DataFrame, label: str, entity: str, period: str | None) -> DataFrame:
    """Rows, distinct non-null entities and the period span of one source."""
    span = ([F.min(period).alias("ano_min"), F.max(period).alias("ano_max")] if period
            else [F.lit(None).cast("bigint").alias("ano_min"),
                  F.lit(None).cast("bigint").alias("ano_max")])
    return df.agg(F.lit(label).alias("fonte"), F.count(F.lit(1)).alias("linhas"),
                  F.count_distinct(entity).alias("municipios"), *span)


def null_range_profile(df: DataFrame, null_columns: dict[str, str], range_column: str,
                       range_prefix: str) -> DataFrame:
    """Row count, nulls in chosen columns, and min and max of one measure."""
    return df.agg(
        F.count(F.lit(1)).alias("linhas"),
        *[count_where(F.col(c).isNull()).alias(alias) for alias, c in null_columns.items()],
        F.min(range_column).alias(f"{range_prefix}_min"),
        F.max(range_column).alias(f"{range_prefix}_max"))


def grouped_null_profile(df: DataFrame, keys: list[str], column: str,
                         null_name: str) -> DataFrame:
    """Rows and null-or-NaN values of ``column`` per group, listed by the keys."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), count_where(is_missing(column)).alias(null_name))
            .orderBy(*[F.asc_nulls_last(k) for k in keys]))

"""Listings, top-k and trajectories.

Top-k always breaks ties on the key and puts nulls last, so results are stable.
``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k rows); the
1..k position is numbered afterwards over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: list[Column], name: str = "posicao") -> DataFrame:
    """Number rows 1..n in ``order``; meant for results already cut to a small k."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")


def preview(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """First ``n`` rows in a multi-key order, numbered."""
    top = df.orderBy(*order).limit(n)
    return numbered(top, order).select("posicao", *columns)


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The ``k`` first rows by ``order`` (measure first, then tie-breakers), numbered."""
    return preview(df, order, k, columns)


def furthest_from_target(series: DataFrame, year: int, k: int, official: Column,
                         columns: list[str]) -> DataFrame:
    """The ``k`` most negative gaps of one year among official rows that have a target."""
    rows = series.filter(official & (F.col("ano") == year) & F.col("meta_taxa").isNotNull())
    order = [F.asc_nulls_last("distancia_meta"), F.asc_nulls_last("id_municipio")]
    return top_k(rows, order, k, columns)


def top_frequent(df: DataFrame, column: str, k: int, name: str) -> DataFrame:
    """The ``k`` most frequent values of ``column``; ties go to the smaller value."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    order = [F.desc(name), F.asc_nulls_last(column)]
    return top_k(counts, order, k, [column, name])


def trajectory(series: DataFrame, ids: DataFrame, key: str, columns: list[str],
               order: list[str]) -> DataFrame:
    """Series points of chosen entities (given as a DataFrame of keys) in order."""
    return (series.join(ids.select(key).distinct(), key, "left_semi")
            .select(*columns).orderBy(*order))

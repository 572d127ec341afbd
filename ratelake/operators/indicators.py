"""Weighted rates, participation metrics and the official-plus-estimate series.

Every rate is computed from additive partial sums (rows, present rows, sum of
weight x success, sum of weight). Grouping the microdata is then one shuffle after a
map-side partial aggregation, which also absorbs a very large entity: each task sends
at most one partial row per key. Coarser grains (state, region) roll the entity sums
up after a join at entity grain, so the microdata itself is never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.flags import count_where
from ratelake.functions.rates import rate_from_sums, share, weighted_sums

SUM_COLUMNS = ("alunos_total", "alunos_presentes", "soma_peso_sucesso", "soma_peso")


def rate_sums(df: DataFrame, keys: list[str], weight: str, success: Column,
              present: Column | None = None) -> DataFrame:
    """Per group: rows, present rows (if ``present`` is given) and the two weighted sums."""
    aggs = [F.count(F.lit(1)).alias("alunos_total")]
    if present is not None:
        aggs.append(count_where(present).alias("alunos_presentes"))
    aggs += weighted_sums(weight, success)
    return df.groupBy(*keys).agg(*aggs)


def rollup_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Add partial sums up to coarser ``keys``; null weighted sums stay null when all are null."""
    present = [c for c in SUM_COLUMNS if c in sums.columns]
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in present])


def metrics_from_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Recomputed rate, unweighted participation and participation-adjusted rate."""
    rate = rate_from_sums("soma_peso_sucesso", "soma_peso")
    participation = share("alunos_presentes", "alunos_total")
    return sums.select(
        *keys, "alunos_total", "alunos_presentes",
        rate.alias("taxa_oficial_calculada"),
        participation.alias("percentual_participacao"),
        (rate * participation / F.lit(100.0)).alias("taxa_ajustada"))


def participation_metrics(students: DataFrame, keys: list[str], weight: str = "peso_aluno",
                          success: Column | None = None,
                          present: Column | None = None) -> DataFrame:
    """Per group: students, present students, weighted rate, participation, adjusted rate.

    Multiplying every weight by one positive constant leaves all outputs unchanged.
    """
    success = success if success is not None else F.col("alfabetizado").eqNullSafe("1")
    present = present if present is not None else F.col("presente")
    return metrics_from_sums(rate_sums(students, keys, weight, success, present), keys)


def overall_weighted_rate(events: DataFrame, weight: str, success: Column,
                          subset: Column | None = None, suffix: str = "") -> list[Column]:
    """Aggregates for one ungrouped rate (optionally over a subset): a ratio of sums."""
    keep = subset if subset is not None else F.lit(True)
    w = F.when(keep, F.col(weight))
    sws = F.sum(F.when(keep & w.isNotNull(), F.when(success, w).otherwise(0.0)))
    return [count_where(keep).alias(f"eventos{suffix}"),
            rate_from_sums(sws, F.sum(w)).alias(f"taxa{suffix}")]


def attach_metrics(official: DataFrame, metrics: DataFrame, keys: list[str],
                   columns: list[str]) -> DataFrame:
    """Left join metrics to official rows; the published rate is never replaced.

    Metrics grouped by exactly ``keys`` are unique by construction, so the join cannot
    multiply rows.
    """
    return official.join(metrics.select(*keys, *columns), keys, "left")


def supersede(estimates: DataFrame, official: DataFrame, keys: list[str]) -> DataFrame:
    """Estimates of a period and entity for which no official row exists yet."""
    return estimates.join(official.select(*keys).distinct(), keys, "left_anti")


def series_union(official: DataFrame, estimates: DataFrame) -> DataFrame:
    """Stack official and estimated rows by name, null-filling each side's missing columns."""
    return official.unionByName(estimates, allowMissingColumns=True)

"""Versioned targets: the current vintage, attaching targets to results, gaps and verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.flags import count_where
from ratelake.functions.rates import share
from ratelake.operators.checks import Check, many_to_one


def latest_vintage(targets: DataFrame, vintage: str = "ano_referencia") -> DataFrame:
    """Rows of the table-wide greatest vintage; no per-entity fallback to older vintages.

    The maximum is a one-row side, so the semi join is a broadcast hash join and the
    targets are scanned without a shuffle.
    """
    newest = targets.agg(F.max(vintage).alias("__newest"))
    return targets.join(F.broadcast(newest), F.col(vintage) == F.col("__newest"),
                        "left_semi")


def target_lookup(current: DataFrame, keys: list[str], period: str = "ano",
                  target_period: str = "ano_meta", target: str = "meta_taxa") -> DataFrame:
    """Current targets keyed like the facts: keys, period and target."""
    return current.select(*keys, F.col(target_period).alias(period), F.col(target).alias(target))


def target_check(facts: DataFrame, current: DataFrame, keys: list[str], period: str = "ano",
                 target_period: str = "ano_meta", name: str = "targets") -> Check:
    """Rule: at most one current target per key and period used by some fact."""
    right = target_lookup(current, keys, period, target_period)
    return many_to_one(facts, right, [*keys, period], name=name)


def attach_target(facts: DataFrame, current: DataFrame, keys: list[str], period: str = "ano",
                  target_period: str = "ano_meta", target: str = "meta_taxa") -> DataFrame:
    """Left join the current target of each fact on its keys and period = target period.

    Jobs run :func:`target_check` first: two current rows for one key and period would
    make the target ambiguous and multiply the fact.
    """
    right = target_lookup(current, keys, period, target_period, target)
    return facts.join(right, [*keys, period], "left")


def gap_and_verdict(df: DataFrame, rate: str = "taxa", target: str = "meta_taxa",
                    decided: Column | None = None) -> DataFrame:
    """``distancia_meta = rate - target``; ``atingiu_meta = rate >= target`` where ``decided``.

    The verdict is null when either value is missing: an unknown rate is not a miss.
    """
    verdict = F.col(rate) >= F.col(target)
    if decided is not None:
        verdict = F.when(decided, verdict)
    return df.withColumns({"distancia_meta": F.col(rate) - F.col(target),
                           "atingiu_meta": verdict})


def on_track(estimates: DataFrame, min_events: int, events: str = "alunos_no_fluxo",
             rate: str = "taxa_estimada", target: str = "meta_taxa") -> DataFrame:
    """Estimates backed by at least ``min_events`` events and with a target, flagged on track."""
    kept = estimates.filter((F.col(events) >= min_events) & F.col(target).isNotNull())
    return kept.withColumn("no_rumo", F.coalesce(F.col(rate) >= F.col(target), F.lit(False)))


def missing_target_diagnosis(results: DataFrame, targets: DataFrame, key: str,
                             target: str = "meta_taxa") -> DataFrame:
    """Results lacking a target, flagged by whether the entity appears in any vintage at all."""
    lacking = results.filter(F.col(target).isNull())
    known = targets.select(key).distinct().withColumn("em_alguma_safra", F.lit(True))
    return (lacking.join(known, key, "left")
            .withColumn("em_alguma_safra", F.coalesce("em_alguma_safra", F.lit(False))))


def target_coverage(df: DataFrame, keys: list[str], target: str = "meta_taxa") -> DataFrame:
    """Rows against rows carrying a target, per group."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("linhas"), F.count(target).alias("com_meta"))
            .withColumn("percentual", share("com_meta", "linhas")))


def attainment_summary(series: DataFrame, year: int, official: Column) -> DataFrame:
    """For one year: results with a target, how many met it, missed it, and the share met."""
    rows = series.filter(official & (F.col("ano") == year) & F.col("meta_taxa").isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("com_meta"),
                   count_where(F.col("atingiu_meta")).alias("atingiram"))
    return agg.select(
        F.lit(year).cast("bigint").alias("ano"), "com_meta", "atingiram",
        (F.col("com_meta") - F.col("atingiram")).alias("nao_atingiram"),
        share("atingiram", "com_meta").alias("percentual_atingiram"))

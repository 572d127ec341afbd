"""Queries over the indicator series: rankings, coverage, verdicts and trajectories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.operators import checks, profile, ranking, targets
from ratelake.plans.indicator import Indicator

RANKING_YEAR = 2024
RANKING_K = 10
TRAJECTORY_K = 3
# Points between the recomputed rate and the adjusted one from which the measurement is in doubt.
MEASUREMENT_GAP = 10.0


def _official() -> Column:
    return F.col("origem") == C.ORIGIN_OFFICIAL


def furthest_from_target(spark: SparkSession, folder: str, year: int = RANKING_YEAR,
                         k: int = RANKING_K) -> DataFrame:
    """The k official results of a year furthest below their current target."""
    cols = ["id_municipio", "nome", "sigla_uf", "taxa", "meta_taxa", "distancia_meta",
            "percentual_participacao"]
    return ranking.furthest_from_target(Indicator(spark, folder).series, year, k, _official(), cols)


def attainment_summary(spark: SparkSession, folder: str, year: int = RANKING_YEAR) -> DataFrame:
    """Official results of a year with a target: met, missed and the share met."""
    return targets.attainment_summary(Indicator(spark, folder).series, year, _official())


def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows against rows with a target, per year and origin."""
    return targets.target_coverage(Indicator(spark, folder).series, ["ano", "origem"])


def series_origin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows per year and origin."""
    return profile.group_counts(Indicator(spark, folder).series, ["ano", "origem"])


def verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows per year and verdict, the undecided (null) verdict as its own group."""
    return profile.group_counts(Indicator(spark, folder).series, ["ano", "atingiu_meta"])


def entity_trajectory(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """Series points of chosen municipalities in year order, with provenance and target.

    Without ``ids`` (a DataFrame with ``id_municipio``), follows the municipalities that
    are furthest below target in the ranking year.
    """
    ind = Indicator(spark, folder)
    if ids is None:
        ids = furthest_from_target(spark, folder, k=TRAJECTORY_K).select("id_municipio")
    cols = ["id_municipio", "ano", "origem", "taxa", "meta_taxa", "distancia_meta", "atingiu_meta"]
    return ranking.trajectory(ind.series, ids, "id_municipio", cols, ["id_municipio", "ano", "origem"])


def priority_quadrants(spark: SparkSession, folder: str, year: int = RANKING_YEAR,
                       measurement_gap: float = MEASUREMENT_GAP) -> DataFrame:
    """Municipalities below target split into learning and measurement problems.

    ``perda_participacao`` is how much of the recomputed rate is lost to absence
    (recomputed rate minus adjusted rate), which measures how uncertain the result is.
    Below-target municipalities where it reaches ``measurement_gap`` points are measurement
    problems; the others, with most students assessed, are learning problems.
    """
    ind = Indicator(spark, folder)
    below = ind.series.filter(_official() & (F.col("ano") == year) & (F.col("distancia_meta") < 0))
    metrics = ind.metrics.select("ano", "id_municipio", "taxa_oficial_calculada")
    rows = below.join(metrics, ["ano", "id_municipio"], "left")
    loss = F.col("taxa_oficial_calculada") - F.col("taxa_ajustada")
    quadrant = (F.when(loss.isNull(), F.lit("sem_microdados"))
                .when(loss >= measurement_gap, F.lit("problema_de_medicao"))
                .otherwise(F.lit("problema_de_aprendizagem")))
    return rows.select("ano", "id_municipio", "nome", "sigla_uf", "taxa", "meta_taxa",
                       "distancia_meta", "percentual_participacao", "taxa_ajustada",
                       loss.alias("perda_participacao"), quadrant.alias("quadrante"))


def row_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Approved + quarantined = input, and series = official + kept estimates, in one row."""
    ind = Indicator(spark, folder)
    official = ind.official_public().select("ano", "id_municipio")
    kept = ind.estimates.join(official.distinct(), ["ano", "id_municipio"], "left_anti")
    parts = {"entrada": ind.table("alunos"), "aprovados": ind.approved,
             "quarentena": ind.quarantined, "oficiais": official, "estimativas": kept,
             "serie": ind.series}
    ok = ((F.col("aprovados") + F.col("quarentena") == F.col("entrada"))
          & (F.col("serie") == F.col("oficiais") + F.col("estimativas")))
    return checks.counts_frame(parts).select(*parts, ok.alias("ok"))

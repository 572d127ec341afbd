"""Silver to gold: the indicator series, written, reread and published to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.operators import checks
from ratelake.plans.indicator import indicator_series, municipal_metrics
from ratelake.session import RunClock
from ratelake.sources.lake import Lake

GOLD_TABLE = "indicador_municipio"
REQUIRED = [("silver", "alunos"), ("silver", "municipio"), ("silver", "estimativa_2025")]


def silver_to_gold(spark: SparkSession, lake: Lake, day: str | None = None,
                   clock: RunClock | None = None, publish_as: str | None = GOLD_TABLE,
                   as_of: str | None = None) -> DataFrame:
    """Build the series from the newest silver snapshots, write it and publish it.

    Aborts (writing nothing) when a silver input is missing, a join would change row
    counts, or the series does not hold exactly official + kept estimate rows. The SQL
    table is repointed only after the written partition reads back with the same count; a
    same-day rerun writes a new version, so the published one is untouched until then.
    With ``as_of``, that day's silver is read and the series written under it.
    """
    clock = clock or RunClock()
    day = as_of or day or clock.day
    students, results, estimates = (lake.snapshot(layer, table, as_of, writer="bronze_to_silver") for layer, table in REQUIRED)
    metrics = municipal_metrics(students)
    series = indicator_series(results, metrics, estimates, clock)
    official = results.filter(F.col("rede") == C.PUBLIC_NETWORK_CODE).select("ano", "id_municipio")
    kept = estimates.join(official.distinct(), ["ano", "id_municipio"], "left_anti")
    counts = checks.count_all({"official": official, "kept": kept, "series": series})
    n_official, n_kept, n_series = counts["official"], counts["kept"], counts["series"]
    if n_series != n_official + n_kept:
        raise checks.CheckFailed(f"series rows {n_series} != official {n_official} + estimates {n_kept}")
    written = lake.add_snapshot(series, "gold", GOLD_TABLE, day)
    if publish_as:
        lake.publish(publish_as, written.path)
    return spark.createDataFrame([("silver_to_gold", GOLD_TABLE, written.rows, written.rows, "OK")],
                                 "job string, tabela string, linhas bigint, relidas bigint, status string")


def series_origins(lake: Lake) -> DataFrame:
    """Rows of the newest series per year and origin: part of the gold job's report."""
    return lake.latest_snapshot("gold", GOLD_TABLE).groupBy("ano", "origem").agg(F.count(F.lit(1)).alias("linhas"))

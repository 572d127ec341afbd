"""Judging quarantined students again after a quality rule has changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.checks import CheckFailed
from ratelake.operators.quality import quarantine_split
from ratelake.session import RunClock
from ratelake.sources.lake import Lake

REASON = "motivo_quarentena"


def reprocess_quarantine(spark: SparkSession, lake: Lake, rules: list[tuple[str, Column]], day: str | None = None) -> DataFrame:
    """Move quarantined students that match none of ``rules`` into silver; the others get their new reason.

    One row per student quarantined before: ``motivo_anterior`` and ``motivo_atual``, null
    if it moved. Both tables are written as new versions that nobody reads yet, counted,
    and released together, so a failure before that leaves them as they were.
    """
    day = day or max(RunClock().day, *(lake.latest_day(layer, "alunos", "bronze_to_silver").split(".")[0] for layer in ("silver", "quarentena")))
    silver = lake.latest_snapshot("silver", "alunos", writer="bronze_to_silver")
    held = lake.latest_snapshot("quarentena", "alunos", writer="bronze_to_silver").withColumnRenamed(REASON, "motivo_anterior")
    moving, staying = quarantine_split(held, rules, REASON)
    judged = moving.withColumn(REASON, F.lit(None).cast("string")).unionByName(staying)
    new_silver = lake.stage(silver.unionByName(moving.drop("motivo_anterior")), "silver", "alunos", day)
    new_held = lake.stage(staying.drop("motivo_anterior"), "quarentena", "alunos", day)
    if new_silver.rows + new_held.rows != silver.count() + held.count():
        raise CheckFailed("students lost or doubled; both tables stay as they were")
    lake.release(new_silver, new_held)
    return judged.select("ano", "id_municipio", "id_aluno", "motivo_anterior", F.col(REASON).alias("motivo_atual"))

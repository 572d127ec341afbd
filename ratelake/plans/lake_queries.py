"""Queries that run the lake jobs end to end in a fresh folder below ``spark.checkpoint.dir``.

Sources are snapshotted to bronze, the message backlog is drained by the stream
consumer, silver and gold are built, checked, written, reread and published.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratelake import config as C
from ratelake.jobs.bronze import JobResult, batch_to_bronze as run_batch_to_bronze, load_sources
from ratelake.jobs.gold import GOLD_TABLE, silver_to_gold as run_silver_to_gold
from ratelake.jobs.requarantine import reprocess_quarantine
from ratelake.jobs.silver import bronze_to_silver as run_bronze_to_silver
from ratelake.plans.indicator import quarantine_rules
from ratelake.session import RunClock, fresh_folder
from ratelake.sources import inventory
from ratelake.operators.checks import CheckFailed
from ratelake.sources.lake import Lake, data_files
from ratelake.sources.tables import stream_path
from ratelake.streaming.ingest import Consumer

INVENTORY_TABLES = list(C.ALL_SOURCE_TABLES)
# Silver tables that the gold layer builds on.
EXPECTED_TABLES = ["alunos", "municipio", "estimativa_2025", "metas_brasil", "metas_uf", "metas_municipio"]


@dataclass
class PipelineRun:
    lake: Lake
    bronze: JobResult
    silver: DataFrame | None = None
    gold: DataFrame | None = None
    consumer: Consumer | None = None


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, fresh_folder(spark, "lake"))


def drain_messages(spark: SparkSession, folder: str, lake: Lake) -> Consumer:
    """Run the stream consumer over the message table of ``folder`` into the lake's bronze."""
    consumer = Consumer(spark, stream_path(folder, C.MESSAGES_TABLE), lake.table_path("bronze", C.EVENT_LOG_TABLE),
                        f"{lake.root}/_checkpoints/stream_to_bronze")
    consumer.drain()
    return consumer


def run_pipeline(spark: SparkSession, folder: str, until: str = "gold",
                 clock: RunClock | None = None, sources: dict | None = None) -> PipelineRun:
    """Source -> bronze (batch and stream) -> silver -> gold, in a fresh lake; ``sources`` replace tables of the folder."""
    clock = clock or RunClock()
    lake = new_lake(spark)
    run = PipelineRun(lake, run_batch_to_bronze(spark, lake, {**load_sources(spark, folder), **(sources or {})}, clock=clock))
    fail_on_divergence(run.bronze.report.collect(), "reconciliacao")
    if until == "bronze":
        return run
    run.consumer = drain_messages(spark, folder, lake)
    run.silver = timed_report(lambda: run_bronze_to_silver(spark, lake, run.consumer.log, clock=clock), lake)
    if until == "silver":
        return run
    run.gold = timed_report(lambda: run_silver_to_gold(spark, lake, clock=clock), lake)
    return run


def fail_on_divergence(rows: list, status: str) -> None:
    """End the run as failed, with the whole report, if a table's counts diverged."""
    if any(r[status] != "OK" for r in rows):
        raise CheckFailed("diverging tables: " + "; ".join(str(r.asDict()) for r in rows))


def timed_report(job, lake: Lake) -> DataFrame:
    """A job's per-table report with the job's seconds (shared evenly) and bytes on storage."""
    start = time.time()
    report = job()
    rows = report.collect()
    fail_on_divergence(rows, "status")
    seconds = (time.time() - start) / max(len(rows), 1)
    out = []
    for r in rows:
        layer = "gold" if r["job"] == "silver_to_gold" else "silver"
        table = r["tabela"]
        if table == "quarentena_alunos":
            layer, table = "quarentena", "alunos"
        day_path = lake.partition_path(layer, table, lake.latest_day(layer, table, r["job"]))
        size = sum(n for _, n in data_files(lake.spark, day_path))
        out.append((*r, seconds, size))
    return lake.spark.createDataFrame(
        out, "job string, tabela string, linhas bigint, relidas bigint, status string, "
             "segundos double, bytes bigint")


def batch_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the eight source tables into bronze; rows written against a fresh source count."""
    return run_pipeline(spark, folder, until="bronze").bronze.report


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven silver tables from bronze and the event log; rows written per table."""
    report = run_pipeline(spark, folder, until="silver").silver
    return report.select("tabela", "linhas")


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write, reread and publish the indicator series; the gold rows read back."""
    run = run_pipeline(spark, folder)
    return run.lake.latest_snapshot("gold", GOLD_TABLE)


def publish_indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published SQL table ``indicador_municipio`` after a full run."""
    run_pipeline(spark, folder)
    return spark.table(GOLD_TABLE)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered table of the silver and gold jobs: rows, rows reread, status, time, bytes."""
    run = run_pipeline(spark, folder)
    return run.silver.unionByName(run.gold)


def expected_inventory_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the silver job reported for what gold needs against the newest silver snapshots, counted anew."""
    run = run_pipeline(spark, folder, until="silver")
    reported = {r["tabela"]: r["linhas"] for r in run.silver.collect()}
    return check_inventory(spark, run.lake, "silver", {t: reported[t] for t in EXPECTED_TABLES})


def check_inventory(spark: SparkSession, lake: Lake, layer: str, expected: dict[str, int]) -> DataFrame:
    """Per expected table: expected rows, rows of its newest snapshot (null if none), ok."""
    rows = []
    for table, n in expected.items():
        days = lake.complete_days(layer, table)
        found = (spark.read.parquet(lake.partition_path(layer, table, days[-1])).count()
                 if days else None)
        rows.append((table, n, found, found == n))
    return spark.createDataFrame(rows, "tabela string, esperado bigint, encontrado bigint, ok boolean")


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and storage size of every source table, largest first."""
    return inventory.table_inventory(spark, folder, INVENTORY_TABLES)


def schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name and type of every column of every source table."""
    return inventory.schema_catalog(spark, folder, INVENTORY_TABLES)


def csv_footprint_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated CSV size of the microdata against its Parquet size."""
    return inventory.csv_footprint(spark, folder, "alunos")


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined students judged again once being present without a score is allowed."""
    lake = run_pipeline(spark, folder, until="silver").lake
    rules = [rule for rule in quarantine_rules() if rule[0] != C.REASON_PRESENT_NO_SCORE]
    return reprocess_quarantine(spark, lake, rules)

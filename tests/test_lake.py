"""Dated snapshots: same-day reruns, empty reruns, newest complete partition, publishing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ratelake.jobs.bronze import batch_to_bronze
from ratelake.sources.lake import Lake, SnapshotMissing


def small(spark, n):
    return spark.range(n).select(F.col("id").alias("ano"), F.lit("x").alias("v"))


def test_same_day_rerun_replaces_and_other_days_stay(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    batch_to_bronze(spark, lake, {"t": small(spark, 5)}, day="2026-01-01")
    batch_to_bronze(spark, lake, {"t": small(spark, 3)}, day="2026-01-02")
    result = batch_to_bronze(spark, lake, {"t": small(spark, 0)}, day="2026-01-02")
    assert result.ok
    assert lake.dated_snapshot("bronze", "t", "2026-01-01").count() == 5
    assert lake.dated_snapshot("bronze", "t", "2026-01-02").count() == 0
    inv = {(r["tabela"], str(r["data"])): (r["linhas"], r["arquivos_completos"])
           for r in lake.snapshot_inventory("bronze", ["t"]).collect()}
    assert inv == {("t", "2026-01-01"): (5, 1), ("t", "2026-01-02"): (0, 1)}


def test_lineage_and_reconciliation(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    result = batch_to_bronze(spark, lake, {"t": small(spark, 4)}, day="2026-01-01")
    row = result.report.first()
    assert (row["tabela"], row["linhas"], row["fonte"], row["reconciliacao"]) == ("t", 4, 4, "OK")
    snap = lake.dated_snapshot("bronze", "t", "2026-01-01")
    assert {"_ingestion_timestamp", "_source"} <= set(snap.columns)
    assert snap.select("_ingestion_timestamp").distinct().count() == 1


def test_divergence_fails_the_run(spark):
    lake, reads = Lake(spark, tempfile.mkdtemp(prefix="run-")), iter([small(spark, 4), small(spark, 5)])
    result = batch_to_bronze(spark, lake, {"t": lambda: next(reads)}, day="2026-01-01")
    assert not result.ok and result.report.first()["reconciliacao"] == "DIVERGIU"


def test_latest_skips_incomplete_and_missing_fails(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    with pytest.raises(SnapshotMissing, match="batch_to_bronze"):
        lake.latest_snapshot("bronze", "t", writer="batch_to_bronze")
    batch_to_bronze(spark, lake, {"t": small(spark, 5)}, day="2026-01-01")
    batch_to_bronze(spark, lake, {"t": small(spark, 2)}, day="2026-01-02")
    (small(spark, 9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(lake.partition_path("bronze", "t", "2026-01-03")))
    assert lake.latest_snapshot("bronze", "t", ["ano"]).count() == 2
    with pytest.raises(SnapshotMissing):
        lake.dated_snapshot("bronze", "t", "2026-01-03")


def test_publish_repoints_without_copying(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    first = lake.write_snapshot(small(spark, 3), "gold", "g", "2026-01-01")
    lake.publish("ratelake_test_published", first.path)
    assert spark.table("ratelake_test_published").count() == 3
    second = lake.write_snapshot(small(spark, 7), "gold", "g", "2026-01-02")
    lake.publish("ratelake_test_published", second.path)
    assert spark.table("ratelake_test_published").count() == 7


def test_job_runner_loads_bronze(spark, sf0001):
    from ratelake.jobs.__main__ import main
    root = tempfile.mkdtemp(prefix="run-")
    assert main(["batch_to_bronze", "--sources", sf0001, "--lake", root, "--day", "2026-02-01"]) == 0
    lake = Lake(spark, root)
    assert lake.complete_days("bronze", "alunos") == ["2026-02-01"]


def test_partition_inventory_sizes(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    lake.write_snapshot(small(spark, 6).repartition(3), "bronze", "t", "2026-01-01")
    row = lake.partition_inventory("bronze", ["t"]).first()
    assert row["linhas"] == 6 and row["arquivos"] >= 1 and row["bytes"] > 0 and row["arquivos_completos"] == 1


def test_jobs_require_their_inputs(spark, sf0001):
    from ratelake.jobs.gold import silver_to_gold
    from ratelake.jobs.silver import bronze_to_silver
    from ratelake.jobs.bronze import load_sources
    from ratelake.streaming.ingest import EventLog
    root = tempfile.mkdtemp(prefix="run-")
    lake = Lake(spark, root)
    with pytest.raises(SnapshotMissing, match="bronze_to_silver"):
        silver_to_gold(spark, lake)
    with pytest.raises(SnapshotMissing, match="batch_to_bronze"):
        bronze_to_silver(spark, lake, EventLog(spark, f"{root}/log"))
    batch_to_bronze(spark, lake, load_sources(spark, sf0001), day="2026-01-01")
    with pytest.raises(FileNotFoundError, match="stream_to_bronze"):
        bronze_to_silver(spark, lake, EventLog(spark, f"{root}/log"))
    assert not lake.complete_days("silver", "alunos")


def test_failed_input_check_writes_nothing(spark, sf0001):
    from ratelake import config as C
    from ratelake.jobs.bronze import load_sources
    from ratelake.jobs.silver import bronze_to_silver
    from ratelake.operators.checks import CheckFailed
    from ratelake.streaming.ingest import Consumer
    root = tempfile.mkdtemp(prefix="run-")
    lake = Lake(spark, root)
    sources = load_sources(spark, sf0001)
    sources["diretorio_municipio"] = sources["diretorio_municipio"]().unionByName(sources["diretorio_municipio"]())
    batch_to_bronze(spark, lake, sources, day="2026-01-01")
    consumer = Consumer(spark, sf0001, f"{root}/log", f"{root}/ck", pattern=f"{C.MESSAGES_TABLE}.parquet")
    consumer.drain()
    with pytest.raises(CheckFailed, match="directory"):
        bronze_to_silver(spark, lake, consumer.log, day="2026-01-01")
    for table in ("alunos", "municipio", "estimativa_2025"):
        assert not lake.complete_days("silver", table)

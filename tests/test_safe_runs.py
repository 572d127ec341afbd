"""Broken inputs, second streams and failed rereads must not damage what is already there."""

import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from ratelake.operators import checks
from ratelake.sources.lake import Lake, SnapshotDiverged
from ratelake.streaming.ingest import Consumer

PAYLOAD = ('{"id_evento": "%s", "schema_version": 1, "event_time": "2025-08-01T00:00:00Z", "id_municipio": "1", '
           '"rede": "3", "id_aluno": "9", "proficiencia": 750.0, "peso_aluno": 1.0}')  # made up for the test


def messages(spark, folder, *ids):
    rows = [(n, (PAYLOAD % i).encode()) for n, i in enumerate(ids)]
    (spark.createDataFrame(rows, "id_mensagem long, payload binary")
     .selectExpr("id_mensagem", "timestamp'2025-08-01' as publicado_em", "'1' as chave_ordenacao", "payload")
     .write.parquet(folder))


def test_many_harmless_findings_do_not_hide_a_real_one(spark):
    facts = spark.createDataFrame([(1,)], "k int")
    unused = spark.createDataFrame([(n,) for n in range(100, 125)] * 2, "k int")
    used = spark.createDataFrame([(1,), (1,)], "k int")
    with pytest.raises(checks.CheckFailed, match="second"):
        checks.run_checks([checks.many_to_one(facts, unused, ["k"], name="first"),
                           checks.many_to_one(facts, used, ["k"], name="second")])


def test_second_stream_keeps_the_events_of_the_first(spark):
    root = tempfile.mkdtemp(prefix="run-")
    messages(spark, f"{root}/a", "A", "B")
    messages(spark, f"{root}/b", "B", "Z")
    Consumer(spark, f"{root}/a", f"{root}/log", f"{root}/first").drain()
    second = Consumer(spark, f"{root}/b", f"{root}/log", f"{root}/second")
    counters = second.drain()
    assert sorted(r["id_evento"] for r in second.log.accepted().collect()) == ["A", "B", "Z"]
    assert (counters.validos, counters.duplicados) == (1, 1)


def test_failed_reread_leaves_the_published_version(spark, monkeypatch):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    first = lake.add_snapshot(spark.range(3), "gold", "t", "2026-03-01")
    with monkeypatch.context() as patch:
        patch.setattr(Lake, "reread_count", lambda self, written: -1)
        with pytest.raises(SnapshotDiverged):
            lake.add_snapshot(spark.range(9), "gold", "t", "2026-03-01")
    assert spark.read.parquet(first.path).count() == 3
    assert lake.latest_snapshot("gold", "t").count() == 3
    lake.add_snapshot(spark.range(5), "gold", "t", "2026-03-01")
    assert lake.dated_snapshot("gold", "t", "2026-03-01").count() == 5
    assert spark.read.parquet(first.path).count() == 3


def test_job_runner_starts_from_another_folder():
    script = Path(__file__).parent.parent / "lake_job.py"
    done = subprocess.run([sys.executable, script, "--help"], cwd=tempfile.mkdtemp(prefix="run-"), capture_output=True, text=True)
    assert done.returncode == 0 and "silver_to_gold" in done.stdout

"""Merging the event log's files and recovering dead letters, on event messages made up for the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ratelake.streaming import upkeep
from ratelake.streaming.ingest import MESSAGE_SCHEMA, ROUTE_ACCEPTED, Consumer

EVENT = ('{{"id_evento": "{}", "schema_version": {}, "event_time": "2025-09-01T00:00:00Z", "id_municipio": "1", '
         '"rede": "3", "id_aluno": "x", "proficiencia": {}, "peso_aluno": {}}}')


def deliver(spark, folder, events, first=1):
    """Write one file of messages; each becomes a micro-batch of its own."""
    rows = [(first + i, "1", EVENT.format(*e).encode() if isinstance(e, tuple) else e) for i, e in enumerate(events)]
    df = spark.createDataFrame(rows, "id_mensagem bigint, chave_ordenacao string, payload binary")
    df = df.withColumn("publicado_em", F.timestamp_seconds(F.col("id_mensagem") + 1_750_000_000))
    df.select(*MESSAGE_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def lake(spark):
    root = tempfile.mkdtemp(prefix="run-")
    return lambda **options: Consumer(spark, f"{root}/in", f"{root}/log", f"{root}/ck", files_per_batch=1, **options)


def everything(log):
    return sorted(map(tuple, log.accepted().collect()))


def files(log):
    return {r[0]: r[1] for r in log.rows(ROUTE_ACCEPTED).groupBy("data_processamento")
            .agg(F.count_distinct("_metadata.file_path")).collect()}


def test_compaction_keeps_rows_and_ids(spark, lake):
    for start in (1, 11, 21):
        deliver(spark, lake().source, [(f"e{start + i}", 1, 700 + i, 1) for i in range(4)] + [b"no event"], start)
    lake(day="2026-01-01").drain()
    deliver(spark, lake().source, [("later", 1, 800, 1)], 50)
    log = lake(day="2026-01-02").log
    lake(day="2026-01-02").drain()
    before, dead = everything(log), log.dead_letters().count()
    assert max(files(log).values()) >= 3 and len(before) == 13
    several = sum(n > 1 for n in files(log).values())
    assert upkeep.compact(log) == several
    assert everything(log) == before and log.dead_letters().count() == dead == 3
    assert set(files(log).values()) == {1} and upkeep.compact(log) == 0
    deliver(spark, lake().source, [("e1", 1, 1, 1), ("later", 1, 1, 1), ("new", 1, 1, 1)], 60)
    again = lake(day="2026-01-01").drain()
    assert (again.validos, again.duplicados) == (1, 2)
    upkeep.compact(log)
    assert [r for r in everything(log) if r[0] != "new"] == before


def test_compaction_joins_whole_files(spark, lake):
    for start in range(1, 50, 10):
        deliver(spark, lake().source, [(f"{start}-{i}", 1, 700, 1) for i in range(8)], start)
    lake(day="2026-01-01").drain()
    log = lake().log
    before = everything(log)
    places = lambda: dict(log.rows(ROUTE_ACCEPTED).select("id_evento", "_metadata.file_path").collect())
    old = places()
    assert upkeep.compact(log, file_bytes=1) == 1 and everything(log) == before
    # Events are not dealt anew over the merged files: those of one old file stay together.
    new = places()
    assert len({(old[i], new[i]) for i in old}) == len(set(old.values())) > len(set(new.values()))


def test_stopped_compaction_changes_nothing(spark, lake, monkeypatch):
    for start in (1, 11):
        deliver(spark, lake().source, [(f"e{start}", 1, 700, 1)], start)
    lake(day="2026-01-01").drain()
    log = lake().log
    before, several = everything(log), files(log)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(type(log), "finish", stop)
    with pytest.raises(KeyboardInterrupt):
        upkeep.compact(log)
    monkeypatch.undo()
    assert everything(log) == before and files(log) == several and upkeep.compact(log) == 1
    assert everything(log) == before and list(files(log).values()) == [1]


def test_redrive_recovers_each_event_once(spark, lake):
    deliver(spark, lake().source, [("a", 1, 700, 1), ("b", 1, '"751.2"', '"1e0"'), ("b", '"1"', 1, 1), ("a", '"1"', 1, 1),
                                   ("c", 1, '"1,04"', 1), ("d", 1, '" 1"', 1), ("e", '"2"', 1, 1), b'{"id_evento": \xff'])
    deliver(spark, lake().source, [("f", 1, "true", 1), ("g", '"1.0"', 5, 1)], 100)
    lake().drain()
    log = lake().log
    kept = everything(log)
    letters = {bytes(r[0]): r[1] for r in log.dead_letters().collect()}
    recovered = {r["id_evento"]: (r["schema_version"], r["proficiencia"], r["peso_aluno"]) for r in upkeep.redrive(log).collect()}
    assert recovered == {"b": (1, 751.2, 1.0), "g": (1, 5.0, 1.0)}
    assert set(kept) < set(everything(log)) and len(everything(log)) == 3
    left = {bytes(r[0]): r[1] for r in log.dead_letters().collect()}
    assert left.items() < letters.items() and len(left) == 5
    assert upkeep.redrive(log).isEmpty() and len(everything(log)) == 3
    deliver(spark, lake().source, [("b", 1, 1, 1), ("h", 1, 1, 1)], 200)
    assert lake().drain().duplicados == 1

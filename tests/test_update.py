"""Updating the indicator series gives what the full job gives, from the changed municipalities alone."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ratelake.jobs import update
from ratelake.jobs.bronze import batch_to_bronze, load_sources
from ratelake.jobs.gold import GOLD_TABLE, silver_to_gold
from ratelake.jobs.refresh import event_log
from ratelake.jobs.silver import bronze_to_silver
from ratelake.plans.indicator import SERIES_COLUMNS, Indicator
from ratelake.sources.lake import Lake
from ratelake.sources.tables import read_table
from ratelake.streaming.ingest import Consumer
from tests.helpers import assert_same_rows

DAYS = ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04"]


def test_changed_places(spark):
    schema = "id_municipio string, a int, b int"
    old = spark.createDataFrame([("same", 1, 2), ("same", 3, 4), ("moved", None, 1), ("gone", 1, 1), ("fewer", 1, 1), ("fewer", 1, 1), ("value", 1, 1)], schema)
    new = spark.createDataFrame([("same", 3, 4), ("same", 1, 2), ("moved", 1, None), ("new", 1, 1), ("fewer", 1, 1), ("value", 1, 2)], schema)
    assert {r[0] for r in update.changed_places(old, new).collect()} == {"moved", "gone", "new", "fewer", "value"}
    assert update.changed_places(old, old).isEmpty()


@pytest.mark.parametrize("relabelled", [False, True])
def test_update_equals_the_full_job(spark, sf0001, monkeypatch, relabelled):
    root = tempfile.mkdtemp(prefix="run-")
    lake, sources = Lake(spark, root), load_sources(spark, sf0001)
    messages = read_table(spark, sf0001, "mensagens_resultado_aluno")
    place = sources["alunos"]().agg(F.max("id_municipio")).first()[0]
    late = F.col("payload").cast("string").contains(place) & (F.col("id_mensagem") % 3 == 0)

    def arrive(day, some, tables):
        batch_to_bronze(spark, lake, tables, day)
        some.write.mode("append").parquet(f"{root}/in")
        Consumer(spark, f"{root}/in", event_log(lake).root, f"{root}/ck", day=day).drain()

    arrive(DAYS[0], messages.filter(~late), sources)
    bronze_to_silver(spark, lake, event_log(lake), DAYS[0])
    silver_to_gold(spark, lake, DAYS[0], publish_as=None)
    before = lake.dated_snapshot("gold", GOLD_TABLE, DAYS[0]).collect()
    some = sorted({r["id_municipio"] for r in before if r["ano"] == 2024})
    corrected, dropped = some[0], some[1]
    municipio = (sources["municipio"]().filter(F.col("id_municipio") != dropped).withColumn(
        "taxa_alfabetizacao", F.when(F.col("id_municipio") == corrected, 1.5).otherwise(F.col("taxa_alfabetizacao"))))
    changed = {**sources, "municipio": municipio}
    if relabelled:
        changed["dicionario"] = sources["dicionario"]().withColumn("valor", F.when(F.col("valor") == "Estadual", "Outra").otherwise(F.col("valor")))
    arrive(DAYS[1], messages.filter(late), changed)

    def refresh(day):
        seen = []
        with monkeypatch.context() as patch:
            given = update.Indicator
            patch.setattr(update, "Indicator", lambda *a, **k: seen.append(given(*a, **k)) or seen[-1])
            rows = update.update_series(spark, lake, event_log(lake), day, publish_as=None).collect()
        return rows, {r[0] for r in seen[-1].table("alunos").select("id_municipio").distinct().collect()}

    rows, computed = refresh(DAYS[1])
    full = Indicator(spark, "", tables={n: t() if callable(t) else t for n, t in changed.items()} | {"mensagens_resultado_aluno": messages}).series.collect()
    values = [c for c in SERIES_COLUMNS if c != "_processing_timestamp"]
    assert_same_rows(rows, full, values)
    assert_same_rows(lake.latest_snapshot("gold", GOLD_TABLE).collect(), full, values)
    assert_same_rows(lake.dated_snapshot("gold", GOLD_TABLE, DAYS[0]).collect(), before)
    stamps = {tuple(r[k] for k in update.KEY): r["_processing_timestamp"] for r in before}
    for r in rows:
        key = tuple(r[k] for k in update.KEY)
        assert (r["situacao"] == "nova") == (key not in stamps)
        assert (r["situacao"] == "igual") == (r["_processing_timestamp"] == stamps.get(key))
        if r["id_municipio"] == corrected and r["origem"] == "oficial_inep":
            assert (r["situacao"], r["taxa"]) == ("alterada", 1.5)
    everything = {r[0] for r in sources["alunos"]().select("id_municipio").distinct().collect()}
    assert computed == everything if relabelled else computed < everything
    again, _ = refresh(DAYS[2])
    assert {r["situacao"] for r in again} == {"igual"}
    assert_same_rows(again, rows, SERIES_COLUMNS)

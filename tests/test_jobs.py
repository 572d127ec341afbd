"""Whole jobs and the queries around them, on three made-up places whose results are known by hand."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.jobs.bronze import batch_to_bronze, load_sources
from ratelake.jobs.gold import GOLD_TABLE
from ratelake.jobs.refresh import DONE, FAILED, SKIPPED, full_refresh, rebuild_day
from ratelake.jobs.requarantine import reprocess_quarantine
from ratelake.operators import quality
from ratelake.plans import gold_queries, lake_queries, report_queries, stream_queries
from ratelake.plans.indicator import quarantine_rules
from ratelake.sources.lake import Lake, SnapshotMissing
from ratelake.sources.tables import stream_path
from ratelake.sources.text import DeliveryRejected, read_delivery, text_to_bronze, write_delivery
from tests.test_small_pipeline import RESULTS, tables

D1, D2 = "2026-01-01", "2026-01-02"


def write_folder(spark, results=RESULTS):
    folder = tempfile.mkdtemp(prefix="run-")
    small, events = tables(spark, results=results)
    small["uf"] = spark.createDataFrame([(2024, "AA", "2", "5", 61.0, 700.0)],
                                        "ano bigint, sigla_uf string, serie string, rede string, taxa_alfabetizacao double, media_portugues double")
    small["meta_alfabetizacao_uf"] = spark.createDataFrame([(2024, "AA", "5", 60.0)], "ano bigint, sigla_uf string, rede string, meta_alfabetizacao_2024 double")
    small["meta_alfabetizacao_brasil"] = spark.createDataFrame([(2024, "5", 60.0)], "ano bigint, rede string, meta_alfabetizacao_2024 double")
    payload = F.to_json(F.struct(*events.columns)).cast("binary")
    small[C.MESSAGES_TABLE] = events.select(F.monotonically_increasing_id().alias("id_mensagem"), F.lit("2025-09-01").cast("timestamp").alias("publicado_em"),
                                            F.col("id_municipio").alias("chave_ordenacao"), payload.alias("payload")).union(
        spark.sql("SELECT 99L, timestamp'2025-09-01', 'M1', cast('{\"broken' AS BINARY)"))
    for name, table in small.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return write_folder(spark)


@pytest.fixture(scope="module")
def refreshed(spark, folder):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    return lake, full_refresh(spark, lake, load_sources(spark, folder), stream_path(folder, C.MESSAGES_TABLE), D1)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


SERIES = ("ano", "id_municipio", "origem", "taxa", "alunos_presentes", "meta_taxa", "atingiu_meta")


def test_refresh_stops_at_the_first_failure(spark, folder, refreshed):
    lake, first = refreshed
    assert [s.status for s in first] == [DONE] * 4
    assert rows(first[2].detail, "*") == [("ausente_com_nota", 1), ("presente_sem_nota", 1)]
    assert rows(first[3].detail, "*") == [(2023, C.ORIGIN_OFFICIAL, 1), (2024, C.ORIGIN_OFFICIAL, 3), (2025, C.ORIGIN_STREAM, 1)]
    published = rows(spark.newSession().table(GOLD_TABLE), *SERIES)
    assert len(published) == 5
    sources = load_sources(spark, folder)
    sources["diretorio_municipio"] = sources["diretorio_municipio"]().union(sources["diretorio_municipio"]())
    second = full_refresh(spark, lake, sources, stream_path(folder, C.MESSAGES_TABLE), D2)
    assert [s.status for s in second] == [DONE, DONE, FAILED, SKIPPED] and "directory" in str(second[2].error)
    assert lake.complete_days("silver", "alunos") == lake.complete_days("gold", GOLD_TABLE) == [D1]
    assert rows(spark.newSession().table(GOLD_TABLE), *SERIES) == published


def test_rebuild_of_a_past_day(spark, folder):
    lake, sources = Lake(spark, tempfile.mkdtemp(prefix="run-")), load_sources(spark, folder)
    full_refresh(spark, lake, sources, stream_path(folder, C.MESSAGES_TABLE), D1)
    expected = rows(lake.latest_snapshot("gold", GOLD_TABLE), *SERIES)
    zero = {**sources, "municipio": sources["municipio"]().withColumn("taxa_alfabetizacao", F.lit(0.0))}
    full_refresh(spark, lake, zero, stream_path(folder, C.MESSAGES_TABLE), D2)
    newest = rows(spark.table(GOLD_TABLE), *SERIES)
    assert newest != expected
    for _ in range(2):
        assert rows(rebuild_day(spark, lake, D1), *SERIES) == expected
    assert rows(spark.table(GOLD_TABLE), *SERIES) == rows(lake.latest_snapshot("gold", GOLD_TABLE), *SERIES) == newest
    with pytest.raises(SnapshotMissing, match="uf on 2025-12-31"):
        rebuild_day(spark, lake, "2025-12-31")
    assert lake.complete_days("silver", "alunos") == [D1, D2]


def test_quarantine_judged_again(spark, folder):
    lake = lake_queries.run_pipeline(spark, folder, until="silver").lake
    rules = [r for r in quarantine_rules() if r[0] != C.REASON_PRESENT_NO_SCORE]
    moved = rows(reprocess_quarantine(spark, lake, rules), "id_aluno", "motivo_anterior", "motivo_atual")
    assert moved == [("a6", C.REASON_PRESENT_NO_SCORE, None), ("a7", C.REASON_ABSENT_WITH_SCORE, C.REASON_ABSENT_WITH_SCORE)]
    assert rows(lake.latest_snapshot("silver", "alunos"), "id_aluno") == [(f"a{i}",) for i in (1, 2, 3, 4, 5, 6, 8)]
    assert rows(lake.latest_snapshot("quarentena", "alunos"), "id_aluno", "motivo_quarentena") == [("a7", C.REASON_ABSENT_WITH_SCORE)]
    assert rows(reprocess_quarantine(spark, lake, rules), "id_aluno", "motivo_atual") == [("a7", C.REASON_ABSENT_WITH_SCORE)]
    assert lake.latest_snapshot("silver", "alunos").count() == 7


def test_recount_sees_rows_that_arrived_since(spark):
    folder, lake = tempfile.mkdtemp(prefix="run-"), Lake(spark, tempfile.mkdtemp(prefix="run-"))
    spark.range(5).write.parquet(f"{folder}/t.parquet")
    source = load_sources(spark, folder, ["t"])["t"]
    assert batch_to_bronze(spark, lake, {"t": source}, D1).report.first()[1:] == (5, 5, "OK")

    def growing():
        table = source()
        spark.range(3).write.mode("append").parquet(f"{folder}/t.parquet")
        return table

    result = batch_to_bronze(spark, lake, {"t": growing}, D1)
    assert not result.ok and result.report.first()[1:] == (5, 8, "DIVERGIU")


def test_text_delivery_keeps_every_value(spark):
    schema = "code string, n bigint, score double, note string"
    values = [("007", 1, 0.1 + 0.2, 'a "b", c\nd\r\ne'), ("", None, float("nan"), None), (None, -5, 1e-300, ""), (" x ", 2**62, None, "\\N é;'"), ('"', 0, 5e300, "\\")]
    table = spark.createDataFrame(values + values[:1], schema)
    path, lake = tempfile.mkdtemp(prefix="run-") + "/in", Lake(spark, tempfile.mkdtemp(prefix="run-"))
    write_delivery(table.repartition(2), path)
    write_delivery(table.select("note", "score", "code", "n").coalesce(1), path + "/more")
    text_to_bronze(spark, lake, path, "t", table.schema, "export", D1)
    loaded = lake.dated_snapshot("bronze", "t", D1)
    assert repr(rows(loaded, *table.columns)) == repr(rows(table.union(table), "*")) and loaded.drop("_ingestion_timestamp", "_source").schema == table.schema
    assert rows(loaded.select("_source").distinct(), "*") == [("export",)]
    table.selectExpr("code", "'1x' AS n", "score", "'' AS note").limit(1).write.option("header", "true").csv(path + "/wrong")
    with pytest.raises(Exception, match="n does not hold a bigint: 1x"):
        text_to_bronze(spark, lake, path, "t", table.schema, "export", D1)
    table.select("code", "n", "note").limit(1).write.option("header", "true").csv(path + "/short")
    with pytest.raises(DeliveryRejected, match="short"):
        read_delivery(spark, path, table.schema)
    assert lake.dated_snapshot("bronze", "t", D1).count() == 12


def test_text_delivery_bounds_its_files(spark):
    table, path = spark.range(10).coalesce(1), tempfile.mkdtemp(prefix="run-") + "/in"
    write_delivery(table, path, file_rows=3)
    loaded = read_delivery(spark, path, table.schema)
    assert sorted(r[0] for r in loaded.groupBy("_metadata.file_path").count().select("count").collect()) == [1, 3, 3, 3]
    assert rows(loaded, "id") == [(i,) for i in range(10)]


def test_keys_are_told_apart_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 10)
    table = spark.createDataFrame([(i % 40 or None, str(i % 2)) for i in range(95)], "a int, b string")
    dealt = quality.dealt_by_key(table, ["a", "b"])
    parts = dealt.select("*", F.spark_partition_id().alias("part"))
    assert dealt.rdd.getNumPartitions() == 10
    assert parts.distinct().count() == table.distinct().count() == 40
    assert rows(quality.key_uniqueness([("t", dealt, ["a", "b"]), ("none", table.limit(0), ["a"])]), "*") == [("none", "a", 0, 0), ("t", "a,b", 95, 40)]


def test_reports(spark, folder):
    assert rows(report_queries.orphan_audit(spark, folder), "*") == [
        ("alunos", "diretorio_municipio", 2, 0), ("eventos_aceitos", "diretorio_municipio", 1, 0),
        ("meta_alfabetizacao_municipio", "municipio", 3, 0), ("municipio", "diretorio_municipio", 3, 0)]
    assert rows(report_queries.microdata_distinct_summary(spark, folder), "*") == [("alunos", 8, 2, 2024, 2024), ("eventos_aceitos", 3, 1, None, None)]
    keys = {r["tabela"]: (r["linhas"], r["chaves_distintas"]) for r in report_queries.key_uniqueness_audit(spark, folder).collect()}
    assert keys["alunos"] == (8, 8) and keys["municipio"] == (5, 5) and keys["eventos_aceitos"] == (3, 3)
    assert dict(rows(report_queries.legitimate_null_audit(spark, folder), "*")) == {"ausentes_sem_nota": 2, "resultados_2023_sem_meta": 1, "resultados_2024_sem_meta": 1, "meta_nula_fora_rede5": 1,
                     "metas_fora_rede5": 0, "estimativas_sem_meta": 0}
    assert rows(stream_queries.dlq_inspect(spark, folder), "*") == [(C.REASON_INVALID_JSON, '{"broken')]


def test_series_queries(spark, folder):
    official = C.ORIGIN_OFFICIAL
    assert rows(gold_queries.target_coverage(spark, folder), "*") == [
        (2023, official, 1, 0, 0.0), (2024, official, 3, 2, 100 * 2 / 3), (2025, C.ORIGIN_STREAM, 1, 1, 100.0)]
    path = gold_queries.entity_trajectory(spark, folder, spark.createDataFrame([("M1",), ("M1",)], "id_municipio string"))
    assert [(r["ano"], r["taxa"], r["meta_taxa"]) for r in path.collect()] == [(2023, 60.0, None), (2024, 70.0, 70.0), (2025, 75.0, 74.0)]
    assert stream_queries.on_track_estimates(spark, folder).isEmpty()


def test_quadrants_split_by_what_absence_costs(spark):
    below = write_folder(spark, [(a, m, r, 60.0 if (a, m, r) == (2024, "M1", "5") else t) for a, m, r, t in RESULTS])
    place = lambda gap: dict(rows(gold_queries.priority_quadrants(spark, below, measurement_gap=gap), "id_municipio", "quadrante"))
    assert place(18.75) == {"M1": "problema_de_medicao", "M2": "sem_microdados"}
    assert place(18.76) == {"M1": "problema_de_aprendizagem", "M2": "sem_microdados"}

"""The stream consumer: counters, restarts, dead letters, and stream-equals-batch."""

import os
import tempfile

from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.plans.indicator import Indicator
from ratelake.sources.tables import read_table
from ratelake.streaming.estimate import RunningEstimate
from ratelake.streaming.ingest import MESSAGE_SCHEMA, Consumer
from ratelake.streaming.upkeep import compact
from tests.conftest import data_root
from tests.helpers import assert_same_rows

# Made-up event payloads for the fault batch.
_EVENT = ('{{"id_evento": "{id}", "schema_version": {v}, "event_time": "2025-09-01T00:00:00Z", '
          '"id_municipio": "1", "rede": "3", "id_aluno": "x", "proficiencia": {p}{w}}}')
FAULT_BATCH = [
    _EVENT.format(id="A", v=1, p=750, w=', "peso_aluno": 1'),
    _EVENT.format(id="B", v=1, p=700, w=', "peso_aluno": 2'),
    _EVENT.format(id="A", v=1, p=750, w=', "peso_aluno": 1'),
    _EVENT.format(id="C", v=1, p=750, w=""),
    _EVENT.format(id="D", v=1, p='"setecentos"', w=', "peso_aluno": 1'),
    _EVENT.format(id="E", v=99, p=750, w=', "peso_aluno": 1'),
    '{"id_evento": "F", "schema_ver',
]


def _write_batch(spark, folder, start_id):
    rows = [(start_id + i, f"2025-09-01 00:00:{i:02d}", "1", p.encode()) for i, p in enumerate(FAULT_BATCH)]
    df = spark.createDataFrame(rows, "id_mensagem bigint, publicado_em string, chave_ordenacao string, payload binary")
    df = df.withColumn("publicado_em", F.to_timestamp("publicado_em")).select(*MESSAGE_SCHEMA.fieldNames())
    df.coalesce(1).write.mode("append").parquet(folder)


def test_fault_batch_and_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing, log, ck = f"{root}/landing", f"{root}/log", f"{root}/ck"
    _write_batch(spark, landing, 1)
    first = Consumer(spark, landing, log, ck).drain()
    assert (first.lidos, first.validos, first.duplicados, first.malformados) == (7, 2, 1, 4)
    consumer = Consumer(spark, landing, log, ck)
    assert consumer.log.accepted().count() == 2
    dead = consumer.log.dead_letters().collect()
    assert sorted(r["motivo"] for r in dead) == sorted([
        "campos ausentes: ['peso_aluno']", "proficiencia nao numerica",
        "schema_version desconhecida: 99", "JSON invalido"])
    _write_batch(spark, landing, 100)
    second = consumer.drain()
    assert (second.lidos, second.validos, second.duplicados, second.malformados) == (7, 0, 3, 4)
    assert consumer.log.accepted().count() == 2


def test_no_file_when_nothing_is_accepted_or_rejected(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/landing")
    counters = Consumer(spark, f"{root}/landing", f"{root}/log", f"{root}/ck").drain()
    assert counters.lidos == 0
    assert not os.path.exists(f"{root}/log")


def test_stream_in_slices_equals_batch(spark):
    folder = os.path.join(data_root(), "sf0.01")
    root = tempfile.mkdtemp(prefix="run-")
    messages = read_table(spark, folder, C.MESSAGES_TABLE)
    cuts = ["2025-09-15", "2025-11-01"]
    slices = [F.col("publicado_em") < cuts[0],
              (F.col("publicado_em") >= cuts[0]) & (F.col("publicado_em") < cuts[1]),
              F.col("publicado_em") >= cuts[1]]
    for cond in slices:
        messages.filter(cond).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    ind = Indicator(spark, folder)
    running = RunningEstimate(spark, f"{root}/estimate", ind.table("diretorio_municipio"),
                              ind.student_networks, ind.table("meta_alfabetizacao_municipio"))
    consumer = Consumer(spark, f"{root}/landing", f"{root}/log", f"{root}/ck", files_per_batch=1)
    counters = consumer.drain()
    running.follow(consumer.log, files_per_batch=5)
    assert len(counters.lotes) == 3
    batch = ind.estimates
    cols = ["ano", "id_municipio", "taxa_estimada", "alunos_no_fluxo", "origem", "nome", "meta_taxa"]
    assert_same_rows(running.result().select(*cols).collect(), batch.select(*cols).collect(), cols)
    compact(consumer.log)
    running.follow(consumer.log)
    assert_same_rows(running.result().select(*cols).collect(), batch.select(*cols).collect(), cols)
    logged = consumer.log.accepted().select(*C.EVENT_FIELDS)
    assert_same_rows(logged.collect(), ind.accepted.collect(), list(C.EVENT_FIELDS))


def test_rerun_of_a_batch_replaces_its_own_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing, log, ck = f"{root}/landing", f"{root}/log", f"{root}/ck"
    _write_batch(spark, landing, 1)
    consumer = Consumer(spark, landing, log, ck)
    batch = spark.read.schema(MESSAGE_SCHEMA).parquet(landing)
    consumer.drain()
    consumer.process(batch, 0)
    assert consumer.log.accepted().count() == 2
    assert consumer.log.dead_letters().count() == 4

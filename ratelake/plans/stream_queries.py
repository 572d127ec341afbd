"""Queries over the raw message stream: verdicts, dead letters, accepted events, estimates.

Most are batch forms computed from the message table directly; ``stream_to_bronze``,
``accepted_event_log``, ``ingest_counters`` and ``running_estimate_stream`` run the real
streaming consumer into a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.operators import indicators, profile, ranking, targets, transform
from ratelake.plans import events as ev
from ratelake.plans.indicator import Indicator, event_success, event_sums
from ratelake.session import fresh_folder
from ratelake.sources.tables import read_table, stream_path
from ratelake.streaming.estimate import RunningEstimate
from ratelake.streaming.ingest import Consumer, counters_frame
from ratelake.streaming.upkeep import redrive

BUSIEST_K = 5
ON_TRACK_MIN_EVENTS = 20
PAYLOAD_PREVIEW = 70


def contract_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery with the first contract check it fails, or null when valid."""
    return ev.contract_verdicts(read_table(spark, folder, C.MESSAGES_TABLE))


def dead_letter_route(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter table after one consumer run, which writes it together with the accepted events."""
    consumer, _ = _consumer(spark, folder)
    consumer.drain()
    return consumer.log.dead_letters()


def inspect_dead_letters(dead: DataFrame) -> DataFrame:
    """Reason (or a default) and the first code points of each payload, invalid bytes replaced."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return dead.select(F.coalesce("motivo", F.lit(C.REASON_UNSET)).alias("motivo"),
                       F.substring(text, 1, PAYLOAD_PREVIEW).alias("payload_inicio"))


def dlq_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Readable listing of the dead letters."""
    return inspect_dead_letters(dead_letter_route(spark, folder))


def dlq_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per reason, most frequent first."""
    return profile.value_counts(dead_letter_route(spark, folder), "motivo")


def overall_stream_rate(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted rate over all accepted events and one over the public network."""
    ind = Indicator(spark, folder)
    rows = transform.decode(ind.accepted, ind.student_networks, "rede", "rede_nome")
    public = F.coalesce(F.col("rede_nome").isin(list(C.PUBLIC_NETWORK_LABELS)), F.lit(False))
    return rows.agg(*indicators.overall_weighted_rate(rows, "peso_aluno", event_success()),
                    *indicators.overall_weighted_rate(rows, "peso_aluno", event_success(),
                                                      public, "_publica"))


def busiest_stream_municipalities(spark: SparkSession, folder: str, k: int = BUSIEST_K) -> DataFrame:
    """The k municipalities with the most accepted events, with their directory name."""
    ind = Indicator(spark, folder)
    counts = (ind.accepted.filter(F.col("id_municipio").isNotNull())
              .groupBy("id_municipio").agg(F.count(F.lit(1)).alias("eventos")))
    top = ranking.top_k(counts, [F.desc("eventos"), F.asc("id_municipio")], k,
                        ["id_municipio", "eventos"])
    names = ind.table("diretorio_municipio").select("id_municipio", "nome")
    return (top.join(names, "id_municipio", "left")
            .select("posicao", "id_municipio", "nome", "eventos").orderBy("posicao"))


def estimate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Preliminary public-network rate per state, from events of known municipalities."""
    ind = Indicator(spark, folder)
    sums = event_sums(ind.accepted, ind.student_networks).join(
        ind.table("diretorio_municipio").select("id_municipio", "sigla_uf"), "id_municipio", "inner")
    per_state = sums.groupBy("sigla_uf").agg(
        F.sum("alunos_total").alias("eventos"), F.count(F.lit(1)).alias("municipios"),
        F.sum("soma_peso_sucesso").alias("soma_peso_sucesso"), F.sum("soma_peso").alias("soma_peso"))
    return per_state.select("sigla_uf", "eventos", "municipios",
                            F.when(F.col("soma_peso") != 0,
                                   F.lit(100.0) * F.col("soma_peso_sucesso") / F.col("soma_peso"))
                            .alias("taxa_estimada"))


def on_track_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates backed by at least 20 events and with a target, flagged on track or not."""
    est = targets.on_track(Indicator(spark, folder).estimates, ON_TRACK_MIN_EVENTS)
    return est.select("id_municipio", "nome", "sigla_uf", "alunos_no_fluxo", "taxa_estimada",
                      "meta_taxa", "no_rumo")


LATE_DAYS = 30


def stream_event_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late results arrive: per publish month, accepted events and the delay from the
    event time to the publish time of the accepted delivery.

    Quantiles are approximate (``percentile_approx``, bounded memory per month); counts are
    exact. Events whose time cannot be read count in ``eventos`` but not in the delays.
    """
    ind = Indicator(spark, folder)
    firsts = ev.first_valid(ind.classified, with_arrival=True)
    event_time = F.try_to_timestamp("event_time")
    lag_days = (F.unix_micros("publicado_em") - F.unix_micros(event_time)) / F.lit(86_400_000_000.0)
    rows = firsts.select(F.date_trunc("month", "publicado_em").cast("date").alias("mes_publicacao"),
                         lag_days.alias("atraso_dias"), F.year(event_time).alias("ano_evento"))
    return (rows.groupBy("mes_publicacao").agg(
        F.count(F.lit(1)).alias("eventos"),
        F.count("atraso_dias").alias("eventos_com_data"),
        F.percentile_approx("atraso_dias", 0.5, 10000).alias("atraso_mediano_dias"),
        F.percentile_approx("atraso_dias", 0.9, 10000).alias("atraso_p90_dias"),
        F.max("atraso_dias").alias("atraso_max_dias"),
        F.count_if(F.col("atraso_dias") > LATE_DAYS).alias("eventos_atraso_30d"),
        F.count_if(F.col("ano_evento") < C.ESTIMATE_YEAR).alias("eventos_de_anos_anteriores"))
        .orderBy("mes_publicacao"))


def _consumer(spark: SparkSession, folder: str) -> tuple[Consumer, str]:
    root = fresh_folder(spark, "stream")
    consumer = Consumer(spark, stream_path(folder, C.MESSAGES_TABLE), f"{root}/bronze/{C.EVENT_LOG_TABLE}",
                        f"{root}/_checkpoints/stream_to_bronze")
    return consumer, root


def stream_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the message backlog through the streaming consumer; the resulting event log."""
    consumer, _ = _consumer(spark, folder)
    consumer.drain()
    return consumer.log.accepted().drop(C.EVENT_LOG_PARTITION)


def accepted_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The event log read back from every committed micro-batch, with its processing date."""
    consumer, _ = _consumer(spark, folder)
    consumer.drain()
    return consumer.log.accepted()


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Read, valid, duplicate and malformed deliveries of one run from empty state."""
    consumer, _ = _consumer(spark, folder)
    return counters_frame(spark, consumer.drain())


def running_estimate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The 2025 estimate kept up to date by the stream, read once the backlog is drained."""
    ind = Indicator(spark, folder)
    root = fresh_folder(spark, "estimate")
    running = RunningEstimate(spark, root, ind.table("diretorio_municipio"),
                              ind.student_networks, ind.table("meta_alfabetizacao_municipio"))
    consumer, _ = _consumer(spark, folder)
    consumer.drain()
    running.follow(consumer.log)
    return running.result()


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Events recovered from the dead letters once numbers written as text are read as numbers."""
    consumer, _ = _consumer(spark, folder)
    consumer.drain()
    return redrive(consumer.log)

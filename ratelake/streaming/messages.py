"""Encoding table rows as contract-v1 messages, ready to publish to a broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.session import RunClock


def rows_to_messages(rows: DataFrame, clock: RunClock, seed: int = 0) -> DataFrame:
    """One JSON message per student row, keyed by municipality.

    ``id_evento`` is a fresh random UUID (stable under task retries); the score is rounded
    to 1 decimal and the weight to 4. A missing network code is sent as an empty string so
    that every message still passes the contract. Messages are globally sorted by key and
    student: each key's messages come in a stable order, and since the sort key goes down
    to the student, the range partitioner can split a very large key over several tasks.
    """
    body = F.struct(
        F.expr("uuid()").alias("id_evento"),
        F.lit(C.EVENT_SCHEMA_VERSION).alias("schema_version"),
        F.lit(clock.iso()).alias("event_time"),
        F.col("id_municipio").cast("string").alias("id_municipio"),
        F.coalesce(F.col("rede").cast("string"), F.lit("")).alias("rede"),
        F.col("id_aluno").cast("string").alias("id_aluno"),
        F.round("proficiencia", 1).alias("proficiencia"),
        F.round("peso_aluno", 4).alias("peso_aluno"),
    )
    messages = rows.select(F.col("id_municipio").alias("chave_ordenacao"),
                           F.col("ano"), F.col("id_aluno"),
                           F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))
    return (messages.orderBy("chave_ordenacao", "ano", "id_aluno", "payload")
            .select("chave_ordenacao", "payload"))

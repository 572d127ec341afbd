"""Upkeep of the event log: merging small files, and recovering dead letters.

Both write new partitions beside the old ones and then a marker that makes readers see the
new ones instead. Stopped half-way, a job leaves the log as it was. Files that are no
longer read stay on storage; remove them by the store's own retention. Run neither job while the consumer is running.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.functions.contract import payload_text
from ratelake.operators.checks import CheckFailed
from ratelake.plans import events as ev
from ratelake.session import RunClock
from ratelake.streaming.ingest import BATCH_COLUMN, REWRITTEN, ROUTE_ACCEPTED, ROUTE_DLQ, EventLog, accept_batch

#: Bytes of a merged file.
FILE_BYTES = 128 << 20
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def contents(events: DataFrame) -> tuple:
    """Number of rows and a sum over all their values, to compare before and after."""
    values = F.xxhash64(*[c for c in events.columns if c != BATCH_COLUMN]).cast("decimal(38,0)")
    return tuple(events.agg(F.count(F.lit(1)), F.sum(values)).first())


def compact(log: EventLog, file_bytes: int = FILE_BYTES) -> int:
    """Merge the accepted events of every processing date that lies in several files; returns the dates merged.

    Rows, their processing time and date stay as they are. A date of n files gets fewer
    than n, of about ``file_bytes`` each. Rows go straight from old files to new ones, so a
    task holds none of them. The new files are read back and compared
    with the old ones before readers see them. Dead letters are untouched.
    """
    events = log.rows(ROUTE_ACCEPTED)
    files = (events.select(C.EVENT_LOG_PARTITION, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
             .distinct().groupBy(C.EVENT_LOG_PARTITION).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
             .filter("n > 1").withColumn("n", F.least(F.col("n") - 1, F.ceil(F.col("size") / file_bytes)))).drop("size").collect()
    if not files:
        return 0
    old = events.filter(F.col(C.EVENT_LOG_PARTITION).isin([r[0] for r in files]))
    label = f"{REWRITTEN}{uuid.uuid4().hex}"
    for day, n in files:
        log.write_day(events.filter(F.col(C.EVENT_LOG_PARTITION) == day).coalesce(n), ROUTE_ACCEPTED, day, label)
    if contents(old) != contents(log.stored(ROUTE_ACCEPTED).filter(F.col(BATCH_COLUMN) == label)):
        raise CheckFailed("the merged events differ from those in the log, which stays as it was")
    log.finish(label, old.withColumn("rota", F.lit(ROUTE_ACCEPTED)))
    return len(files)


def numbers_from_text(payload: Column) -> Column:
    """The payload with version, score and weight as numbers where they are strings that hold just a JSON number."""
    quoted = rf'"(schema_version|proficiencia|peso_aluno)"(\s*:\s*)"({JSON_NUMBER})"'
    return F.regexp_replace(payload_text(payload), quoted, '"$1"$2$3').cast("binary")


def redrive(log: EventLog, repair: Callable[[Column], Column] = numbers_from_text, day: str | None = None,
            versions: tuple[int, ...] = (C.EVENT_SCHEMA_VERSION,)) -> DataFrame:
    """Judge all dead letters again after ``repair``, by the contract's ``versions``, and log the events that now pass; returns those.

    In order of arrival, the first passing delivery of an id that the log does not know is
    recovered, under ``day`` (today, if not given); other passing ones are duplicates. Both leave the dead
    letters; the rest stay, bytes and reason unchanged. One marker moves all of them
    at once, so that an event is never in both tables or in neither.
    """
    clock, label = RunClock(), f"{REWRITTEN}{uuid.uuid4().hex}"
    dead = log.rows(ROUTE_DLQ)
    letters = dead.select("payload", "motivo", *ev.ARRIVAL_ORDER, C.EVENT_LOG_PARTITION, BATCH_COLUMN)
    judged = ev.classify_messages(letters.withColumnsRenamed({"payload": "original", "motivo": "motivo_original"})
                                  .withColumn("payload", repair(F.col("original"))), versions).persist()
    try:
        passing = judged.filter(F.col("motivo").isNull())
        if not passing.isEmpty():
            recovered = accept_batch(judged, log, label).withColumns({
                "_processing_timestamp": clock.timestamp(), "_source": F.lit(C.EVENT_SOURCE), "rota": F.lit(ROUTE_ACCEPTED),
                C.EVENT_LOG_PARTITION: F.lit(day or clock.day).cast("date")})
            touched = passing.select(C.EVENT_LOG_PARTITION, BATCH_COLUMN).distinct()
            staying = (judged.filter(F.col("motivo").isNotNull()).join(touched, [C.EVENT_LOG_PARTITION, BATCH_COLUMN], "left_semi")
                       .select(F.col("original").alias("payload"), F.col("motivo_original").alias("motivo"), *ev.ARRIVAL_ORDER,
                               C.EVENT_LOG_PARTITION, F.lit(ROUTE_DLQ).alias("rota")))
            log.write(recovered.unionByName(staying, allowMissingColumns=True), label)
            log.finish(label, touched.withColumn("rota", F.lit(ROUTE_DLQ)))
    finally:
        judged.unpersist()
    return log.rows(ROUTE_ACCEPTED).filter(F.col(BATCH_COLUMN) == label).select(*C.EVENT_FIELDS)

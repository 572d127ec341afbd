"""The message consumer: validate against contract v1, dead-letter, deduplicate, append.

One Structured Streaming query reads raw deliveries, and each micro-batch is handled in
``foreachBatch``:

1. every delivery is judged by its version of the contract (:mod:`ratelake.functions.contract`);
2. among valid deliveries the first of each event id, in (publish time, message id)
   order, is kept, as a grouped minimum with map-side partial aggregation;
3. ids already in the event log are dropped. The batch's ids, whose number is bounded by
   the batch's row count, are broadcast and semi-joined to the log's id column, so the log
   is scanned without a shuffle and only the few matches are joined back;
4. accepted events and dead letters are written together, in one job commit, as the
   partitions ``rota=aceito|dlq / data_processamento=<day> / lote=<stream id>-<batch id>``.

The stream id is that of the checkpoint, so streams that share a log never touch each
other's partitions. Writes replace exactly the partitions of their own batch, so a batch re-run after a
failure (Spark re-runs it with the same id and input) leaves no duplicates: it reuses the
processing day of its earlier attempt, and that attempt is ignored when looking up known
ids. Progress is committed by Spark
only after ``foreachBatch`` returns, i.e. after the write.

Jobs that rewrite the log (:mod:`ratelake.streaming.upkeep`) write their partitions under a label
of their own and then one marker, which names the partitions these stand for. Readers see
the new partitions and no longer the old ones from the moment the marker is complete.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake import config as C
from ratelake.plans import events as ev
from ratelake.session import RunClock
from ratelake.sources.lake import exists, list_dirs

MESSAGE_SCHEMA = T.StructType([
    T.StructField("id_mensagem", T.LongType()),
    T.StructField("publicado_em", T.TimestampType()),
    T.StructField("chave_ordenacao", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])
# Files per micro-batch by default: bounds what one micro-batch caches.
DEFAULT_FILES_PER_BATCH = 1000
# Largest size in bytes of the ids that are broadcast to the scan of the event log.
BROADCAST_ID_BYTES = 64 << 20
ROUTE_ACCEPTED = "aceito"
ROUTE_DLQ = "dlq"
BATCH_COLUMN = "lote"
# Beginning of the labels of partitions that stand for others.
REWRITTEN = "troca-"
LOG_SCHEMA = ("id_evento string, schema_version bigint, event_time string, id_municipio string, rede string, "
              "id_aluno string, proficiencia double, peso_aluno double, serie string, _processing_timestamp timestamp, _source string, "
              "payload binary, motivo string, publicado_em timestamp, id_mensagem bigint, "
              f"{C.EVENT_LOG_PARTITION} date, {BATCH_COLUMN} string")


@dataclass
class Counters:
    """Deliveries of one consumer run: read = valid + duplicate + malformed."""

    lidos: int = 0
    validos: int = 0
    duplicados: int = 0
    malformados: int = 0
    segundos: float = 0.0
    lotes: list = field(default_factory=list)

    def add(self, read: int, valid: int, duplicate: int, malformed: int) -> None:
        self.lidos += read
        self.validos += valid
        self.duplicados += duplicate
        self.malformados += malformed


class EventLog:
    """The bronze event log and dead-letter table below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return exists(self.spark, self.root)

    def stored(self, route: str) -> DataFrame:
        """Every row of a route on storage, with its processing date and micro-batch."""
        base = f"{self.root}/rota={route}"
        if not exists(self.spark, base):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).option("basePath", base).parquet(base)

    def rows(self, route: str) -> DataFrame:
        """Every current row of a route: without what was rewritten, and what a rewrite never finished."""
        markers = f"{self.root}/_trocas"
        done = [d for d in list_dirs(self.spark, markers) if exists(self.spark, f"{markers}/{d}/_SUCCESS")]
        label = F.col(BATCH_COLUMN)
        rows = self.stored(route).filter(~label.startswith(REWRITTEN) | label.isin(done))
        if not done:
            return rows
        gone = (self.spark.read.schema(f"rota string, {C.EVENT_LOG_PARTITION} date, {BATCH_COLUMN} string")
                .parquet(*[f"{markers}/{d}" for d in done]).filter(F.col("rota") == route))
        names = gone.select(F.concat_ws("/", C.EVENT_LOG_PARTITION, BATCH_COLUMN)).collect()
        return rows.filter(~F.concat_ws("/", C.EVENT_LOG_PARTITION, BATCH_COLUMN).isin([r[0] for r in names]))

    def write(self, rows: DataFrame, label: str) -> None:
        """Write rows with their ``rota`` and processing date as partitions of ``label``, replacing those of the same name."""
        (rows.withColumn(BATCH_COLUMN, F.lit(label)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("rota", C.EVENT_LOG_PARTITION, BATCH_COLUMN).parquet(self.root))

    def write_day(self, rows: DataFrame, route: str, day: date, label: str) -> None:
        """Write rows of one route and processing date as the partition ``label``, as they come and unsorted."""
        (rows.drop(C.EVENT_LOG_PARTITION, BATCH_COLUMN)
         .write.parquet(f"{self.root}/rota={route}/{C.EVENT_LOG_PARTITION}={day}/{BATCH_COLUMN}={label}"))

    def finish(self, label: str, replaced: DataFrame) -> None:
        """Complete a rewrite: from here on readers see ``label`` and no longer the partitions ``replaced`` names."""
        (replaced.select("rota", C.EVENT_LOG_PARTITION, BATCH_COLUMN).distinct().coalesce(1)
         .write.parquet(f"{self.root}/_trocas/{label}"))

    def accepted(self, writer: str = "stream_to_bronze", until: str | None = None,
                 added: tuple[str, ...] = ()) -> DataFrame:
        """Every accepted event of every committed micro-batch, with its processing date (``until`` a day, if given).

        ``added`` names fields of later contract versions to return too; they are null in events that lack them.
        """
        if not exists(self.spark, f"{self.root}/rota={ROUTE_ACCEPTED}"):
            raise FileNotFoundError(f"the event log holds no file; run {writer} first")
        df = self.rows(ROUTE_ACCEPTED)
        if until:
            df = df.filter(F.col(C.EVENT_LOG_PARTITION) <= F.lit(until).cast("date"))
        return df.select(*C.EVENT_FIELDS, *added, "_processing_timestamp", "_source", C.EVENT_LOG_PARTITION)

    def dead_letters(self) -> DataFrame:
        """Original bytes and reason of every dead letter (reading consumes nothing)."""
        return self.rows(ROUTE_DLQ).select("payload", "motivo")

    def day_of_batch(self, batch: str) -> str | None:
        """Processing day of an earlier attempt of a micro-batch, if it left partitions."""
        prefix = f"{C.EVENT_LOG_PARTITION}="
        for route in (ROUTE_ACCEPTED, ROUTE_DLQ):
            base = f"{self.root}/rota={route}"
            for d in list_dirs(self.spark, base):
                if d.startswith(prefix) and exists(self.spark, f"{base}/{d}/{BATCH_COLUMN}={batch}"):
                    return d[len(prefix):]
        return None

    def known_ids(self, exclude_batch: str) -> DataFrame | None:
        """Ids accepted by earlier micro-batches (not by an earlier attempt of this one)."""
        if not exists(self.spark, f"{self.root}/rota={ROUTE_ACCEPTED}"):
            return None
        return self.rows(ROUTE_ACCEPTED).filter(F.col(BATCH_COLUMN) != exclude_batch).select("id_evento")


def accept_batch(classified: DataFrame, log: EventLog, batch: str, id_bytes: int | None = None) -> DataFrame:
    """The events of one micro-batch that are accepted: first valid copy, id not yet logged.

    ``id_bytes`` is the size of the batch's ids; up to :data:`BROADCAST_ID_BYTES` they are
    broadcast, so the log's id column is filtered on every task without shuffling the
    log. Larger batches fall back to a shuffled join.
    """
    firsts = ev.first_valid(classified)
    known = log.known_ids(batch)
    if known is None:
        return firsts
    ids = firsts.select("id_evento")
    if id_bytes is not None and id_bytes <= BROADCAST_ID_BYTES:
        ids = F.broadcast(ids)
    seen = known.join(ids, "id_evento", "left_semi").distinct()
    return firsts.join(seen, "id_evento", "left_anti")


class Consumer:
    """Drains a folder of raw message files into the event log, keeping its state.

    ``source`` is a folder of Parquet files of (id_mensagem, publicado_em,
    chave_ordenacao, payload); ``pattern`` selects file names within it. The stream's
    checkpoint and the event log survive restarts: a later run resumes where the last
    committed micro-batch ended, and ids accepted before stay accepted, with no expiry.
    Events are logged under ``day``, today if not given. Events of any of the contract's
    ``versions`` are accepted; a consumer that knows more of them goes on from the same state.
    """

    def __init__(self, spark: SparkSession, source: str, log_root: str, checkpoint: str,
                 pattern: str | None = None, files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
                 day: str | None = None, versions: tuple[int, ...] = (C.EVENT_SCHEMA_VERSION,)):
        self.spark = spark
        self.source, self.pattern = source, pattern
        self.log = EventLog(spark, log_root)
        self.checkpoint = checkpoint
        self.files_per_batch = files_per_batch
        self.day, self.versions = day, versions
        self.counters = Counters()

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        if self.pattern:
            reader = reader.option("pathGlobFilter", self.pattern)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(self.files_per_batch))
        return reader.parquet(self.source).select(*MESSAGE_SCHEMA.fieldNames())

    @cached_property
    def stream_id(self) -> str:
        """The id that Spark gave the stream when its checkpoint was new."""
        return json.loads(self.spark.read.text(f"{self.checkpoint}/metadata").first()[0])["id"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clock, label = RunClock(), f"{self.stream_id}-{batch_id}"
        classified = ev.classify_messages(batch, self.versions).persist()
        try:
            tally = classified.agg(F.count(F.lit(1)).alias("lidos"),
                                   F.count_if(F.col("motivo").isNotNull()).alias("malformados"),
                                   F.sum(F.octet_length("id_evento")).alias("bytes")).first()
            read, malformed = int(tally["lidos"]), int(tally["malformados"])
            if read == 0:
                return
            accepted = accept_batch(classified, self.log, label, tally["bytes"] or 0).persist()
            n_accepted = accepted.count()
            stamped = accepted.withColumns({
                "_processing_timestamp": clock.timestamp(), "_source": F.lit(C.EVENT_SOURCE)})
            out = stamped.withColumn("rota", F.lit(ROUTE_ACCEPTED)).unionByName(
                ev.dead_letters(classified, with_arrival=True).withColumn("rota", F.lit(ROUTE_DLQ)),
                allowMissingColumns=True)
            day = self.log.day_of_batch(label) or self.day or clock.day
            if n_accepted + malformed > 0:
                self.log.write(out.withColumn(C.EVENT_LOG_PARTITION, F.lit(day)), label)
            accepted.unpersist()
            valid = read - malformed
            self.counters.add(read, n_accepted, valid - n_accepted, malformed)
            self.counters.lotes.append(batch_id)
        finally:
            classified.unpersist()

    def drain(self) -> Counters:
        """Process everything pending, then stop (``availableNow``)."""
        start = time.time()
        query = (self.stream().writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.counters.segundos = time.time() - start
        return self.counters


def counters_frame(spark: SparkSession, counters: Counters, throughput: bool = True) -> DataFrame:
    """One row of run counters."""
    row = [counters.lidos, counters.validos, counters.duplicados, counters.malformados]
    schema = "lidos bigint, validos bigint, duplicados bigint, malformados bigint"
    if throughput:
        row.append(counters.lidos / counters.segundos if counters.segundos > 0 else None)
        schema += ", eventos_por_segundo double"
    return spark.createDataFrame([tuple(row)], schema)

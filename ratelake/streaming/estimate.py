"""The running estimate: a streaming aggregation over the event log.

Spark keeps the sums per municipality, and the ids they hold, in its state store. After each
micro-batch the whole estimate is written anew with current names and targets. An event
counts once even if the log shows it again, after a repeated micro-batch or a merge of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators.checks import run_checks
from ratelake.plans.indicator import estimate_checks, estimate_from_sums, event_sums
from ratelake.session import RunClock
from ratelake.streaming.ingest import LOG_SCHEMA, ROUTE_ACCEPTED, EventLog

RESULT_COLUMNS = ["ano", "id_municipio", "taxa_estimada", "alunos_no_fluxo", "origem", "nome",
                  "sigla_uf", "nome_uf", "nome_regiao", "meta_taxa"]


class RunningEstimate:
    """Keeps the estimate below ``root`` up to date with the event log, across restarts."""

    def __init__(self, spark: SparkSession, root: str, directory: DataFrame,
                 student_networks: DataFrame, wide_targets: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.directory, self.networks, self.targets = directory, student_networks, wide_targets

    def publish(self, sums: DataFrame, _batch: int) -> None:
        """Replace the estimate by that of the sums so far."""
        run_checks(estimate_checks(sums.select("id_municipio"), self.directory, self.targets))
        result = estimate_from_sums(sums, self.directory, self.targets, RunClock())
        result.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/resultado")

    def follow(self, log: EventLog, files_per_batch: int = 1000) -> None:
        """Take in what was logged since the last call, then stop."""
        events = (self.spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch))
                  .parquet(f"{log.root}/rota={ROUTE_ACCEPTED}").dropDuplicates(["id_evento"]))
        (event_sums(events, self.networks).writeStream.outputMode("complete").foreachBatch(self.publish)
         .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/resultado")

"""Bronze to silver: seven tables from the newest snapshots and the event log.

Every input check runs before anything is written; then each table is written as a
snapshot partition of the run date and read back to compare counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.operators import checks
from ratelake.jobs.bronze import in_parallel
from ratelake.plans.indicator import Indicator, silver_targets
from ratelake.session import RunClock
from ratelake.sources.lake import Lake
from ratelake.streaming.ingest import EventLog

SILVER_TABLES = ["alunos", "quarentena_alunos", "municipio", "metas_municipio", "metas_uf",
                 "metas_brasil", "estimativa_2025"]
LINEAGE = ["_ingestion_timestamp", "_source"]


def bronze_inputs(lake: Lake, day: str | None = None) -> dict[str, DataFrame]:
    """Bronze snapshot of each batch table, of ``day`` or the newest, without lineage columns."""
    out = {}
    for t in C.BATCH_TABLES:
        df = lake.snapshot("bronze", t, day, writer="batch_to_bronze")
        out[t] = df.drop(*[c for c in LINEAGE if c in df.columns])
    return out


def build_silver(spark: SparkSession, lake: Lake, event_log: EventLog,
                 clock: RunClock, as_of: str | None = None) -> tuple[dict[str, DataFrame], Indicator]:
    """Silver plans from bronze, after every input check has passed."""
    tables = bronze_inputs(lake, as_of)
    events = event_log.accepted(writer="stream_to_bronze", until=as_of)
    ind = Indicator(spark, "", clock, guard=True, tables=tables,
                    accepted=events.select(*C.EVENT_FIELDS))
    checks.run_checks([checks.Check("event ids repeated in the event log",
                                    checks.repeated_keys(events.select("id_evento"), ["id_evento"])),
                       *ind.input_checks()])
    ind.mark_verified()
    approved, quarantined = ind.students
    counts = checks.count_all({"entrada": tables["alunos"], "aprovados": approved,
                               "quarentena": quarantined})
    if counts["aprovados"] + counts["quarentena"] != counts["entrada"]:
        raise checks.CheckFailed(f"approved + quarantined != input: {counts}")
    plans = {
        "alunos": approved,
        "quarentena_alunos": quarantined,
        "municipio": ind.results,
        "metas_municipio": silver_targets(tables["meta_alfabetizacao_municipio"], ["id_municipio"], clock),
        "metas_uf": silver_targets(tables["meta_alfabetizacao_uf"], ["sigla_uf"], clock),
        "metas_brasil": silver_targets(tables["meta_alfabetizacao_brasil"], [], clock),
        "estimativa_2025": ind.estimates,
    }
    return plans, ind


def write_layer(spark: SparkSession, lake: Lake, plans: dict[str, DataFrame], layer: str,
                day: str, job: str) -> DataFrame:
    """Write each plan as a snapshot (concurrently), reread them all (one counting job) and
    report rows written against rows reread."""
    def write(table: str):
        return lake.write_snapshot(plans[table], layer if table != "quarentena_alunos" else "quarentena",
                                   table if table != "quarentena_alunos" else "alunos", day)

    written = in_parallel(write, list(plans))
    reread = checks.count_all({t: lake.spark.read.parquet(w.path) for t, w in written.items()})
    rows = [(job, t, w.rows, reread[t], "OK" if reread[t] == w.rows else "DIVERGIU")
            for t, w in written.items()]
    return spark.createDataFrame(rows, "job string, tabela string, linhas bigint, relidas bigint, status string")


def bronze_to_silver(spark: SparkSession, lake: Lake, event_log: EventLog,
                     day: str | None = None, clock: RunClock | None = None, as_of: str | None = None) -> DataFrame:
    """Run the silver job; returns the per-table report (job, tabela, linhas, relidas, status).

    With ``as_of``, inputs are that day's bronze snapshots and the events logged up to it,
    and silver is written under that day; else they are the newest.
    """
    clock = clock or RunClock()
    plans, _ = build_silver(spark, lake, event_log, clock, as_of)
    return write_layer(spark, lake, plans, "silver", as_of or day or clock.day, "bronze_to_silver")


def quarantine_reasons(lake: Lake, day: str | None = None) -> DataFrame:
    """Quarantined students per reason, as the silver job left them: part of its report."""
    return lake.snapshot("quarentena", "alunos", day, writer="bronze_to_silver").groupBy("motivo_quarentena").agg(F.count(F.lit(1)).alias("linhas"))

"""Source tables to bronze: one dated snapshot per table, lineage, reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratelake import config as C
from ratelake.operators.checks import count_all
from ratelake.operators.transform import lineage_stamp
from ratelake.session import RunClock
from ratelake.sources.lake import Lake
from ratelake.sources.tables import read_source, read_table


def in_parallel(fn, items: list, workers: int = 8) -> dict:
    """``{item: fn(item)}``, submitting the independent Spark jobs from a few threads at once.

    Loads of different tables share no data, so running them concurrently lets small
    tables fill the cluster instead of waiting behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return dict(zip(items, pool.map(fn, items)))


@dataclass
class JobResult:
    report: DataFrame
    ok: bool


def batch_to_bronze(spark: SparkSession, lake: Lake, sources: dict[str, DataFrame | Callable[[], DataFrame]],
                    day: str | None = None, clock: RunClock | None = None) -> JobResult:
    """Copy each source table whole into bronze partition ``day`` and reconcile row counts.

    A source is a function that reads the table, so that the recount finds what has arrived
    since the load, or a DataFrame, whose files are fixed. Each copy adds ``_ingestion_timestamp`` (one value per run) and ``_source``. Tables are
    loaded concurrently. Rows are counted while writing and compared with a fresh count of every source after the loads
    (one Spark job for all tables). A divergence does not stop the other tables, but the
    run is reported as failed.
    """
    clock = clock or RunClock()
    day = day or clock.day
    def read(table: str) -> DataFrame:
        source = sources[table]
        return source() if callable(source) else source

    def load(table: str) -> int:
        stamped = lineage_stamp(read(table), clock.timestamp(), "_ingestion_timestamp", source=table)
        return lake.write_snapshot(stamped, "bronze", table, day).rows

    written = in_parallel(load, list(sources))
    source_counts = count_all({t: read(t) for t in sources})
    rows = [(t, written[t], source_counts[t], "OK" if written[t] == source_counts[t] else "DIVERGIU")
            for t in sources]
    report = spark.createDataFrame(rows, "tabela string, linhas bigint, fonte bigint, reconciliacao string")
    return JobResult(report, all(r[3] == "OK" for r in rows))


def load_sources(spark: SparkSession, folder: str, tables=C.BATCH_TABLES) -> dict[str, Callable[[], DataFrame]]:
    """Readers of the batch source tables in a folder of Parquet files."""
    return {t: partial(read_table, spark, folder, t) for t in tables}


def catalog_sources(spark: SparkSession, schema: str, tables=C.BATCH_TABLES) -> dict[str, Callable[[], DataFrame]]:
    """Readers of the batch source tables in a schema of any catalog the session has, a database's (JDBC) too."""
    return {t: partial(read_source, spark, f"{schema}.{t}" if schema else t) for t in tables}

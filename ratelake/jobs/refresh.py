"""The whole refresh of one day, and the rebuild of a past one."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratelake import config as C
from ratelake.jobs.bronze import batch_to_bronze
from ratelake.jobs.gold import GOLD_TABLE, series_origins, silver_to_gold
from ratelake.jobs.silver import bronze_inputs, bronze_to_silver, quarantine_reasons
from ratelake.operators.checks import CheckFailed
from ratelake.sources.lake import Lake
from ratelake.streaming.ingest import Consumer, EventLog

DONE, FAILED, SKIPPED = "SUCESSO", "FALHA", "NAO_EXECUTADA"


@dataclass
class Stage:
    """One stage of a refresh: its outcome, and what it reports or why it failed."""

    name: str
    status: str = SKIPPED
    seconds: float = 0.0
    report: DataFrame | None = None
    detail: DataFrame | None = None
    error: Exception | None = None


def event_log(lake: Lake) -> EventLog:
    return EventLog(lake.spark, lake.table_path("bronze", C.EVENT_LOG_TABLE))


def run_stages(stages: dict[str, Callable[[], tuple[DataFrame | None, DataFrame | None]]]) -> list[Stage]:
    """Run stages in order. The first that raises, or whose report shows diverging counts, ends the run."""
    done = [Stage(name) for name in stages]
    for stage in done:
        start = time.time()
        try:
            stage.report, stage.detail = stages[stage.name]()
            if stage.report is not None and not stage.report.filter(f"{stage.report.columns[-1]} <> 'OK'").isEmpty():
                raise CheckFailed(f"diverging tables in {stage.name}")
            stage.status = DONE
        except Exception as error:  # whatever stops a stage must stop the run, and be reported
            stage.status, stage.error = FAILED, error
        stage.seconds = time.time() - start
        if stage.error:
            break
    return done


def full_refresh(spark: SparkSession, lake: Lake, sources: dict, messages: str, day: str) -> list[Stage]:
    """Source tables and messages to the published indicator for ``day``, stopping at the first failed stage.

    The series is published only at the very end, so a failed run leaves the table as it
    was. Later applications see the table if the catalog is a persistent one.
    """
    def stream() -> tuple[None, None]:
        Consumer(spark, messages, event_log(lake).root, f"{lake.root}/_checkpoints/stream_to_bronze", day=day).drain()
        return None, None

    return run_stages({
        "batch_to_bronze": lambda: (batch_to_bronze(spark, lake, sources, day).report, None),
        "stream_to_bronze": stream,
        "bronze_to_silver": lambda: (bronze_to_silver(spark, lake, event_log(lake), day), quarantine_reasons(lake)),
        "silver_to_gold": lambda: (silver_to_gold(spark, lake, day), series_origins(lake)),
    })


def rebuild_day(spark: SparkSession, lake: Lake, day: str) -> DataFrame:
    """Build silver and gold of a past day anew from its own bronze snapshots; the rebuilt series.

    Only partitions of that day are written, and nothing is published. Fails before it
    writes anything if a table has no complete snapshot of the day.
    """
    bronze_inputs(lake, day)
    bronze_to_silver(spark, lake, event_log(lake), as_of=day)
    silver_to_gold(spark, lake, publish_as=None, as_of=day)
    return lake.dated_snapshot("gold", GOLD_TABLE, day)

"""Session helpers: a configured SparkSession, the shared work folder and the run clock."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "ratelake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on: UTC clock, ANSI SQL, AQE and skew handling.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (roughly input bytes / 128 MB); AQE coalesces small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and lakes of their own runs
    below it. In local mode an unset setting is filled with a fresh folder of this
    process; on a cluster it must be set, since a machine-local folder is not shared.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on this cluster")
    folder = tempfile.mkdtemp(prefix="ratelake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class RunClock:
    """One reading of the UTC clock per run, stamped on every row the run writes."""

    at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def timestamp(self) -> Column:
        micros = int(self.at.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))

    @property
    def day(self) -> str:
        return self.at.strftime("%Y-%m-%d")

    def iso(self) -> str:
        return self.at.strftime("%Y-%m-%dT%H:%M:%SZ")

"""A bronze/silver/gold lake of dated snapshot partitions on any Hadoop-compatible store.

Layout: ``<root>/<layer>/<table>/<date column>=YYYY-MM-DD/part-*.parquet``. Each partition
is one full version of the table; readers take one partition, never a scan of all of
them. A partition counts only once its writer committed it (Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C


class SnapshotMissing(RuntimeError):
    """No complete snapshot of a table exists yet."""


class SnapshotDiverged(RuntimeError):
    """A snapshot did not read back as it was written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Data files at or below ``path`` with their sizes; hidden and marker files are skipped."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    root = p.toUri().getPath().rstrip("/")
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        rel = st.getPath().toUri().getPath()[len(root):]
        parts = [x for x in rel.split("/") if x] or [st.getPath().getName()]
        if any(x.startswith(("_", ".")) for x in parts):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


@dataclass
class WriteResult:
    table: str
    path: str
    rows: int


class Lake:
    """Dated snapshots, the event log and published tables below one root URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def partition_path(self, layer: str, table: str, day: str) -> str:
        return f"{self.table_path(layer, table)}/{C.SNAPSHOT_COLUMN[layer]}={day}"

    # -- writing ------------------------------------------------------------------------

    def write_snapshot(self, df: DataFrame, layer: str, table: str, day: str) -> WriteResult:
        """Write ``df`` as the ``day`` partition of a table, replacing that day only.

        The explicit partition path is overwritten, so a same-day rerun replaces it even
        with zero rows, and other days stay as they are. Rows are counted while writing.
        If the day has several versions, the one that readers see is replaced.
        """
        versions = [d for d in self.complete_days(layer, table) if d.split(".")[0] == day]
        path = self.partition_path(layer, table, versions[-1] if versions else day)
        obs = Observation(f"write_{layer}_{table}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return WriteResult(table, path, int(obs.get["rows"]))

    def free_version(self, layer: str, table: str, day: str) -> str:
        """Name of the next version of a day's partition."""
        taken = {d.split("=", 1)[-1] for d in list_dirs(self.spark, self.table_path(layer, table))}
        return next(v for v in (day, *(f"{day}.{n:04d}" for n in range(1, 10_000))) if v not in taken)

    def stage(self, df: DataFrame, layer: str, table: str, day: str) -> WriteResult:
        """Write a new version of a day's partition that readers do not see before :meth:`release`."""
        path = self.partition_path(layer, table, self.free_version(layer, table, day))
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        return WriteResult(table, path, self.spark.read.schema(df.schema).parquet(path).count())

    def release(self, *staged: WriteResult) -> None:
        """Let readers see staged versions, one right after the other."""
        for written in staged:
            path, fs = _fs(self.spark, f"{written.path}/_SUCCESS")
            fs.create(path).close()

    def add_snapshot(self, df: DataFrame, layer: str, table: str, day: str) -> WriteResult:
        """Write ``df`` as a new version of the ``day`` partition and reread it.

        Earlier versions of the day stay, so a table that points at one is unchanged until
        it is repointed. A version that does not read back with the rows written is removed.
        """
        version = self.free_version(layer, table, day)
        written = self.write_snapshot(df, layer, table, version)
        if self.reread_count(written) != written.rows:
            path, fs = _fs(self.spark, written.path)
            fs.delete(path, True)
            raise SnapshotDiverged(f"{table} of {day}: {written.rows} rows written, others read back")
        return written

    def reread_count(self, result: WriteResult) -> int:
        """Rows found on storage in a written partition."""
        return self.spark.read.parquet(result.path).count()

    # -- reading ------------------------------------------------------------------------

    def complete_days(self, layer: str, table: str) -> list[str]:
        """Dates of committed partitions of a table, oldest first."""
        base = self.table_path(layer, table)
        prefix = f"{C.SNAPSHOT_COLUMN[layer]}="
        days = [d[len(prefix):] for d in list_dirs(self.spark, base) if d.startswith(prefix)]
        return [d for d in days if exists(self.spark, f"{base}/{prefix}{d}/_SUCCESS")]

    def latest_day(self, layer: str, table: str, writer: str) -> str:
        days = self.complete_days(layer, table)
        if not days:
            raise SnapshotMissing(
                f"no complete {layer} snapshot of {table}; run {writer} first")
        return days[-1]

    def snapshot(self, layer: str, table: str, day: str | None = None, writer: str = "the job that writes it") -> DataFrame:
        """The named day's snapshot, or the newest one without a day."""
        return self.dated_snapshot(layer, table, day) if day else self.latest_snapshot(layer, table, writer=writer)

    def latest_snapshot(self, layer: str, table: str, columns: list[str] | None = None,
                        writer: str = "the job that writes it") -> DataFrame:
        """Chosen columns of the newest complete partition; older partitions are never read."""
        day = self.latest_day(layer, table, writer)
        df = self.spark.read.parquet(self.partition_path(layer, table, day))
        return df.select(*columns) if columns else df

    def dated_snapshot(self, layer: str, table: str, day: str) -> DataFrame:
        """One named day's partition, for audit or reprocessing; fails if it does not exist."""
        versions = [d for d in self.complete_days(layer, table) if d.split(".")[0] == day]
        if not versions:
            raise SnapshotMissing(f"no complete {layer} snapshot of {table} on {day}")
        return self.spark.read.parquet(self.partition_path(layer, table, versions[-1]))

    def partition_inventory(self, layer: str, tables: list[str]) -> DataFrame:
        """Per (table, day) partition: rows, data bytes, data files and whether it holds one
        complete (committed) snapshot. Rows come from Parquet footers; sizes from a listing."""
        parts = []
        prefix = f"{C.SNAPSHOT_COLUMN[layer]}="
        for t in tables:
            base = self.table_path(layer, t)
            for d in list_dirs(self.spark, base):
                if not d.startswith(prefix):
                    continue
                path = f"{base}/{d}"
                files = data_files(self.spark, path)
                complete = exists(self.spark, f"{path}/_SUCCESS")
                rows = self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("linhas"))
                parts.append(rows.select(
                    F.lit(t).alias("tabela"), F.to_date(F.lit(d[len(prefix):].split(".")[0])).alias("data"), "linhas",
                    F.lit(sum(n for _, n in files)).cast("bigint").alias("bytes"),
                    F.lit(len(files)).cast("bigint").alias("arquivos"),
                    F.lit(1 if complete else 0).alias("arquivos_completos")))
        if not parts:
            return self.spark.createDataFrame(
                [], "tabela string, data date, linhas bigint, bytes bigint, arquivos bigint, "
                    "arquivos_completos int")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def snapshot_inventory(self, layer: str, tables: list[str]) -> DataFrame:
        """Per (table, day) partition: rows and whether it holds one complete snapshot."""
        return self.partition_inventory(layer, tables).select("tabela", "data", "linhas",
                                                              "arquivos_completos")

    # -- publishing ---------------------------------------------------------------------

    def publish(self, name: str, path: str) -> None:
        """Point the SQL table ``name`` at the files under ``path`` without copying them.

        The first call registers an external table; later calls repoint its location and
        refresh cached metadata, so rows of older partitions stop being visible.
        """
        spark = self.spark
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source="parquet")

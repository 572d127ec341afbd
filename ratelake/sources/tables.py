"""Source tables: one Parquet dataset per table name below a folder or URI, or any Spark source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path by which a stream reads a source table, be it one file or a folder of them.

    A stream takes a single file only through a pattern; this one matches the table's name alone.
    """
    return f"{table_path(folder, name)[:-1]}[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table; columns are pruned and filters pushed to the scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_source(spark: SparkSession, name: str) -> DataFrame:
    """Full extract of a catalog table, as it is now."""
    spark.catalog.refreshTable(name)
    return spark.table(name)

"""Tables delivered as delimited text, read so that nothing silently becomes null.

Fields are comma-separated UTF-8 with a header line per file. A field with nothing in it
is null, ``""`` is empty text, and quotes within quotes are doubled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.operators.transform import lineage_stamp
from ratelake.session import RunClock
from ratelake.sources.lake import Lake, SnapshotDiverged, WriteResult, _fs, data_files

FORMAT = {"encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Stands for null while a file is read; a character that text cannot hold, so that no value is taken for it.
NULL = "\x00"
#: Most records of a written file. One task reads a file from end to end.
FILE_ROWS = 1_000_000


class DeliveryRejected(ValueError):
    """A delivery does not have the declared columns."""


def write_delivery(table: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write a table in the format that :func:`read_delivery` reads, at most ``file_rows`` records to a file."""
    table.write.options(**FORMAT, header="true", nullValue="", emptyValue='""', maxRecordsPerFile=file_rows).csv(path)


def header_of(spark: SparkSession, file: str) -> list[str]:
    """Column names in the first line of a file."""
    path, fs = _fs(spark, file)
    jvm = spark.sparkContext._jvm
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return [name.strip('"') for name in (lines.readLine() or "").split(",")]
    finally:
        lines.close()


def read_delivery(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All files below ``path`` with the declared columns, matched by header name in any order.

    A file with other columns is rejected at once. A record with a field too many or too
    few, or a value that does not fit its type, fails the job that reads it. Since text may
    hold line breaks, one task reads a file from end to end: deliver many files, not one.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, _ in data_files(spark, path):
        header = tuple(header_of(spark, file))
        if sorted(header) != sorted(schema.names):
            raise DeliveryRejected(f"{file} has columns {list(header)}, not {schema.names}")
        groups.setdefault(header, []).append(file)
    if not groups:
        raise DeliveryRejected(f"no file below {path}")

    def typed(field: T.StructField):
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return value
        wrong = F.raise_error(F.concat(F.lit(f"{field.name} does not hold a {field.dataType.simpleString()}: "), value)).cast(field.dataType)
        return F.coalesce(value.try_cast(field.dataType), F.when(value.isNotNull(), wrong)).alias(field.name)

    read = [spark.read.options(**FORMAT, header="true", multiLine="true", mode="FAILFAST", nullValue=NULL, enforceSchema="false")
            .schema(T.StructType([T.StructField(n, T.StringType()) for n in header])).csv(files).select(*map(typed, schema))
            for header, files in groups.items()]
    return reduce(DataFrame.unionByName, read)


def text_to_bronze(spark: SparkSession, lake: Lake, path: str, table: str, schema: T.StructType, delivery: str,
                   day: str | None = None) -> WriteResult:
    """Load a delivery into the bronze partition ``day`` of ``table``, as other sources are.

    It is written as a new version that is read only once its rows equal the records
    counted anew in the files; a delivery that fails leaves the partition as it was.
    """
    clock = RunClock()
    stamped = lineage_stamp(read_delivery(spark, path, schema), clock.timestamp(), "_ingestion_timestamp", source=delivery)
    written = lake.stage(stamped, "bronze", table, day or clock.day)
    records = read_delivery(spark, path, schema).count()
    if written.rows != records:
        raise SnapshotDiverged(f"{table}: {records} records in {path}, {written.rows} rows written")
    lake.release(written)
    return written

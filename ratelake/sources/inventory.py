"""Metadata of stored tables: rows and bytes, the column catalog and a CSV size estimate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.sources.lake import data_files
from ratelake.sources.tables import read_table, table_path

CSV_SAMPLE_ROWS = 50_000
CSV_SAMPLE_SEED = 7


def table_inventory(spark: SparkSession, folder: str, tables: list[str]) -> DataFrame:
    """Rows, bytes, megabytes and data files of each table, largest first.

    Sizes come from a listing of the files; rows from Parquet footers, so no data pages
    are read.
    """
    parts = []
    for t in tables:
        files = data_files(spark, table_path(folder, t))
        size = sum(n for _, n in files)
        parts.append(read_table(spark, folder, t).agg(
            F.lit(t).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
            F.lit(size).cast("bigint").alias("bytes"),
            (F.lit(size) / F.lit(1_048_576.0)).alias("mb"),
            F.lit(len(files)).cast("bigint").alias("arquivos")))
    return reduce(DataFrame.unionByName, parts).orderBy(F.desc("bytes"), "tabela")


def schema_catalog(spark: SparkSession, folder: str, tables: list[str]) -> DataFrame:
    """Every column of every table: 1-based position, name as stored, Spark type, nullability."""
    rows = []
    for t in tables:
        for i, f in enumerate(read_table(spark, folder, t).schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString(), True))
    return spark.createDataFrame(rows, "tabela string, posicao int, coluna string, tipo string, anulavel boolean")


def csv_line_bytes(df: DataFrame) -> F.Column:
    """UTF-8 bytes of a row as an unquoted CSV line (null as empty) plus its newline."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return F.octet_length(F.concat_ws(",", *fields)) + F.lit(1)


def csv_footprint(spark: SparkSession, folder: str, table: str,
                  sample_rows: int = CSV_SAMPLE_ROWS, seed: int = CSV_SAMPLE_SEED) -> DataFrame:
    """Estimated CSV bytes of a table against its stored Parquet bytes.

    The mean CSV line length of a Bernoulli sample of about ``sample_rows`` rows is scaled
    to the exact row count and the header line is added; tables smaller than the sample
    are measured whole. The sample is drawn on every task in parallel.
    """
    df = read_table(spark, folder, table)
    rows = df.count()
    fraction = min(1.0, sample_rows / rows) if rows else 1.0
    sample = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    header = len(",".join(df.columns).encode("utf-8")) + 1
    size = sum(n for _, n in data_files(spark, table_path(folder, table)))
    est = sample.agg(F.avg(csv_line_bytes(df)).alias("__mean"))
    csv = F.coalesce(F.col("__mean"), F.lit(0.0)) * F.lit(rows) + F.lit(header)
    return est.select(F.lit(table).alias("tabela"), F.lit(rows).cast("bigint").alias("linhas"),
                      csv.alias("csv_bytes"), F.lit(size).cast("bigint").alias("parquet_bytes"),
                      (csv / F.lit(size)).alias("razao"))

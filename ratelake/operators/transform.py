"""Projections, decoding, reshaping and enrichment."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.functions.flags import code_is, is_missing, nan_to_null
from ratelake.operators.checks import Check, CheckFailed


def lineage_stamp(df: DataFrame, stamp: Column, column: str = "_processing_timestamp",
                  source: str | None = None) -> DataFrame:
    """Add one timestamp per write (and the source name for bronze) to every row."""
    cols = {column: stamp}
    if source is not None:
        cols["_source"] = F.lit(source)
    return df.withColumns(cols)


def segment_filter(df: DataFrame, column: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep one segment, for instance the public network, so that totals do not double count."""
    return df.filter(F.col(column).isin(list(values)))


def dictionary_slice(dictionary: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct ``(chave, valor)`` pairs of one (table, column) slice of the code dictionary.

    Identical repeated rows count once; see :func:`dictionary_conflicts` for codes with
    two different labels, which must stop a job since a lookup could give either.
    """
    return (dictionary
            .filter((F.col("id_tabela") == table) & (F.col("nome_coluna") == column)
                    & F.col("chave").isNotNull())
            .select("chave", "valor").distinct())


def dictionary_conflicts(pairs: DataFrame, name: str) -> Check:
    """Rule: each code of a dictionary slice has one label."""
    per_code = pairs.groupBy("chave").agg(F.count(F.lit(1)).alias("rotulos"))
    return Check(f"dictionary codes with two labels in {name}", per_code.filter(F.col("rotulos") > 1))


def dictionary_conflicts_of(dictionary: DataFrame, slices: list[tuple[str, str]]) -> Check:
    """Rule: within each (table, column) slice listed, each code has one label."""
    cond = None
    for table, column in slices:
        c = (F.col("id_tabela") == table) & (F.col("nome_coluna") == column)
        cond = c if cond is None else cond | c
    pairs = dictionary.filter(cond & F.col("chave").isNotNull()) \
        .select("id_tabela", "nome_coluna", "chave", "valor").distinct()
    per_code = pairs.groupBy("id_tabela", "nome_coluna", "chave").agg(F.count(F.lit(1)).alias("rotulos"))
    return Check("dictionary codes with two labels", per_code.filter(F.col("rotulos") > 1))


def decode(df: DataFrame, pairs: DataFrame, code: str, label: str) -> DataFrame:
    """Add ``label`` for ``code`` from a dictionary slice; unknown or null codes give null.

    The code must equal the key exactly (case and spaces count). A dictionary slice is
    tiny by its statistics, so the planner broadcasts it and the join adds no shuffle.
    """
    lookup = pairs.select(F.col("chave").alias("__code"), F.col("valor").alias(label))
    return (df.join(lookup, F.col(code) == F.col("__code"), "left").drop("__code"))


def prepare_students(alunos: DataFrame, network_pairs: DataFrame, *more: str) -> DataFrame:
    """Student rows as silver keeps them, before the quarantine split, with ``more`` columns as they are.

    NaN scores and weights become null; ``presente`` is true exactly when the presence
    code is "1"; ``rede_nome`` is the network label.
    """
    prepared = alunos.select(
        "ano", "id_municipio", "id_aluno", "rede", "presenca", "alfabetizado",
        nan_to_null("proficiencia").alias("proficiencia"),
        nan_to_null("peso_aluno").alias("peso_aluno"),
        code_is("presenca", "1").alias("presente"), *more,
    )
    return decode(prepared, network_pairs, "rede", "rede_nome")


def target_year_columns(df: DataFrame, pattern: str = C.TARGET_COLUMN_PATTERN) -> dict[str, int]:
    """Wide target columns, found by name, and the year each one stands for."""
    rx = re.compile(pattern)
    return {c: int(m.group(1)) for c in df.columns if (m := rx.match(c))}


def unpivot_targets(df: DataFrame, keys: list[str], pattern: str = C.TARGET_COLUMN_PATTERN,
                    vintage: str = "ano") -> DataFrame:
    """One row per input row and target column: vintage, keys, target year and target.

    Null targets are kept, so rows = input rows x target columns; other measures are dropped.
    """
    years = target_year_columns(df, pattern)
    if not years:
        raise CheckFailed("no target columns found")
    long = df.unpivot([vintage, *keys], list(years), "coluna_meta", "meta_taxa")
    year_of = F.regexp_extract("coluna_meta", pattern, 1).cast("bigint")
    return long.select(
        F.col(vintage).alias("ano_referencia"), *keys,
        year_of.alias("ano_meta"), F.col("meta_taxa").cast("double").alias("meta_taxa"))


def complete_cases(alunos: DataFrame, year: int) -> DataFrame:
    """One year's rows that carry both a score and a weight (neither null nor NaN)."""
    return alunos.filter((F.col("ano") == year) & ~is_missing("proficiencia")
                         & ~is_missing("peso_aluno"))


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for a seed however partitioned.

    Rows are ranked by a seeded hash of their content, with the columns as tie-breaker,
    and the first ``n`` taken: a distributed top-n, each task keeping at most ``n`` rows.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).alias("__draw")
    return (df.select(key, *df.columns).orderBy("__draw", *df.columns).limit(n)
            .drop("__draw"))

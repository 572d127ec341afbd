"""Data-quality operators. Each returns a DataFrame of findings; jobs decide what aborts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.flags import count_where, is_missing
from ratelake.functions.rates import share

#: Rows of a table whose keys one task holds to tell them apart.
KEYS_PER_TASK = 1_000_000


def quarantine_split(df: DataFrame, rules: list[tuple[str, Column]],
                     reason: str = "motivo_quarentena") -> tuple[DataFrame, DataFrame]:
    """Split rows by ordered rules; the first rule a row matches names its reason.

    A rule whose condition is null does not match. Approved rows lose the reason column;
    both outputs together hold every input row exactly once.
    """
    chain = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    tagged = df.withColumn(reason, chain)
    approved = tagged.filter(F.col(reason).isNull()).drop(reason)
    quarantined = tagged.filter(F.col(reason).isNotNull())
    return approved, quarantined


def dealt_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The key columns of a table, equal keys together, in partitions of about :data:`KEYS_PER_TASK` rows.

    Where nearly every key is new, grouping them as they are scanned would hold all keys of a
    file split in memory. Dealt first, a task holds no more of them however large the table is.
    """
    return df.select(*keys).repartition(df.count() // KEYS_PER_TASK + 1, *keys)


def key_uniqueness(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per table: rows and distinct key tuples (null equals null; no separator collisions)."""
    parts = []
    for name, df, keys in tables:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
        parts.append(per_key.agg(
            F.lit(name).alias("tabela"), F.lit(",".join(keys)).alias("chave"),
            F.coalesce(F.sum("__rows"), F.lit(0)).alias("linhas"),
            F.count(F.lit(1)).alias("chaves_distintas")))
    return reduce(DataFrame.unionByName, parts)


def orphan_audit(child: DataFrame, parent: DataFrame, key: str, child_name: str,
                 parent_name: str) -> DataFrame:
    """Distinct non-null child keys and how many have no parent row."""
    keys = child.select(key).filter(F.col(key).isNotNull()).distinct()
    parents = parent.select(key).filter(F.col(key).isNotNull()).distinct()
    flagged = keys.join(parents.withColumn("__has", F.lit(True)), key, "left")
    return flagged.agg(
        F.lit(child_name).alias("filho"), F.lit(parent_name).alias("pai"),
        F.count(F.lit(1)).alias("chaves"),
        count_where(F.col("__has").isNull()).alias("orfaos"))


def undecoded_count(df: DataFrame, code: str, pairs: DataFrame, name: str) -> DataFrame:
    """Rows, and rows whose code is null or equals no key of the dictionary slice.

    A key present in the dictionary with an empty label still counts as decoded.
    """
    keys = pairs.select(F.col("chave").alias(code)).distinct().withColumn("__known", F.lit(True))
    flagged = df.select(code).join(keys, code, "left")
    return flagged.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
                       count_where(F.col("__known").isNull()).alias("sem_rotulo"))


def null_pattern_crosstab(df: DataFrame, present: Column, score: str, weight: str) -> DataFrame:
    """Presence x score nullness (four cells summing to the rows) and rows with one null of two."""
    has_score = ~is_missing(score)
    one_null = is_missing(score) != is_missing(weight)
    return df.agg(
        count_where(present & has_score).alias("presente_com_nota"),
        count_where(present & ~has_score).alias("presente_sem_nota"),
        count_where(~present & has_score).alias("ausente_com_nota"),
        count_where(~present & ~has_score).alias("ausente_sem_nota"),
        count_where(one_null).alias("so_um_nulo"))


def anomaly_profile(quarantined: DataFrame, population: DataFrame, keys: list[str],
                    reason: str, period: str, entity: str) -> DataFrame:
    """Quarantined rows per group, entities affected and their share of the period's rows."""
    per_group = quarantined.groupBy(*keys, reason).agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct(entity).alias("municipios"))
    per_period = population.groupBy(period).agg(F.count(F.lit(1)).alias("__total"))
    return (per_group.join(per_period, period, "left")
            .withColumn("percentual", share("linhas", "__total")).drop("__total"))


def rate_reconciliation(compared: DataFrame, tolerance: float,
                        recomputed: str = "taxa_oficial_calculada",
                        published: str = "taxa_alfabetizacao") -> DataFrame:
    """Recomputed against published rates: rows, rows without a recomputed rate, share within
    ``tolerance`` and mean absolute difference over the comparable rows only."""
    diff = F.abs(F.col(recomputed) - F.col(published))
    comparable = F.col(recomputed).isNotNull()
    return compared.agg(
        F.count(F.lit(1)).alias("linhas_oficiais"),
        count_where(comparable).alias("com_microdados"),
        count_where(~comparable).alias("sem_microdados"),
        count_where(comparable & (diff <= tolerance)).alias("reproduzidas"),
        F.avg(F.when(comparable, diff)).alias("diferenca_media"),
    ).select("linhas_oficiais", "com_microdados", "sem_microdados", "reproduzidas",
             share("reproduzidas", "com_microdados").alias("percentual_reproduzidas"),
             "diferenca_media")


def cutoff_boundary_check(df: DataFrame, label: str, score: str, cutoff: float) -> DataFrame:
    """Min and max score per label, and whether each label agrees with the cutoff."""
    scored = df.filter(~is_missing(score))
    per_label = scored.groupBy(label).agg(F.count(F.lit(1)).alias("linhas"),
                                          F.min(score).alias("nota_min"),
                                          F.max(score).alias("nota_max"))
    agrees = (F.when(F.col(label) == "0", F.col("nota_max") < cutoff)
              .when(F.col(label) == "1", F.col("nota_min") >= cutoff))
    return per_label.withColumn("concordante", agrees)


def guard_conservation(counts: dict[str, int], laws: list[tuple[str, list[str], str]]) -> list[str]:
    """Names of the conservation laws ``sum(parts) == whole`` that do not hold."""
    return [name for name, parts, whole in laws
            if sum(counts[p] for p in parts) != counts[whole]]

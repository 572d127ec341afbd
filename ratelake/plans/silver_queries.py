"""Silver-layer queries over a folder of source tables.

Each function takes ``(spark, folder)`` and returns the rows the silver job would
write for that table, computed lazily from the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import transform
from ratelake.plans.indicator import Indicator, silver_targets
from ratelake.session import RunClock
from ratelake.sources.tables import read_table
from ratelake.streaming.messages import rows_to_messages

SAMPLE_SIZE = 2000
SAMPLE_SEED = 42
REPLAY_YEAR = 2024


def silver_alunos(spark: SparkSession, folder: str) -> DataFrame:
    """Approved student microdata: presence flag, decoded network, NaN measures as null."""
    return Indicator(spark, folder).approved


def quarantine_alunos(spark: SparkSession, folder: str) -> DataFrame:
    """Student rows breaking a presence-score rule, with the first rule broken."""
    return Indicator(spark, folder).quarantined


def silver_municipio(spark: SparkSession, folder: str) -> DataFrame:
    """Official municipal results with label, directory names and current target (public network)."""
    return Indicator(spark, folder).results


def _targets(spark: SparkSession, folder: str, table: str, keys: list[str]) -> DataFrame:
    return silver_targets(read_table(spark, folder, table), keys, RunClock())


def silver_metas_municipio(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal targets, one row per vintage, municipality, network and target year."""
    return _targets(spark, folder, "meta_alfabetizacao_municipio", ["id_municipio"])


def silver_metas_uf(spark: SparkSession, folder: str) -> DataFrame:
    """State targets, one row per vintage, state, network and target year."""
    return _targets(spark, folder, "meta_alfabetizacao_uf", ["sigla_uf"])


def silver_metas_brasil(spark: SparkSession, folder: str) -> DataFrame:
    """National targets, one row per vintage, network and target year."""
    return _targets(spark, folder, "meta_alfabetizacao_brasil", [])


def estimate_2025(spark: SparkSession, folder: str) -> DataFrame:
    """Preliminary 2025 public-network rate per municipality from accepted stream events."""
    return Indicator(spark, folder).estimates


def participation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and municipality: students, present, recomputed rate, participation, adjusted rate."""
    return Indicator(spark, folder).metrics


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Students of 2024 with both a score and a weight: the rows replayed as events."""
    return transform.complete_cases(read_table(spark, folder, "alunos"), REPLAY_YEAR)


def sample_complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sample of 2,000 complete cases, without replacement."""
    return transform.sample_rows(complete_cases(spark, folder), SAMPLE_SIZE, SAMPLE_SEED)


def replay_sample_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled students as contract-v1 messages keyed by municipality."""
    return rows_to_messages(sample_complete_cases(spark, folder), RunClock(), SAMPLE_SEED)

"""Profiling, reconciliation and audit queries over the source tables and silver plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.functions.flags import code_is, count_where
from ratelake.operators import checks, profile, quality, ranking, targets, transform
from ratelake.plans.indicator import (Indicator, current_targets_long, event_sums,
                                      rolled_up_metrics, silver_targets)
from ratelake.session import RunClock
from ratelake.sources.tables import read_table

TOLERANCE = 0.05
DIVERGENCE_K = 3
DIAGNOSIS_YEAR = 2024
LACKING_K = 8
TOP_STATES_K = 5
LISTING_N = 20

# Documented key of each table.
TABLE_KEYS = [
    ("uf", ["ano", "sigla_uf", "serie", "rede"]),
    ("municipio", ["ano", "id_municipio", "serie", "rede"]),
    ("meta_alfabetizacao_uf", ["ano", "sigla_uf", "rede"]),
    ("meta_alfabetizacao_municipio", ["ano", "id_municipio", "rede"]),
    ("meta_alfabetizacao_brasil", ["ano"]),
    ("alunos", ["ano", "id_aluno"]),
    ("diretorio_municipio", ["id_municipio"]),
]
YEAR_TABLES = ["alunos", "municipio", "uf", "meta_alfabetizacao_municipio",
               "meta_alfabetizacao_uf", "meta_alfabetizacao_brasil"]


def key_uniqueness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct key tuples for every table with a documented key."""
    ind = Indicator(spark, folder)
    tables = [(name, quality.dealt_by_key(ind.table(name), keys), keys) for name, keys in TABLE_KEYS]
    tables.append(("eventos_aceitos", ind.accepted, ["id_evento"]))
    return quality.key_uniqueness(tables)


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct child municipality ids and those without a parent row, per relation."""
    ind = Indicator(spark, folder)
    d = ind.table("diretorio_municipio")
    relations = [
        (ind.table("municipio"), d, "municipio", "diretorio_municipio"),
        (ind.table("meta_alfabetizacao_municipio"), ind.table("municipio"),
         "meta_alfabetizacao_municipio", "municipio"),
        (ind.table("alunos"), d, "alunos", "diretorio_municipio"),
        (ind.accepted, d, "eventos_aceitos", "diretorio_municipio"),
    ]
    return reduce(DataFrame.unionByName,
                  [quality.orphan_audit(c, p, "id_municipio", cn, pn) for c, p, cn, pn in relations])


def join_cardinality_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Right-side keys that repeat and are used by some left row, for each enrichment join."""
    ind = Indicator(spark, folder, guard=False)
    municipio = ind.table("municipio")
    directory = ind.table("diretorio_municipio")
    current = current_targets_long(ind.table("meta_alfabetizacao_municipio"), ["id_municipio"])
    estimated = event_sums(ind.accepted, ind.student_networks).select("id_municipio")
    current_2025 = current.filter(F.col("ano_meta") == C.ESTIMATE_YEAR)
    joins = [
        ("municipio x diretorio", municipio, directory, ["id_municipio"], ["id_municipio"]),
        ("municipio x metas vigentes", municipio, current, ["id_municipio", "ano"],
         ["id_municipio", "ano_meta"]),
        ("estimativa x diretorio", estimated, directory, ["id_municipio"], ["id_municipio"]),
        ("estimativa x meta 2025", estimated, current_2025, ["id_municipio"], ["id_municipio"]),
        ("oficial x metricas", ind.official_public(), ind.metrics, ["ano", "id_municipio"],
         ["ano", "id_municipio"]),
    ]
    parts = []
    for name, left, right, lk, rk in joins:
        found = checks.repeated_keys_used(left, right, lk, rk)
        parts.append(found.select(F.lit(name).alias("juncao"),
                                  F.concat_ws("|", *[F.col(k).cast("string") for k in rk]).alias("chave"),
                                  "copias"))
    return reduce(DataFrame.unionByName, parts)


def undecoded_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose network code has no label, in the microdata and the municipal results."""
    dic = read_table(spark, folder, "dicionario")
    parts = []
    for name, slice_table in (("alunos", "alunos"), ("municipio", "uf")):
        pairs = transform.dictionary_slice(dic, slice_table, "rede")
        parts.append(quality.undecoded_count(read_table(spark, folder, name), "rede", pairs, name))
    return reduce(DataFrame.unionByName, parts)


def null_pattern_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Presence against score nullness, and rows where only one of weight and score is null."""
    return quality.null_pattern_crosstab(read_table(spark, folder, "alunos"),
                                         code_is("presenca", "1"), "proficiencia", "peso_aluno")


def anomaly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows by year, network and reason, with share of the year's rows."""
    ind = Indicator(spark, folder)
    return quality.anomaly_profile(ind.quarantined, ind.table("alunos"), ["ano", "rede"],
                                   "motivo_quarentena", "ano", "id_municipio") \
        .select("ano", "rede", "motivo_quarentena", "linhas", "municipios", "percentual")


def legitimate_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the documented legitimate nulls in silver, and leaked targets (must be 0)."""
    ind = Indicator(spark, folder)
    res = ind.results
    five = F.col("rede") == C.PUBLIC_NETWORK_CODE
    not_five = ~F.coalesce(five, F.lit(False))
    no_target = F.col("meta_taxa").isNull()
    res_counts = res.agg(
        count_where(five & (F.col("ano") == 2023) & no_target).alias("resultados_2023_sem_meta"),
        count_where(five & (F.col("ano") == 2024) & no_target).alias("resultados_2024_sem_meta"),
        count_where(not_five & no_target).alias("meta_nula_fora_rede5"),
        count_where(not_five & ~no_target).alias("metas_fora_rede5"))
    students = ind.approved.agg(count_where(~F.col("presente")).alias("ausentes_sem_nota"))
    est = ind.estimates.agg(count_where(F.col("meta_taxa").isNull()).alias("estimativas_sem_meta"))
    parts = [(students, ["ausentes_sem_nota"]),
             (res_counts, ["resultados_2023_sem_meta", "resultados_2024_sem_meta",
                           "meta_nula_fora_rede5", "metas_fora_rede5"]),
             (est, ["estimativas_sem_meta"])]
    long = [df.unpivot([], cols, "categoria", "n") for df, cols in parts]
    return reduce(DataFrame.unionByName, long).select("categoria", "n")


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined student rows per reason, most frequent first."""
    return profile.value_counts(Indicator(spark, folder).quarantined, "motivo_quarentena")


def cutoff_boundary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max score per literacy label, and whether each agrees with the 743 cutoff."""
    return quality.cutoff_boundary_check(read_table(spark, folder, "alunos"), "alfabetizado",
                                         "proficiencia", C.LITERACY_CUTOFF)


def rate_compared(ind: Indicator) -> DataFrame:
    """Public-network official rows with their recomputed rate (null without microdata)."""
    metrics = ind.metrics.select("ano", "id_municipio", "taxa_oficial_calculada")
    return ind.official_public().join(metrics, ["ano", "id_municipio"], "left")


def rate_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How well rates recomputed from microdata reproduce the published ones."""
    return quality.rate_reconciliation(rate_compared(Indicator(spark, folder)), TOLERANCE)


def largest_rate_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """The three official rows whose published and recomputed rates differ most."""
    rows = (rate_compared(Indicator(spark, folder))
            .filter(F.col("taxa_oficial_calculada").isNotNull())
            .withColumn("diferenca", F.abs(F.col("taxa_oficial_calculada") - F.col("taxa_alfabetizacao"))))
    order = [F.desc_nulls_last("diferenca"), F.asc_nulls_last("ano"), F.asc_nulls_last("id_municipio")]
    return ranking.top_k(rows, order, DIVERGENCE_K,
                         ["ano", "id_municipio", "nome", "sigla_uf", "taxa_alfabetizacao",
                          "taxa_oficial_calculada", "diferenca"])


def state_rates_from_microdata(spark: SparkSession, folder: str) -> DataFrame:
    """Participation metrics and recomputed rate per year and state."""
    ind = Indicator(spark, folder)
    return rolled_up_metrics(ind.approved, ind.table("diretorio_municipio"), "sigla_uf")


def region_rates_from_microdata(spark: SparkSession, folder: str) -> DataFrame:
    """Participation metrics and recomputed rate per year and region."""
    ind = Indicator(spark, folder)
    return rolled_up_metrics(ind.approved, ind.table("diretorio_municipio"), "nome_regiao")


def missing_target_diagnosis(spark: SparkSession, folder: str, year: int = DIAGNOSIS_YEAR) -> DataFrame:
    """Official public-network results of a year without a current target, and whether the
    municipality appears in any vintage."""
    ind = Indicator(spark, folder)
    results = ind.official_public().filter(F.col("ano") == year)
    return targets.missing_target_diagnosis(results, ind.table("meta_alfabetizacao_municipio"),
                                            "id_municipio") \
        .select("id_municipio", "nome", "sigla_uf", "em_alguma_safra")


def states_lacking_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The eight states with the most municipalities lacking a current target."""
    return ranking.top_frequent(missing_target_diagnosis(spark, folder), "sigla_uf", LACKING_K,
                                "municipios").select("posicao", "sigla_uf", "municipios")


def top_states_by_rate(spark: SparkSession, folder: str, year: int = DIAGNOSIS_YEAR) -> DataFrame:
    """The five states with the highest published public-network rate in a year."""
    uf = read_table(spark, folder, "uf").filter(
        (F.col("ano") == year) & (F.col("rede") == C.PUBLIC_NETWORK_CODE))
    order = [F.desc_nulls_last("taxa_alfabetizacao"), F.asc_nulls_last("sigla_uf")]
    return ranking.top_k(uf, order, TOP_STATES_K, ["sigla_uf", "taxa_alfabetizacao"])


def state_gap_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's published public-network rate per year against its newest-vintage target."""
    uf = (read_table(spark, folder, "uf").filter(F.col("rede") == C.PUBLIC_NETWORK_CODE)
          .select("ano", "sigla_uf", F.col("taxa_alfabetizacao").alias("taxa")))
    current = current_targets_long(read_table(spark, folder, "meta_alfabetizacao_uf"), ["sigla_uf"])
    checks.run_checks([checks.Check("states with two current targets for one year", checks.repeated_keys(current, ["sigla_uf", "ano_meta"]))])
    joined = targets.attach_target(uf, current, ["sigla_uf"])
    both = F.col("taxa").isNotNull() & F.col("meta_taxa").isNotNull()
    return targets.gap_and_verdict(joined, decided=both) \
        .select("ano", "sigla_uf", "taxa", "meta_taxa", "distancia_meta", "atingiu_meta")


def national_target_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """The newest national target path beside the national rate observed in each year."""
    wide = read_table(spark, folder, "meta_alfabetizacao_brasil")
    long = targets.latest_vintage(silver_targets(wide, [], RunClock()))
    observed = wide.select(F.col("ano").alias("ano_meta"), F.col("taxa_alfabetizacao").alias("taxa_observada"))
    checks.run_checks([checks.many_to_one(long, observed, ["ano_meta"],
                                          name="national targets x observed rates")])
    return (long.join(observed, "ano_meta", "left")
            .select("ano_meta", "meta_taxa", "taxa_observada").orderBy("ano_meta"))


def network_code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal result rows per network code and its decoded label."""
    pairs = transform.dictionary_slice(read_table(spark, folder, "dicionario"), "uf", "rede")
    checks.run_checks([transform.dictionary_conflicts(pairs, "uf.rede")])
    decoded = transform.decode(read_table(spark, folder, "municipio").select("rede"), pairs,
                               "rede", "rede_nome")
    return profile.group_counts(decoded, ["rede", "rede_nome"])


def presence_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Present and absent students per year."""
    alunos = read_table(spark, folder, "alunos")
    return profile.group_counts(alunos, ["ano", code_is("presenca", "1").alias("presente")])


def microdata_distinct_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct municipalities and years of the microdata and of the accepted events."""
    ind = Indicator(spark, folder)
    return profile.distinct_summary(ind.table("alunos"), "alunos", "id_municipio", "ano") \
        .unionByName(profile.distinct_summary(ind.accepted, "eventos_aceitos", "id_municipio", None))


def null_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls of key measures and the range of published rates in the municipal results."""
    return profile.null_range_profile(
        read_table(spark, folder, "municipio"),
        {"taxa_nula": "taxa_alfabetizacao", "media_nula": "media_portugues",
         "prop_nivel_nula": "proporcao_aluno_nivel_0"}, "taxa_alfabetizacao", "taxa")


def grouped_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Student rows and missing scores per year and literacy label."""
    return profile.grouped_null_profile(read_table(spark, folder, "alunos"), ["ano", "alfabetizado"],
                                        "proficiencia", "prof_nula")


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per year in each table with a year column (the vintage, in target tables)."""
    parts = [profile.group_counts(read_table(spark, folder, t), ["ano"], "linhas")
             .select(F.lit(t).alias("tabela"), "ano", "linhas") for t in YEAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


BACKTEST_YEAR = 2024


def estimate_backtest(spark: SparkSession, folder: str, year: int = BACKTEST_YEAR) -> DataFrame:
    """How well the stream estimate method reproduces an official year.

    The year's complete cases (students with a score and a weight) are treated as if
    they had arrived as events: public network by the microdata's labels, success when
    the score reaches the cutoff, weighted per municipality exactly as the stream
    estimate is. Each municipality's estimate is set beside its published public-network
    rate of that year.
    """
    ind = Indicator(spark, folder)
    cases = transform.complete_cases(ind.table("alunos"), year).select(
        "id_municipio", "rede", "proficiencia", "peso_aluno")
    sums = event_sums(cases, ind.student_networks)
    rated = sums.select("id_municipio", F.col("alunos_total").alias("eventos"),
                        F.when(F.col("soma_peso") != 0,
                               F.lit(100.0) * F.col("soma_peso_sucesso") / F.col("soma_peso"))
                        .alias("taxa_estimada"))
    official = (read_table(spark, folder, "municipio")
                .filter((F.col("ano") == year) & (F.col("rede") == C.PUBLIC_NETWORK_CODE))
                .select("id_municipio", "taxa_alfabetizacao"))
    joined = official.join(rated, "id_municipio", "left")
    return joined.select(
        F.lit(year).cast("bigint").alias("ano"), "id_municipio", "eventos", "taxa_estimada",
        "taxa_alfabetizacao",
        (F.col("taxa_estimada") - F.col("taxa_alfabetizacao")).alias("diferenca"))


def results_listing(spark: SparkSession, folder: str, n: int = LISTING_N) -> DataFrame:
    """The first n municipal results by year, municipality, grade and network."""
    order = [F.asc_nulls_last(c) for c in ("ano", "id_municipio", "serie", "rede")]
    return ranking.preview(read_table(spark, folder, "municipio"), order, n,
                           ["ano", "id_municipio", "rede", "taxa_alfabetizacao", "media_portugues"])


"""Queries that compare territories, school networks and years.

The microdata is aggregated once, to the finest grain a query needs; totals that overlap
(a network, the public network, all of them) are then added up from those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.functions.rates import rate_from_sums, share, weighted_sums
from ratelake.operators import clusters, quality, transform
from ratelake.operators.indicators import rate_sums
from ratelake.plans import events as ev
from ratelake.plans.indicator import (Indicator, current_targets_of_year, event_success, public_events, quarantine_rules)
from ratelake.sources.tables import read_table

NETWORKS = ["1", "2", "3", "4"]
#: Networks that each code of the published results stands for.
TOTALS = {"0": ["1", "2", "3", "4"], "5": ["2", "3"], "6": ["1", "2", "3"]}
#: Size of the quantile sketches: ranks are off by some 0.3 %.
SKETCH_SIZE = 1000
TARGET_YEAR = 2030
PROFILE_YEAR, PROFILES = 2024, 4
PROFILE_MEASURES = ["taxa", "percentual_participacao", "distancia_meta"]


def _literate() -> Column:
    return F.col("alfabetizado").eqNullSafe("1")


def network_territory_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Rate, participation and score quartiles per year for the country, regions and states, per network and together.

    Counts and rates are exact. Quartiles come from sketches of the scores per state and
    network, which are merged for the wider groups.
    """
    ind = Indicator(spark, folder)
    places = ind.table("diretorio_municipio").select("id_municipio", "nome_regiao", "sigla_uf")
    fine = (ind.approved.filter(F.col("rede").isin(NETWORKS)).join(places, "id_municipio")
            .groupBy("ano", "nome_regiao", "sigla_uf", "rede")
            .agg(F.count(F.lit(1)).alias("alunos"), F.count_if("presente").alias("presentes"), F.count("proficiencia").alias("notas"),
                 *weighted_sums("peso_aluno", _literate()), F.kll_sketch_agg_double("proficiencia", SKETCH_SIZE).alias("sketch")))
    level = lambda name, place: F.struct(F.lit(name).alias("nivel"), place.alias("territorio"))
    wide = (fine.withColumn("lugar", F.explode(F.array(level("brasil", F.lit("Brasil")), level("regiao", F.col("nome_regiao")),
                                                       level("uf", F.col("sigla_uf")))))
            .withColumn("rede", F.explode(F.array("rede", F.lit("total"))))
            .groupBy("ano", "lugar", "rede")
            .agg(*[F.sum(c).alias(c) for c in ("alunos", "presentes", "notas", "soma_peso_sucesso", "soma_peso")],
                 F.kll_merge_agg_double(F.when(F.col("notas") > 0, F.col("sketch"))).alias("sketch")))
    quartile = lambda p: F.when(F.col("notas") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))).alias(f"nota_p{p}")
    return wide.select("ano", "lugar.nivel", "lugar.territorio", "rede", "alunos",
                       share("presentes", "alunos").alias("percentual_participacao"),
                       rate_from_sums("soma_peso_sucesso", "soma_peso").alias("taxa"), *map(quartile, (25, 50, 75)))


def results_from_microdata(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal and state results of all network codes derived from the microdata, beside the published ones."""
    ind = Indicator(spark, folder)
    scored = F.when(F.col("proficiencia").isNotNull(), F.col("peso_aluno"))
    sums = ["alunos", "soma_peso_sucesso", "soma_peso", "soma_nota", "soma_peso_nota"]
    member = F.array(*[F.when(F.col("rede").isin(of), F.lit(code)) for code, of in TOTALS.items()])
    base = (ind.approved.filter(F.col("rede").isin(NETWORKS)).groupBy("ano", "id_municipio", "rede")
            .agg(F.count(F.lit(1)).alias("alunos"), *weighted_sums("peso_aluno", _literate()),
                 F.sum(scored * F.col("proficiencia")).alias("soma_nota"), F.sum(scored).alias("soma_peso_nota"))
            .withColumn("rede", F.explode(F.array_compact(F.concat(F.array("rede"), member)))))
    states = base.join(ind.table("diretorio_municipio").select("id_municipio", "sigla_uf"), "id_municipio")
    parts = []
    for level, rows, place, table in (("municipio", base, "id_municipio", "municipio"), ("uf", states, "sigla_uf", "uf")):
        derived = rows.groupBy(F.col(place).alias("local"), "ano", "rede").agg(*[F.sum(c).alias(c) for c in sums])
        published = ind.table(table).select(F.col(place).alias("local"), "ano", "rede", F.col("taxa_alfabetizacao").alias("taxa_publicada"),
                                            F.col("media_portugues").alias("media_publicada"))
        parts.append(derived.join(published, ["local", "ano", "rede"], "full").select(
            F.lit(level).alias("nivel"), "local", "ano", "rede", F.coalesce("alunos", F.lit(0)).alias("alunos"),
            rate_from_sums("soma_peso_sucesso", "soma_peso").alias("taxa_derivada"),
            F.when(F.col("soma_peso_nota") != 0, F.col("soma_nota") / F.col("soma_peso_nota")).alias("media_derivada"),
            "taxa_publicada", "media_publicada"))
    return parts[0].unionByName(parts[1])


def ranked(rows: DataFrame, measure: str, name: str) -> DataFrame:
    """Add 1 + the number of rows with a smaller ``measure``; ties share a number.

    Rows are ranked within each whole number of the measure and moved up by the rows
    below it, so that no task sorts all of them.
    """
    rows = rows.withColumn("faixa", F.floor(measure))
    below = rows.groupBy("faixa").count().select(
        "faixa", F.coalesce(F.sum("count").over(Window.orderBy("faixa").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("abaixo"))
    place = F.rank().over(Window.partitionBy("faixa").orderBy(measure))
    return rows.withColumn(name, place).join(below, "faixa").withColumn(name, F.col(name) + F.col("abaixo")).drop("faixa", "abaixo")


def municipal_progress(spark: SparkSession, folder: str, year: int = TARGET_YEAR) -> DataFrame:
    """Each municipality's yearly change of the official rate against the pace its target of ``year`` demands, slowest first."""
    results = read_table(spark, folder, "municipio").filter(F.col("rede") == C.PUBLIC_NETWORK_CODE)
    past = Window.partitionBy("id_municipio").orderBy("ano")
    steps = results.select("id_municipio", "ano", F.col("taxa_alfabetizacao").alias("taxa"),
                           F.lag("ano").over(past).alias("ano_anterior"), F.lag("taxa_alfabetizacao").over(past).alias("taxa_anterior"),
                           F.lead("ano").over(past).alias("depois"))
    last = steps.filter(F.col("depois").isNull() & F.col("ano_anterior").isNotNull())
    goal = current_targets_of_year(read_table(spark, folder, "meta_alfabetizacao_municipio"), year)
    paced = last.join(goal, "id_municipio", "left").select(
        "id_municipio", "ano_anterior", "taxa_anterior", "ano", "taxa",
        F.round((F.col("taxa") - F.col("taxa_anterior")) / (F.col("ano") - F.col("ano_anterior")), 6).alias("variacao"),
        F.when(F.col("ano") < year, F.round((F.col("meta_taxa") - F.col("taxa")) / F.nullif(F.lit(year) - F.col("ano"), F.lit(0)), 6))
        .alias("ritmo_necessario"))
    return ranked(paced.withColumn("no_ritmo", F.col("variacao") >= F.col("ritmo_necessario")), "variacao", "posicao").select(
        F.col("posicao").cast("bigint").alias("posicao"), *paced.columns, "no_ritmo")


def early_warning_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The running year's estimate per municipality week by week, with an alert below the year's target.

    A week starts on Monday (UTC) and holds the events whose accepted delivery was published in it.
    """
    ind = Indicator(spark, folder)
    events = public_events(ev.first_valid(ind.classified, with_arrival=True), ind.student_networks).filter(F.col("id_municipio").isNotNull())
    weekly = rate_sums(events.withColumn("semana", F.date_trunc("week", "publicado_em").cast("date")),
                       ["semana", "id_municipio"], "peso_aluno", event_success())
    so_far = Window.partitionBy("id_municipio").orderBy("semana").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    targets = current_targets_of_year(ind.table("meta_alfabetizacao_municipio"), C.ESTIMATE_YEAR)
    rated = weekly.select("semana", "id_municipio", F.col("alunos_total").alias("eventos_semana"), total("alunos_total").alias("eventos_acumulados"),
                          rate_from_sums(total("soma_peso_sucesso"), total("soma_peso")).alias("taxa_acumulada"))
    return rated.join(targets, "id_municipio", "left").select(
        "semana", "id_municipio", "eventos_semana", "eventos_acumulados", "taxa_acumulada", "meta_taxa",
        (F.col("taxa_acumulada") < F.col("meta_taxa")).alias("alerta"))


def vulnerability_profiles(spark: SparkSession, folder: str, year: int = PROFILE_YEAR, k: int = PROFILES) -> DataFrame:
    """Municipalities grouped into ``k`` profiles by rate, participation and distance to target; 1 has the lowest mean rate."""
    rows = Indicator(spark, folder).series.filter((F.col("origem") == C.ORIGIN_OFFICIAL) & (F.col("ano") == year)).select(
        "id_municipio", *PROFILE_MEASURES).dropna()
    return clusters.profiles(rows, PROFILE_MEASURES, k, "taxa", "id_municipio")


def inequality_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Variance of the scores per year, for the country and each state, split into what lies between states,
    municipalities, schools and pupils.

    Scores are taken relative to their state's mean, found first, so that squares keep their
    digits. The microdata is then summed per school, and all else comes from those sums.
    """
    ind = Indicator(spark, folder)
    ind.verify("students")
    students, _ = quality.quarantine_split(transform.prepare_students(ind.table("alunos"), ind.student_networks, "id_escola"), quarantine_rules())
    places = ind.table("diretorio_municipio").select("id_municipio", F.col("sigla_uf").alias("uf"))
    scored = (students.filter(F.col("proficiencia").isNotNull() & (F.col("peso_aluno") > 0)).join(places, "id_municipio")
              .select("ano", "uf", "id_municipio", "id_escola", F.col("proficiencia").alias("x"), F.col("peso_aluno").alias("w")))
    state = ["ano", "uf"]
    centres = scored.groupBy(*state).agg((F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("centro"))
    off = F.col("x") - F.col("centro")
    # d: weighted sum of differences from the centre; level sums of d * d / w give the squares between groups.
    schools = (scored.join(centres, state).groupBy(*state, "id_municipio", "id_escola")
               .agg(F.count(F.lit(1)).alias("alunos"), F.sum("w").alias("w"), F.sum(F.col("w") * off).alias("d"), F.sum(F.col("w") * off * off).alias("q"),
                    F.min("x").alias("menor"), F.max("x").alias("maior"), F.first("centro").alias("centro")))
    square = F.col("d") * F.col("d") / F.col("w")
    between = lambda inner: F.greatest(F.sum(inner) - F.sum("d") * F.sum("d") / F.sum("w"), F.lit(0.0))
    kept = [F.sum("alunos").alias("alunos"), F.min("menor").alias("menor"), F.max("maior").alias("maior"), F.first("centro").alias("centro"),
            F.sum("w").alias("w"), F.sum("d").alias("d")]
    towns = schools.groupBy(*state, "id_municipio").agg(*kept, F.sum(F.greatest(F.col("q") - square, F.lit(0.0))).alias("alunos_"), between(square).alias("escolas"))
    states = (towns.groupBy(*state).agg(*kept, F.sum("alunos_").alias("alunos_"), F.sum("escolas").alias("escolas"), between(square).alias("municipios"))
              .withColumn("media", F.col("centro") + F.col("d") / F.col("w")))
    country = Window.partitionBy("ano")
    away = F.col("media") - F.sum(F.col("w") * F.col("media")).over(country) / F.sum("w").over(country)
    parts = ["ufs", "municipios", "escolas", "alunos_"]
    territory = lambda name, part: F.struct(name.alias("territorio"), part.alias("ufs"))
    summed = (states.withColumn("entre", F.col("w") * away * away)
              .select("*", F.inline(F.array(territory(F.lit("Brasil"), F.col("entre")), territory(F.col("uf"), F.lit(0.0)))))
              .groupBy("ano", "territorio")
              .agg(F.sum("alunos").alias("alunos"), F.sum("w").alias("w"), (F.min("menor") < F.max("maior")).alias("differ"), *[F.sum(p).alias(p) for p in parts]))
    whole = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    percent = lambda part, name: F.when(F.col("differ"), F.round(100 * F.col(part) / whole, 6)).alias(name)
    return summed.select("ano", "territorio", "alunos", F.when(F.col("differ"), F.round(whole / F.col("w"), 6)).otherwise(0.0).alias("variancia"),
                         *map(percent, parts, ["entre_ufs", "entre_municipios", "entre_escolas", "entre_alunos"]))

"""How complete, how certain and how consistent the running cycle's preliminary rates are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.functions.flags import nan_to_null
from ratelake.functions.rates import rate_from_sums, share, weighted_sums
from ratelake.operators import checks
from ratelake.plans import events as ev
from ratelake.plans.indicator import Indicator, current_targets_long, event_success, event_sums, public_events

#: Network codes of state and municipal schools.
PUBLIC_CODES = ["2", "3"]
#: Normal quantile of a 95 % interval.
Z = 1.96
#: Range of the logarithm of a state's odds factor, and how often it is halved.
LOG_RANGE, HALVINGS = 100.0, 64
#: Rates this close to 0 or 100 differ from them by rounding only.
ROUNDING = 1e-9


def wilson_bound(share_: Column, size: Column, side: int) -> Column:
    """Lower (``side`` -1) or upper (1) bound of Wilson's interval of a share, in percent."""
    spread = F.sqrt(F.greatest(share_ * (1 - share_), F.lit(0.0)) / size + Z**2 / (4 * size * size))
    return F.round(100 * (share_ + Z**2 / (2 * size) + side * Z * spread) / (1 + Z**2 / size), 6)


def estimate_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """95 % interval of the running year's rate per municipality, state and country, and whether it settles the target.

    Unequal weights make events count for less: the interval uses their effective number.
    """
    ind = Indicator(spark, folder)
    ind.verify("estimates")
    events = public_events(ind.accepted, ind.student_networks).filter(F.col("id_municipio").isNotNull())
    sums = events.groupBy("id_municipio").agg(F.count(F.lit(1)).alias("eventos"), *weighted_sums("peso_aluno", event_success()),
                                              F.sum(F.col("peso_aluno") * F.col("peso_aluno")).alias("soma_quadrados"))
    level = lambda name, place: F.struct(F.lit(name).alias("nivel"), place.alias("local"))
    total = (sums.join(ind.table("diretorio_municipio").select("id_municipio", "sigla_uf"), "id_municipio", "left")
             .withColumn("lugar", F.explode(F.array(level("municipio", F.col("id_municipio")), level("uf", F.col("sigla_uf")),
                                                    level("brasil", F.lit("Brasil")))))
             .filter(F.col("lugar.local").isNotNull()).groupBy("lugar.nivel", "lugar.local")
             .agg(*[F.sum(c).alias(c) for c in ("eventos", "soma_peso_sucesso", "soma_peso", "soma_quadrados")]))
    goals = []
    for name, table, keys in (("municipio", "meta_alfabetizacao_municipio", ["id_municipio"]), ("uf", "meta_alfabetizacao_uf", ["sigla_uf"]),
                              ("brasil", "meta_alfabetizacao_brasil", [])):
        place = F.col(keys[0]) if keys else F.lit("Brasil")
        goals.append(current_targets_long(ind.table(table), keys).filter(F.col("ano_meta") == C.ESTIMATE_YEAR)
                     .select(F.lit(name).alias("nivel"), place.alias("local"), "meta_taxa"))
    wide = reduce(DataFrame.unionByName, goals[1:])
    checks.run_checks([checks.Check("states or country with two current targets", checks.repeated_keys(wide, ["nivel", "local"]))])
    part = F.col("soma_peso_sucesso") / F.nullif(F.col("soma_peso"), F.lit(0.0))
    size = F.col("soma_peso") * F.col("soma_peso") / F.nullif(F.col("soma_quadrados"), F.lit(0.0))
    rated = total.select("nivel", "local", "eventos", rate_from_sums("soma_peso_sucesso", "soma_peso").alias("taxa"),
                         wilson_bound(part, size, -1).alias("limite_inferior"), wilson_bound(part, size, 1).alias("limite_superior"))
    verdict = (F.when(F.col("taxa").isNull() | F.col("meta_taxa").isNull(), None)
               .when(F.col("limite_inferior") >= F.col("meta_taxa"), "acima")
               .when(F.col("limite_superior") < F.col("meta_taxa"), "abaixo").otherwise("indefinida"))
    return rated.join(goals[0].unionByName(wide), ["nivel", "local"], "left").select(*rated.columns, "meta_taxa", verdict.alias("situacao"))


def movable(rate: Column) -> Column:
    """Whether other odds change the rate: 0 and 100 stay what they are."""
    return (rate > ROUNDING) & (rate < 100 - ROUNDING)


def with_odds(rate: Column, factor: Column) -> Column:
    """The rate (in percent) whose odds are ``factor`` times those of ``rate``."""
    moved = 100 * factor * rate / (factor * rate + (100 - rate))
    return F.when(movable(rate), moved).when(factor.isNotNull(), rate)


def odds_factor(places: Column, target: Column) -> Column:
    """The factor on the odds of all ``places`` (``taxa``, ``peso``) that brings their weighted mean to ``target``.

    The mean grows with the factor, so halving an interval of its logarithm finds it. Null
    if no factor does: rates of 0 and 100 cannot move, and others never reach them.
    """
    total = lambda value: F.aggregate(places, F.lit(0.0), lambda sum_, p: sum_ + p.peso * value(p.taxa))
    weight, fixed = total(lambda _: F.lit(1.0)), total(lambda r: F.when(r >= 100 - ROUNDING, 1.0).otherwise(0.0))
    free = total(lambda r: F.when(movable(r), 1.0).otherwise(0.0))
    aim = target * weight

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_.low + range_.high) / 2
        below = total(lambda r: with_odds(r, F.exp(middle))) < aim
        return F.struct(F.when(below, middle).otherwise(range_.low).alias("low"), F.when(below, range_.high).otherwise(middle).alias("high"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), F.struct(F.lit(-LOG_RANGE).alias("low"), F.lit(LOG_RANGE).alias("high")),
                        halve, lambda range_: F.exp((range_.low + range_.high) / 2))
    return (F.when((free > 0) & (aim > 100 * fixed) & (aim < 100 * (fixed + free)), found)
            .when((free == 0) & (F.abs(aim - 100 * fixed) <= ROUNDING * weight), 1.0))


def anchored_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal estimates moved together, state by state, so that their weighted mean is the state's published rate.

    A state's municipalities (at most some hundreds) are gathered in one row to find its factor.
    """
    ind = Indicator(spark, folder)
    ind.verify("estimates")
    published = ind.table("meta_alfabetizacao_uf").filter((F.col("ano") == C.ESTIMATE_YEAR) & (F.col("rede") == C.PUBLIC_NETWORK_CODE)) \
        .select("sigla_uf", nan_to_null("taxa_alfabetizacao").alias("taxa_uf"))
    checks.run_checks([checks.Check("states with two published rates", checks.repeated_keys(published, ["sigla_uf"]))])
    rated = (event_sums(ind.accepted, ind.student_networks)
             .join(ind.table("diretorio_municipio").select("id_municipio", "sigla_uf"), "id_municipio", "left")
             .select("id_municipio", "sigla_uf", F.col("alunos_total").alias("alunos_no_fluxo"), "soma_peso",
                     rate_from_sums("soma_peso_sucesso", "soma_peso").alias("taxa_estimada")))
    states = (rated.filter(F.col("taxa_estimada").isNotNull()).groupBy("sigla_uf")
              .agg(F.collect_list(F.struct(F.col("taxa_estimada").alias("taxa"), F.col("soma_peso").alias("peso"))).alias("lugares")))
    factors = published.join(states, "sigla_uf", "left").select("sigla_uf", "taxa_uf", odds_factor(F.col("lugares"), F.col("taxa_uf")).alias("fator"))
    return rated.join(factors, "sigla_uf", "left").select(
        "id_municipio", "sigla_uf", "alunos_no_fluxo", "taxa_estimada", "taxa_uf", with_odds(F.col("taxa_estimada"), F.col("fator")).alias("taxa_ancorada"))


def cycle_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Pupils whose results arrived in the running cycle against those tested the year before, per municipality.

    Municipalities that sent nothing are listed too, and so are ids the directory does not know.
    """
    ind = Indicator(spark, folder)
    events = public_events(ev.first_valid(ind.classified, with_arrival=True), ind.student_networks).filter(F.col("id_municipio").isNotNull())
    received = (events.groupBy("id_municipio", "id_aluno").agg(F.max("publicado_em").alias("ultimo"))
                .groupBy("id_municipio").agg(F.count(F.lit(1)).alias("recebidos"), F.max("ultimo").alias("ultimo_resultado")))
    tested = (ind.approved.filter((F.col("ano") == C.ESTIMATE_YEAR - 1) & F.col("rede").isin(PUBLIC_CODES) & F.col("presente"))
              .groupBy("id_municipio").agg(F.count(F.lit(1)).alias("esperados")))
    listed = ind.table("diretorio_municipio").select("id_municipio", "nome", "sigla_uf")
    expected, arrived = (F.coalesce(c, F.lit(0)) for c in ("esperados", "recebidos"))
    return (listed.join(tested, "id_municipio", "full").join(received, "id_municipio", "full")
            .select("id_municipio", "nome", "sigla_uf", expected.alias("esperados"), arrived.alias("recebidos"),
                    F.greatest(expected - arrived, F.lit(0)).cast("bigint").alias("faltam"), share(arrived, expected).alias("percentual"), "ultimo_resultado"))

"""Risk of missing the next-cycle target, learnt from the municipal series with Spark ML.

Each official result of year t becomes one example: its rate, participation and the
effort needed to reach the target of t + 1 (target minus current rate). Where the
outcome of t + 1 is known (an official result compared with that target), it is the
label "missed". A logistic regression fitted on the labelled years scores the newest
year, whose outcome is still open, and municipalities are listed by the probability of
missing, highest first (a distributed sort; no single-partition numbering). Training and scoring are distributed; only the model coefficients reach the
driver, and scoring is a plain column expression of them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.plans.indicator import Indicator, current_targets_long

FEATURES = ["taxa", "esforco_necessario", "percentual_participacao"]


def risk_examples(series: DataFrame, current_targets: DataFrame) -> DataFrame:
    """One row per official result and year: features, next-year target and, if known, the label."""
    official = series.filter(F.col("origem") == C.ORIGIN_OFFICIAL).select(
        "ano", "id_municipio", "nome", "sigla_uf", "taxa", "percentual_participacao")
    next_target = current_targets.select(
        "id_municipio", (F.col("ano_meta") - 1).alias("ano"), F.col("meta_taxa").alias("meta_proxima"))
    outcome = series.filter(F.col("origem") == C.ORIGIN_OFFICIAL).select(
        "id_municipio", (F.col("ano") - 1).alias("ano"),
        F.when(F.col("atingiu_meta").isNotNull(), (~F.col("atingiu_meta")).cast("double"))
        .alias("nao_atingiu"))
    rows = (official.join(next_target, ["id_municipio", "ano"], "inner")
            .filter(F.col("meta_proxima").isNotNull())
            .join(outcome, ["id_municipio", "ano"], "left"))
    return rows.withColumn("esforco_necessario", F.col("meta_proxima") - F.col("taxa"))


def fit_risk(labelled: DataFrame):
    """Fit the logistic model on labelled examples; returns a function adding ``prob_nao_atingir``.

    Missing features are replaced by the training medians. With a single class in the
    labels the model degenerates to that class's base rate.
    """
    classes = labelled.agg(F.count_distinct("nao_atingiu").alias("k"),
                           F.avg("nao_atingiu").alias("p")).first()
    if classes["k"] is None or classes["k"] < 2:
        base = classes["p"]
        return lambda df: df.withColumn("prob_nao_atingir", F.lit(base).cast("double"))
    imputer = Imputer(inputCols=FEATURES, outputCols=[f"{c}_i" for c in FEATURES],
                      strategy="median").fit(labelled)
    assembler = VectorAssembler(inputCols=[f"{c}_i" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(labelCol="nao_atingiu", maxIter=100, regParam=0.01).fit(
        assembler.transform(imputer.transform(labelled)))
    medians = imputer.surrogateDF.first().asDict()
    weights = lr.coefficients.toArray().tolist()
    score = F.lit(float(lr.intercept))
    for name, w in zip(FEATURES, weights):
        score = score + F.lit(float(w)) * F.coalesce(F.col(name), F.lit(float(medians[name])))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    return lambda df: df.withColumn("prob_nao_atingir", probability)


def fit_and_score(examples: DataFrame) -> DataFrame:
    """Fit on labelled examples, score the newest unlabelled year."""
    labelled = examples.filter(F.col("nao_atingiu").isNotNull())
    newest = examples.agg(F.max("ano").alias("__newest"))
    to_score = examples.join(F.broadcast(newest), F.col("ano") == F.col("__newest"), "left_semi")
    return fit_risk(labelled)(to_score)


def target_miss_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities ranked by the modelled probability of missing their next-cycle target."""
    ind = Indicator(spark, folder)
    current = current_targets_long(ind.table("meta_alfabetizacao_municipio"), ["id_municipio"])
    scored = fit_and_score(risk_examples(ind.series, current))
    order = [F.desc_nulls_last("prob_nao_atingir"), F.asc("id_municipio")]
    return scored.select(
        "id_municipio", "nome", "sigla_uf", F.col("ano").alias("ano_base"),
        (F.col("ano") + 1).alias("ano_alvo"), "taxa", "meta_proxima", "esforco_necessario",
        "percentual_participacao", "prob_nao_atingir").orderBy(*order)

"""The target-miss risk model: held-out accuracy on a known rule, and sane scores on real data."""

import os

from pyspark.sql import functions as F

from ratelake.plans import model_queries
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    # Made-up examples: missing the target is likely when the effort needed is large.
    rows = []
    for i in range(400):
        effort = (i * 37 % 200) / 10.0 - 5.0
        rate = 30.0 + (i * 11 % 50)
        participation = 70.0 + (i * 7 % 30)
        missed = 1.0 if effort + ((i * 13 % 7) - 3) * 0.3 > 4.0 else 0.0
        rows.append((f"m{i}", rate, effort, participation if i % 9 else None, missed))
    df = spark.createDataFrame(rows, "id_municipio string, taxa double, esforco_necessario double, "
                                     "percentual_participacao double, nao_atingiu double")
    train = df.filter(F.xxhash64("id_municipio") % 5 != 0)
    test = df.filter(F.xxhash64("id_municipio") % 5 == 0)
    scored = model_queries.fit_risk(train)(test)
    acc = scored.agg(F.avg(((F.col("prob_nao_atingir") >= 0.5).cast("double") == F.col("nao_atingiu"))
                           .cast("double"))).first()[0]
    assert acc >= 0.85


def test_real_scores_are_probabilities(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = model_queries.target_miss_risk_model(spark, folder).collect()
    assert rows
    probs = [r["prob_nao_atingir"] for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert probs == sorted(probs, reverse=True)
    assert len({r["id_municipio"] for r in rows}) == len(rows)

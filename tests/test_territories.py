"""Comparisons of territories, weeks and groups against plain computations."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import duckdb
import numpy as np
import pytest

from ratelake.operators.clusters import profiles
from ratelake.operators.revisions import revisions
from ratelake.plans import territory_queries
from ratelake.plans.indicator import Indicator

NAN = float("nan")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quartiles_of_every_group(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    places = {r[0]: r[1:] for r in duckdb.sql(f"SELECT id_municipio, nome_regiao, sigla_uf FROM '{folder}/diretorio_municipio.parquet'").fetchall()}
    groups = defaultdict(list)
    for r in Indicator(spark, folder).approved.collect():
        if r["rede"] in ("1", "2", "3", "4") and r["id_municipio"] in places:
            region, state = places[r["id_municipio"]]
            for place in (("brasil", "Brasil"), ("regiao", region), ("uf", state)):
                for network in (r["rede"], "total"):
                    groups[(r["ano"], *place, network)].append(r)
    found = {tuple(r[:4]): r for r in territory_queries.network_territory_spread(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        row, weighted = found[key], [r for r in rows if r["peso_aluno"] is not None]
        assert row["alunos"] == len(rows)
        assert math.isclose(row["percentual_participacao"], 100 * sum(r["presente"] for r in rows) / len(rows))
        if weighted:
            rate = 100 * sum(r["peso_aluno"] for r in weighted if r["alfabetizado"] == "1") / sum(r["peso_aluno"] for r in weighted)
            assert math.isclose(row["taxa"], rate, abs_tol=1e-9)
        scores = np.array([r["proficiencia"] for r in rows if r["proficiencia"] is not None])
        for p in (25, 50, 75):
            value = row[f"nota_p{p}"]
            assert (value is None) == (len(scores) == 0)
            if len(scores):
                assert (scores < value).mean() <= p / 100 + 0.01 and (scores <= value).mean() >= p / 100 - 0.01


def test_weeks_add_up_to_the_estimate(spark, sf001):
    rows = territory_queries.early_warning_by_week(spark, sf001).collect()
    by_place = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["semana"]):
        by_place[r["id_municipio"]].append(r)
    estimates = {r["id_municipio"]: r for r in Indicator(spark, sf001).estimates.collect()}
    assert by_place.keys() == estimates.keys()
    for place, weeks in by_place.items():
        total, last, expected = 0, weeks[-1], estimates[place]
        for week in weeks:
            total += week["eventos_semana"]
            assert week["semana"].weekday() == 0 and week["eventos_acumulados"] == total
        assert (last["eventos_acumulados"], last["meta_taxa"]) == (expected["alunos_no_fluxo"], expected["meta_taxa"])
        assert math.isclose(last["taxa_acumulada"], expected["taxa_estimada"], abs_tol=1e-9)
        assert all(b["semana"] - a["semana"] >= timedelta(7) for a, b in zip(weeks, weeks[1:]))


def test_ranks_with_ties(spark):
    values = [-7.5, -0.2, 0.0, 0.0, 0.4, 0.4, 3.0, 99.0]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    found = sorted((r["v"], r["n"]) for r in territory_queries.ranked(table, "v", "n").collect())
    assert found == [(v, 1 + sum(x < v for x in values)) for v in values]


def test_profiles(spark):
    draw = np.random.default_rng(3)
    rows = [(f"m{i}{j}", float(x), float(y), 7.0) for i, (a, b) in enumerate([(80, 90), (20, 90), (50, 40), (30, 10)])
            for j, (x, y) in enumerate(draw.normal((a, b), 1, (30, 2)))]
    schema, measures = "id string, a double, b double, c double", ["a", "b", "c"]
    found = {r["id"]: (r["perfil"], r["distancia_centro"]) for r in profiles(spark.createDataFrame(rows, schema), measures, 4, "a", "id").collect()}
    again = {r["id"]: r["perfil"] for r in profiles(spark.createDataFrame(rows[::-1], schema), measures, 4, "a", "id").collect()}
    assert {i: p for i, (p, _) in found.items()} == again
    assert {i[:2]: p for i, p in again.items()} == {"m0": 4, "m1": 1, "m2": 3, "m3": 2} and len(set(again.values())) == 4
    few = spark.createDataFrame([("x", 1.0, 1.0, 1.0), ("y", 1.0, 1.0, 1.0), ("z", 2.0, 1.0, 1.0)], schema)
    assert {r["id"]: (r["perfil"], r["distancia_centro"]) for r in profiles(few, measures, 4, "a", "id").collect()} == {
        "x": (1, 0.0), "y": (1, 0.0), "z": (2, 0.0)}
    assert profiles(few.limit(0), measures, 4, "a", "id").isEmpty()


def test_revisions(spark):
    schema = "k string, n int, v double, w string, stamp int"
    old = spark.createDataFrame([("a", 1, 1.0, None, 1), ("b", 1, NAN, "x", 1), ("c", None, 2.0, "x", 1), ("d", 1, 2.0, "x", 1), ("e", 1, None, None, 1)], schema)
    new = spark.createDataFrame([("a", 1, 1.0, "", 2), ("b", 1, NAN, "x", 2), ("c", None, 3.0, None, 2), ("f", 1, 5.0, "x", 2), ("e", 1, None, None, 2)], schema)
    compare = lambda a, b: {tuple(r) for r in revisions(a, b, ["k", "n"], {"v": "taxa"}, ("stamp",)).collect()}
    assert compare(old, new) == {("a", 1, "alterado", 1.0, 1.0, "w"), ("c", None, "alterado", 2.0, 3.0, "v,w"),
                                 ("d", 1, "removido", 2.0, None, None), ("f", 1, "novo", None, 5.0, None)}
    assert {r[:3] for r in compare(new, old)} == {("a", 1, "alterado"), ("c", None, "alterado"), ("d", 1, "novo"), ("f", 1, "removido")}
    assert compare(old, old) == set()

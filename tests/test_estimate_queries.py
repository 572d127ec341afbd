"""Coverage, intervals, anchored rates and parts of the variance against plain computations."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratelake.plans import estimate_queries, territory_queries
from ratelake.plans import events as ev
from ratelake.plans.indicator import Indicator, public_events

near = lambda a, b, tolerance=1e-5: (a is None) == (b is None) and (a is None or math.isclose(a, b, abs_tol=tolerance))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def counted_events(ind):
    rows = public_events(ev.first_valid(ind.classified, with_arrival=True), ind.student_networks).collect()
    return [r for r in rows if r["id_municipio"] is not None]


def states_of(ind):
    return {r["id_municipio"]: r["sigla_uf"] for r in ind.table("diretorio_municipio").collect()}


def test_intervals(spark, folder):
    ind = Indicator(spark, folder)
    states, groups = states_of(ind), defaultdict(list)
    for r in counted_events(ind):
        groups["municipio", r["id_municipio"]].append(r)
        groups["brasil", "Brasil"].append(r)
        if r["id_municipio"] in states:
            groups["uf", states[r["id_municipio"]]].append(r)
    goals = {}
    for level, table, key in (("municipio", "municipio", "id_municipio"), ("uf", "uf", "sigla_uf"), ("brasil", "brasil", None)):
        rows = ind.table(f"meta_alfabetizacao_{table}").collect()
        newest = max(r["ano"] for r in rows)
        goals |= {(level, r[key] if key else "Brasil"): r["meta_alfabetizacao_2025"] for r in rows if r["ano"] == newest}
    found = {(r["nivel"], r["local"]): r for r in estimate_queries.estimate_confidence(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        r, w = found[key], [x["peso_aluno"] for x in rows]
        p = sum(x["peso_aluno"] for x in rows if x["proficiencia"] >= 743) / sum(w)
        n = sum(w)**2 / sum(x * x for x in w)
        half = 1.96 * math.sqrt(p * (1 - p) / n + 1.96**2 / (4 * n * n))
        low, high = (100 * (p + 1.96**2 / (2 * n) + s * half) / (1 + 1.96**2 / n) for s in (-1, 1))
        goal = goals.get(key)
        assert r["eventos"] == len(rows) and near(r["taxa"], 100 * p) and near(r["limite_inferior"], low) and near(r["limite_superior"], high)
        assert near(r["meta_taxa"], goal)
        assert r["situacao"] == (None if goal is None else "acima" if low >= goal else "abaixo" if high < goal else "indefinida")


def test_anchored_means(spark, folder):
    ind = Indicator(spark, folder)
    weights, groups = defaultdict(float), defaultdict(list)
    for r in counted_events(ind):
        weights[r["id_municipio"]] += r["peso_aluno"]
    rows = estimate_queries.anchored_estimate(spark, folder).collect()
    assert {r["id_municipio"] for r in rows} == weights.keys() and len(rows) == len(weights)
    for r in rows:
        groups[r["sigla_uf"], r["taxa_uf"]].append(r)
    assert any(r["taxa_ancorada"] is not None for r in rows)
    for (state, rate), places in groups.items():
        moved = [r for r in places if r["taxa_ancorada"] is not None]
        if state is None or rate is None:
            assert not moved
        elif moved:
            total = sum(weights[r["id_municipio"]] for r in moved)
            assert near(sum(weights[r["id_municipio"]] * r["taxa_ancorada"] for r in moved) / total, rate, 1e-8)
            odds = [r["taxa_ancorada"] / (100 - r["taxa_ancorada"]) / (r["taxa_estimada"] / (100 - r["taxa_estimada"]))
                    for r in moved if 1e-9 < r["taxa_estimada"] < 100 - 1e-9]
            assert all(math.isclose(o, odds[0], rel_tol=1e-6) for o in odds)
            assert all(r["taxa_ancorada"] == r["taxa_estimada"] for r in moved if r["taxa_estimada"] in (0, 100))


def test_factor_of_odds(spark):
    cases = [([(50.0, 1.0)], 80.0, 4.0), ([(0.0, 1.0), (100.0, 1.0)], 50.0, 1.0), ([(0.0, 1.0), (100.0, 1.0)], 60.0, None),
             ([(0.0, 1.0), (50.0, 1.0)], 50.0, None), ([(0.0, 1.0), (50.0, 1.0)], 40.0, 4.0), ([(50.0, 2.0)], 0.0, None), ([(50.0, 2.0)], None, None), (None, 50.0, None)]
    table = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(cases)], "i int, p array<struct<taxa double, peso double>>, t double")
    for r in table.select("i", estimate_queries.odds_factor(F.col("p"), F.col("t")).alias("k")).collect():
        assert near(r["k"], cases[r["i"]][2], 1e-9)


def test_coverage(spark, folder):
    ind = Indicator(spark, folder)
    pupils, last, tested = defaultdict(set), {}, defaultdict(int)
    for r in counted_events(ind):
        pupils[r["id_municipio"]].add(r["id_aluno"])
        last[r["id_municipio"]] = max(r["publicado_em"], last.get(r["id_municipio"], r["publicado_em"]))
    for r in ind.approved.collect():
        tested[r["id_municipio"]] += r["ano"] == 2024 and r["rede"] in ("2", "3") and r["presente"]
    states = states_of(ind)
    rows = estimate_queries.cycle_coverage(spark, folder).collect()
    assert sorted(r["id_municipio"] for r in rows) == sorted(states.keys() | pupils.keys() | {k for k, n in tested.items() if n})
    for r in rows:
        place = r["id_municipio"]
        expected, received = tested[place], len(pupils[place])
        assert (r["sigla_uf"], r["esperados"], r["recebidos"], r["faltam"], r["ultimo_resultado"]) == (
            states.get(place), expected, received, max(0, expected - received), last.get(place))
        assert near(r["percentual"], 100 * received / expected if expected else None)


def test_parts_of_the_variance(spark, folder):
    ind = Indicator(spark, folder)
    states, groups = states_of(ind), defaultdict(list)
    for r in ind.table("alunos").collect():
        x, w, place = r["proficiencia"], r["peso_aluno"], r["id_municipio"]
        if r["presenca"] == "1" and x is not None and x == x and w is not None and w > 0 and place in states:
            row = (x, w, states[place], place, (place, r["id_escola"]))
            groups[r["ano"], "Brasil"].append(row)
            groups[r["ano"], states[place]].append(row)
    found = {(r["ano"], r["territorio"]): r for r in territory_queries.inequality_decomposition(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        total = sum(r[1] for r in rows)
        means = [[sum(r[0] * r[1] for r in rows) / total] * len(rows)]
        for level in (2, 3, 4):
            sums = defaultdict(lambda: [0.0, 0.0])
            for r in rows:
                sums[r[level]][0] += r[0] * r[1]
                sums[r[level]][1] += r[1]
            means.append([sums[r[level]][0] / sums[r[level]][1] for r in rows])
        means.append([r[0] for r in rows])
        parts = [sum(r[1] * (b - a)**2 for r, a, b in zip(rows, outer, inner)) / total for outer, inner in zip(means, means[1:])]
        equal = len({r[0] for r in rows}) == 1
        r = found[key]
        assert r["alunos"] == len(rows) and near(r["variancia"], sum(parts))
        for name, part in zip(("entre_ufs", "entre_municipios", "entre_escolas", "entre_alunos"), parts):
            assert near(r[name], None if equal else 100 * part / sum(parts))

"""A small pipeline computed by hand: students, results, targets and events of three places.

All rows are made up for the test. Weights are small integers so every sum is exact.
"""

import pytest
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.operators.checks import CheckFailed
from ratelake.plans.indicator import Indicator, indicator_series
from ratelake.session import RunClock

DIC = [("alunos", "rede", "1", "Federal"), ("alunos", "rede", "2", "Estadual"),
       ("alunos", "rede", "3", "Municipal"), ("alunos", "rede", "4", "Privada"),
       ("alunos", "rede", "4", "Privada"), ("alunos", "rede", None, "sem codigo"),
       ("uf", "rede", "2", "Estadual"), ("uf", "rede", "3", "Municipal"), ("uf", "rede", "5", "Pública")]
STUDENTS = [  # ano, municipio, aluno, rede, presenca, alfabetizado, nota, peso
    (2024, "M1", "a1", "3", "1", "1", 743.0, 2.0),
    (2024, "M1", "a2", "2", "1", "0", 742.9, 1.0),
    (2024, "M1", "a3", "3", "1", "1", 800.0, 1.0),
    (2024, "M1", "a4", "3", "0", "0", None, None),
    (2024, "M1", "a5", "4", "1", "1", 850.0, 5.0),
    (2024, "M1", "a6", "3", "1", "0", None, None),
    (2024, "M2", "a7", "3", "0", "0", 700.0, 1.0),
    (2024, "M2", "a8", "3", "0", "0", None, None),
]
RESULTS = [(2023, "M1", "5", 60.0), (2024, "M1", "5", 70.0), (2024, "M1", "3", 72.0),
           (2024, "M2", "5", 40.0), (2024, "M3", "5", 55.0)]
TARGETS = [(2023, "M1", 65.0, 68.0), (2023, "M3", 50.0, 52.0), (2024, "M1", 70.0, 74.0),
           (2024, "M2", 50.0, 55.0)]
EVENTS = [("e1", "M1", "3", 743.0, 3.0), ("e2", "M1", "2", 700.0, 1.0), ("e3", "M1", "4", 800.0, 9.0)]
DIRECTORY = [("M1", "Um", "AA"), ("M2", "Dois", "AA"), ("M3", "Tres", "BB")]


def tables(spark, directory=DIRECTORY, results=RESULTS):
    alunos = spark.createDataFrame(
        [(a, m, "e", s, "c", "2", r, p, "1", al, n, w) for a, m, s, r, p, al, n, w in STUDENTS],
        "ano bigint, id_municipio string, id_escola string, id_aluno string, caderno string, serie string, "
        "rede string, presenca string, preenchimento_caderno string, alfabetizado string, "
        "proficiencia double, peso_aluno double")
    municipio = spark.createDataFrame([(a, m, "2", r, t, None) for a, m, r, t in results],
                                      "ano bigint, id_municipio string, serie string, rede string, "
                                      "taxa_alfabetizacao double, media_portugues double")
    metas = spark.createDataFrame([(v, m, "5", None, None, t24, t25) for v, m, t24, t25 in TARGETS],
                                  "ano bigint, id_municipio string, rede string, taxa_alfabetizacao double, "
                                  "percentual_participacao double, meta_alfabetizacao_2024 double, "
                                  "meta_alfabetizacao_2025 double")
    dic = spark.createDataFrame([(t, c, k, "2023", v) for t, c, k, v in DIC],
                                "id_tabela string, nome_coluna string, chave string, cobertura_temporal string, valor string")
    dim = spark.createDataFrame([(m, n, uf, "Estado " + uf, "Regiao") for m, n, uf in directory],
                                "id_municipio string, nome string, sigla_uf string, nome_uf string, nome_regiao string")
    events = spark.createDataFrame([(i, 1, "2025-09-01T00:00:00Z", m, r, "x", p, w) for i, m, r, p, w in EVENTS],
                                   "id_evento string, schema_version bigint, event_time string, id_municipio string, "
                                   "rede string, id_aluno string, proficiencia double, peso_aluno double")
    return {"alunos": alunos, "municipio": municipio, "meta_alfabetizacao_municipio": metas,
            "dicionario": dic, "diretorio_municipio": dim}, events


def indicator(spark, **kw):
    t, events = tables(spark, **kw)
    return Indicator(spark, "", RunClock(), tables=t, accepted=events)


def test_quarantine_and_targets(spark):
    ind = indicator(spark)
    assert ind.approved.count() == 6
    q = {r["id_aluno"]: r["motivo_quarentena"] for r in ind.quarantined.collect()}
    assert q == {"a6": C.REASON_PRESENT_NO_SCORE, "a7": C.REASON_ABSENT_WITH_SCORE}
    res = {(r["ano"], r["id_municipio"], r["rede"]): r["meta_taxa"] for r in ind.results.collect()}
    assert res[(2024, "M1", "3")] is None and res[(2024, "M1", "5")] == 70.0
    assert res[(2024, "M3", "5")] is None and res[(2023, "M1", "5")] is None


def test_gold_series(spark):
    rows = {(r["ano"], r["id_municipio"], r["origem"]): r for r in indicator(spark).series.collect()}
    assert len(rows) == 5
    m1 = rows[(2024, "M1", C.ORIGIN_OFFICIAL)]
    assert (m1["taxa"], m1["percentual_participacao"], m1["taxa_ajustada"], m1["alunos_presentes"]) == (70.0, 75.0, 56.25, 3)
    assert (m1["meta_taxa"], m1["distancia_meta"], m1["atingiu_meta"]) == (70.0, 0.0, True)
    m2 = rows[(2024, "M2", C.ORIGIN_OFFICIAL)]
    assert (m2["percentual_participacao"], m2["taxa_ajustada"], m2["alunos_presentes"]) == (0.0, None, 0)
    assert (m2["distancia_meta"], m2["atingiu_meta"]) == (-10.0, False)
    m3 = rows[(2024, "M3", C.ORIGIN_OFFICIAL)]
    assert (m3["meta_taxa"], m3["atingiu_meta"], m3["percentual_participacao"]) == (None, None, None)
    old = rows[(2023, "M1", C.ORIGIN_OFFICIAL)]
    assert (old["meta_taxa"], old["atingiu_meta"]) == (None, None)
    est = rows[(2025, "M1", C.ORIGIN_STREAM)]
    assert (est["taxa"], est["alunos_no_fluxo"], est["meta_taxa"], est["distancia_meta"], est["atingiu_meta"]) == (75.0, 2, 74.0, 1.0, None)


def test_repeated_directory_key_aborts(spark):
    with pytest.raises(CheckFailed):
        indicator(spark, directory=DIRECTORY + [("M1", "Outro", "CC")]).results


def test_unused_repeated_directory_key_passes(spark):
    assert indicator(spark, directory=DIRECTORY + [("M9", "Nove", "CC"), ("M9", "Nove", "CC")]).results.count() == 5


def test_result_without_directory_row_aborts(spark):
    with pytest.raises(CheckFailed):
        indicator(spark, directory=DIRECTORY[:2]).results


def test_official_row_supersedes_estimate(spark):
    ind = indicator(spark, results=RESULTS + [(2025, "M1", "5", 71.0)])
    rows = [r for r in ind.series.collect() if r["ano"] == 2025]
    assert len(rows) == 1 and rows[0]["origem"] == C.ORIGIN_OFFICIAL
    assert (rows[0]["distancia_meta"], rows[0]["atingiu_meta"]) == (-3.0, False)


def test_weights_scale_invariance(spark):
    ind = indicator(spark)
    scaled = ind.approved.withColumn("peso_aluno", F.col("peso_aluno") * 7.5)
    from ratelake.plans.indicator import municipal_metrics
    a = {r["id_municipio"]: r["taxa_oficial_calculada"] for r in ind.metrics.collect()}
    b = {r["id_municipio"]: r["taxa_oficial_calculada"] for r in municipal_metrics(scaled).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9


def test_series_without_supersede_keeps_both(spark):
    ind = indicator(spark, results=RESULTS + [(2025, "M1", "5", 71.0)])
    both = indicator_series(ind.results, ind.metrics, ind.estimates, ind.clock, drop_superseded=False)
    assert both.filter(F.col("ano") == 2025).count() == 2

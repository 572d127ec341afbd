"""Properties of the student split and the rates, over generated student rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratelake.plans.indicator import municipal_metrics, silver_students
from ratelake.operators.transform import dictionary_slice
from ratelake.session import RunClock

SCHEMA = ("ano bigint, id_municipio string, id_escola string, id_aluno string, caderno string, "
          "serie string, rede string, presenca string, preenchimento_caderno string, "
          "alfabetizado string, proficiencia double, peso_aluno double")

student = st.tuples(
    st.sampled_from([2023, 2024]), st.sampled_from(["M1", "M2", "M3", None]),
    st.sampled_from(["1", "2", "3", "4", None]), st.sampled_from(["0", "1", None]),
    st.sampled_from(["0", "1", None]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(578.5, 904.4)),
    st.one_of(st.none(), st.just(float("nan")), st.integers(1, 8).map(lambda i: i / 4)),
)


def frame(spark, rows):
    data = [(a, m, "e", f"s{i}", "c", "2", r, p, "1", al, n, w)
            for i, (a, m, r, p, al, n, w) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def dictionary(spark):
    # Made-up dictionary rows with the network labels the rates rely on.
    rows = [("alunos", "rede", "1", "2023", "Federal"), ("alunos", "rede", "2", "2023", "Estadual"),
            ("alunos", "rede", "3", "2023", "Municipal"), ("alunos", "rede", "4", "2023", "Privada")]
    return spark.createDataFrame(rows, "id_tabela string, nome_coluna string, chave string, "
                                       "cobertura_temporal string, valor string")


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(student, min_size=0, max_size=40))
def test_split_conserves_rows_and_rates_stay_in_range(spark, rows):
    df = frame(spark, rows)
    approved, quarantined = silver_students(df, dictionary_slice(dictionary(spark), "alunos", "rede"), RunClock())
    assert approved.count() + quarantined.count() == len(rows)
    for r in municipal_metrics(approved).collect():
        assert 0 <= r["alunos_presentes"] <= r["alunos_total"]
        assert 0.0 <= r["percentual_participacao"] <= 100.0
        if r["taxa_oficial_calculada"] is not None:
            assert -1e-9 <= r["taxa_oficial_calculada"] <= 100.0 + 1e-9
            assert r["taxa_ajustada"] <= r["taxa_oficial_calculada"] + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(student, min_size=1, max_size=40), st.integers(2, 9))
def test_rates_do_not_depend_on_partitioning(spark, rows, parts):
    df = frame(spark, rows)
    pairs = dictionary_slice(dictionary(spark), "alunos", "rede")
    one = municipal_metrics(silver_students(df.coalesce(1), pairs, RunClock())[0])
    many = municipal_metrics(silver_students(df.repartition(parts), pairs, RunClock())[0])
    key = ["ano", "id_municipio"]
    a = {tuple(r[k] for k in key): r for r in one.collect()}
    b = {tuple(r[k] for k in key): r for r in many.collect()}
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k]["taxa_oficial_calculada"], b[k]["taxa_oficial_calculada"]
        assert (x is None and y is None) or abs(x - y) < 1e-9
        assert a[k]["alunos_total"] == b[k]["alunos_total"]

"""Queries over accepted events against a plain-Python computation over the same messages."""

import os
from collections import defaultdict

import pytest

from ratelake import config as C
from ratelake.plans import silver_queries, stream_queries
from ratelake.sources.tables import read_table
from tests.conftest import data_root
from tests.test_contract import python_reason
import json


def python_accepted(spark, folder):
    """First valid delivery of each event id in (publish time, message id) order."""
    rows = read_table(spark, folder, C.MESSAGES_TABLE).collect()
    rows.sort(key=lambda r: (r["publicado_em"], r["id_mensagem"]))
    seen, out = set(), []
    for r in rows:
        payload = bytes(r["payload"])
        if python_reason(payload) is not None:
            continue
        ev = json.loads(payload.decode("utf-8"))
        if ev["id_evento"] in seen:
            continue
        seen.add(ev["id_evento"])
        out.append(ev)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_estimate_matches_python(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    events = python_accepted(spark, folder)
    dic = read_table(spark, folder, "dicionario").collect()
    labels = {r["chave"]: r["valor"] for r in dic if r["id_tabela"] == "alunos" and r["nome_coluna"] == "rede"}
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for ev in events:
        if labels.get(ev["rede"]) not in C.PUBLIC_NETWORK_LABELS or ev["id_municipio"] is None:
            continue
        s = sums[ev["id_municipio"]]
        s[0] += 1
        s[1] += ev["peso_aluno"] if ev["proficiencia"] >= C.LITERACY_CUTOFF else 0.0
        s[2] += ev["peso_aluno"]
    got = {r["id_municipio"]: r for r in silver_queries.estimate_2025(spark, folder).collect()}
    assert set(got) == set(sums)
    for k, (n, sws, sw) in sums.items():
        assert got[k]["alunos_no_fluxo"] == n
        expected = 100.0 * sws / sw if sw != 0 else None
        assert (got[k]["taxa_estimada"] is None and expected is None) or abs(got[k]["taxa_estimada"] - expected) < 1e-9


def test_busiest_and_overall_rate_match_python(spark):
    folder = os.path.join(data_root(), "sf0.01")
    events = python_accepted(spark, folder)
    counts = defaultdict(int)
    for ev in events:
        if ev["id_municipio"] is not None:
            counts[ev["id_municipio"]] += 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r["id_municipio"], r["eventos"]) for r in stream_queries.busiest_stream_municipalities(spark, folder).collect()]
    assert got == top
    overall = stream_queries.overall_stream_rate(spark, folder).first()
    sw = sum(ev["peso_aluno"] for ev in events)
    sws = sum(ev["peso_aluno"] for ev in events if ev["proficiencia"] >= C.LITERACY_CUTOFF)
    assert overall["eventos"] == len(events)
    assert abs(overall["taxa"] - 100.0 * sws / sw) < 1e-9


def test_dead_letter_counts_match_python(spark):
    folder = os.path.join(data_root(), "sf0.01")
    reasons = defaultdict(int)
    for r in read_table(spark, folder, C.MESSAGES_TABLE).collect():
        reason = python_reason(bytes(r["payload"]))
        if reason is not None:
            reasons[reason] += 1
    got = {r["motivo"]: r["n"] for r in stream_queries.dlq_reason_counts(spark, folder).collect()}
    assert got == dict(reasons)


def test_replayed_messages_pass_the_contract(spark):
    folder = os.path.join(data_root(), "sf0.01")
    msgs = silver_queries.replay_sample_as_messages(spark, folder).collect()
    assert len(msgs) == silver_queries.SAMPLE_SIZE
    ids = set()
    for m in msgs:
        assert python_reason(m["payload"].encode("utf-8")) is None
        ids.add(json.loads(m["payload"])["id_evento"])
    assert len(ids) == len(msgs)


def test_sample_is_reproducible_and_partitioning_free(spark):
    folder = os.path.join(data_root(), "sf0.01")
    a = silver_queries.sample_complete_cases(spark, folder).collect()
    from ratelake.operators import transform
    shuffled = silver_queries.complete_cases(spark, folder).repartition(7)
    b = transform.sample_rows(shuffled, silver_queries.SAMPLE_SIZE, silver_queries.SAMPLE_SEED).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == silver_queries.SAMPLE_SIZE


def test_event_lag_counts_match_python(spark):
    from datetime import datetime
    folder = os.path.join(data_root(), "sf0.01")
    rows = read_table(spark, folder, C.MESSAGES_TABLE).collect()
    rows.sort(key=lambda r: (r["publicado_em"], r["id_mensagem"]))
    seen, per_month = set(), defaultdict(lambda: [0, 0])
    for r in rows:
        payload = bytes(r["payload"])
        if python_reason(payload) is not None:
            continue
        ev = json.loads(payload.decode("utf-8"))
        if ev["id_evento"] in seen:
            continue
        seen.add(ev["id_evento"])
        month = r["publicado_em"].strftime("%Y-%m")
        t = datetime.strptime(ev["event_time"], "%Y-%m-%dT%H:%M:%SZ")
        late = (r["publicado_em"] - t).total_seconds() / 86400 > 30
        per_month[month][0] += 1
        per_month[month][1] += late
    got = {r["mes_publicacao"].strftime("%Y-%m"): [r["eventos"], r["eventos_atraso_30d"]]
           for r in stream_queries.stream_event_lag(spark, folder).collect()}
    assert got == {k: v for k, v in per_month.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_counters_match_python(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    rows = read_table(spark, folder, C.MESSAGES_TABLE).collect()
    malformed = sum(python_reason(bytes(r["payload"])) is not None for r in rows)
    accepted = len(python_accepted(spark, folder))
    got = stream_queries.ingest_counters(spark, folder).first()
    assert (got["lidos"], got["validos"], got["duplicados"], got["malformados"]) == (
        len(rows), accepted, len(rows) - malformed - accepted, malformed)


def test_estimate_backtest_matches_python(spark):
    from ratelake.plans import report_queries
    folder = os.path.join(data_root(), "sf0.01")
    dic = read_table(spark, folder, "dicionario").collect()
    labels = {r["chave"]: r["valor"] for r in dic if r["id_tabela"] == "alunos" and r["nome_coluna"] == "rede"}
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    import math
    for r in read_table(spark, folder, "alunos").collect():
        p, w = r["proficiencia"], r["peso_aluno"]
        if r["ano"] != 2024 or p is None or w is None or math.isnan(p) or math.isnan(w):
            continue
        if labels.get(r["rede"]) not in C.PUBLIC_NETWORK_LABELS:
            continue
        s = sums[r["id_municipio"]]
        s[0] += 1
        s[1] += w if p >= C.LITERACY_CUTOFF else 0.0
        s[2] += w
    official = {r["id_municipio"]: r["taxa_alfabetizacao"] for r in read_table(spark, folder, "municipio").collect()
                if r["ano"] == 2024 and r["rede"] == "5"}
    got = {r["id_municipio"]: r for r in report_queries.estimate_backtest(spark, folder).collect()}
    assert set(got) == set(official)
    for k, r in got.items():
        if k in sums:
            n, sws, sw = sums[k]
            assert r["eventos"] == n and abs(r["taxa_estimada"] - 100.0 * sws / sw) < 1e-9
            assert abs(r["diferenca"] - (r["taxa_estimada"] - official[k])) < 1e-9
        else:
            assert r["eventos"] is None and r["taxa_estimada"] is None

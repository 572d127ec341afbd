"""The event contract: Spark expressions against a plain-Python statement of the same rules."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ratelake import config as C
from ratelake.plans import events as ev
from ratelake.sources.tables import read_table
from tests.conftest import data_root

REQUIRED = set(C.EVENT_FIELDS)


class _Invalid(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


def _no_constants(_):
    raise _Invalid("NaN or Infinity")


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def python_reason(payload: bytes):
    """Brute-force statement of the contract, one message at a time."""
    try:
        text = payload.decode("utf-8")
        value = json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError):
        return C.REASON_INVALID_JSON
    if value is None:
        return C.REASON_INVALID_JSON
    if not isinstance(value, dict):
        return C.REASON_NOT_OBJECT
    missing = sorted(REQUIRED - value.keys())
    if missing:
        return f"{C.REASON_MISSING_FIELDS}{missing}"
    version = value["schema_version"]
    if not (_is_number(version) and version == 1):
        shown = version if isinstance(version, str) else json.dumps(version)
        return f"{C.REASON_UNKNOWN_VERSION}{shown}"
    if not _is_number(value["proficiencia"]):
        return C.REASON_SCORE_NOT_NUMBER
    if not _is_number(value["peso_aluno"]):
        return C.REASON_WEIGHT_NOT_NUMBER
    not_text = [n for n in C.EVENT_STRING_FIELDS if not isinstance(value[n], str)]
    if not_text:
        return f"{C.REASON_FIELD_NOT_TEXT}{not_text}"
    return None


def judge(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id_mensagem bigint, payload binary")
    rows = ev.classify_messages(df.withColumn("publicado_em", F.current_timestamp())).collect()
    return {r["id_mensagem"]: r["motivo"] for r in rows}


# Payloads below are made up for the test.
EDGE_CASES = [
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 743.0, "peso_aluno": 1}',
    b'{"id_evento": "a", "schema_version": 1.0, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 743, "peso_aluno": 1.5, "extra": {"k": [1, 2]}}',
    b'null', b'[1]', b'"texto"', b'42', b'{"id_evento": "a"', b'\xff\xfe{}',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": NaN, "peso_aluno": 1}',
    b'{"id_evento": "a", "id_evento": "b", "schema_version": 1, "event_time": "t", "id_municipio": "1", '
    b'"rede": "3", "id_aluno": "x", "proficiencia": 700, "peso_aluno": 1}',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 700, "peso_aluno": 1} trailing',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 700, "peso_aluno": 1}]',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 700, "peso_aluno": 1}\n',
    b'{"schema_version": 1, "event_time": "t", "rede": "3", "id_aluno": "x", "proficiencia": 700}',
    b'{"id_evento": "a", "schema_version": "1", "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 700, "peso_aluno": 1}',
    b'{"id_evento": "a", "schema_version": 99, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 700, "peso_aluno": 1}',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": "750", "peso_aluno": 1}',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": null, "peso_aluno": 1}',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": true, "peso_aluno": 1}',
    b'{"id_evento": "a", "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": "3", '
    b'"id_aluno": "x", "proficiencia": 700, "peso_aluno": "1"}',
    b'{"id_evento": null, "schema_version": 1, "event_time": "t", "id_municipio": "1", "rede": 3, '
    b'"id_aluno": "x", "proficiencia": 700, "peso_aluno": 1}',
]


def test_edge_cases_match_python_statement(spark):
    got = judge(spark, EDGE_CASES)
    for i, payload in enumerate(EDGE_CASES):
        assert got[i] == python_reason(payload), payload


def test_true_version_is_rejected(spark):
    # Made-up payload: a boolean version is not the number 1.
    p = (b'{"id_evento": "a", "schema_version": true, "event_time": "t", "id_municipio": "1", '
         b'"rede": "3", "id_aluno": "x", "proficiencia": 700, "peso_aluno": 1}')
    assert judge(spark, [p])[0] == C.REASON_UNKNOWN_VERSION + "true"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_every_message_matches_python_statement(spark, folder_name):
    messages = read_table(spark, os.path.join(data_root(), folder_name), C.MESSAGES_TABLE)
    rows = ev.classify_messages(messages).select("id_mensagem", "payload", "motivo").collect()
    mismatches = [(r["id_mensagem"], r["motivo"], python_reason(bytes(r["payload"])))
                  for r in rows if r["motivo"] != python_reason(bytes(r["payload"]))]
    assert not mismatches, mismatches[:5]


def test_first_valid_copy_wins(spark):
    # Made-up deliveries: the same event sent twice with different scores, the first malformed copy ignored.
    body = ('{{"id_evento": "e1", "schema_version": 1, "event_time": "t", "id_municipio": "1", '
            '"rede": "3", "id_aluno": "x", "proficiencia": {p}, "peso_aluno": 1}}')
    rows = [(1, "2025-08-01 00:00:03", body.format(p="800").encode()),
            (2, "2025-08-01 00:00:01", body.format(p='"bad"').encode()),
            (3, "2025-08-01 00:00:02", body.format(p="700").encode()),
            (4, "2025-08-01 00:00:02", body.format(p="600").encode())]
    df = spark.createDataFrame(rows, "id_mensagem bigint, publicado_em string, payload binary") \
        .withColumn("publicado_em", F.to_timestamp("publicado_em"))
    out = ev.accepted_events(df).collect()
    assert len(out) == 1 and out[0]["proficiencia"] == 700.0

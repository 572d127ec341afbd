"""Two versions of the event contract in one log, on event messages made up for the test."""

import tempfile

from ratelake.streaming import upkeep
from ratelake.streaming.ingest import Consumer
from tests.test_upkeep import deliver

EVENT = ('{{"id_evento": "{}", "schema_version": {}, "event_time": "t", "id_municipio": "1", "rede": "3", "id_aluno": "x", '
         '"proficiencia": 700, "peso_aluno": 1{}}}')


def test_later_version_beside_the_first(spark):
    root = tempfile.mkdtemp(prefix="run-")
    consumer = lambda **options: Consumer(spark, f"{root}/in", f"{root}/log", f"{root}/ck", **options)
    events = lambda *rows: [EVENT.format(*r).encode() for r in rows]
    deliver(spark, f"{root}/in", events(("a", 1, ""), ("b", 1, ', "serie": "9"'), ("early", 2, ', "serie": "2"')))
    assert consumer().drain().malformados == 1
    deliver(spark, f"{root}/in", events(
        ("a", 2, ', "serie": "2"'), ("c", 2, ', "serie": "2"'), ("d", 2, ""), ("d", 1, ""), ("e", "2.0", ', "serie": "5"'), ("f", 2, ', "serie": 2'),
        ("g", 2, ', "serie": null'), ("h", 3, ', "serie": "2"'), ("i", 1, ', "serie": 7')), 11)
    counts = consumer(versions=(1, 2)).drain()
    assert (counts.lidos, counts.validos, counts.duplicados, counts.malformados) == (9, 4, 1, 4)
    log = consumer().log
    logged = lambda: {(r["id_evento"], r["schema_version"], r["serie"]) for r in log.accepted(added=("serie",)).collect()}
    expected = {("a", 1, None), ("b", 1, None), ("c", 2, "2"), ("d", 1, None), ("e", 2, "5"), ("i", 1, None)}
    assert logged() == expected
    reasons = sorted(r["motivo"] for r in log.dead_letters().collect())
    assert reasons == ["campos ausentes: ['serie']", "campos nao textuais: ['serie']", "campos nao textuais: ['serie']",
                       "schema_version desconhecida: 2", "schema_version desconhecida: 3"]
    upkeep.redrive(log, versions=(1, 2))
    assert logged() == expected | {("early", 2, "2")}
    upkeep.compact(log)
    assert logged() == expected | {("early", 2, "2")}

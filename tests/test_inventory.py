"""Table inventory, schema catalog and the CSV size estimate against direct computations."""

import math
import os

import pyarrow.parquet as pq

from ratelake.plans import lake_queries
from tests.conftest import data_root


def _csv_field(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    return str(v)


def test_csv_estimate_within_two_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = pq.read_table(os.path.join(folder, "alunos.parquet")).to_pylist()
    cols = list(rows[0])
    exact = len(",".join(cols).encode()) + 1 + sum(
        len(",".join(_csv_field(r[c]) for c in cols).encode("utf-8")) + 1 for r in rows)
    got = lake_queries.csv_footprint_estimate(spark, folder).first()
    assert got["linhas"] == len(rows)
    assert abs(got["csv_bytes"] - exact) <= 0.02 * exact
    assert got["parquet_bytes"] == os.path.getsize(os.path.join(folder, "alunos.parquet"))


def test_inventory_and_catalog(spark):
    folder = os.path.join(data_root(), "sf0.01")
    inv = lake_queries.table_inventory(spark, folder).collect()
    sizes = [r["bytes"] for r in inv]
    assert sizes == sorted(sizes, reverse=True)
    for r in inv:
        path = os.path.join(folder, f"{r['tabela']}.parquet")
        assert r["bytes"] == os.path.getsize(path) and r["arquivos"] == 1
        assert r["linhas"] == pq.ParquetFile(path).metadata.num_rows
    cat = lake_queries.schema_catalog(spark, folder).collect()
    alunos = [(r["posicao"], r["coluna"], r["tipo"]) for r in cat if r["tabela"] == "alunos"]
    assert alunos[0] == (1, "ano", "bigint") and alunos[-1] == (12, "peso_aluno", "double")
    assert {r["tipo"] for r in cat if r["tabela"] == "mensagens_resultado_aluno"} == {"bigint", "timestamp", "string", "binary"}

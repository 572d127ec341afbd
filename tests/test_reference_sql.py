"""Each query with a reference SQL file must return what DuckDB computes from that SQL."""

import os

import duckdb
import pytest

from ratelake.plans import gold_queries, report_queries, silver_queries, sql, territory_queries
from tests.helpers import assert_same_rows

TABLES = ["alunos", "municipio", "uf", "meta_alfabetizacao_municipio", "meta_alfabetizacao_uf",
          "meta_alfabetizacao_brasil", "dicionario", "diretorio_municipio"]
MODULES = [silver_queries, gold_queries, report_queries, territory_queries]


def query_function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(folder, text):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(text)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder_name):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    expected, cols = duck(folder, sql.load(name))
    actual = query_function(name)(spark, folder)
    assert actual.columns[:len(cols)] == cols or set(cols) <= set(actual.columns)
    assert_same_rows(actual.select(*cols).collect(), expected, cols)

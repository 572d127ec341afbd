"""Physical plans: no Python in the hot paths, pruned scans, pushed filters, one microdata shuffle."""

import os

from ratelake.plans import gold_queries, report_queries, silver_queries, stream_queries
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_no_python_udfs(spark):
    for q in (gold_queries.furthest_from_target, silver_queries.participation_metrics,
              stream_queries.estimate_by_state, report_queries.state_rates_from_microdata):
        text = plan_text(q(spark, folder()))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_microdata_scan_is_pruned(spark):
    df = silver_queries.participation_metrics(spark, folder())
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "id_escola" not in text and "caderno" not in text


def test_filters_reach_the_scan(spark):
    df = silver_queries.complete_cases(spark, folder())
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(ano), EqualTo(ano,2024)" in text


def test_state_rollup_aggregates_before_joining(spark):
    df = report_queries.state_rates_from_microdata(spark, folder())
    text = df._jdf.queryExecution().optimizedPlan().toString()
    first_agg = text.find("Aggregate")
    join = text.find("Join")
    last_agg = text.rfind("Aggregate")
    assert first_agg < join < last_agg

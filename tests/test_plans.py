"""Plan checks: the table work stays in the JVM (no Python evaluation outside file decoding, model
calls and vector scoring), and the header search pushes its row filter into the Parquet scan."""

from __future__ import annotations

import os

import pytest

from sheetcat.plans import findings as fjobs
from sheetcat.plans import portfolio as pjobs
from sheetcat.plans import structure as sjobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

JVM_ONLY = [pjobs.portfolio_facts, pjobs.abc_classify, pjobs.bcg_classify, pjobs.period_trends,
            sjobs.resolve_navigation, sjobs.column_stats, sjobs.infer_column_types, sjobs.categorical_domains,
            sjobs.name_columns, sjobs.flag_separator_rows, fjobs.route_findings, fjobs.apply_review_decisions,
            fjobs.parse_model_responses]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_header_search_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(sjobs.detect_header(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(row_idx), LessThan(row_idx,10)" in plan

"""Plan checks: the core jobs stay in JVM expressions (no Python UDF nodes)."""

from __future__ import annotations

import contextlib
import io

import pytest

from basketry.plans import folder_runs as q


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    q.order_brand_recommend, q.run_mine_rules_job, q.job_match_rules, q.read_basket_file_lines, q.document_word_rules,
])
def test_no_python_udf_in_plan(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_basket_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(q._order_brand(spark, sf0001))
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in plan
    assert "ReadSchema: struct<p_partkey:bigint,p_brand:string>" in plan

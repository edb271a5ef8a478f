"""No job evaluates Python per row or per batch: every plan stays in the JVM."""

import pytest

from reelstat.jobs import available_jobs, run_job

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_plan_has_no_python_nodes(spark, sf_small, name):
    df = run_job(spark, name, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)

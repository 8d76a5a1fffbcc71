"""Physical plans of every job: no nested-loop or Cartesian joins, no row-at-a-time
Python, Python batches only where the work is sequential, every window partitioned."""

from __future__ import annotations

import inspect
import re

import pytest

from opslens.plans import jobs

HELPERS = {"pages", "logs", "lines", "events"}
RUNS_A_STREAM = {"incremental_ingest"}
PYTHON_ALLOWED = {"batch_by_bytes", "batch_isolate_oversize", "deliver", "delivery_summary", "cycle_summary"}

NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in HELPERS | RUNS_A_STREAM
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, root_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, root_tiny))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), "window without partitioning"

"""Physical plans: no job pairs every row with every row, and scans read
only the columns a job needs."""

from __future__ import annotations

import pytest

from shelfwise.__main__ import discover_jobs
from shelfwise.plans import sales_reports

# Jobs that fit models, write stores or run streams are covered elsewhere;
# their returned frames only read back what they wrote.
SKIP = ("fit", "train", "sweep", "best_", "stream", "save_", "ingest", "load_", "upsert", "serve")
JOBS = {n: f for n, f in discover_jobs().items() if not any(s in n for s in SKIP)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_joins(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_histories_read_two_columns(spark, sf0001):
    plan = sales_reports.user_histories(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<contact_id:int,product_id:int>" in plan

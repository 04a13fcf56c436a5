"""However many assignments there are, a task compares a bounded number of them."""

from __future__ import annotations

import pytest

from grantlens import model
from grantlens.operators.breakdowns import mover_access_by_department_pair
from grantlens.operators.roles import held_names, mark_role_grants, role_threshold_sweep
from grantlens.sources.tables import load_tables


@pytest.mark.parametrize("job", [held_names, role_threshold_sweep, mark_role_grants, mover_access_by_department_pair])
def test_more_assignments_get_more_tasks(spark, sf_small, monkeypatch, job):
    usual = job(load_tables(spark, sf_small))
    monkeypatch.setattr(model, "ASSIGNMENTS_PER_TASK", 100)
    t = load_tables(spark, sf_small)
    tasks = -(-t.access_assignments.count() // 100)
    spread = job(t)
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert tasks > 8 and f", {tasks}" in next(line for line in plan.splitlines() if "RepartitionByExpression" in line)
    assert sorted(map(repr, spread.collect())) == sorted(map(repr, usual.collect()))

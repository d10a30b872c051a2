"""Jobs on the plans read and shuffle them as few times as their results need."""

import os
import re

import pytest

from gridflex.plans import audits, inputs, settle
from gridflex.sources import plans
from gridflex.sources.tables import read_table


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


SERIES_JOBS = [
    inputs.plan_revision_changes, audits.audit_reserve_blocks, settle.battery_soc, audits.audit_reserve_capacity,
]


@pytest.mark.parametrize("job", SERIES_JOBS, ids=lambda job: job.__name__)
def test_hours_of_a_unit_are_shuffled_once(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\(site_id#\d+L?, scenario_id#\d+, unit#\d+", plan)
    reads = re.findall(r"FileScan parquet \[[^\]]*submitted_at#", plan)
    assert 0 < len(shuffles) <= len(reads)


@pytest.mark.parametrize("job", [settle.scenario_cost_comparison, inputs.plan_revision_changes], ids=lambda job: job.__name__)
def test_tasks_on_plans_stay_small_as_the_table_grows(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(plans, "ROWS_A_TASK", 1000)
    root = os.path.join(data_dir, "sf0.001")
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"Exchange hashpartitioning\(site_id#\d+L?, scenario_id#\d+, unit#\d+, (\d+)\)", plan)
    assert tasks and min(map(int, tasks)) >= read_table(spark, root, "dispatch_plans").count() / 1000


@pytest.mark.parametrize("job", [settle.battery_soc, audits.audit_battery_energy], ids=lambda job: job.__name__)
def test_only_battery_plans_are_shuffled(spark, data_dir, job):
    plan = optimized(job(spark, os.path.join(data_dir, "sf0.001")))
    dealt = plan[plan.index("RepartitionByExpression [site_id") :]
    assert "(kind#" in dealt and "= battery)" in dealt

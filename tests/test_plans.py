"""Plan checks: predicates reach the scan, partitions are pruned, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest
from roadpulse.plans import analytics, records, rules
from roadpulse.sources import jsonlog
from roadpulse.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_speeding_predicates_reach_the_scan(spark, sf_small):
    plan = plan_of(rules.speeding_check(spark, sf_small))
    assert "GreaterThan(speed,14.0)" in plan
    assert "IsNotNull(id)" in plan
    assert "LessThanOrEqual(timestep," in plan


def test_step_bucket_prunes_the_log(spark, sf_tiny, scratch):
    jsonlog.append_vehicles(read_table(spark, sf_tiny, "vehicle_log"), scratch, by_step=True)
    plan = plan_of(records.speeding_at_step(spark, scratch, 25))
    assert "PartitionFilters: [isnotnull(step_bucket" in plan


def test_top_k_is_a_distributed_limit(spark, sf_small):
    vehicles = read_table(spark, sf_small, "vehicle_log")
    scored = vehicles.groupBy("id").count()
    plan = plan_of(scored.orderBy("count").limit(10))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [rules.control_action_log, rules.merged_lane_closures, analytics.lane_metrics_from_vehicles,
                                 analytics.vehicle_lane_visits, analytics.hard_braking_events,
                                 records.ingest_vehicle_stream, records.export_vehicle_index])
def test_no_python_in_the_plan(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan

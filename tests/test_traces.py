"""Repaired traces, the audit of late decisions and shifts in lane counts."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import pytest

from roadpulse.operators import audit, repairs, shifts
from roadpulse.plans import traces
from roadpulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_repaired_log_matches_its_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(traces.repaired_vehicle_log(spark, data_dir), duck(data_dir), repairs.REPAIRED_LOG_SQL)


def test_traces_are_filled_between_known_values_only(spark):
    nan = float("nan")
    rows = [(0.0, "v", None, 1.0, None), (1.0, "v", "a", 10.0, 4.0), (3.0, "v", None, -5.0, nan), (5.0, "v", "a", 50.0, 8.0),
            (6.0, "v", "b", 5.0, 8.0), (6.0, "v", "c", 5.0, 8.0), (7.0, "v", "b", 6.0, 1.0), (8.0, "v", "", None, 1.0), (9.0, "v", "", 7.0, 3.0)]
    got = repairs.repaired_traces(spark.createDataFrame(rows + rows[:3], "timestep float, id string, lane string, pos float, speed float"))
    assert [tuple(r)[1:] for r in got.orderBy("step").collect()] == [
        (0, None, 1.0, None, False), (1, "a", 10.0, 4.0, False), (2, "a", 20.0, 5.0, True), (3, "a", 30.0, 6.0, True),
        (4, "a", 40.0, 7.0, True), (5, "a", 50.0, 8.0, False), (6, None, 5.0, 8.0, False), (7, "b", 6.0, 1.0, False),
        (8, "", None, 1.0, False), (9, "", 7.0, 3.0, False)]


def decisions(readings: list, rule: str, step: int) -> set[str]:
    """The rule's picks at one step, found by plain loops."""
    if rule == "speeding":
        return {r["id"] for r in readings if step - 10 < r["timestep"] <= step and (r["speed"] or 0) > 14.0}
    here = [r for r in readings if int(r["timestep"]) == step and r["vehicle_count"] is not None and not math.isnan(r["vehicle_count"])]
    peak = max([0.0, *(r["vehicle_count"] for r in here)])
    return {r["id"] for r in here if r["vehicle_count"] == peak}


def test_late_records_change_decisions(spark):
    start = dt.datetime(2024, 1, 1)
    steps = spark.createDataFrame([(25,)], "eval_step bigint")
    vehicles = [(20.0, "v", 15.0, 21), (24.0, "late", 15.0, 26), (24.0, "late", 15.0, 40), (16.0, "again", 20.0, 99), (16.0, "again", 20.0, 25),
                (15.0, "before", 20.0, 16), (20.0, "slow", 14.0, 20), (20.0, None, 20.0, 20)]
    table = spark.createDataFrame([(*r, start + dt.timedelta(seconds=s)) for *r, s in vehicles],
                                  "timestep float, id string, speed float, write_time timestamp_ntz")
    assert {tuple(r) for r in audit.audit_speeding(table, steps).collect()} == {(25, "v", "right"), (25, "late", "missed"), (25, "again", "right")}
    lanes = [(25.0, "a", 3.0, 25), (25.0, "b", 3.0, 26), (25.0, "c", 2.0, 25), (24.0, "d", 9.0, 24), (25.0, None, 9.0, 25)]
    for more, want in (([], {("a", "right"), ("b", "missed")}), ([(25.0, "e", 4.0, 60)], {("a", "wrong"), ("e", "missed")})):
        table = spark.createDataFrame([(*r, start + dt.timedelta(seconds=s)) for *r, s in lanes + more],
                                      "timestep float, id string, vehicle_count float, write_time timestamp_ntz")
        assert {tuple(r)[1:] for r in audit.audit_congestion(table, steps).collect()} == want


def split_cost(counts: list[float], starts: list[int]) -> float:
    runs = [counts[a:b] for a, b in zip(starts, [*starts[1:], len(counts)], strict=True)]
    return sum((sum(r) * math.log(len(r) / sum(r)) if sum(r) else 0.0) + math.log(len(counts)) for r in runs)


@pytest.mark.parametrize("counts", [[3], [0, 0, 0], [0, 0, 0, 9, 9, 9, 9, 0, 0, 0], [1, 2, 1, 2, 8, 7, 9, 30, 1, 0], [5, 0, 7, 0, 9, 0, 0, 0, 0]])
def test_split_is_the_cheapest_of_all(counts):
    every = [[0, *cut] for n in range(len(counts)) for cut in combinations(range(1, len(counts)), n)]
    assert split_cost(counts, shifts.best_starts(counts)) == pytest.approx(min(split_cost(counts, s) for s in every))


def test_runs_cover_each_lane_and_cost_the_least(spark, odd_dir):
    series = defaultdict(dict)
    for r in read_table(spark, odd_dir, "lane_log").where("vehicle_count >= 0 AND NOT isnan(vehicle_count)").collect():
        series[r["id"]][int(r["timestep"])] = r["vehicle_count"]
    found = defaultdict(list)
    for r in traces.lane_count_shifts(spark, odd_dir).orderBy("lane", "start_step").collect():
        found[r["lane"]].append(r)
    assert set(found) == set(series)
    for lane in sorted(series)[:5]:
        steps, counts = zip(*sorted(series[lane].items()), strict=True)
        size, best = len(counts), [0.0]
        for end in range(1, size + 1):  # the same recurrence over all places, none given up
            costs, total = [], 0.0
            for start in range(end - 1, -1, -1):
                total += counts[start]
                costs.append(best[start] + math.log(size) + (total * math.log((end - start) / total) if total else 0.0))
            best.append(min(costs))
        starts = [steps.index(r["start_step"]) for r in found[lane]]
        assert split_cost(list(counts), starts) == pytest.approx(best[-1])
        assert sum(r["readings"] for r in found[lane]) == size
        assert sum(r["readings"] * r["mean_count"] for r in found[lane]) == pytest.approx(sum(counts))

"""Approximate reports, samples, graph jobs and models against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import approximate as A
from roadpulse.plans import models as M
from roadpulse.sources.tables import read_table
from tests.conftest import duck


def test_distinct_estimates_within_bound(spark, sf_small):
    got = {r["lane"]: r["vehicles_estimate"] for r in A.approx_distinct_vehicles_per_lane(spark, sf_small).collect()}
    exact = dict(duck(sf_small).execute(
        "SELECT lane, count(DISTINCT id) FROM vehicle_log WHERE lane <> '' GROUP BY lane").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] + 1 for k in exact)


def test_quantiles_within_rank_bound(spark, sf_small):
    con = duck(sf_small)
    speeds = {}
    for lane, speed in con.execute("SELECT lane, speed FROM (SELECT DISTINCT * FROM vehicle_log) "
                                   "WHERE lane <> '' AND speed IS NOT NULL AND NOT isnan(speed)").fetchall():
        speeds.setdefault(lane, []).append(speed)
    rows = A.approx_speed_quantiles_per_lane(spark, sf_small).collect()
    assert {r["lane"] for r in rows} == set(speeds)
    for r in rows:
        s = np.sort(np.array(speeds[r["lane"]], dtype=np.float32))
        n = len(s)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = np.nonzero(s == np.float32(r[col]))[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1


def test_heavy_lanes(spark, odd_dir):
    con = duck(odd_dir)
    n = con.execute("SELECT count(*) FROM vehicle_log").fetchone()[0]
    exact = dict(con.execute("SELECT lane, count(*) FROM vehicle_log WHERE lane IS NOT NULL GROUP BY lane").fetchall())
    got = {r["lane"]: r for r in A.approx_heavy_lanes(spark, odd_dir).collect()}
    assert {k for k, c in exact.items() if c > 0.01 * n} <= set(got)
    assert not {k for k, c in exact.items() if c < 0.009 * n} & set(got)
    for k, r in got.items():
        assert abs(r["readings_estimate"] - exact[k]) <= 0.001 * n
        assert abs(r["share_estimate"] - r["readings_estimate"] / n) < 1e-12


def test_sample_is_repeatable_and_complete(spark, sf_small):
    vehicles = read_table(spark, sf_small, "vehicle_log")
    a = A.sample_traces(vehicles)
    b = A.sample_traces(vehicles.repartition(7))
    ids_a = {r[0] for r in a.select("id").distinct().collect()}
    assert ids_a == {r[0] for r in b.select("id").distinct().collect()}
    assert a.count() == vehicles.where(F.col("id").isin(list(ids_a))).count()
    v = vehicles.where(F.col("id").isNotNull()).select("id").distinct().count()
    assert abs(len(ids_a) - 0.01 * v) <= 3 * math.sqrt(0.01 * v) + 1
    assert ids_a != {r[0] for r in A.sample_traces(vehicles, seed=7).select("id").distinct().collect()} or not ids_a


def test_profile_clusters_cover_every_lane(spark, sf_small):
    out = M.lane_profile_clusters(spark, sf_small).collect()
    lanes = {r[0] for r in read_table(spark, sf_small, "lane_network").select("lane_id").collect()}
    assert {r["lane_id"] for r in out} == lanes
    assert {r["cluster"] for r in out} <= set(range(M.PROFILE_CLASSES))
    by_cluster = {}
    for r in out:
        by_cluster.setdefault(r["cluster"], []).append(r["mean_occupancy"])
    centres = [np.mean(by_cluster[c]) for c in sorted(by_cluster)]
    assert centres == sorted(centres)


def test_forecast_beats_repeating_the_current_count_on_held_out_steps(spark, sf_small):
    out = M.congestion_forecast(spark, sf_small).where("split = 'test' AND actual_count + vehicle_count IS NOT NULL")
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("actual_count")))
    model, repeated, least = out.agg(error("predicted_count"), error("vehicle_count"), F.min("predicted_count")).first()
    assert least >= 0 and model < repeated


def forecast_input(spark, steps):
    """Made-up features of one lane whose count is unknown at every tenth step."""
    rows = [("a", s, None if s % 10 == 0 else float(s % 7)) for s in range(steps)]
    lanes = spark.createDataFrame([(float(s), i, 13.9, 10.0, 0.1, c) for i, s, c in rows],
                                  "timestep float, id string, maxspeed float, meanspeed float, occupancy float, vehicle_count float")
    vehicles = spark.createDataFrame([], "timestep float, id string, lane string")
    network = spark.createDataFrame([("a", 100.0, 13.9)], "lane_id string, length double, maxspeed float")
    return M.forecast_features(lanes, vehicles, network)


def test_forecast_never_takes_an_unknown_count_for_zero(spark):
    rows = M.congestion_forecast_from(forecast_input(spark, 75)).collect()
    assert len(rows) == 75 and {r["split"] for r in rows} == {"train", "test"}
    for r in rows:
        later = r["step"] + M.FORECAST_HORIZON
        assert r["vehicle_count"] == (None if r["step"] % 10 == 0 else r["step"] % 7)
        assert r["actual_count"] == (None if later % 10 == 0 or later >= 75 else later % 7)
        assert r["predicted_count"] >= 0


def test_forecast_of_a_run_shorter_than_its_horizon_is_an_error(spark):
    with pytest.raises(ValueError, match="60 steps apart"):
        M.congestion_forecast_from(forecast_input(spark, 60))


def test_travel_time_estimate_is_shrunk_towards_the_lane(spark, sf_small):
    out = M.travel_time_estimate(spark, sf_small).collect()
    lanes = read_table(spark, sf_small, "lane_network").count()
    assert len(out) % lanes == 0
    prior = {}
    for r in out:
        assert r["estimate_steps"] > 0
        if r["visits"] == 0:
            assert r["mean_steps"] is None
            assert prior.setdefault(r["lane_id"], r["estimate_steps"]) == r["estimate_steps"]
    for r in out:
        if r["visits"] and r["lane_id"] in prior:
            lo, hi = sorted([r["mean_steps"], prior[r["lane_id"]]])
            assert lo - 1e-9 <= r["estimate_steps"] <= hi + 1e-9

"""Hand-made boundary cases and a property check of the two rules against small Python models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.operators import  measures, readings
from roadpulse.sources.tables import query

VEHICLE_DDL = "timestep float, id string, type string, waiting float, lane string, pos float, speed float, ts timestamp_ntz"
LANE_DDL = "timestep float, id string, maxspeed float, meanspeed float, occupancy float, vehicle_count float, ts timestamp_ntz"
NETWORK_DDL = "lane_id string, edge_id string, lane_index int, length double, maxspeed float, allowed array<string>"


def vehicles_of(spark, rows):
    return spark.createDataFrame([(float(t), i, "car", 0.0, lane, 1.0, s, None) for t, i, lane, s in rows], VEHICLE_DDL)


def steps_of(spark, *steps):
    return spark.createDataFrame([(s,) for s in steps], "eval_step bigint")


# Boundary rows for the speeding rule at step 25 (timestep, id, lane, speed).
SPEEDING_ROWS = [
    (15, "early", "e0_0", 20.0),      # the window's lower bound is open
    (16, "edge", "e0_0", 15.0),       # first step inside the window
    (25, "edge", "e1_1", 3.0),        # slowed down and changed lane since
    (20, "twice", "e0_0", 16.0),
    (25, "twice", "e0_0", 17.0),      # upper bound is closed
    (26, "late", "e0_0", 20.0),       # after the window
    (25, "equal", "e0_0", 14.0),      # strict comparison
    (25, "rounded", "e0_0", 14.0000001),  # becomes 14.0 as a 32-bit float
    (25, "barely", "e0_1", 14.000001),    # stays above 14.0
    (18, "gone", "e0_0", 19.0),       # has left by step 25
    (25, "nospeed", "e0_0", None),
    (25, "notnum", "e0_0", float("nan")),
    (25, None, "e0_0", 18.0),         # no id
    (25, "Edge", "ghost_0", 30.0),    # ids are case-sensitive; lane unknown to the network
]


def test_shaping_raw_readings(spark):
    # Made-up raw simulator readings for the test.
    raw = spark.createDataFrame([(25, "v1", "car", 0.0, "e0_0", 42.5, 14.5)],
                                "timestep bigint, id string, type string, waiting double, lane string, pos double, speed double")
    row = readings.vehicle_events(raw).collect()[0]
    assert row["timestep"] == 25.0 and str(row["ts"]) == "2024-01-01 00:00:25"
    too_big = raw.select(F.lit(2 ** 24).cast("bigint").alias("timestep"), *raw.columns[1:])
    with pytest.raises(Exception):
        readings.vehicle_events(too_big).collect()


def test_sql_with_named_tables_and_parameters(spark):
    v = vehicles_of(spark, SPEEDING_ROWS)
    got = query(spark, "SELECT DISTINCT id FROM {v} WHERE timestep = :step AND NOT isnan(speed) AND speed > :limit",
                {"v": v}, step=25, limit=16.5)
    assert {r["id"] for r in got.collect()} == {"twice", "Edge", None}


# Made-up payloads: whether each is one complete object whose known fields have their own types.
PAYLOADS = {
    '{"timestep": 5, "id": "a", "speed": NaN, "ts": "2024-01-01 00:00:05"}': True,
    '\t{"id": "\\u00e4"}\n': True,
    "{}": True,
    '{"id": null, "edge": [1, {"x": "}"}], "speed": 1e3}': True,
    '{"id": 7}': False, '{"id": {"a": 1}}': False, '{"id": true}': False,
    '{"speed": "NaN"}': False, '{"speed": "fast"}': False,
    '{"ts": 5}': False, '{"ts": "2024-13-01 00:00:05"}': False, '{"ts": "2024-01-01"}': False,
    '{"id": "a"}{"id": "b"}': False, '{"id": "a"},{"id": "b"}': False, '{"id": "a"} junk': False, '{"id": "a"}]': False,
    '{"id": "a"': False, '[{"id": "a"}]': False, "null": False, "5": False, "": False, "{'id': 'a'}": False,
}


def test_readings_without_an_id_do_not_count_in_lane_metrics(spark):
    network = spark.createDataFrame([("e0_0", "e0", 0, 100.0, 13.5, ["passenger"])], NETWORK_DDL)
    rows = measures.lane_metrics(vehicles_of(spark, [(0, None, "e0_0", 9.0), (1, "a", "e0_0", 5.0), (1, None, "e0_0", 9.0)]),
                                 network, 0, 1).orderBy("step").collect()
    assert [(r["vehicle_count"], r["meanspeed"]) for r in rows] == [(0, 13.5), (1, 5.0)]


def model_speeders(rows, steps, limit=np.float32(14.0)):
    out = set()
    for s in steps:
        for t, i, _, speed in rows:
            if i is None or speed is None or math.isnan(speed):
                continue
            if s - 10 < t <= s and np.float32(speed) > limit:
                out.add((s, i))
    return out


readings_strategy = st.lists(
    st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c", None]), st.just("e0_0"),
              st.sampled_from([None, float("nan"), 0.0, 13.89, 14.0, 14.0000001, 14.01, 20.0])),
    min_size=0, max_size=40)

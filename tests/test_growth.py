"""Memory, state and files stay small while tables and streams grow."""

from __future__ import annotations

import re
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import measures, repairs, safety
from roadpulse.operators.state import merge_vehicle_state, vehicle_step_pairs
from roadpulse.plans import records
from roadpulse.session import limit_scan_splits, run_dir
from roadpulse.sources.tables import read_table
from roadpulse.streaming import operators as ops
from roadpulse.streaming.lateness import OpenSteps
from roadpulse.streaming.sources import batch_folder_writer, run_to_end


def test_a_large_file_is_read_in_small_splits(spark, scratch):
    spark.range(6_000_000).select(F.rand(1).alias("x")).coalesce(1).write.parquet(scratch)
    limit_scan_splits(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert spark.read.parquet(scratch).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("job", [records.partition_vehicle_log_by_step, records.speeding_entry_point,
                                 ])
def test_readings_are_written_to_step_folders_without_a_sort(spark, sf_tiny, job):
    store = spark._jsparkSession.sharedState().statusStore()
    before = store.executionsCount()
    job(spark, sf_tiny).count()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = store.executionsList()
    writes = [plan for plan in (runs.apply(i).physicalPlanDescription() for i in range(before, runs.size()))
              if "WriteFiles" in plan and "step_bucket" in plan]
    assert writes and not any(re.search(r"WriteFiles.*\n\W*Sort \(", plan) for plan in writes)


def test_vehicle_steps_are_counted_before_rows_are_sorted_by_vehicle(spark):
    readings = spark.createDataFrame([(float(step), "car", "a_0", 1.0, 2.0) for step in range(50)],
                                     "timestep float, id string, lane string, pos float, speed float")
    merged = merge_vehicle_state(None, readings, vehicle_step_pairs(readings))
    assert re.search(r"HashAggregate\(keys=\[id#\d+\], functions=\[count\(1\)\]",
                     merged._jdf.queryExecution().executedPlan().toString())
    assert merged.select("id", "first_t", "readings", "latest.timestep").collect() == [("car", 0.0, 50, 49.0)]


def test_minute_summary_keeps_one_state_row_for_a_vehicle_on_a_lane(spark, scratch):
    step = F.col("id") % 30
    readings = spark.range(90).select(
        step.cast("float").alias("timestep"), F.lit("car").alias("id"), F.lit("passenger").alias("type"),
        F.lit(0.0).cast("float").alias("waiting"), F.lit("a_0").alias("lane"), step.cast("float").alias("pos"),
        F.lit(2.0).cast("float").alias("speed"), F.lit("2024-01-01").cast("timestamp_ntz").alias("ts"))
    readings.write.parquet(scratch)
    out = run_dir(spark, "minutes")
    query = (ops.lane_minute_parts(spark.readStream.schema(readings.schema).parquet(scratch)).writeStream.outputMode("update")
             .foreachBatch(batch_folder_writer(out)).option("checkpointLocation", f"{out}-checkpoint").trigger(availableNow=True).start())
    run_to_end(query)
    assert sum(s["numRowsTotal"] for s in query.recentProgress[0]["stateOperators"]) == 1
    row = spark.read.parquet(out).first()
    assert (row["readings"], row["speed_sum"], row["speed_n"], row["halted"]) == (30, 60.0, 30, 0)


class _Handle:
    """Counts the accesses to a vehicle's state."""

    def __init__(self) -> None:
        self.value, self.calls = None, 0

    def getValueState(self, *_):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value) -> None:
        self.calls += 1
        self.value = value

    def listTimers(self):
        return []

    def registerTimer(self, _) -> None:
        pass


def test_late_record_state_is_read_and_written_once_per_batch():
    class Clock:
        getCurrentWatermarkInMs = staticmethod(lambda: 0)

    handle, steps = _Handle(), OpenSteps(0)
    steps.init(handle)
    rows = pd.DataFrame({"offset": range(50), "first_step": range(1, 51), "last_step": range(10, 60), "sped": True})
    found = next(steps.handleInputRows(("car",), iter([rows]), Clock))
    assert sorted(found["eval_step"]) == list(range(1, 60))
    assert handle.calls == 2 and handle.value == (list(range(1, 60)),)


def test_repaired_traces_shuffle_each_reading_once(spark, sf_tiny):
    vehicles = read_table(spark, sf_tiny, "vehicle_log")
    plan = repairs.repaired_traces(vehicles)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_trip_summaries_shuffle_each_reading_once(spark, sf_tiny):
    vehicles = read_table(spark, sf_tiny, "vehicle_log")
    plan = measures.trip_summary(vehicles)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_usual_speeds_are_dropped_before_readings_are_shuffled(spark, sf_tiny):
    plan = safety.speed_anomalies(read_table(spark, sf_tiny, "vehicle_log"))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = [part for part in plan.split("Exchange hashpartitioning") if "FileScan" in part]
    assert before_shuffle and all("lowest" in part for part in before_shuffle)


@pytest.mark.parametrize("groups", [1, safety.LANE_GROUPS])
def test_speed_anomalies_are_the_same_for_lanes_that_share_a_group(spark, monkeypatch, groups):
    monkeypatch.setattr(safety, "LANE_GROUPS", groups)
    usual = [(float(step), "car", lane, speed + step % 2) for step in range(40) for lane, speed in (("a", 1.0), ("b", 20.0))]
    fast = [(50.0, "car", "a", 9.0), (50.0, "car", "a", 9.0), (51.0, None, "a", 9.0), (50.0, "van", "b", 40.0)]
    odd = [(1.0, "car", "b", None), (2.0, "car", "b", float("nan")),
           *((float(step), "car", lane, 90.0 if step == 5 else 1.0) for step in range(40) for lane in (None, ""))]
    few = [(float(step), "car", "c", 90.0 if step == 5 else 1.0) for step in range(29)]
    readings = spark.createDataFrame(usual + fast + odd + few, "timestep float, id string, lane string, speed float")
    found = safety.speed_anomalies(readings).orderBy("lane").collect()
    assert [r[:4] for r in found] == [(50.0, "car", "a", 9.0), (50.0, "van", "b", 40.0)]
    speeds = [r[3] for r in usual if r[2] == "a"] + [9.0, 9.0]
    assert found[0]["lane_mean"] == pytest.approx(statistics.fmean(speeds))
    assert found[0]["lane_sd"] == pytest.approx(statistics.pstdev(speeds))


def test_published_records_are_compressed(spark, sf_tiny):
    files = records.publish_run_records(spark, sf_tiny).inputFiles()
    assert files and all(f.endswith(".gz") for f in files)

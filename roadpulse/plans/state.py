"""Jobs that keep the latest-known state of every vehicle and lane.

The readings are merged in arrival-sized batches (by default one per 150
steps of the run) into a versioned state table under the session's shared
folder; the returned DataFrame is the public view of the final version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.columns import step_of
from roadpulse.operators.state import (LANE_STATE_SQL, VEHICLE_STATE_SQL, lane_state_view, merge_lane_state,
                                       merge_vehicle_state, step_bucket, vehicle_state_view, vehicle_step_pairs)
from roadpulse.session import run_dir
from roadpulse.sources import statetable
from roadpulse.sources.tables import read_table

__all__ = ["upsert_vehicle_state", "upsert_lane_state", "merge_in_batches", "merge_vehicle_batch",
           "merge_lane_batch", "VEHICLE_STATE_SQL", "LANE_STATE_SQL"]

SEEN_BUCKET_STEPS = 600  # steps per bucket of the counted (vehicle, timestep) pairs


def merge_in_batches(spark: SparkSession, readings: DataFrame, root: str, merge_batch,
                     batch_steps: int = 150) -> DataFrame:
    """Merge ``readings`` batch by batch (one batch per ``batch_steps`` steps) into the table at ``root``.

    ``merge_batch(spark, root, batch)`` commits one batch as the next version.
    """
    batch = F.floor(step_of("timestep") / F.lit(batch_steps))
    bounds = readings.agg(F.min(batch).alias("lo"), F.max(batch).alias("hi")).first()
    if bounds["lo"] is not None:
        for b in range(int(bounds["lo"]), int(bounds["hi"]) + 1):
            # As literals, the bounds reach the scan, so a batch reads its own steps only.
            low, high = (F.lit(float(n * batch_steps)).cast("float") for n in (b, b + 1))
            merge_batch(spark, root, readings.where((F.col("timestep") >= low) & (F.col("timestep") < high)))
    return statetable.latest(spark, root)


def merge_vehicle_batch(spark: SparkSession, root: str, batch: DataFrame, bucket_steps: int = SEEN_BUCKET_STEPS) -> int:
    """Merge raw vehicle readings into the vehicle state at ``root``, counting each distinct step once."""
    return statetable.merge_counting_pairs(spark, root, batch, vehicle_step_pairs(batch),
                                           step_bucket(bucket_steps), merge_vehicle_state)


def merge_lane_batch(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge raw lane readings into the lane state at ``root``."""
    return statetable.merge_into(spark, root, batch, merge_lane_state)


def upsert_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading, first and last step and distinct steps of every vehicle."""
    root = run_dir(spark, "vehicle-state")
    state = merge_in_batches(spark, read_table(spark, data_dir, "vehicle_log"), root, merge_vehicle_batch)
    return vehicle_state_view(state)


def upsert_lane_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading and last step of every lane."""
    root = run_dir(spark, "lane-state")
    state = merge_in_batches(spark, read_table(spark, data_dir, "lane_log"), root, merge_lane_batch)
    return lane_state_view(state)

"""Latest-known-state tables of vehicles and lanes, merged batch by batch.

A vehicle's state row holds its first timestep, how many distinct
timesteps it was seen at, and the reading at its last step.  The
``(id, timestep)`` pairs already counted live beside the state, in a
table partitioned by step bucket (see :mod:`roadpulse.sources.statetable`),
so a replayed or overlapping batch counts only the pairs that are new.
Merging is an aggregation of the old state, the batch's summary and the
new pairs grouped by key: one shuffle on the key, with a partial aggregate
on each side, and no window over a whole key.

The reading kept for a key is the largest ``struct(timestep, ...)``, so a
late row never replaces a reading with a larger step and the choice among
readings that share the last step is the same whatever the batch split or
arrival order.  Merging the same batch twice gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import is_number, step_of

VEHICLE_STATE_COLUMNS = ["id", "first_step", "last_step", "readings", "lane", "pos", "speed"]
LANE_STATE_COLUMNS = ["id", "last_step", "vehicle_count", "meanspeed", "occupancy"]


def vehicle_step_pairs(readings: DataFrame) -> DataFrame:
    """Distinct ``(id, timestep)`` pairs with a vehicle and a timestep: what a state's ``readings`` counts."""
    return (readings.where(F.col("id").isNotNull() & F.col("timestep").isNotNull())
            .select("id", "timestep").distinct())


def step_bucket(width: int, c: str = "timestep") -> Column:
    """Bucket of ``width`` steps that a timestep falls in; NaN timesteps share bucket -1."""
    return F.when(is_number(c), F.floor(step_of(c) / F.lit(width))).otherwise(F.lit(-1)).cast("bigint")


def vehicle_batch_summary(readings: DataFrame) -> DataFrame:
    """Per non-null id of one batch: first timestep and latest reading, with no readings counted yet."""
    return (readings.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min("timestep").alias("first_t"),
                 F.lit(0).cast("bigint").alias("readings"),
                 F.max(F.struct("timestep", "lane", "pos", "speed")).alias("latest")))


def merge_vehicle_state(state: DataFrame | None, batch: DataFrame, new_pairs: DataFrame | None = None) -> DataFrame:
    """The state after merging ``batch`` (raw vehicle readings) into ``state`` (a stored summary).

    ``new_pairs`` are the batch's ``(id, timestep)`` pairs that ``state`` has not
    counted yet; without a state, every pair of the batch is new.  They are counted
    per vehicle first: picking the latest reading sorts its input, which then has
    a row per vehicle and not one per pair.
    """
    if new_pairs is None:
        if state is not None:
            raise ValueError("merging into a stored state needs the batch's pairs not counted yet")
        new_pairs = vehicle_step_pairs(batch)
    latest_type = F.struct(F.col("timestep"), F.col("lane"), F.col("pos"), F.col("speed"))
    counted = (new_pairs.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
               .select("id", F.lit(None).cast(batch.schema["timestep"].dataType).alias("first_t"), "readings",
                       F.lit(None).cast(batch.select(latest_type.alias("l")).schema["l"].dataType).alias("latest")))
    parts = vehicle_batch_summary(batch).unionByName(counted)
    if state is not None:
        parts = state.select("id", "first_t", "readings", "latest").unionByName(parts)
    return (parts.groupBy("id")
            .agg(F.min("first_t").alias("first_t"), F.sum("readings").alias("readings"),
                 F.max("latest").alias("latest")))


def vehicle_state_view(state: DataFrame) -> DataFrame:
    """The public columns of a vehicle state table."""
    return state.select("id", step_of("first_t").alias("first_step"),
                        step_of(F.col("latest.timestep")).alias("last_step"),
                        F.col("readings"),
                        F.col("latest.lane").alias("lane"), F.col("latest.pos").alias("pos"),
                        F.col("latest.speed").alias("speed"))


def merge_lane_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The state after merging ``batch`` (raw lane readings) into ``state``."""
    summary = (batch.where(F.col("id").isNotNull()).groupBy("id")
               .agg(F.max(F.struct("timestep", "vehicle_count", "meanspeed", "occupancy")).alias("latest")))
    if state is not None:
        summary = state.select("id", "latest").unionByName(summary)
    return summary.groupBy("id").agg(F.max("latest").alias("latest"))


def lane_state_view(state: DataFrame) -> DataFrame:
    """The public columns of a lane state table."""
    return state.select("id", step_of(F.col("latest.timestep")).alias("last_step"),
                        F.col("latest.vehicle_count").alias("vehicle_count"),
                        F.col("latest.meanspeed").alias("meanspeed"),
                        F.col("latest.occupancy").alias("occupancy"))


VEHICLE_STATE_SQL = """
WITH d AS (SELECT DISTINCT id, timestep, lane, pos, speed FROM vehicle_log WHERE id IS NOT NULL),
a AS (SELECT id, CAST(floor(min(timestep)) AS BIGINT) AS first_step, max(timestep) AS last_t,
             count(DISTINCT timestep) AS readings FROM d GROUP BY id)
SELECT a.id, a.first_step, CAST(floor(a.last_t) AS BIGINT) AS last_step, a.readings, d.lane, d.pos, d.speed
FROM a JOIN d ON d.id = a.id AND d.timestep = a.last_t
"""

LANE_STATE_SQL = """
WITH d AS (SELECT DISTINCT id, timestep, vehicle_count, meanspeed, occupancy FROM lane_log WHERE id IS NOT NULL),
a AS (SELECT id, max(timestep) AS last_t FROM d GROUP BY id)
SELECT a.id, CAST(floor(a.last_t) AS BIGINT) AS last_step, d.vehicle_count, d.meanspeed, d.occupancy
FROM a JOIN d ON d.id = a.id AND d.timestep = a.last_t
"""

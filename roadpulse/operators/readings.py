"""Shaping raw simulator readings into the vehicle and lane records.

A raw reading carries the simulator's own types (64-bit numbers, an integer
step).  Shaping casts every field to the record schema and stamps the
wall-clock label of the step.  The step is kept as a 32-bit float in the
record, which holds whole steps exactly only below 2**24, so larger steps
are rejected instead of being rounded onto a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import conform, step_timestamp
from roadpulse.schemas import BASE_EPOCH, LANE_SCHEMA, SHIFT_SECONDS, VEHICLE_SCHEMA

MAX_EXACT_STEP = 2 ** 24


def _shape(raw: DataFrame, schema, base_epoch: int, shift_seconds: int) -> DataFrame:
    step = F.col("timestep")
    checked = F.when(step.isNull() | (step.cast("double") < F.lit(float(MAX_EXACT_STEP))), step).otherwise(
        F.raise_error(F.concat(F.lit("step too large for a 32-bit float: "), step.cast("string"))))
    label = step_timestamp(F.floor(step.cast("double")), base_epoch, shift_seconds)
    return raw.withColumn("ts", label).withColumn("timestep", checked).select(*conform(schema))


def vehicle_events(raw: DataFrame, base_epoch: int = BASE_EPOCH, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Raw vehicle readings (timestep, id, type, waiting, lane, pos, speed) as vehicle records."""
    return _shape(raw, VEHICLE_SCHEMA, base_epoch, shift_seconds)


def lane_events(raw: DataFrame, base_epoch: int = BASE_EPOCH, shift_seconds: int = SHIFT_SECONDS) -> DataFrame:
    """Raw lane readings (timestep, id, maxspeed, meanspeed, occupancy, vehicle_count) as lane records."""
    return _shape(raw, LANE_SCHEMA, base_epoch, shift_seconds)

"""Gap-free vehicle traces: missing or invalid values are filled from the readings around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import is_number, step_of


def _agreed(value: Column) -> Column:
    """The group's only non-null value; null if there are several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def _measured(name: str) -> Column:
    """A finite value of at least 0, as double; null for any other."""
    value = F.col(name).cast("double")
    return F.when(is_number(value) & (value >= 0) & (value < float("inf")), value)


def repaired_traces(vehicles: DataFrame) -> DataFrame:
    """One row per vehicle and step from its first reading to its last: id, step, lane, pos, speed and repaired.

    Values that a vehicle's readings of one step disagree on don't count.  Speeds and
    positions between two known ones are interpolated, positions only while the vehicle
    stays on one lane; a lane is filled if it is the same before and after.  The nearest
    known values on both sides come from running windows, one in each direction, so the
    time needed grows with the length of a trace, not with its square.  The readings are
    shuffled once, by vehicle, which serves the grouping and all windows.
    """
    cells = (vehicles.where(F.col("id").isNotNull()).select("id", "timestep", "lane", "pos", "speed").repartition("id")
             .groupBy("id", step_of("timestep").alias("seen"))
             .agg(_agreed(F.col("lane")).alias("lane"), _agreed(_measured("pos")).alias("pos"),
                  _agreed(_measured("speed")).alias("speed")))
    following = F.lead("seen").over(Window.partitionBy("id").orderBy("seen"))
    steps = cells.withColumn("until", F.coalesce(following - 1, "seen")).withColumn("step", F.explode(F.sequence("seen", "until")))
    values = ("lane", "pos", "speed")
    steps = steps.select("id", "step", *[F.when(F.col("step") == F.col("seen"), F.col(c)).alias(c) for c in values])
    onwards = Window.partitionBy("id").orderBy("step")
    backwards = Window.partitionBy("id").orderBy(F.desc("step"))

    def nearest(name: str, window: Window, *more: str) -> Column:
        known = F.when(F.col(name).isNotNull(), F.struct("step", name, *more))
        return F.last(known, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def between(name: str) -> Column:
        a, b = F.col(f"{name}_before"), F.col(f"{name}_after")
        share = (F.col("step") - a["step"]) / (b["step"] - a["step"])
        return a[name] + (b[name] - a[name]) * share

    known = steps.withColumns({"lane_before": nearest("lane", onwards)["lane"], "lane_after": nearest("lane", backwards)["lane"]})
    known = known.withColumn("full_lane", F.coalesce("lane", F.when(F.col("lane_before") == F.col("lane_after"), F.col("lane_before"))))
    changed = ~F.col("full_lane").eqNullSafe(F.lag("full_lane").over(onwards))
    known = known.withColumn("stay", F.sum(changed.cast("int")).over(onwards))
    known = known.withColumns({"speed_before": nearest("speed", onwards), "pos_before": nearest("pos", onwards, "stay"),
                               "speed_after": nearest("speed", backwards), "pos_after": nearest("pos", backwards, "stay")})
    stays = (F.col("pos_before.stay") == F.col("pos_after.stay")) & (F.col("full_lane") != "")
    full = known.select("id", "step", F.col("full_lane").alias("lane"), F.coalesce("pos", F.when(stays, between("pos"))).alias("pos"),
                        F.coalesce("speed", between("speed")).alias("speed"),
                        *[F.col(c).isNull().alias(f"no_{c}") for c in values])
    filled = [F.col(f"no_{c}") & F.col(c).isNotNull() for c in values]
    return full.select("id", "step", *values, (filled[0] | filled[1] | filled[2]).alias("repaired"))


REPAIRED_LOG_SQL = """
WITH cells AS (
    SELECT id, CAST(floor(timestep) AS BIGINT) AS step,
           CASE WHEN count(DISTINCT lane) = 1 THEN any_value(lane) END AS lane,
           CASE WHEN count(DISTINCT pos) FILTER (isfinite(pos) AND pos >= 0) = 1
                THEN any_value(CAST(pos AS DOUBLE)) FILTER (isfinite(pos) AND pos >= 0) END AS pos,
           CASE WHEN count(DISTINCT speed) FILTER (isfinite(speed) AND speed >= 0) = 1
                THEN any_value(CAST(speed AS DOUBLE)) FILTER (isfinite(speed) AND speed >= 0) END AS speed
    FROM vehicle_log WHERE id IS NOT NULL GROUP BY ALL),
spans AS (SELECT id, unnest(range(min(step), max(step) + 1)) AS step FROM cells GROUP BY id),
raw AS (SELECT s.id, s.step, c.lane, c.pos, c.speed FROM spans s LEFT JOIN cells c ON c.id = s.id AND c.step = s.step),
laned AS (
    SELECT r.*, coalesce(r.lane, CASE WHEN a.lane = b.lane THEN a.lane END) AS full_lane
    FROM raw r ASOF LEFT JOIN (SELECT * FROM raw WHERE lane IS NOT NULL) a ON a.id = r.id AND a.step <= r.step
    ASOF LEFT JOIN (SELECT * FROM raw WHERE lane IS NOT NULL) b ON b.id = r.id AND b.step >= r.step),
ends AS (
    SELECT l.*, a.step AS p0, a.pos AS x0, b.step AS p1, b.pos AS x1, c.step AS s0, c.speed AS v0, d.step AS s1, d.speed AS v1
    FROM laned l ASOF LEFT JOIN (SELECT * FROM raw WHERE pos IS NOT NULL) a ON a.id = l.id AND a.step <= l.step
    ASOF LEFT JOIN (SELECT * FROM raw WHERE pos IS NOT NULL) b ON b.id = l.id AND b.step >= l.step
    ASOF LEFT JOIN (SELECT * FROM raw WHERE speed IS NOT NULL) c ON c.id = l.id AND c.step <= l.step
    ASOF LEFT JOIN (SELECT * FROM raw WHERE speed IS NOT NULL) d ON d.id = l.id AND d.step >= l.step),
filled AS (
    SELECT id, step, lane AS old_lane, pos AS old_pos, speed AS old_speed, full_lane AS lane,
           coalesce(pos, CASE WHEN full_lane <> '' AND (
               SELECT count(*) FROM laned m WHERE m.id = e.id AND m.step BETWEEN e.p0 AND e.p1 AND m.full_lane = e.full_lane) = p1 - p0 + 1
               THEN x0 + (x1 - x0) * (step - p0) / (p1 - p0) END) AS pos,
           coalesce(speed, v0 + (v1 - v0) * (step - s0) / (s1 - s0)) AS speed
    FROM ends e)
SELECT id, step, lane, pos, speed, (old_lane IS NULL AND lane IS NOT NULL) OR (old_pos IS NULL AND pos IS NOT NULL)
       OR (old_speed IS NULL AND speed IS NOT NULL) AS repaired
FROM filled
"""

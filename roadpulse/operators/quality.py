"""Feed-quality reports: defect counts and readings that reference unknown lanes or types.

Each report is one aggregation pass; the lookups against the road network
and the vehicle types are key joins that Spark broadcasts when they are
small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import non_empty, step_of


def _issue_table(counts: DataFrame, issues: list[str]) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("rows"))
        for name in issues])).alias("r")).select("r.issue", "r.rows")


def _per_distinct_row(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows with how often each occurs: one shuffle serves every defect count and the repeats."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))


def _rows_where_n(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))


def vehicle_log_quality(vehicles: DataFrame, lane_network: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """One row per defect kind of the vehicle log, zero counts included, in one pass over the log."""
    lanes = lane_network.select(F.col("lane_id").alias("lane"), F.lit(True).alias("lane_known"))
    types = vehicle_types.select(F.col("type_id").alias("type"), F.lit(True).alias("type_known"))
    rows = vehicles.join(lanes, "lane", "left").join(types, "type", "left")
    grouped = _per_distinct_row(rows, list(vehicles.columns) + ["lane_known", "type_known"])
    n = _rows_where_n
    counts = grouped.agg(
        n(F.col("id").isNull()).alias("null_id"), n(F.col("type").isNull()).alias("null_type"),
        n(F.col("waiting").isNull()).alias("null_waiting"), n(F.col("lane").isNull()).alias("null_lane"),
        n(F.col("lane") == "").alias("empty_lane"), n(F.col("speed").isNull()).alias("null_speed"),
        n(F.isnan("speed")).alias("nan_speed"), n(F.col("speed") < 0).alias("negative_speed"),
        n(F.col("pos") < 0).alias("invalid_pos"),
        n(non_empty("lane") & F.col("lane_known").isNull()).alias("unknown_lane"),
        n(F.col("type").isNotNull() & F.col("type_known").isNull()).alias("unknown_type"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    return _issue_table(counts, ["null_id", "null_type", "null_waiting", "null_lane", "empty_lane", "null_speed",
                                 "nan_speed", "negative_speed", "invalid_pos", "unknown_lane", "unknown_type",
                                 "repeated_row"])


def lane_log_quality(lanes: DataFrame, lane_network: DataFrame) -> DataFrame:
    """One row per defect kind of the lane log, including lane readings missing for a step."""
    known = lane_network.select(F.col("lane_id").alias("id"), F.lit(True).alias("known"))
    rows = lanes.join(known, "id", "left")
    grouped = _per_distinct_row(rows, list(lanes.columns) + ["known"])
    n = _rows_where_n
    c = F.col("vehicle_count")
    counts = grouped.agg(
        n(c.isNull()).alias("null_count"), n(F.isnan(c)).alias("nan_count"), n(c < 0).alias("negative_count"),
        n(~F.isnan(c) & (F.abs(c) < float("inf")) & (c != F.floor(c))).alias("fractional_count"),
        n(F.col("meanspeed").isNull()).alias("null_meanspeed"),
        n((F.col("occupancy") < 0) | (F.col("occupancy") > 1)).alias("occupancy_out_of_range"),
        n(F.col("known").isNull()).alias("unknown_lane"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    last = lanes.select(F.max(step_of("timestep"))).scalar()
    if last is None:
        missing = 0
    else:
        grid = lane_network.select("lane_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last))).alias("step"))
        present = lanes.select(F.col("id").alias("lane_id"), step_of("timestep").alias("step")).distinct()
        missing = grid.join(present, ["lane_id", "step"], "left_anti").select(F.count(F.lit(1))).scalar()
    counts = counts.select("*", F.lit(missing).cast("bigint").alias("missing_reading"))
    return _issue_table(counts, ["null_count", "nan_count", "negative_count", "fractional_count", "null_meanspeed",
                                 "occupancy_out_of_range", "unknown_lane", "repeated_row", "missing_reading"])


def unknown_lanes(vehicles: DataFrame, lane_network: DataFrame) -> DataFrame:
    """Lane ids that readings report but the network lacks, with the traffic they carry."""
    known = lane_network.select(F.col("lane_id").alias("lane"))
    rows = vehicles.where(non_empty("lane")).join(known, "lane", "left_anti").distinct()
    step = step_of("timestep")
    return (rows.groupBy("lane")
            .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("id").alias("vehicles"),
                 F.min(step).alias("first_step"), F.max(step).alias("last_step")))


def unknown_vehicle_types(vehicles: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Type values with no definition (NULL included), with vehicles and readings."""
    known = vehicle_types.select(F.col("type_id").alias("type"))
    rows = vehicles.join(known, "type", "left_anti").distinct()
    return rows.groupBy("type").agg(F.countDistinct("id").alias("vehicles"), F.count(F.lit(1)).alias("readings"))


VEHICLE_QUALITY_SQL = """
WITH v AS (SELECT * FROM vehicle_log),
c AS (SELECT
  count(*) FILTER (WHERE id IS NULL) AS null_id, count(*) FILTER (WHERE type IS NULL) AS null_type,
  count(*) FILTER (WHERE waiting IS NULL) AS null_waiting, count(*) FILTER (WHERE lane IS NULL) AS null_lane,
  count(*) FILTER (WHERE lane = '') AS empty_lane, count(*) FILTER (WHERE speed IS NULL) AS null_speed,
  count(*) FILTER (WHERE isnan(speed)) AS nan_speed, count(*) FILTER (WHERE speed < 0 AND NOT isnan(speed)) AS negative_speed,
  count(*) FILTER (WHERE pos < 0) AS invalid_pos,
  count(*) FILTER (WHERE lane <> '' AND lane NOT IN (SELECT lane_id FROM lane_network)) AS unknown_lane,
  count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN (SELECT type_id FROM vehicle_types)) AS unknown_type,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicle_log)) AS repeated_row
  FROM v)
UNPIVOT c ON COLUMNS(*) INTO NAME issue VALUE rows
"""

LANE_QUALITY_SQL = """
WITH last AS (SELECT max(CAST(floor(timestep) AS BIGINT)) AS m FROM lane_log),
grid AS (SELECT n.lane_id, s.range AS step FROM lane_network n, range(0, (SELECT m FROM last) + 1) s),
present AS (SELECT DISTINCT id AS lane_id, CAST(floor(timestep) AS BIGINT) AS step FROM lane_log),
c AS (SELECT
  count(*) FILTER (WHERE vehicle_count IS NULL) AS null_count, count(*) FILTER (WHERE isnan(vehicle_count)) AS nan_count,
  count(*) FILTER (WHERE vehicle_count < 0 AND NOT isnan(vehicle_count)) AS negative_count,
  count(*) FILTER (WHERE NOT isnan(vehicle_count) AND vehicle_count <> floor(vehicle_count)) AS fractional_count,
  count(*) FILTER (WHERE meanspeed IS NULL) AS null_meanspeed,
  count(*) FILTER (WHERE occupancy < 0 OR occupancy > 1) AS occupancy_out_of_range,
  count(*) FILTER (WHERE id NOT IN (SELECT lane_id FROM lane_network)) AS unknown_lane,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lane_log)) AS repeated_row,
  (SELECT count(*) FROM grid g WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.lane_id = g.lane_id AND p.step = g.step)) AS missing_reading
  FROM lane_log)
UNPIVOT c ON COLUMNS(*) INTO NAME issue VALUE rows
"""

UNKNOWN_LANES_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE lane IS NOT NULL AND lane <> ''
           AND lane NOT IN (SELECT lane_id FROM lane_network))
SELECT lane, count(*) AS readings, count(DISTINCT id) AS vehicles, CAST(floor(min(timestep)) AS BIGINT) AS first_step,
       CAST(floor(max(timestep)) AS BIGINT) AS last_step FROM d GROUP BY lane
"""

UNKNOWN_TYPES_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE type IS NULL OR type NOT IN (SELECT type_id FROM vehicle_types))
SELECT type, count(DISTINCT id) AS vehicles, count(*) AS readings FROM d GROUP BY type
"""

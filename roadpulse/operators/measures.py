"""Measures rebuilt from vehicle readings: lane metrics, waiting time, trip and step summaries.

Repeated readings are removed first where a measure says they count once;
aggregates are partial-then-final, so a hot lane or step does not land in
one task.  Per-vehicle windows partition by vehicle id, whose trace is
bounded by the run length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import (RUN_START, faster_than, non_empty, number_or_null,
                                         slower_than, step_of)
from roadpulse.schemas import HALT_SPEED, SPEED_LIMIT, VEHICLE_LENGTH


def lane_grid(lane_network: DataFrame, first_step: int = 0, last_step: int = 599) -> DataFrame:
    """One row per lane per step, generated per lane row (no join)."""
    steps = F.sequence(F.lit(first_step).cast("bigint"), F.lit(last_step).cast("bigint"))
    return lane_network.select("lane_id", F.explode(steps).alias("step"), "edge_id", "length", "maxspeed")


def lane_metrics(vehicles: DataFrame, lane_network: DataFrame, first_step: int = 0, last_step: int = 599,
                 vehicle_length: float = VEHICLE_LENGTH) -> DataFrame:
    """Per lane and step: distinct vehicles, mean speed (the limit when empty) and occupancy."""
    per_cell = (vehicles.where(F.col("id").isNotNull()).distinct()
                .select(F.col("lane").alias("lane_id"), step_of("timestep").alias("step"), "id", "speed")
                .where((F.col("step") >= first_step) & (F.col("step") <= last_step))
                .join(lane_network.select("lane_id"), "lane_id", "left_semi")
                .groupBy("lane_id", "step")
                .agg(F.countDistinct("id").alias("n"),
                     F.avg(number_or_null(F.col("speed").cast("double"))).alias("mean")))
    grid = lane_grid(lane_network, first_step, last_step)
    count = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (grid.join(per_cell, ["lane_id", "step"], "left")
            .select("lane_id", "step", count.alias("vehicle_count"),
                    F.coalesce(F.col("mean"), F.col("maxspeed").cast("double")).alias("meanspeed"),
                    F.least(F.lit(1.0), count * F.lit(vehicle_length) / F.col("length")).alias("occupancy"),
                    F.col("maxspeed").cast("float").alias("maxspeed")))


def halted_steps(vehicles: DataFrame, halt_speed: float = HALT_SPEED) -> DataFrame:
    """Per distinct (id, step): halted when any reading at that step is slower than ``halt_speed``."""
    return (vehicles.where(F.col("id").isNotNull())
            .groupBy("id", step_of("timestep").alias("step"))
            .agg(F.max(slower_than("speed", halt_speed)).alias("halted")))


def waiting_time(vehicles: DataFrame, halt_speed: float = HALT_SPEED) -> DataFrame:
    """Steps spent in the current unbroken halt, ending at each step (gaps and islands)."""
    steps = halted_steps(vehicles, halt_speed)
    by_state = Window.partitionBy("id", "halted").orderBy("step")
    runs = steps.withColumn("run", F.col("step") - F.row_number().over(by_state))
    in_run = Window.partitionBy("id", "halted", "run").orderBy("step")
    return runs.select("id", "step",
                       F.when(F.col("halted"), F.row_number().over(in_run)).otherwise(F.lit(0))
                       .cast("bigint").alias("waiting"))


def trip_summary(vehicles: DataFrame, halt_speed: float = HALT_SPEED) -> DataFrame:
    """Per vehicle: first and last step, steps present, lanes used, top and mean speed, halted steps.

    All readings of a vehicle are brought together once.  Its distinct steps and lanes are
    few enough to be kept as sets, which spares a shuffle of every reading for each count.
    """
    rows = vehicles.where(F.col("id").isNotNull()).repartition("id").distinct()
    step = step_of("timestep")

    def distinct_values(value: F.Column) -> F.Column:
        return F.size(F.collect_set(value)).cast("bigint")

    return (rows.groupBy("id")
            .agg(F.min(step).alias("first_step"), F.max(step).alias("last_step"),
                 distinct_values(F.col("timestep")).alias("steps"),
                 distinct_values(F.when(non_empty("lane"), F.col("lane"))).alias("lanes"),
                 F.max(number_or_null("speed")).alias("max_speed"),
                 F.avg(number_or_null(F.col("speed").cast("double"))).alias("mean_speed"),
                 distinct_values(F.when(slower_than("speed", halt_speed), step)).alias("halted_steps")))


def step_kpis(vehicles: DataFrame, halt_speed: float = HALT_SPEED, limit: float = SPEED_LIMIT) -> DataFrame:
    """Per step: vehicles present, mean speed, halted and speeding vehicles."""
    speed = number_or_null(F.col("speed").cast("double"))
    per_vehicle = (vehicles.distinct().groupBy(step_of("timestep").alias("step"), "id")
                   .agg(F.sum(speed).alias("total"), F.count(speed).alias("n"),
                        F.max(slower_than("speed", halt_speed)).alias("halted"),
                        F.max(faster_than("speed", limit)).alias("sped")))
    known = F.col("id").isNotNull()
    return (per_vehicle.groupBy("step")
            .agg(F.count("id").alias("vehicles"),
                 F.try_divide(F.sum(F.when(known, F.col("total"))), F.sum(F.when(known, F.col("n")))).alias("mean_speed"),
                 F.count(F.when(known & F.col("halted"), True)).alias("halted"),
                 F.count(F.when(known & F.col("sped"), True)).alias("speeding")))


def minute_start(step: str = "step") -> F.Column:
    minute = F.floor(F.col(step) / F.lit(60))
    return F.timestamp_add("SECOND", minute * F.lit(60), F.lit(RUN_START).cast("timestamp_ntz"))


def lane_minute_summary(vehicles: DataFrame, halt_speed: float = HALT_SPEED) -> DataFrame:
    """Per lane and minute of the run: readings, vehicles, mean speed and halted readings."""
    rows = vehicles.distinct().where(non_empty("lane")).withColumn("step", step_of("timestep"))
    return (rows.groupBy("lane", minute_start().alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("id").alias("vehicles"),
                 F.avg(number_or_null(F.col("speed").cast("double"))).alias("mean_speed"),
                 F.count(F.when(slower_than("speed", halt_speed), True)).alias("halted")))


LANE_METRICS_SQL = """
WITH grid AS (SELECT n.lane_id, s.range AS step, n.length, n.maxspeed FROM lane_network n, range(0, 600) s),
d AS (SELECT DISTINCT * FROM vehicle_log WHERE id IS NOT NULL),
c AS (SELECT lane AS lane_id, CAST(floor(timestep) AS BIGINT) AS step, count(DISTINCT id) AS n,
             avg(CASE WHEN NOT isnan(speed) THEN CAST(speed AS DOUBLE) END) AS mean
      FROM d GROUP BY 1, 2)
SELECT g.lane_id, g.step, coalesce(c.n, 0) AS vehicle_count, coalesce(c.mean, CAST(g.maxspeed AS DOUBLE)) AS meanspeed,
       least(1.0, coalesce(c.n, 0) * 5.0 / g.length) AS occupancy, g.maxspeed
FROM grid g LEFT JOIN c USING (lane_id, step)
"""

WAITING_TIME_SQL = """
WITH s AS (SELECT id, CAST(floor(timestep) AS BIGINT) AS step,
                  bool_or(coalesce(NOT isnan(speed) AND speed < CAST(0.1 AS FLOAT), false)) AS halted
           FROM vehicle_log WHERE id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, step - row_number() OVER (PARTITION BY id, halted ORDER BY step) AS run FROM s)
SELECT id, step, CASE WHEN halted THEN row_number() OVER (PARTITION BY id, halted, run ORDER BY step) ELSE 0 END AS waiting
FROM r
"""

TRIP_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE id IS NOT NULL)
SELECT id, CAST(floor(min(timestep)) AS BIGINT) AS first_step, CAST(floor(max(timestep)) AS BIGINT) AS last_step,
       count(DISTINCT timestep) AS steps, count(DISTINCT CASE WHEN lane <> '' THEN lane END) AS lanes,
       max(CASE WHEN NOT isnan(speed) THEN speed END) AS max_speed,
       avg(CASE WHEN NOT isnan(speed) THEN CAST(speed AS DOUBLE) END) AS mean_speed,
       count(DISTINCT CASE WHEN NOT isnan(speed) AND speed < CAST(0.1 AS FLOAT) THEN CAST(floor(timestep) AS BIGINT) END) AS halted_steps
FROM d GROUP BY id
"""

STEP_KPIS_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log)
SELECT CAST(floor(timestep) AS BIGINT) AS step, count(DISTINCT id) AS vehicles,
       avg(CASE WHEN id IS NOT NULL AND NOT isnan(speed) THEN CAST(speed AS DOUBLE) END) AS mean_speed,
       count(DISTINCT CASE WHEN NOT isnan(speed) AND speed < CAST(0.1 AS FLOAT) THEN id END) AS halted,
       count(DISTINCT CASE WHEN NOT isnan(speed) AND speed > CAST(14.0 AS FLOAT) THEN id END) AS speeding
FROM d GROUP BY 1
"""

LANE_MINUTE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE lane IS NOT NULL AND lane <> '')
SELECT lane, TIMESTAMP '2024-01-01 00:00:00' + to_seconds(CAST(60 * floor(floor(timestep) / 60) AS BIGINT)) AS minute_start,
       count(*) AS readings, count(DISTINCT id) AS vehicles,
       avg(CASE WHEN NOT isnan(speed) THEN CAST(speed AS DOUBLE) END) AS mean_speed,
       count(CASE WHEN NOT isnan(speed) AND speed < CAST(0.1 AS FLOAT) THEN 1 END) AS halted
FROM d GROUP BY 1, 2
"""


def waiting_check(vehicles: DataFrame, halt_speed: float = HALT_SPEED) -> DataFrame:
    """Readings whose stored waiting time differs from the halt length derived from the speeds.

    The stored value is the simulator's seconds since the vehicle last
    moved; the derived one is :func:`waiting_time` (steps of the current
    unbroken halt).  Readings with NULL waiting are not judged.
    """
    stored = (vehicles.where(F.col("id").isNotNull() & F.col("waiting").isNotNull())
              .select("id", step_of("timestep").alias("step"), "waiting").distinct())
    derived = waiting_time(vehicles, halt_speed)
    diff = F.col("waiting").cast("double") - F.col("derived").cast("double")
    return (stored.join(derived.withColumnRenamed("waiting", "derived"), ["id", "step"])
            .where(diff != 0)
            .select("id", "step", F.col("waiting").alias("stored_waiting"), F.col("derived").alias("derived_waiting"),
                    diff.alias("diff")))


WAITING_CHECK_SQL = "WITH w AS (" + WAITING_TIME_SQL + """),
st AS (SELECT DISTINCT id, CAST(floor(timestep) AS BIGINT) AS step, waiting FROM vehicle_log
       WHERE id IS NOT NULL AND waiting IS NOT NULL)
SELECT st.id, st.step, st.waiting AS stored_waiting, w.waiting AS derived_waiting,
       CAST(st.waiting AS DOUBLE) - CAST(w.waiting AS DOUBLE) AS diff
FROM st JOIN w USING (id, step) WHERE CAST(st.waiting AS DOUBLE) - CAST(w.waiting AS DOUBLE) <> 0
"""

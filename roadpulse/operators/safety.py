"""Speed, braking, queue, congestion and access analytics over the readings.

Dimension tables (road network, vehicle types) are joined by key and left
to Spark's size-checked broadcast; per-lane statistics are aggregated and
joined back instead of using a window over a whole lane, since one trunk
lane can carry a large share of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import (faster_than, is_number, non_empty, number_or_null,
                                         slower_than, step_of)
from roadpulse.operators.congestion import congested_lanes, lane_snapshot
from roadpulse.schemas import CLOSE_HOLD_STEPS, CLOSED_CLASS, HALT_SPEED, SPEED_LIMIT, VEHICLE_LENGTH

LANE_SALTS = 16
LANE_GROUPS = 65_536
COLLISION_SECONDS = 3.0


def _types(vehicle_types: DataFrame) -> DataFrame:
    return vehicle_types.select(F.col("type_id").alias("type"), "vclass")


def speeding_share_by_lane(vehicles: DataFrame, lane_network: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Per lane: readings, and the shares above the fixed limit and above the lane's own limit."""
    rows = vehicles.distinct().where(non_empty("lane") & is_number("speed"))
    dim = lane_network.select(F.col("lane_id").alias("lane"), F.col("maxspeed").alias("lane_max"),
                              F.lit(True).alias("known"))
    joined = rows.join(dim, "lane", "left")
    over_limit = F.when(F.max("known"), F.count(F.when(F.col("speed") > F.col("lane_max"), True)))
    agg = (joined.groupBy("lane")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count(F.when(faster_than("speed", limit), True)).alias("over_fixed"),
                over_limit.alias("over_limit")))
    return agg.select("lane", "readings", "over_fixed", F.col("over_limit").cast("bigint").alias("over_limit"),
                      (F.col("over_fixed") / F.col("readings")).alias("share_over_fixed"),
                      (F.col("over_limit") / F.col("readings")).alias("share_over_limit"))


def over_lane_limit(vehicles: DataFrame, lane_network: DataFrame) -> DataFrame:
    """Readings faster than their lane's limit, with the excess in m/s."""
    dim = lane_network.select(F.col("lane_id").alias("lane"), "maxspeed")
    rows = vehicles.where(F.col("id").isNotNull() & is_number("speed")).join(dim, "lane")
    return (rows.where(F.col("speed") > F.col("maxspeed")).distinct()
            .select("timestep", "id", "lane", "speed", "maxspeed",
                    (F.col("speed").cast("double") - F.col("maxspeed").cast("double")).alias("excess")))


def hard_braking(vehicles: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Steps where a vehicle's speed fell by at least ``threshold`` since the previous step."""
    per_step = (vehicles.where(F.col("id").isNotNull())
                .groupBy("id", step_of("timestep").alias("step"))
                .agg(F.countDistinct("speed").alias("n"), F.max(F.col("speed").isNull()).alias("has_null"),
                     F.min("speed").alias("speed")))
    clean = per_step.where((F.col("n") == 1) & ~F.col("has_null") & ~F.isnan("speed"))
    by_vehicle = Window.partitionBy("id").orderBy("step")
    paired = clean.select("id", "step", "speed", F.lag("step").over(by_vehicle).alias("prev_step"),
                          F.lag("speed").over(by_vehicle).alias("speed_before"))
    decel = F.col("speed_before").cast("double") - F.col("speed").cast("double")
    return (paired.where((F.col("prev_step") == F.col("step") - 1) & (decel >= F.lit(threshold)))
            .select("id", "step", "speed_before", F.col("speed").alias("speed_after"), decel.alias("decel")))


def queue_lengths(vehicles: DataFrame, halt_speed: float = HALT_SPEED, minimum: int = 3) -> DataFrame:
    """Lane and step cells where at least ``minimum`` vehicles stand still."""
    per_vehicle = (vehicles.where(non_empty("lane") & F.col("id").isNotNull())
                   .groupBy("lane", step_of("timestep").alias("step"), "id")
                   .agg(F.max(slower_than("speed", halt_speed)).alias("stands")))
    return (per_vehicle.groupBy("lane", "step")
            .agg(F.count(F.when(F.col("stands"), True)).alias("halted"), F.count(F.lit(1)).alias("vehicles"))
            .where(F.col("halted") >= minimum))


def congestion_episodes(lanes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Runs of consecutive steps in which a lane is at least ``threshold`` occupied."""
    count = F.when(is_number("vehicle_count") & (F.col("vehicle_count") >= 0), F.col("vehicle_count"))
    per_step = (lanes.groupBy("id", step_of("timestep").alias("step"))
                .agg(F.max(F.col("occupancy") >= F.lit(threshold).cast("float")).alias("busy"),
                     F.max(count).alias("top")))
    busy = per_step.where("busy")
    by_lane = Window.partitionBy("id").orderBy("step")
    runs = busy.withColumn("run", F.col("step") - F.row_number().over(by_lane))
    return (runs.groupBy("id", "run")
            .agg(F.min("step").alias("start_step"), F.max("step").alias("end_step"), F.max("top").alias("max_count"))
            .select("id", "start_step", "end_step", (F.col("end_step") - F.col("start_step") + 1).alias("steps"),
                    "max_count"))


def edge_congestion_index(lanes: DataFrame, lane_network: DataFrame) -> DataFrame:
    """Per edge and step: lanes reporting, total count, mean occupancy and speed relative to the limit."""
    dim = lane_network.select(F.col("lane_id").alias("id"), "edge_id")
    rows = lanes.distinct().join(dim, "id")
    count = F.when(is_number("vehicle_count") & (F.col("vehicle_count") >= 0), F.col("vehicle_count").cast("double"))
    ratio = F.when(F.col("meanspeed").isNotNull() & (F.col("maxspeed") > 0),
                   F.col("meanspeed").cast("double") / F.col("maxspeed").cast("double"))
    return (rows.groupBy("edge_id", step_of("timestep").alias("step"))
            .agg(F.countDistinct("id").alias("lanes"),
                 F.coalesce(F.sum(count), F.lit(0.0)).alias("total_count"),
                 F.avg(F.col("occupancy").cast("double")).alias("mean_occupancy"),
                 F.avg(ratio).alias("speed_ratio")))


def lane_class_mix(vehicles: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Per lane and vehicle class (NULL for unknown types): distinct vehicles and readings."""
    rows = vehicles.distinct().where(non_empty("lane")).join(_types(vehicle_types), "type", "left")
    return (rows.groupBy("lane", "vclass")
            .agg(F.countDistinct("id").alias("vehicles"), F.count(F.lit(1)).alias("readings")))


def restricted_lane_violations(vehicles: DataFrame, vehicle_types: DataFrame, lane_network: DataFrame) -> DataFrame:
    """Readings of vehicles on lanes whose permitted classes exclude their class."""
    dim = lane_network.select(F.col("lane_id").alias("lane"), "allowed")
    rows = (vehicles.where(F.col("id").isNotNull())
            .join(_types(vehicle_types), "type").join(dim, "lane"))
    return (rows.where(~F.array_contains("allowed", F.col("vclass"))).distinct()
            .select("timestep", "id", "lane", "vclass"))


def closure_violations(vehicles: DataFrame, lanes: DataFrame, vehicle_types: DataFrame, step: int = 45,
                       hold: int = CLOSE_HOLD_STEPS, vehicle_class: str = CLOSED_CLASS) -> DataFrame:
    """Vehicles of the closed class seen on a lane while it was closed after the decision at ``step``."""
    closed = congested_lanes(lane_snapshot(lanes, step)).select(F.col("id").alias("lane")).distinct()
    classed = _types(vehicle_types).where(F.col("vclass") == vehicle_class).select("type")
    rows = (vehicles.where(F.col("id").isNotNull())
            .withColumn("step", step_of("timestep"))
            .where((F.col("step") >= step) & (F.col("step") < step + hold))
            .join(classed, "type", "left_semi").join(closed, "lane", "left_semi"))
    return (rows.groupBy("lane", "id")
            .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"),
                 F.countDistinct("step").alias("steps")))


def speed_anomalies(vehicles: DataFrame, sigmas: float = 2.5, min_readings: int = 30) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations above their lane's mean speed.

    Few readings are that fast, so the others are dropped before they are shuffled. Lanes fall into a fixed
    number of groups, and a reading has to exceed the lowest threshold of its lane's group. So the table that
    every task gets stays small, however many lanes there are.
    """
    readings, speed = vehicles.where(non_empty("lane") & is_number("speed")), F.col("speed").cast("double")
    stats = (readings.distinct().groupBy("lane")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(speed).alias("lane_mean"), F.stddev_pop(speed).alias("lane_sd"),
                  F.max(speed).alias("top_speed"))
             .withColumn("threshold", F.col("lane_mean") + F.lit(sigmas) * F.col("lane_sd"))
             .where((F.col("n") >= min_readings) & (F.col("top_speed") > F.col("threshold"))).checkpoint())
    group = F.pmod(F.hash("lane"), F.lit(LANE_GROUPS))
    lowest = stats.groupBy(group.alias("lane_group")).agg(F.min("threshold").alias("lowest"))
    fast = (readings.where(F.col("id").isNotNull()).withColumn("lane_group", group)
            .join(F.broadcast(lowest), "lane_group").where(speed > F.col("lowest")).select(*vehicles.columns).distinct())
    # A trunk lane holds a large share of the readings: its statistics are copied to salted keys.
    salted = stats.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(LANE_SALTS - 1))))
    return (fast.withColumn("salt", F.pmod(F.hash("id", "timestep"), F.lit(LANE_SALTS))).join(salted, ["lane", "salt"])
            .where(speed > F.col("threshold"))
            .select("timestep", "id", "lane", "speed", "lane_mean", "lane_sd"))


def moving_average_occupancy(lanes: DataFrame, span: int = 60) -> DataFrame:
    """Per lane and step: mean occupancy and count over the trailing ``span`` steps of distinct rows."""
    per_step = (lanes.distinct().groupBy("id", step_of("timestep").alias("step"))
                .agg(F.sum(F.col("occupancy").cast("double")).alias("occ_sum"),
                     F.count(F.lit(1)).alias("occ_n"),
                     F.sum(number_or_null(F.col("vehicle_count").cast("double"))).alias("cnt_sum"),
                     F.count(number_or_null("vehicle_count")).alias("cnt_n")))
    trailing = Window.partitionBy("id").orderBy("step").rangeBetween(-(span - 1), 0)
    samples = F.sum("occ_n").over(trailing)
    return per_step.select("id", "step", (F.sum("occ_sum").over(trailing) / samples).alias("avg_occupancy"),
                           (F.sum("cnt_sum").over(trailing) / F.sum("cnt_n").over(trailing)).alias("avg_count"),
                           samples.cast("bigint").alias("samples"))


def count_reconciliation(lanes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Lane readings whose reported count differs from the distinct vehicles logged on the lane."""
    reported = (lanes.where(is_number("vehicle_count"))
                .select("id", step_of("timestep").alias("step"), F.col("vehicle_count").alias("reported"))
                .distinct())
    observed = (vehicles.where(F.col("id").isNotNull() & F.col("lane").isNotNull())
                .groupBy(F.col("lane").alias("id"), step_of("timestep").alias("step"))
                .agg(F.countDistinct(F.col("id")).alias("observed")))
    both = reported.join(observed, ["id", "step"], "left").withColumn(
        "observed", F.coalesce(F.col("observed"), F.lit(0)).cast("bigint"))
    diff = F.col("reported").cast("double") - F.col("observed").cast("double")
    return both.where(diff != 0).select("id", "step", "reported", "observed", diff.alias("diff"))


def speeding_by_vehicle_class(vehicles: DataFrame, vehicle_types: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Per vehicle class: vehicles seen and the share that ever exceeded the limit."""
    per_vehicle = (vehicles.where(F.col("id").isNotNull()).join(_types(vehicle_types), "type", "left")
                   .groupBy("vclass", "id").agg(F.max(faster_than("speed", limit)).alias("sped")))
    return (per_vehicle.groupBy("vclass")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.count(F.when(F.col("sped"), True)).alias("speeders"))
            .select("vclass", "vehicles", "speeders", (F.col("speeders") / F.col("vehicles")).alias("share")))


SPEEDING_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE lane IS NOT NULL AND lane <> '' AND NOT isnan(speed)),
j AS (SELECT d.*, n.maxspeed AS lane_max, n.lane_id IS NOT NULL AS known FROM d LEFT JOIN lane_network n ON n.lane_id = d.lane),
a AS (SELECT lane, count(*) AS readings, count(CASE WHEN speed > CAST(14.0 AS FLOAT) THEN 1 END) AS over_fixed,
             CASE WHEN bool_or(known) THEN count(CASE WHEN speed > lane_max THEN 1 END) END AS over_limit
      FROM j GROUP BY lane)
SELECT lane, readings, over_fixed, over_limit, over_fixed / readings AS share_over_fixed,
       over_limit / readings AS share_over_limit FROM a
"""

OVER_LANE_LIMIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE id IS NOT NULL)
SELECT d.timestep, d.id, d.lane, d.speed, n.maxspeed, CAST(d.speed AS DOUBLE) - CAST(n.maxspeed AS DOUBLE) AS excess
FROM d JOIN lane_network n ON n.lane_id = d.lane WHERE NOT isnan(d.speed) AND d.speed > n.maxspeed
"""

HARD_BRAKING_SQL = """
WITH s AS (SELECT id, CAST(floor(timestep) AS BIGINT) AS step, count(DISTINCT speed) AS n,
                  bool_or(speed IS NULL) AS has_null, min(speed) AS speed
           FROM vehicle_log WHERE id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT * FROM s WHERE n = 1 AND NOT has_null AND NOT isnan(speed))
SELECT b.id, b.step, a.speed AS speed_before, b.speed AS speed_after,
       CAST(a.speed AS DOUBLE) - CAST(b.speed AS DOUBLE) AS decel
FROM c a JOIN c b ON a.id = b.id AND b.step = a.step + 1
WHERE CAST(a.speed AS DOUBLE) - CAST(b.speed AS DOUBLE) >= 4.5
"""

QUEUE_LENGTHS_SQL = """
SELECT lane, CAST(floor(timestep) AS BIGINT) AS step,
       count(DISTINCT CASE WHEN NOT isnan(speed) AND speed < CAST(0.1 AS FLOAT) THEN id END) AS halted,
       count(DISTINCT id) AS vehicles
FROM vehicle_log WHERE lane IS NOT NULL AND lane <> '' GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN NOT isnan(speed) AND speed < CAST(0.1 AS FLOAT) THEN id END) >= 3
"""

CONGESTION_EPISODES_SQL = """
WITH s AS (SELECT id, CAST(floor(timestep) AS BIGINT) AS step, bool_or(occupancy >= CAST(0.5 AS FLOAT)) AS busy,
                  max(CASE WHEN NOT isnan(vehicle_count) AND vehicle_count >= 0 THEN vehicle_count END) AS top
           FROM lane_log GROUP BY 1, 2),
r AS (SELECT *, step - row_number() OVER (PARTITION BY id ORDER BY step) AS run FROM s WHERE busy)
SELECT id, min(step) AS start_step, max(step) AS end_step, max(step) - min(step) + 1 AS steps, max(top) AS max_count
FROM r GROUP BY id, run
"""

EDGE_CONGESTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM lane_log)
SELECT n.edge_id, CAST(floor(d.timestep) AS BIGINT) AS step, count(DISTINCT d.id) AS lanes,
       coalesce(sum(CASE WHEN NOT isnan(d.vehicle_count) AND d.vehicle_count >= 0 THEN CAST(d.vehicle_count AS DOUBLE) END), 0.0) AS total_count,
       avg(CAST(d.occupancy AS DOUBLE)) AS mean_occupancy,
       avg(CASE WHEN d.meanspeed IS NOT NULL AND d.maxspeed > 0 THEN CAST(d.meanspeed AS DOUBLE) / CAST(d.maxspeed AS DOUBLE) END) AS speed_ratio
FROM d JOIN lane_network n ON n.lane_id = d.id GROUP BY 1, 2
"""

LANE_CLASS_MIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE lane IS NOT NULL AND lane <> '')
SELECT d.lane, t.vclass, count(DISTINCT d.id) AS vehicles, count(*) AS readings
FROM d LEFT JOIN vehicle_types t ON t.type_id = d.type GROUP BY 1, 2
"""

RESTRICTED_LANES_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE id IS NOT NULL)
SELECT d.timestep, d.id, d.lane, t.vclass
FROM d JOIN vehicle_types t ON t.type_id = d.type JOIN lane_network n ON n.lane_id = d.lane
WHERE NOT list_contains(n.allowed, t.vclass)
"""

CLOSURE_VIOLATIONS_SQL = """
WITH c AS (SELECT id, vehicle_count FROM lane_log
           WHERE CAST(floor(timestep) AS BIGINT) = 45 AND vehicle_count IS NOT NULL AND NOT isnan(vehicle_count)),
closed AS (SELECT DISTINCT id FROM c WHERE vehicle_count = (SELECT greatest(max(vehicle_count), CAST(0.0 AS FLOAT)) FROM c)),
r AS (SELECT v.lane, v.id, CAST(floor(v.timestep) AS BIGINT) AS step FROM vehicle_log v
      WHERE v.id IS NOT NULL AND v.lane IN (SELECT id FROM closed)
        AND v.type IN (SELECT type_id FROM vehicle_types WHERE vclass = 'passenger')
        AND CAST(floor(v.timestep) AS BIGINT) BETWEEN 45 AND 64)
SELECT lane, id, min(step) AS first_step, max(step) AS last_step, count(DISTINCT step) AS steps FROM r GROUP BY 1, 2
"""

SPEED_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE lane IS NOT NULL AND lane <> '' AND NOT isnan(speed)),
s AS (SELECT lane, count(*) AS n, avg(CAST(speed AS DOUBLE)) AS lane_mean, stddev_pop(CAST(speed AS DOUBLE)) AS lane_sd
      FROM d GROUP BY lane HAVING count(*) >= 30)
SELECT d.timestep, d.id, d.lane, d.speed, s.lane_mean, s.lane_sd FROM d JOIN s USING (lane)
WHERE d.id IS NOT NULL AND CAST(d.speed AS DOUBLE) > s.lane_mean + 2.5 * s.lane_sd
"""

MOVING_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM lane_log),
s AS (SELECT id, CAST(floor(timestep) AS BIGINT) AS step, sum(CAST(occupancy AS DOUBLE)) AS occ_sum, count(*) AS occ_n,
             sum(CASE WHEN NOT isnan(vehicle_count) THEN CAST(vehicle_count AS DOUBLE) END) AS cnt_sum,
             count(CASE WHEN NOT isnan(vehicle_count) THEN vehicle_count END) AS cnt_n
      FROM d GROUP BY 1, 2)
SELECT id, step,
  sum(occ_sum) OVER w / sum(occ_n) OVER w AS avg_occupancy,
  sum(cnt_sum) OVER w / sum(cnt_n) OVER w AS avg_count,
  CAST(sum(occ_n) OVER w AS BIGINT) AS samples
FROM s WINDOW w AS (PARTITION BY id ORDER BY step RANGE BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

COUNT_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT id, CAST(floor(timestep) AS BIGINT) AS step, vehicle_count AS reported FROM lane_log
           WHERE vehicle_count IS NOT NULL AND NOT isnan(vehicle_count)),
o AS (SELECT lane AS id, CAST(floor(timestep) AS BIGINT) AS step, count(DISTINCT id) AS observed FROM vehicle_log
      WHERE id IS NOT NULL AND lane IS NOT NULL GROUP BY 1, 2)
SELECT r.id, r.step, r.reported, coalesce(o.observed, 0) AS observed,
       CAST(r.reported AS DOUBLE) - coalesce(o.observed, 0) AS diff
FROM r LEFT JOIN o USING (id, step) WHERE CAST(r.reported AS DOUBLE) <> coalesce(o.observed, 0)
"""

SPEEDING_BY_CLASS_SQL = """
WITH p AS (SELECT t.vclass, v.id, bool_or(coalesce(NOT isnan(v.speed) AND v.speed > CAST(14.0 AS FLOAT), false)) AS sped
           FROM vehicle_log v LEFT JOIN vehicle_types t ON t.type_id = v.type WHERE v.id IS NOT NULL GROUP BY 1, 2)
SELECT vclass, count(*) AS vehicles, count(CASE WHEN sped THEN 1 END) AS speeders,
       count(CASE WHEN sped THEN 1 END) / count(*) AS share FROM p GROUP BY vclass
"""


def closure_effect(vehicles: DataFrame, closed: DataFrame, vehicle_types: DataFrame, hold: int = CLOSE_HOLD_STEPS,
                   vehicle_class: str = CLOSED_CLASS) -> DataFrame:
    """Distinct vehicles of the closed class on each closed lane before, during and after its closure.

    ``closed`` has columns eval_step and id (the lane).  Each closure is
    spread over the 3 * ``hold`` steps around it, and readings meet it in an
    equi-join on (lane, step), so only readings near a closure are touched.
    """
    phases = closed.select(F.col("eval_step"), F.col("id").alias("lane"),
                           F.explode(F.sequence(F.col("eval_step") - hold, F.col("eval_step") + 2 * hold - 1))
                           .alias("step"))
    classed = _types(vehicle_types).where(F.col("vclass") == vehicle_class).select("type")
    rows = (vehicles.where(F.col("id").isNotNull() & non_empty("lane"))
            .join(classed, "type", "left_semi")
            .select("lane", "id", step_of("timestep").alias("step"))
            .join(phases, ["lane", "step"]))
    offset = F.col("step") - F.col("eval_step")
    return (rows.groupBy("eval_step", "lane")
            .agg(F.countDistinct(F.when(offset < 0, F.col("id"))).alias("before"),
                 F.countDistinct(F.when((offset >= 0) & (offset < hold), F.col("id"))).alias("during"),
                 F.countDistinct(F.when(offset >= hold, F.col("id"))).alias("after"))
            .join(closed.select("eval_step", F.col("id").alias("lane")), ["eval_step", "lane"], "right")
            .select("eval_step", "lane", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ("before", "during", "after")]))


CLOSURE_EFFECT_SQL = """
WITH trig AS (SELECT DISTINCT step AS s FROM rule_triggers WHERE rule = 'congestion'),
c AS (SELECT CAST(floor(l.timestep) AS BIGINT) AS s, l.id, l.vehicle_count FROM lane_log l
      WHERE l.vehicle_count IS NOT NULL AND NOT isnan(l.vehicle_count)
        AND CAST(floor(l.timestep) AS BIGINT) IN (SELECT s FROM trig)),
p AS (SELECT s, greatest(max(vehicle_count), CAST(0.0 AS FLOAT)) AS peak FROM c GROUP BY s),
w AS (SELECT DISTINCT c.s AS eval_step, c.id AS lane FROM c JOIN p USING (s) WHERE c.vehicle_count = p.peak),
r AS (SELECT v.lane, v.id, CAST(floor(v.timestep) AS BIGINT) AS step FROM vehicle_log v
      WHERE v.id IS NOT NULL AND v.type IN (SELECT type_id FROM vehicle_types WHERE vclass = 'passenger'))
SELECT w.eval_step, w.lane,
  count(DISTINCT CASE WHEN r.step >= w.eval_step - 20 AND r.step < w.eval_step THEN r.id END) AS before,
  count(DISTINCT CASE WHEN r.step >= w.eval_step AND r.step < w.eval_step + 20 THEN r.id END) AS during,
  count(DISTINCT CASE WHEN r.step >= w.eval_step + 20 AND r.step < w.eval_step + 40 THEN r.id END) AS after
FROM w LEFT JOIN r ON r.lane = w.lane GROUP BY w.eval_step, w.lane
"""


def near_collisions(vehicles: DataFrame, vehicle_types: DataFrame, within: float = COLLISION_SECONDS) -> DataFrame:
    """Vehicles that would hit the one ahead on their lane within ``within`` seconds at their current speeds.

    A vehicle with contradicting readings at a step is left out there.  ``pos`` is
    the front end, so the gap ends at the leader's tail.  The windows hold one lane
    at one step, which is bounded by how many vehicles fit on a lane.
    """
    finite = [is_number(c) & (F.abs(c) < float("inf")) for c in ("pos", "speed")]
    state = F.struct("type", "lane", "pos", "speed")
    moving = (vehicles.where(F.col("id").isNotNull() & non_empty("lane") & finite[0] & finite[1] & (F.col("pos") >= 0))
              .groupBy(step_of("timestep").alias("step"), "id")
              .agg(F.min(state).alias("at"), F.max(state).alias("other"))
              .where(F.col("at").eqNullSafe(F.col("other")))
              .select("step", "id", "at.type", "at.lane", F.col("at.pos").cast("double").alias("pos"),
                      F.col("at.speed").cast("double").alias("speed"))
              .join(vehicle_types.select(F.col("type_id").alias("type"), "length"), "type", "left")
              .withColumn("length", F.coalesce("length", F.lit(VEHICLE_LENGTH))))
    on_lane = Window.partitionBy("step", "lane")
    leader = F.min(F.struct("id", "pos", "speed", "length")).over(on_lane.orderBy("place").rangeBetween(1, 1))
    ahead = (moving.withColumn("place", F.dense_rank().over(on_lane.orderBy("pos")))
             .withColumn("leader", leader)
             .select("step", F.col("id").alias("follower"), F.col("leader.id").alias("leader"), "lane",
                     (F.col("leader.pos") - F.col("leader.length") - F.col("pos")).alias("gap"),
                     (F.col("speed") - F.col("leader.speed")).alias("closing_speed"))
             .where("closing_speed > 0"))
    return (ahead.withColumn("ttc", F.when(F.col("gap") < 0, F.lit(0.0)).otherwise(F.col("gap") / F.col("closing_speed")))
            .where(F.col("ttc") <= within))


NEAR_COLLISIONS_SQL = """
WITH u AS (SELECT DISTINCT CAST(floor(timestep) AS BIGINT) AS step, id, type, lane, pos, speed FROM vehicle_log
           WHERE id IS NOT NULL AND lane <> '' AND isfinite(pos) AND pos >= 0 AND isfinite(speed)),
v AS (SELECT u.step, u.id, min(u.lane) AS lane, min(u.pos)::DOUBLE AS pos, min(u.speed)::DOUBLE AS speed,
             coalesce(min(t.length), 5.0) AS length
      FROM u LEFT JOIN vehicle_types t ON t.type_id = u.type GROUP BY u.step, u.id HAVING count(*) = 1),
p AS (SELECT f.step, f.id AS follower, l.id AS leader, f.lane, l.pos - l.length - f.pos AS gap,
             f.speed - l.speed AS closing_speed
      FROM v f JOIN v l ON l.step = f.step AND l.lane = f.lane AND l.pos > f.pos
      QUALIFY row_number() OVER (PARTITION BY f.step, f.id ORDER BY l.pos, l.id) = 1),
c AS (SELECT *, CASE WHEN gap < 0 THEN 0 ELSE gap / closing_speed END AS ttc FROM p WHERE closing_speed > 0)
SELECT * FROM c WHERE ttc <= 3.0
"""

"""Stream transformations of the control rules and reports.

Each takes a streaming DataFrame and returns one ready for ``writeStream``.
Event time is derived from the step (watermarks reject zone-free
timestamps), and every stateful aggregation groups by the watermarked
column, so its state is dropped once a step is ``delay_seconds`` behind
the newest one: state stays bounded by the lateness allowance, not by the
length of the run.

Aggregations run in update mode: each micro-batch emits the current value
of the keys it touched, and the final table keeps the newest value per
key (:func:`latest_per_key`).  No window has to close before its result is
visible, and the end of the input needs no marker row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import (action_message, faster_than, non_empty, number_or_null, slower_than,
                                         step_event_time, step_of)
from roadpulse.operators.actions import with_lane_geometry
from roadpulse.schemas import HALT_SPEED, LOOKBACK_STEPS, SPEED_LIMIT, STOP_DURATION, VEHICLE_COLUMNS

DEFAULT_DELAY_SECONDS = 600  # lateness allowance of a reading, by its own step


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def speeding_hits(vehicles: DataFrame, limit: float = SPEED_LIMIT, lookback: int = LOOKBACK_STEPS,
                  delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per (eval_step, id): readings over the limit in the window ending at eval_step.

    Each reading over the limit is given to the steps whose trailing window
    holds it (ceil(t) .. ceil(t + lookback) - 1).  Every reading also gives
    one clock row (id NULL) at its own step, which tells the final table how
    far the run has got, so no decision is reported beyond the last step.

    The watermark is on the evaluation step, which runs up to ``lookback``
    steps ahead of the reading, so its delay is the allowance plus the
    lookback: a reading is accepted as long as it is less than
    ``delay_seconds`` behind the newest one.
    """
    t = F.col("timestep").cast("double")
    hit = faster_than("speed", limit) & F.col("id").isNotNull()
    window_steps = F.sequence(F.ceil(t), F.ceil(t + F.lit(lookback)) - 1)
    hits = F.transform(window_steps, lambda s: F.struct(s.cast("bigint").alias("eval_step"), F.col("id").alias("id")))
    clock = F.array(F.struct(step_of("timestep").alias("eval_step"), F.lit(None).cast("string").alias("id")))
    none = F.array().cast("array<struct<eval_step:bigint,id:string>>")
    entries = F.concat(clock, F.when(hit, hits).otherwise(none))
    rows = vehicles.select(F.explode(entries).alias("e")).select("e.eval_step", "e.id")
    return (rows.withColumn("eval_time", step_event_time("eval_step"))
            .withWatermark("eval_time", _seconds(delay_seconds + lookback))
            .groupBy("eval_time", "eval_step", "id")
            .agg(F.count(F.lit(1)).alias("hits")))


def stop_parts(vehicles: DataFrame, lane_network: DataFrame, eval_steps: DataFrame, limit: float = SPEED_LIMIT,
               lookback: int = LOOKBACK_STEPS, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per (trigger step, id): whether the vehicle sped in the window, and the lane it is on at the step.

    Only readings in a trigger's window are kept.  Of several lanes at the step,
    known ones go first, then the smallest id.  Both measures are a maximum or a
    minimum, so the parts of a decision may arrive in any number of micro-batches.
    Every reading also gives one clock row (id NULL) at its own step, which tells
    how far the run has got.
    """
    t = F.col("timestep").cast("double")
    window_steps = F.sequence(F.ceil(t), F.ceil(t + F.lit(lookback)) - 1)
    entry = lambda s, clock: F.struct(s.cast("bigint").alias("eval_step"), F.lit(clock).alias("clock"))
    entries = F.concat(F.array(entry(step_of("timestep"), True)), F.transform(window_steps, lambda s: entry(s, False)))
    triggers = eval_steps.select("eval_step", F.lit(True).alias("trigger")).distinct()
    own = lambda c: F.when(~F.col("clock"), F.col(c)).alias(c)
    rows = (vehicles.select("id", "lane", t.alias("t"), faster_than("speed", limit).alias("sped"), F.explode(entries).alias("e"))
            .select("id", "lane", "t", "sped", "e.eval_step", "e.clock").join(triggers, "eval_step", "left")
            .withColumn("now", ~F.col("clock") & (F.col("t") == F.col("eval_step")))
            .where("clock OR (trigger AND id IS NOT NULL AND (sped OR now))")
            .select("eval_step", own("id"), own("lane"), own("sped"), "now"))
    place = F.struct(F.col("edge_id").isNull().alias("unknown"), F.col("lane").isNull().alias("missing"), "lane",
                     "edge_id", "lane_index", F.col("length").cast("double").alias("pos"))
    return (with_lane_geometry(rows, lane_network)
            .withColumn("eval_time", step_event_time("eval_step"))
            .withWatermark("eval_time", _seconds(delay_seconds + lookback))
            .groupBy("eval_time", "eval_step", "id")
            .agg(F.max("sped").alias("sped"), F.min(F.when(F.col("now"), place)).alias("place")))


def stops_from_parts(parts: DataFrame, duration: float = STOP_DURATION) -> DataFrame:
    """One stop for each vehicle that sped and is still present at the trigger step."""
    return (parts.groupBy("eval_step", "id").agg(F.max("sped").alias("sped"), F.min("place").alias("place"))
            .where(F.col("sped") & F.col("place").isNotNull())
            .select("eval_step", "id", "place.lane", "place.edge_id", "place.lane_index", "place.pos",
                    F.lit(duration).alias("duration"), action_message(F.lit("stop"), "id").alias("message")))


def lane_step_counts(lanes: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per (step, lane): the highest usable count (NaN and NULL skipped) seen so far."""
    rows = lanes.select(step_of("timestep").alias("eval_step"), "id",
                        number_or_null("vehicle_count").alias("vehicle_count"))
    return (rows.withColumn("eval_time", step_event_time("eval_step"))
            .withWatermark("eval_time", _seconds(delay_seconds))
            .groupBy("eval_time", "eval_step", "id")
            .agg(F.max("vehicle_count").alias("vehicle_count")))


def lane_minute_parts(vehicles: DataFrame, halt_speed: float = HALT_SPEED,
                      delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per (minute, lane, id): readings, speed sum and count, halted readings of distinct rows.

    Event time is the step's wall-clock time (which the stored ``ts`` label
    should equal, but a stray label cannot move a reading to another
    minute).  The state of a vehicle's minute on a lane is the set of its
    distinct readings, so repeated rows count once without a state row for
    every reading.  Readings without an id are kept per step (``apart``), so
    no set grows with the number of vehicles.
    """
    rows = (vehicles.where(non_empty("lane"))
            .withColumn("event_time", step_event_time(step_of("timestep")))
            .withWatermark("event_time", _seconds(delay_seconds)))
    reading = F.struct(*[c for c in VEHICLE_COLUMNS if c not in ("id", "lane")])
    apart = F.when(F.col("id").isNull(), F.col("timestep")).alias("apart")
    speeds = F.filter(F.transform("seen", lambda r: number_or_null(r["speed"].cast("double"))), lambda v: v.isNotNull())
    return (rows.groupBy(F.window("event_time", "1 minute").alias("w"), "lane", "id", apart)
            .agg(F.collect_set(reading).alias("seen"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("minute_start"), "lane", "id", "apart",
                    F.size("seen").cast("bigint").alias("readings"), speeds.alias("speeds"),
                    F.size(F.filter("seen", lambda r: slower_than(r["speed"], halt_speed))).cast("bigint").alias("halted"))
            .select("minute_start", "lane", "id", "apart", "readings",
                    F.when(F.size("speeds") > 0, F.aggregate("speeds", F.lit(0.0), lambda a, v: a + v)).alias("speed_sum"),
                    F.size("speeds").cast("bigint").alias("speed_n"), "halted"))


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value each key had in the newest micro-batch that emitted it."""
    newest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return batches.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def speeding_from_hits(latest: DataFrame) -> DataFrame:
    """Final (eval_step, id) decisions up to the last step the clock rows have seen."""
    last = latest.where(F.col("id").isNull()).agg(F.max("eval_step")).first()[0]
    if last is None:
        return latest.where(F.lit(False)).select("eval_step", "id")
    return (latest.where(F.col("id").isNotNull() & (F.col("eval_step") <= F.lit(last)))
            .select("eval_step", "id").distinct())


def lane_minute_summary_from_parts(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("lane", "minute_start")
            .agg(F.sum("readings").cast("bigint").alias("readings"),
                 F.count("id").cast("bigint").alias("vehicles"),
                 (F.sum("speed_sum") / F.sum("speed_n")).alias("mean_speed"),
                 F.sum("halted").cast("bigint").alias("halted")))

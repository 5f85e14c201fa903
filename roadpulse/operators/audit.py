"""Which control decisions came out differently because readings reached the stream store too late.

A decision at a step is due when the next step begins.  Readings written by then decide
in time; all readings together decide in hindsight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import step_of, step_timestamp
from roadpulse.operators.congestion import counted_lanes
from roadpulse.operators.speeding import in_trailing_window, over_speed, step_range, window_steps


def _written_in_time() -> Column:
    return F.col("write_time") < step_timestamp(F.col("eval_step") + 1)


def _outcome(in_time: str, in_hindsight: str) -> Column:
    return (F.when(F.col(in_time) & F.col(in_hindsight), "right").when(F.col(in_hindsight), "missed")
            .when(F.col(in_time), "wrong"))


def audit_speeding(vehicles: DataFrame, eval_steps: DataFrame) -> DataFrame:
    """eval_step, id and outcome of each speeding decision, from readings with their ``write_time``.

    More readings never clear a vehicle, so no decision is wrong in time; it can only be missed.
    """
    readings = (over_speed(vehicles).where(F.col("id").isNotNull() & step_range(eval_steps))
                .select("id", "timestep", "write_time", step_of("timestep").alias("step")))
    return (readings.join(window_steps(eval_steps), "step").where(in_trailing_window(F.col("eval_step")))
            .groupBy("eval_step", "id").agg(F.max(_written_in_time()).alias("in_time"))
            .select("eval_step", "id", F.when(F.col("in_time"), "right").otherwise("missed").alias("outcome")))


def audit_congestion(lanes: DataFrame, eval_steps: DataFrame) -> DataFrame:
    """eval_step, id and outcome of each congestion decision, from readings with their ``write_time``.

    A busier lane that is reported late makes the decision taken in time wrong.
    """
    usable = lanes.where(F.col("id").isNotNull() & F.col("timestep").isNotNull())
    counted = (counted_lanes(usable, "write_time").join(eval_steps, "eval_step", "left_semi")
               .withColumn("early_count", F.when(_written_in_time(), F.col("vehicle_count")))
               .groupBy("eval_step", "id", "vehicle_count").agg(F.max("early_count").alias("early_count")).checkpoint())
    floor = F.lit(0.0).cast("float")
    peaks = counted.groupBy("eval_step").agg(F.greatest(F.max("vehicle_count"), floor).alias("peak"),
                                             F.greatest(F.max("early_count"), floor).alias("early_peak"))
    picked = (counted.join(peaks, "eval_step").groupBy("eval_step", "id")
              .agg(F.max(F.coalesce(F.col("early_count") == F.col("early_peak"), F.lit(False))).alias("in_time"),
                   F.max(F.col("vehicle_count") == F.col("peak")).alias("in_hindsight")))
    return (picked.where(F.col("in_time") | F.col("in_hindsight"))
            .select("eval_step", "id", _outcome("in_time", "in_hindsight").alias("outcome")))

"""Lasting changes in the number of vehicles on a lane: segmentation by penalised cost.

A lane's counts are split into runs of a constant level.  Each run costs its misfit
under Poisson scatter plus a penalty that grows with the log of the lane's readings, so
a short burst isn't worth a run of its own, while a lasting shift is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import is_number, step_of

SHIFTS_DDL = "lane string, start_step bigint, end_step bigint, readings bigint, mean_count double"
ROUNDING = 1e-9


def best_starts(counts: np.ndarray) -> list[int]:
    """Where each run of the cheapest split of ``counts`` begins.

    For every prefix, the cheapest split is the best over all places where its last run
    may begin.  Splitting a run never raises its misfit, so a place that costs more than
    the whole prefix even without a penalty can't become the best later and is given up.
    That keeps few places open, and the result exact.
    """
    size = len(counts)
    sums = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cheapest, came_from = np.zeros(size + 1), np.zeros(size + 1, int)
    penalty = np.log(size)
    opened = np.zeros(0, int)
    for end in range(1, size + 1):
        opened = np.append(opened, end - 1)
        total = sums[end] - sums[opened]
        cost = cheapest[opened] + total * np.log((end - opened) / np.where(total > 0, total, end - opened))
        best = cost.argmin()
        cheapest[end], came_from[end] = cost[best] + penalty, opened[best]
        opened = opened[cost <= cheapest[end] + ROUNDING * (1 + abs(cheapest[end]))]
    starts = [came_from[size]]
    while starts[-1] > 0:
        starts.append(came_from[starts[-1]])
    return [int(s) for s in reversed(starts)]


def _lane_runs(readings: pd.DataFrame) -> pd.DataFrame:
    readings = readings.sort_values("step")
    steps, counts = readings["step"].to_numpy(), readings["count"].to_numpy()
    starts = np.array(best_starts(counts))
    ends = np.append(starts[1:], len(steps))
    return pd.DataFrame({"lane": readings["lane"].iloc[0], "start_step": steps[starts], "end_step": steps[ends - 1],
                         "readings": ends - starts, "mean_count": np.add.reduceat(counts, starts) / (ends - starts)})


def count_shifts(lanes: DataFrame) -> DataFrame:
    """One row per lane and run of a constant level: lane, start_step, end_step, readings and mean_count.

    Copies count once; null, NaN and negative counts are left out.  Each lane is one
    task's work with two numbers per step, however many vehicles there are.
    """
    usable = is_number("vehicle_count") & (F.col("vehicle_count") >= 0) & F.col("id").isNotNull()
    return (lanes.where(usable).groupBy(F.col("id").alias("lane"), step_of("timestep").alias("step"))
            .agg(F.max("vehicle_count").cast("double").alias("count"))
            .groupBy("lane").applyInPandas(_lane_runs, SHIFTS_DDL))

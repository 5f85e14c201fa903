"""Top-k reports with ties kept.

A global ``rank()`` window would pull every key into one task.  Instead the
k-th best value is found with a distributed top-k (``orderBy().limit(k)``,
which keeps k rows per task), every key at or above it is kept, and ranks
are computed over the few distinct values that remain.  The scores are
checkpointed first, so the readings behind them are aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import non_empty, number_or_null


def top_k_with_ties(scored: DataFrame, score: str, k: int = 10) -> DataFrame:
    """Rows whose ``rank = 1 + #(rows with a strictly larger score)`` is at most ``k``."""
    scored = scored.checkpoint()
    threshold = scored.select(score).orderBy(F.col(score).desc()).limit(k).select(F.min(score)).scalar()
    kept = scored.where(F.col(score) >= threshold)
    values = kept.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    # At most k distinct values reach the threshold, so this window is tiny.
    above = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(score, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("bigint").alias("rank"))
    return kept.join(ranks, score)


def top_speeders(vehicles: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles with the highest top speed (NULL and NaN ignored), ties kept."""
    per_id = (vehicles.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max(number_or_null("speed")).alias("max_speed"))
              .where(F.col("max_speed").isNotNull()))
    return top_k_with_ties(per_id, "max_speed", k).select("id", "max_speed", "rank")


def busiest_lanes(vehicles: DataFrame, k: int = 10) -> DataFrame:
    """Lanes used by the most distinct vehicles, ties kept."""
    per_lane = (vehicles.distinct().where(non_empty("lane"))
                .groupBy("lane").agg(F.countDistinct("id").alias("vehicles"),
                                     F.count(F.lit(1)).alias("readings")))
    return top_k_with_ties(per_lane, "vehicles", k).select("lane", "vehicles", "readings", "rank")


TOP_SPEEDERS_SQL = """
WITH m AS (SELECT id, max(CASE WHEN NOT isnan(speed) THEN speed END) AS max_speed FROM vehicle_log
           WHERE id IS NOT NULL GROUP BY id HAVING max_speed IS NOT NULL),
r AS (SELECT id, max_speed, rank() OVER (ORDER BY max_speed DESC) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10
"""

BUSIEST_LANES_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_log WHERE lane IS NOT NULL AND lane <> ''),
m AS (SELECT lane, count(DISTINCT id) AS vehicles, count(*) AS readings FROM d GROUP BY lane),
r AS (SELECT *, rank() OVER (ORDER BY vehicles DESC) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10
"""

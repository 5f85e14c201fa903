"""Approximate reports for dashboards over very large logs, and a repeatable trace sample.

Sketches replace exact distinct counts and sorts: HyperLogLog++ for distinct
vehicles and Greenwald-Khanna summaries for speed quantiles.  Both merge
per-task partial sketches, so no lane's readings are ever gathered in one
place.  The heavy-lane report needs no sketch: a count per lane is a
partial-then-final aggregate whose size is the number of lanes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.columns import is_number, non_empty
from roadpulse.sources.tables import read_table

DISTINCT_RSD = 0.02  # relative standard deviation of the HyperLogLog++ estimate
QUANTILE_ACCURACY = 10000  # rank error at most n / accuracy
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
HASH_BUCKETS = 1_000_000


def distinct_vehicles_per_lane(vehicles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ids per non-empty lane."""
    return (vehicles.where(non_empty("lane"))
            .groupBy("lane")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("vehicles_estimate")))


def speed_quantiles_per_lane(vehicles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact reading count and approximate p50, p90, p99 of the distinct readings' speeds per lane."""
    rows = vehicles.distinct().where(non_empty("lane") & is_number("speed"))
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("lane").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("lane", "n", F.col("q")[0].cast("float").alias("p50"),
                    F.col("q")[1].cast("float").alias("p90"), F.col("q")[2].cast("float").alias("p99")))


def heavy_lanes(vehicles: DataFrame, share: float = 0.01) -> DataFrame:
    """Lanes (the empty string included) carrying more than ``share`` of all readings."""
    per_lane = vehicles.where(F.col("lane").isNotNull()).groupBy("lane").agg(F.count(F.lit(1)).alias("readings"))
    total = vehicles.agg(F.count(F.lit(1))).first()[0]
    if not total:
        return per_lane.select("lane", F.col("readings").cast("double").alias("readings_estimate"),
                               F.lit(0.0).alias("share_estimate")).where(F.lit(False))
    return (per_lane.where(F.col("readings") > F.lit(share * total))
            .select("lane", F.col("readings").cast("double").alias("readings_estimate"),
                    (F.col("readings") / F.lit(float(total))).alias("share_estimate")))


def sampled_ids(vehicles: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED):
    """The sample rule as a column: a hash of the seed and the id falls in the first ``fraction`` of buckets."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(HASH_BUCKETS))
    return F.col("id").isNotNull() & (bucket < F.lit(int(round(fraction * HASH_BUCKETS))))


def sample_traces(vehicles: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every reading of the sampled vehicles; the choice depends only on the id and the seed."""
    return vehicles.where(sampled_ids(vehicles, fraction, seed))


def approx_distinct_vehicles_per_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per lane (HyperLogLog++)."""
    return distinct_vehicles_per_lane(read_table(spark, data_dir, "vehicle_log"))


def approx_speed_quantiles_per_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per lane."""
    return speed_quantiles_per_lane(read_table(spark, data_dir, "vehicle_log"))


def approx_heavy_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes carrying more than one percent of all readings."""
    return heavy_lanes(read_table(spark, data_dir, "vehicle_log"))


def sample_vehicle_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete traces of a repeatable one-percent sample of vehicles."""
    return sample_traces(read_table(spark, data_dir, "vehicle_log"))

"""Learned and smoothed estimates: lane profile classes, a count forecast and lane travel times.

Features are built with DataFrame aggregations and windows partitioned by
lane (a lane's series is one row per step, bounded by the run length);
models are Spark ML estimators, trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import RUN_START, is_number, number_or_null, step_of
from roadpulse.operators import visits
from roadpulse.sources.tables import read_table

PROFILE_CLASSES = 4
PROFILE_SEED = 7
FORECAST_HORIZON = 60  # steps ahead
FORECAST_SPAN = 10  # trailing steps averaged into the features
TRAIN_SHARE = 0.7  # first share of the run used for training
SMOOTHING_VISITS = 3.0  # weight of the lane-wide prior, in visits


def lane_profiles(lanes: DataFrame, lane_network: DataFrame) -> DataFrame:
    """Per lane of the network: mean and 90th-percentile occupancy, busy share, speed ratio, mean count."""
    rows = lanes.distinct()
    ratio = F.when(F.col("meanspeed").isNotNull() & (F.col("maxspeed") > 0),
                   F.col("meanspeed").cast("double") / F.col("maxspeed").cast("double"))
    count = F.when(is_number("vehicle_count") & (F.col("vehicle_count") >= 0), F.col("vehicle_count").cast("double"))
    per_lane = (rows.groupBy(F.col("id").alias("lane_id"))
                .agg(F.avg(F.col("occupancy").cast("double")).alias("mean_occupancy"),
                     F.percentile_approx(F.col("occupancy").cast("double"), 0.9, 1000).alias("p90_occupancy"),
                     F.avg((F.col("occupancy") >= 0.5).cast("double")).alias("busy_share"),
                     F.avg(ratio).alias("speed_ratio"), F.avg(count).alias("mean_count")))
    return (lane_network.select("lane_id", "edge_id").join(per_lane, "lane_id")
            .fillna({"speed_ratio": 1.0, "mean_count": 0.0}))


def profile_clusters(profiles: DataFrame, k: int = PROFILE_CLASSES, seed: int = PROFILE_SEED) -> DataFrame:
    """K-means classes of the standardised profiles, numbered from the least to the most occupied."""
    features = ["mean_occupancy", "p90_occupancy", "busy_share", "speed_ratio", "mean_count"]
    # One row per lane: materialised once, so the k-means passes do not rescan the lane log.
    profiles = profiles.checkpoint()
    lanes = profiles.count()
    if lanes == 0:
        return profiles.withColumn("cluster", F.lit(0))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, lanes)), seed=seed, featuresCol="features", predictionCol="raw_cluster"),
    ]).fit(profiles)
    scored = model.transform(profiles)
    order = (scored.groupBy("raw_cluster").agg(F.avg("mean_occupancy").alias("centre"))
             .select("raw_cluster", (F.row_number().over(Window.orderBy("centre", "raw_cluster")) - 1).alias("cluster")))
    return (scored.join(F.broadcast(order), "raw_cluster")
            .select("lane_id", "edge_id", F.col("cluster").cast("int").alias("cluster"), *features))


def lane_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes grouped into a few classes by typical occupancy and speed over the run."""
    profiles = lane_profiles(read_table(spark, data_dir, "lane_log"), read_table(spark, data_dir, "lane_network"))
    return profile_clusters(profiles)


def forecast_features(lanes: DataFrame, vehicles: DataFrame, lane_network: DataFrame,
                      span: int = FORECAST_SPAN, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Per lane and step: current and trailing lane and vehicle measures, and the count ``horizon`` steps later.

    Counts that are missing, NaN or negative are unknown: they stay NULL and are
    never a target.
    """
    per_step = (lanes.distinct().groupBy("id", step_of("timestep").alias("step"))
                .agg(F.avg(F.when(F.col("vehicle_count") >= 0, number_or_null("vehicle_count"))).alias("count"),
                     F.avg(F.col("occupancy").cast("double")).alias("occupancy"),
                     F.avg(F.col("meanspeed").cast("double")).alias("meanspeed")))
    observed = (vehicles.where(F.col("id").isNotNull() & F.col("lane").isNotNull())
                .groupBy(F.col("lane").alias("id"), step_of("timestep").alias("step"))
                .agg(F.countDistinct("id").alias("observed")))
    dim = lane_network.select(F.col("lane_id").alias("id"), "length", F.col("maxspeed").cast("double").alias("limit"))
    trailing = Window.partitionBy("id").orderBy("step").rangeBetween(-(span - 1), 0)
    base = (per_step.join(observed, ["id", "step"], "left").join(dim, "id")
            .withColumn("observed", F.coalesce(F.col("observed"), F.lit(0)).cast("double"))
            .select("id", "step", "count", "occupancy", "observed", "length", "limit",
                    F.coalesce(F.col("meanspeed") / F.col("limit"), F.lit(1.0)).alias("speed_ratio"),
                    F.avg("count").over(trailing).alias("count_trend"),
                    F.avg("occupancy").over(trailing).alias("occupancy_trend"),
                    F.avg("observed").over(trailing).alias("observed_trend")))
    target = base.select("id", (F.col("step") - F.lit(horizon)).alias("step"), F.col("count").alias("target"))
    return base.join(target, ["id", "step"], "left")


def congestion_forecast_from(features: DataFrame, horizon: int = FORECAST_HORIZON,
                             train_share: float = TRAIN_SHARE) -> DataFrame:
    """Fit a linear model on the early part of the run; predict the later count for every lane and step.

    Besides the recent measures, the model knows each lane's usual count over the
    training steps.  A run without two known counts ``horizon`` steps apart has
    nothing to learn from and raises an error.
    """
    names = ["recent", "level", "occupancy", "observed", "length", "limit", "speed_ratio", "count_trend",
             "occupancy_trend", "observed_trend"]
    # The split, the usual counts, the fit and the scoring all read the features.
    features = features.checkpoint()
    last = features.where(F.col("target").isNotNull()).agg(F.max("step")).first()[0]
    if last is None:
        raise ValueError(f"no lane has known counts {horizon} steps apart to learn from")
    in_training = F.col("step") <= F.lit(int(last * train_share))
    level = features.where(in_training).groupBy("id").agg(F.avg("count").alias("level"))
    usable = (features.join(level, "id", "left").withColumn("recent", F.coalesce("count", "count_trend", "level"))
              .fillna(0.0, subset=names))
    train = usable.where(F.col("target").isNotNull() & in_training)
    split = F.when(in_training, F.lit("train")).otherwise(F.lit("test"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="target", predictionCol="prediction",
                         regParam=0.01, elasticNetParam=0.0),
    ]).fit(train)
    return (model.transform(usable)
            .select("id", "step", F.col("count").alias("vehicle_count"),
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_count"),
                    F.col("target").alias("actual_count"), split.alias("split")))


def congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane's vehicle count one minute ahead, predicted from its recent lane and vehicle readings."""
    features = forecast_features(read_table(spark, data_dir, "lane_log"), read_table(spark, data_dir, "vehicle_log"),
                                 read_table(spark, data_dir, "lane_network"))
    return congestion_forecast_from(features)


def travel_times(vehicles: DataFrame, lane_network: DataFrame, smoothing: float = SMOOTHING_VISITS) -> DataFrame:
    """Per network lane and minute: completed visits, their mean steps, and a smoothed estimate.

    The estimate shrinks the minute's mean towards the lane's mean over the
    run with the weight of ``smoothing`` visits; a lane never traversed
    falls back to its free-flow time (length over limit).
    """
    done = visits.completed_visits(visits.lane_visits(vehicles))
    per_minute = (done.groupBy(F.col("lane").alias("lane_id"), F.floor(F.col("exit_step") / 60).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("visits"), F.sum(F.col("steps").cast("double")).alias("total")))
    per_lane = per_minute.groupBy("lane_id").agg((F.sum("total") / F.sum("visits")).alias("lane_mean"))
    last_minute = vehicles.agg(F.floor(F.max(step_of("timestep")) / 60)).first()[0]
    minutes = F.sequence(F.lit(0).cast("bigint"), F.lit(int(last_minute or 0)).cast("bigint"))
    grid = lane_network.select("lane_id", "length", "maxspeed", F.explode(minutes).alias("minute"))
    free_flow = F.col("length") / F.col("maxspeed").cast("double")
    prior = F.coalesce(F.col("lane_mean"), free_flow)
    n = F.coalesce(F.col("visits"), F.lit(0))
    return (grid.join(per_minute, ["lane_id", "minute"], "left").join(per_lane, "lane_id", "left")
            .select("lane_id",
                    F.timestamp_add("SECOND", F.col("minute") * 60, F.lit(RUN_START).cast("timestamp_ntz"))
                    .alias("minute_start"),
                    n.cast("bigint").alias("visits"), (F.col("total") / F.col("visits")).alias("mean_steps"),
                    ((F.coalesce(F.col("total"), F.lit(0.0)) + F.lit(smoothing) * prior)
                     / (n + F.lit(smoothing))).alias("estimate_steps"),
                    free_flow.alias("free_flow_steps")))


def travel_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed time to traverse each lane at each minute of the run."""
    return travel_times(read_table(spark, data_dir, "vehicle_log"), read_table(spark, data_dir, "lane_network"))

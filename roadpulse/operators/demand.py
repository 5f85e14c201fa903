"""Trips between road edges, estimated so that they explain the vehicle counts measured on the lanes.

The recorded trips show which edges the trips of a pair of edges use and for how long.
The estimate scales each pair's trips until the time that all trips together spend on
each edge is as close as possible to what the lane counts say.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import is_number, step_of

TOLERANCE = 1e-4
CHECK_EVERY = 5


def measured_load(lanes: DataFrame, lane_network: DataFrame) -> DataFrame:
    """edge and load: vehicles counted on each edge, summed over lanes and steps. Copies count once."""
    edges = lane_network.select(F.col("lane_id").alias("id"), F.col("edge_id").alias("edge"))
    return (lanes.where(is_number("vehicle_count") & (F.col("vehicle_count") >= 0))
            .groupBy("id", step_of("timestep").alias("step")).agg(F.max("vehicle_count").cast("double").alias("count"))
            .groupBy("id").agg(F.sum("count").alias("count")).join(edges, "id").groupBy("edge").agg(F.sum("count").alias("load")))


def trip_use(vehicles: DataFrame, lane_network: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recorded trips by pair of edges (origin, destination, trips), and their use of edges.

    ``use`` is the mean number of steps that a trip of the pair spends on the edge.
    """
    edges = lane_network.select(F.col("lane_id").alias("lane"), "edge_id")
    places = (vehicles.where(F.col("id").isNotNull()).select("id", "lane", step_of("timestep").alias("step")).join(edges, "lane")
              .groupBy("id", "step").agg(F.min(F.struct("lane", "edge_id"))["edge_id"].alias("edge")))
    ends = places.groupBy("id").agg(F.min_by("edge", "step").alias("origin"), F.max_by("edge", "step").alias("destination"))
    pairs = ends.groupBy("origin", "destination").agg(F.count("*").cast("double").alias("trips"))
    spent = places.groupBy("id", "edge").agg(F.count("*").alias("steps")).join(ends, "id")
    use = (spent.groupBy("origin", "destination", "edge").agg(F.sum("steps").alias("steps")).join(pairs, ["origin", "destination"])
           .select("origin", "destination", "edge", (F.col("steps") / F.col("trips")).alias("use")))
    return pairs, use


def estimate_trips(pairs: DataFrame, use: DataFrame, load: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """origin, destination, recorded and estimated trips, by expectation maximisation under Poisson scatter.

    Each round scales a pair's trips by the mean of measured over explained load on the
    edges it uses, weighted by that use.  Every round fits the counts at least as well as
    the one before; the search ends when several rounds lower the misfit by less than
    ``tolerance`` of the measured load.  Edges without a measured load are left out.
    """
    pair = ["origin", "destination"]
    use = use.join(load, "edge").checkpoint()
    weight = use.groupBy(*pair).agg(F.sum("use").alias("weight"))
    trips = pairs.join(weight, pair).select(*pair, F.col("trips").alias("recorded"), "weight", F.col("trips").alias("estimated")).checkpoint()
    enough, before = tolerance * (load.agg(F.sum("load")).first()[0] or 0.0), float("inf")
    for round_no in count(1):
        spread = use.join(trips.select(*pair, "estimated"), pair)
        explained = spread.groupBy("edge").agg(F.sum(F.col("use") * F.col("estimated")).alias("explained"), F.first("load").alias("load"))
        factor = (use.join(explained.select("edge", (F.col("load") / F.col("explained")).alias("ratio")).where("explained > 0"), "edge")
                  .groupBy(*pair).agg(F.sum(F.col("use") * F.col("ratio")).alias("factor")))
        trips = trips.join(factor, pair, "left").select(
            *pair, "recorded", "weight", (F.col("estimated") * F.coalesce("factor", F.lit(0.0)) / F.col("weight")).alias("estimated"))
        if round_no % CHECK_EVERY == 0:
            trips = trips.checkpoint()
            misfit = misfit_of(trips, use)
            if before - misfit <= enough:
                return trips.select(*pair, "recorded", "estimated")
            before = misfit


def misfit_of(trips: DataFrame, use: DataFrame) -> float:
    """Poisson deviance between the load that ``trips`` explain and the measured one."""
    explained = (use.join(trips, ["origin", "destination"]).groupBy("edge")
                 .agg(F.sum(F.col("use") * F.col("estimated")).alias("explained"), F.first("load").alias("load")))
    gap = F.when(F.col("load") > 0, F.col("load") * F.ln(F.col("load") / F.col("explained"))).otherwise(0.0)
    return explained.agg(F.sum(gap - F.col("load") + F.col("explained"))).first()[0] or 0.0

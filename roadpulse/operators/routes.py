"""Routes of recorded vehicles: type, departure and the road edges driven, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import step_of

JUNCTION_MARK = ":"  # edges inside a junction start with it; routes never name them


def _turns(vehicles: DataFrame, lane_network: DataFrame) -> DataFrame:
    """One row per vehicle and step: id, step, edge, type and turn, which tells whether the edge is a new one.

    A vehicle on several lanes at one step counts on the first of them by name; edge is
    null off the roads.  Copies are gone before a vehicle's trace is put in order.
    """
    roads = (lane_network.where(~F.col("edge_id").startswith(JUNCTION_MARK))
             .select(F.col("lane_id").alias("lane"), "edge_id"))
    place = F.when(F.col("edge_id").isNotNull(), F.struct("lane", "edge_id"))
    steps = (vehicles.where(F.col("id").isNotNull()).select("id", "type", "lane", step_of("timestep").alias("step"))
             .join(roads, "lane", "left").groupBy("id", "step")
             .agg(F.min(place)["edge_id"].alias("edge"), F.min("type").alias("type")))
    before = Window.partitionBy("id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    return steps.withColumn("turn", ~F.col("edge").eqNullSafe(F.last("edge", ignorenulls=True).over(before)))


def vehicle_routes(vehicles: DataFrame, lane_network: DataFrame) -> DataFrame:
    """One row per vehicle seen on a road edge: id, type, depart and edges.

    Successive equal edges are given once.  The type is that of the earliest step that
    has one, on any lane.
    """
    driven = F.array_sort(F.collect_list(F.when(F.col("turn") & F.col("edge").isNotNull(), F.struct("step", "edge"))))
    return (_turns(vehicles, lane_network).groupBy("id")
            .agg(F.min(F.when(F.col("type").isNotNull(), F.struct("step", "type")))["type"].alias("type"),
                 F.min(F.when(F.col("edge").isNotNull(), F.col("step"))).alias("depart"), driven.alias("driven"))
            .where(F.col("depart").isNotNull()).select("id", "type", "depart", F.col("driven.edge").alias("edges")))


def route_passages(vehicles: DataFrame, lane_network: DataFrame) -> DataFrame:
    """The routes of :func:`vehicle_routes` as one row per edge driven: id, place (from 1), edge and the step of entry."""
    return (_turns(vehicles, lane_network).where(F.col("turn") & F.col("edge").isNotNull())
            .select("id", F.row_number().over(Window.partitionBy("id").orderBy("step")).alias("place"), "edge", "step"))


VEHICLE_ROUTES_SQL = """
WITH places AS (
    SELECT v.id, CAST(floor(v.timestep) AS BIGINT) AS step, min(ROW(n.lane_id, n.edge_id))[2] AS edge
    FROM vehicle_log v JOIN lane_network n ON n.lane_id = v.lane
    WHERE v.id IS NOT NULL AND NOT starts_with(n.edge_id, ':') GROUP BY ALL),
turns AS (SELECT *, lag(edge) OVER (PARTITION BY id ORDER BY step) IS DISTINCT FROM edge AS turn FROM places),
types AS (SELECT id, min(ROW(timestep, type))[2] AS type FROM vehicle_log WHERE id IS NOT NULL AND type IS NOT NULL GROUP BY id)
SELECT t.id, any_value(y.type) AS type, min(t.step) AS depart, list(t.edge ORDER BY t.step) FILTER (t.turn) AS edges
FROM turns t LEFT JOIN types y ON y.id = t.id GROUP BY t.id
"""

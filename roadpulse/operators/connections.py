"""Connections between the lanes of different roads, as vehicles drove them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import non_empty, step_of
from roadpulse.operators.routes import JUNCTION_MARK


def lane_connections(vehicles: DataFrame, lane_network: DataFrame) -> DataFrame:
    """from_edge, from_lane, to_edge, to_lane and vehicles of each move from a lane of one road to one of another.

    Between the two a vehicle may only be inside a junction, seen at every step.  Of a
    vehicle's several lanes at a step, the first by name counts.  Moves are reduced to
    one row per vehicle before they meet the network.
    """
    cells = (vehicles.where(F.col("id").isNotNull() & non_empty("lane"))
             .groupBy("id", step_of("timestep").alias("step")).agg(F.min("lane").alias("lane")))
    unbroken = F.col("step") - F.row_number().over(Window.partitionBy("id").orderBy("step"))
    following = F.lead("lane").over(Window.partitionBy("id", "run").orderBy("step"))
    moves = (cells.withColumn("run", unbroken).where(~F.col("lane").startswith(JUNCTION_MARK)).withColumn("next", following)
             .where(F.col("next") != F.col("lane")).groupBy("lane", "next").agg(F.countDistinct("id").alias("vehicles")))

    def ends(lane: str, side: str) -> DataFrame:
        return lane_network.select(F.col("lane_id").alias(lane), F.col("edge_id").alias(f"{side}_edge"), F.col("lane_index").alias(f"{side}_lane"))

    return (moves.join(ends("lane", "from"), "lane").join(ends("next", "to"), "next").where(F.col("from_edge") != F.col("to_edge"))
            .select("from_edge", "from_lane", "to_edge", "to_lane", "vehicles"))


def junction_links(connections: DataFrame) -> DataFrame:
    """Links a, b between the end of a road and the start of another; linked ends and starts share a junction.

    Ends sort before starts, so the least member of a junction is the end of its first road by name.
    """
    return connections.select(F.struct(F.lit(0).alias("side"), F.col("from_edge").alias("edge")).alias("a"),
                              F.struct(F.lit(1).alias("side"), F.col("to_edge").alias("edge")).alias("b")).distinct()


LANE_CONNECTIONS_SQL = """
WITH RECURSIVE cells AS (
    SELECT id, CAST(floor(timestep) AS BIGINT) AS step, min(lane) AS lane FROM vehicle_log
    WHERE id IS NOT NULL AND lane <> '' GROUP BY ALL),
trips(id, start, step, lane) AS (
    SELECT c.id, c.lane, d.step, d.lane FROM cells c JOIN cells d ON d.id = c.id AND d.step = c.step + 1
    WHERE NOT starts_with(c.lane, ':')
    UNION SELECT t.id, t.start, d.step, d.lane FROM trips t JOIN cells d ON d.id = t.id AND d.step = t.step + 1
    WHERE starts_with(t.lane, ':')),
moves AS (SELECT a.edge_id AS from_edge, a.lane_index AS from_lane, b.edge_id AS to_edge, b.lane_index AS to_lane, count(DISTINCT id) AS vehicles
          FROM trips t JOIN lane_network a ON a.lane_id = t.start JOIN lane_network b ON b.lane_id = t.lane
          WHERE NOT starts_with(t.lane, ':') AND a.edge_id <> b.edge_id GROUP BY ALL),
links AS (SELECT DISTINCT m.from_edge AS a, n.from_edge AS b FROM moves m JOIN moves n ON n.to_edge = m.to_edge),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
junctions AS (SELECT a, min(b) AS junction FROM reach GROUP BY a)
SELECT m.*, j.junction FROM moves m JOIN junctions j ON j.a = m.from_edge
"""

"""Traffic jams: congested road edges that touch in space and time.

An edge is jammed in a minute if its lanes are at least half occupied on average.
Jammed edges belong to one jam if it is the same edge in successive minutes, or if
vehicles drove from one to the other in that minute.  The graph changes by the minute,
so its nodes are (minute, edge) pairs.  Only jammed pairs are looked at, so the
readings are reduced to those on jammed edges before vehicles are followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import number_or_null, step_of

JAM_OCCUPANCY = 0.5
MINUTE_STEPS = 60


def minute_of(step: Column) -> Column:
    return F.floor(step / MINUTE_STEPS).cast("bigint")


def jammed_edges(lanes: DataFrame, lane_network: DataFrame, occupancy: float = JAM_OCCUPANCY) -> DataFrame:
    """Distinct (minute, edge_id) with a mean occupancy of at least ``occupancy`` over the edge's lanes and steps.

    Copies of a reading count once. All readings of an edge's minute are dealt to one
    task from the start, so removing copies and averaging need a single shuffle.
    """
    edges = lane_network.select(F.col("lane_id").alias("id"), "edge_id")
    readings = (lanes.select("id", step_of("timestep").alias("step"), number_or_null("occupancy").cast("double").alias("occupancy"))
                .join(edges, "id").withColumn("minute", minute_of(F.col("step"))))
    return (readings.repartition("minute", "edge_id").groupBy("minute", "edge_id", "id", "step")
            .agg(F.max("occupancy").alias("occupancy"))
            .groupBy("minute", "edge_id").agg(F.avg("occupancy").alias("occupancy"))
            .where(F.col("occupancy") >= occupancy).select("minute", "edge_id"))


def jam_links(jammed: DataFrame, vehicles: DataFrame, lane_network: DataFrame) -> DataFrame:
    """Pairs a, b of jammed (minute, edge_id) nodes that belong to one jam, in either direction."""
    node = F.struct("minute", "edge_id")
    lasting = (jammed.select(node.alias("a"), (F.col("minute") + 1).alias("minute"), "edge_id")
               .join(jammed, ["minute", "edge_id"]).select("a", node.alias("b")))
    edges = lane_network.select(F.col("lane_id").alias("lane"), "edge_id")
    places = (vehicles.where(F.col("id").isNotNull()).select("id", "lane", step_of("timestep").alias("step"))
              .join(edges, "lane").select("id", "step", "edge_id"))

    def on_jammed(name: str, ahead: int) -> DataFrame:
        """Vehicles ``ahead`` steps after a step of a minute, on an edge jammed in that minute."""
        moved = places.withColumn("step", F.col("step") - ahead)
        return (moved.withColumn("minute", minute_of(F.col("step"))).join(jammed, ["minute", "edge_id"])
                .select("id", "step", node.alias(name)).distinct())

    driven = on_jammed("a", 0).join(on_jammed("b", 1), ["id", "step"]).where(F.col("a") != F.col("b")).select("a", "b")
    return lasting.unionByName(driven).distinct()


def jam_extents(members: DataFrame) -> DataFrame:
    """One row per jam and edge, from ``members`` (node, jam), where ``jam`` is the jam's least node.

    The least node holds the first minute and, of the edges jammed then, the first by name.
    """
    minute = F.col("node.minute")
    return (members.groupBy("jam", F.col("node.edge_id").alias("edge_id"))
            .agg(F.min(minute).alias("first_minute"), F.max(minute).alias("last_minute"), F.count("*").alias("minutes"))
            .select(F.col("jam.minute").alias("start_minute"), F.col("jam.edge_id").alias("start_edge"), "edge_id",
                    "first_minute", "last_minute", "minutes"))


TRAFFIC_JAMS_SQL = """
WITH RECURSIVE readings AS (
    SELECT n.edge_id, l.id, CAST(floor(l.timestep) AS BIGINT) AS step, max(CASE WHEN isnan(l.occupancy) THEN NULL ELSE l.occupancy END) AS occupancy
    FROM lane_log l JOIN lane_network n ON n.lane_id = l.id GROUP BY ALL),
jammed AS (SELECT step // 60 AS minute, edge_id FROM readings GROUP BY ALL HAVING avg(CAST(occupancy AS DOUBLE)) >= 0.5),
places AS (SELECT DISTINCT v.id, CAST(floor(v.timestep) AS BIGINT) AS step, n.edge_id
           FROM vehicle_log v JOIN lane_network n ON n.lane_id = v.lane WHERE v.id IS NOT NULL),
driven AS (SELECT DISTINCT p.step // 60 AS minute, p.edge_id AS a, q.edge_id AS b
           FROM places p JOIN places q ON q.id = p.id AND q.step = p.step + 1 AND q.edge_id <> p.edge_id),
links AS (
    SELECT j.minute AS m1, j.edge_id AS e1, k.minute AS m2, k.edge_id AS e2
    FROM jammed j JOIN jammed k ON k.edge_id = j.edge_id AND abs(k.minute - j.minute) = 1
    UNION SELECT d.minute, d.a, d.minute, d.b FROM driven d
    JOIN jammed j ON j.minute = d.minute AND j.edge_id = d.a JOIN jammed k ON k.minute = d.minute AND k.edge_id = d.b
    UNION SELECT d.minute, d.b, d.minute, d.a FROM driven d
    JOIN jammed j ON j.minute = d.minute AND j.edge_id = d.a JOIN jammed k ON k.minute = d.minute AND k.edge_id = d.b),
reach(minute, edge_id, m, e) AS (
    SELECT minute, edge_id, minute, edge_id FROM jammed
    UNION SELECT r.minute, r.edge_id, l.m2, l.e2 FROM reach r JOIN links l ON l.m1 = r.m AND l.e1 = r.e),
jams AS (SELECT minute, edge_id, min(ROW(m, e)) AS jam FROM reach GROUP BY ALL)
SELECT jam[1] AS start_minute, jam[2] AS start_edge, edge_id, min(minute) AS first_minute, max(minute) AS last_minute,
       count(*) AS minutes
FROM jams GROUP BY jam, edge_id
"""

"""Stretches of road that vehicles share: companions who drive together, and the main corridors."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.routes import VEHICLE_ROUTES_SQL

STEPS_APART = 10
LEAST_VEHICLES = 2
LEAST_SHARE = 0.001


def travel_companions(passages: DataFrame, apart: int = STEPS_APART) -> DataFrame:
    """Pairs of vehicles that enter three or more successive edges at most ``apart`` steps after one another.

    ``passages`` has id, place, edge and step.  Returns id, companion, step,
    companion_step and edges for each stretch that can't be made longer.

    Vehicles meet in a join on three successive edges and a span of time, so a busy road
    is dealt out by time, and those who merely cross it together never meet.  Matches at
    successive places of both routes then make up a stretch.
    """
    route = Window.partitionBy("id").orderBy("place")
    ahead = {f"{c}{i}": F.lead(c, i).over(route) for c in ("edge", "step") for i in (1, 2)}
    triples = passages.withColumns(ahead).where(F.col("edge2").isNotNull())
    span = 2 * apart
    edges = ["edge", "edge1", "edge2"]
    first = triples.select(*edges, F.floor(F.col("step") / span).alias("span"), "id", "place", F.array("step", "step1", "step2").alias("at"))
    spans = F.sequence(F.floor((F.col("step") - apart) / span), F.floor((F.col("step") + apart) / span))
    second = triples.select(*edges, F.explode(spans).alias("span"), F.col("id").alias("companion"), F.col("place").alias("companion_place"),
                            F.array("step", "step1", "step2").alias("companion_at"))
    near = F.forall(F.zip_with("at", "companion_at", lambda a, b: F.abs(a - b)), lambda gap: gap <= apart)
    matches = (first.join(second, [*edges, "span"]).where((F.col("id") < F.col("companion")) & near)
               .withColumn("lead", F.col("place") - F.col("companion_place")))
    along = Window.partitionBy("id", "companion", "lead").orderBy("place")
    start = F.min(F.struct("place", F.col("at")[0].alias("step"), F.col("companion_at")[0].alias("companion_step")))
    end = F.max(F.struct("place", F.array("edge1", "edge2").alias("edges")))
    return (matches.withColumn("stretch", F.col("place") - F.row_number().over(along))
            .groupBy("id", "companion", "lead", "stretch")
            .agg(start.alias("start"), end.alias("end"), F.array_sort(F.collect_list(F.struct("place", "edge"))).alias("driven"))
            .select("id", "companion", "start.step", "start.companion_step", F.concat("driven.edge", "end.edges").alias("edges")))


def frequent_sections(passages: DataFrame, least: int = LEAST_VEHICLES, share: float = LEAST_SHARE) -> DataFrame:
    """Sections of two or more successive edges on the routes of many vehicles: edges and vehicles.

    A section is frequent if at least ``least`` vehicles and the ``share`` of all routes
    hold it.  It is left out if a longer one around it has as many vehicles.

    Sections grow by one edge a round.  One can only be frequent if both sections inside
    it that are an edge shorter are, so rare ones are given up early.  A section is
    named by one place where it is driven, so that rows stay small however long it is.
    """
    passages = passages.select("id", "place", "edge").checkpoint()
    needed = max(least, share * passages.where("place = 1").count())
    here = F.struct("id", "place")
    names = passages.groupBy("edge").agg(F.min(here).alias("name"), F.countDistinct("id").alias("vehicles")).where(F.col("vehicles") >= needed)
    held = passages.join(names.select("edge", "name"), "edge").select("id", "place", "name").checkpoint()
    route = Window.partitionBy("id").orderBy("place")
    shorter, found = None, None
    for length in count(2):
        follows = F.lead("place").over(route) == F.col("place") + 1
        pairs = held.withColumn("next", F.when(follows, F.lead("name").over(route))).where(F.col("next").isNotNull())
        grown = (pairs.groupBy("name", "next").agg(F.min(here).alias("longer"), F.countDistinct("id").alias("vehicles"))
                 .where(F.col("vehicles") >= needed).checkpoint())
        if shorter is not None:
            inside = grown.select("name", "vehicles").union(grown.select("next", "vehicles")).distinct()
            closed = (shorter.select(F.col("longer").alias("name"), "vehicles").join(inside, ["name", "vehicles"], "left_anti")
                      .withColumn("length", F.lit(length - 1)))
            found = closed if found is None else found.unionByName(closed)
        if grown.isEmpty():
            break
        held = (pairs.join(grown.select("name", "next", "longer"), ["name", "next"])
                .select("id", "place", F.col("longer").alias("name")).checkpoint())
        shorter = grown
    if found is None:
        return grown.select(F.array("name.id").alias("edges"), "vehicles")
    # Each section's edges are read off the route that names it.
    places = found.select("name", "vehicles", "name.id", F.explode(F.sequence("name.place", F.col("name.place") + F.col("length") - 1)).alias("place"),
                          "length")
    return (places.join(passages, ["id", "place"]).groupBy("name", "length", "vehicles")
            .agg(F.array_sort(F.collect_list(F.struct("place", "edge")))["edge"].alias("edges")).select("edges", "vehicles"))


TRAVEL_COMPANIONS_SQL = """
WITH places AS (
    SELECT v.id, CAST(floor(v.timestep) AS BIGINT) AS step, min(ROW(n.lane_id, n.edge_id))[2] AS edge
    FROM vehicle_log v JOIN lane_network n ON n.lane_id = v.lane
    WHERE v.id IS NOT NULL AND NOT starts_with(n.edge_id, ':') GROUP BY ALL),
turns AS (SELECT *, lag(edge) OVER (PARTITION BY id ORDER BY step) IS DISTINCT FROM edge AS turn FROM places),
passages AS (SELECT id, edge, step, row_number() OVER (PARTITION BY id ORDER BY step) AS place FROM turns WHERE turn),
met AS (SELECT a.id, b.id AS companion, a.place, a.place - b.place AS ahead, a.edge, a.step, b.step AS companion_step
        FROM passages a JOIN passages b ON b.edge = a.edge AND b.id > a.id AND abs(b.step - a.step) <= 10),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY id, companion, ahead ORDER BY place) AS run FROM met)
SELECT id, companion, min(step) AS step, min(companion_step) AS companion_step, list(edge ORDER BY place) AS edges
FROM runs GROUP BY id, companion, ahead, run HAVING count(*) >= 3
"""

FREQUENT_SECTIONS_SQL = "WITH routes AS (" + VEHICLE_ROUTES_SQL + """),
starts AS (SELECT id, edges, unnest(range(1, len(edges))) AS a FROM routes),
sections AS (SELECT DISTINCT id, edges[a:b] AS edges FROM (SELECT *, unnest(range(a + 1, len(edges) + 1)) AS b FROM starts)),
frequent AS (SELECT edges, count(*) AS vehicles FROM sections GROUP BY edges
             HAVING count(*) >= 2 AND count(*) >= 0.001 * (SELECT count(*) FROM routes)),
inner_sections AS (SELECT edges[:-2] AS edges, vehicles FROM frequent UNION SELECT edges[2:], vehicles FROM frequent)
SELECT edges, vehicles FROM frequent f
WHERE NOT EXISTS (SELECT 1 FROM inner_sections i WHERE i.edges = f.edges AND i.vehicles = f.vehicles)
"""

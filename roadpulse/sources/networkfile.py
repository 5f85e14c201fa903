"""Network files of the traffic simulator: XML with roads and their lanes, junctions and connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.routes import JUNCTION_MARK


def _element(name: str, *fields: Column) -> Column:
    return F.to_xml(F.struct(*fields), {"rowTag": name, "arrayElementName": "item"})


def write_network(lane_network: DataFrame, connections: DataFrame, path: str) -> None:
    """Write all roads and the ``connections`` between them as one file in the folder ``path``.

    ``connections`` has from_edge, from_lane, to_edge, to_lane and junction.  A road
    starts and ends at the junctions of its connections; where it has none, it gets a
    dead end of its own.  The parts are made by all tasks and put in order by one, as
    they make up one document, whose size depends on the roads and not on the traffic.
    """
    roads = lane_network.where(~F.col("edge_id").startswith(JUNCTION_MARK))
    starts = connections.select(F.col("to_edge").alias("edge_id"), F.col("junction").alias("start")).distinct()
    ends = connections.select(F.col("from_edge").alias("edge_id"), F.col("junction").alias("end")).distinct()
    lane = F.struct("lane_index", F.struct(
        F.col("lane_id").alias("_id"), F.col("lane_index").alias("_index"), F.col("maxspeed").alias("_speed"), F.col("length").alias("_length"),
        F.array_join(F.array_sort("allowed"), " ").alias("_allow")).alias("lane"))
    edges = (roads.groupBy("edge_id").agg(F.array_sort(F.collect_list(lane))["lane"].alias("lane"))
             .join(starts, "edge_id", "left").join(ends, "edge_id", "left")
             .withColumns({"dead_start": F.col("start").isNull(), "dead_end": F.col("end").isNull(),
                           "start": F.coalesce("start", F.concat("edge_id", F.lit(".start"))),
                           "end": F.coalesce("end", F.concat("edge_id", F.lit(".end")))}))
    sides = edges.select(F.explode(F.array(F.struct(F.col("start").alias("id"), F.col("dead_start").alias("dead")),
                                           F.struct(F.col("end").alias("id"), F.col("dead_end").alias("dead")))).alias("side"))
    junctions = sides.select("side.*").distinct()
    kind = F.when(F.col("dead"), "dead_end").otherwise("priority")
    parts = [
        (1, edges, "edge_id", _element("edge", F.col("edge_id").alias("_id"), F.col("start").alias("_from"), F.col("end").alias("_to"), F.col("lane"))),
        (2, junctions, "id", _element("junction", F.col("id").alias("_id"), kind.alias("_type"))),
        (3, connections, "from_edge", _element("connection", F.col("from_edge").alias("_from"), F.col("to_edge").alias("_to"),
                                               F.col("from_lane").alias("_fromLane"), F.col("to_lane").alias("_toLane")))]
    frame = lane_network.sparkSession.createDataFrame([(0, "", "<net>"), (4, "", "</net>")], "part int, name string, value string")
    for part, rows, name, text in parts:
        frame = frame.unionByName(rows.select(F.lit(part).alias("part"), F.col(name).alias("name"), text.alias("value")))
    frame.repartition(1).sortWithinPartitions("part", "name", "value").select("value").write.text(path)

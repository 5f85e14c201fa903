"""Route files of the traffic simulator: XML with one element per vehicle, in order of departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VEHICLES_PER_FILE = 1_000_000
VEHICLE_DDL = "_id string, _type string, _depart bigint, route struct<_edges: string>"


def write_routes(routes: DataFrame, path: str, vehicles_per_file: int = VEHICLES_PER_FILE) -> None:
    """Write ``routes`` (id, type, depart, edges) as one route file in the folder ``path``.

    Beyond ``vehicles_per_file`` vehicles there are several files, each complete and for
    its own span of departures.  The simulator takes them as a list in the order of
    their names, and no task has to write all vehicles.
    """
    files = routes.count() // vehicles_per_file + 1
    (routes.select(F.col("id").alias("_id"), F.col("type").alias("_type"), F.col("depart").alias("_depart"),
                   F.struct(F.array_join("edges", " ").alias("_edges")).alias("route"))
     .repartitionByRange(files, "_depart", "_id").sortWithinPartitions("_depart", "_id")
     .write.format("xml").option("rootTag", "routes").option("rowTag", "vehicle").save(path))


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """The vehicles of the route files in ``path``: id, type, depart and edges."""
    found = (spark.read.format("xml").option("rowTag", "vehicle").option("ignoreSurroundingSpaces", "false")
             .schema(VEHICLE_DDL).load(path))
    return found.select(F.col("_id").alias("id"), F.col("_type").alias("type"), F.col("_depart").alias("depart"),
                        F.split("route._edges", " ").alias("edges"))

"""Stop commands for speeding vehicles, given out while the readings stream in.

A trigger step is settled once it is older than the lateness allowance, counted from
the newest reading before a micro-batch: no reading can change its stops any more.
Each micro-batch records its parts of the decisions, then decides the triggers that
have become settled and writes their stops to a folder of its own.  A replayed batch
overwrites its folders, so no stop is given twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import LOOKBACK_STEPS
from roadpulse.session import run_dir
from roadpulse.sources.jsonlog import path_exists
from roadpulse.sources.tables import read_table, trigger_steps
from roadpulse.streaming import operators as ops
from roadpulse.streaming.sources import run_to_end, table_stream

BUCKET_STEPS = 60
STOP_COLUMNS = ("eval_step", "id", "lane", "edge_id", "lane_index", "pos", "duration", "message")
#: Every batch adds one row without an id for the newest step seen and the last one settled.
GIVEN_DDL = ("eval_step bigint, id string, lane string, edge_id string, lane_index int, pos double, duration double, "
             "message string, newest bigint, settled bigint")


def _bucket(step: Column) -> Column:
    return F.floor(step / BUCKET_STEPS).cast("bigint")


def _parts(spark: SparkSession, root: str, schema, after: int, through: int | None = None) -> DataFrame:
    """The parts of decisions for trigger steps above ``after``; only the buckets of these steps are read."""
    parts = spark.read.schema(schema).parquet(f"{root}/parts").where(
        (F.col("bucket") >= (after + 1) // BUCKET_STEPS) & (F.col("eval_step") > after) & F.col("id").isNotNull())
    return parts if through is None else parts.where(
        (F.col("bucket") <= through // BUCKET_STEPS) & (F.col("eval_step") <= through))


def give_stops_batch(root: str, delay_seconds: int, lookback: int = LOOKBACK_STEPS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the stops of every trigger step as soon as it is settled."""
    def folder(batch_id: int) -> str:
        return f"{root}/stops/batch_id={batch_id:012d}"

    def give(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumns({"bucket": _bucket(F.col("eval_step")), "batch_id": F.lit(batch_id).cast("bigint")})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(f"{root}/parts"))
        before = spark.read.schema(GIVEN_DDL).parquet(folder(batch_id - 1)).where("id IS NULL").first() if batch_id else None
        newest, done = (before["newest"], before["settled"]) if before else (-1, -1)
        settled = max(done, newest - delay_seconds - lookback)
        if path_exists(spark, f"{root}/parts"):
            mine = spark.read.schema(rows.schema).parquet(f"{root}/parts").where((F.col("batch_id") == batch_id) & F.col("id").isNull())
            stops = ops.stops_from_parts(_parts(spark, root, rows.schema, done, settled).where(F.col("batch_id") <= batch_id))
            newest = max(newest, mine.agg(F.coalesce(F.max("eval_step"), F.lit(-1))).first()[0])
        else:
            stops = spark.createDataFrame([], GIVEN_DDL).select(*STOP_COLUMNS)
        progress = spark.createDataFrame([(None,) * len(STOP_COLUMNS) + (newest, settled)], GIVEN_DDL)
        stops.unionByName(progress, allowMissingColumns=True).write.mode("overwrite").parquet(folder(batch_id))

    return give


def given_stops(spark: SparkSession, root: str) -> DataFrame:
    """The stops written so far, each for a settled trigger step."""
    return spark.read.schema(GIVEN_DDL).parquet(f"{root}/stops").where("id IS NOT NULL").select(*STOP_COLUMNS)


def stops_online(spark: SparkSession, vehicles: DataFrame, lane_network: DataFrame, eval_steps: DataFrame, root: str,
                 delay_seconds: int = ops.DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Give stops until the input ends; return them with those of the triggers that were still open then."""
    parts = ops.stop_parts(vehicles, lane_network, eval_steps, delay_seconds=delay_seconds)
    run_to_end(parts.writeStream.outputMode("update").foreachBatch(give_stops_batch(root, delay_seconds))
               .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    if not path_exists(spark, f"{root}/parts"):
        return spark.createDataFrame([], GIVEN_DDL).select(*STOP_COLUMNS)
    settled = spark.read.schema(GIVEN_DDL).parquet(f"{root}/stops").agg(F.max("settled")).first()[0]
    schema = spark.read.parquet(f"{root}/parts").schema
    return given_stops(spark, root).unionByName(ops.stops_from_parts(_parts(spark, root, schema, settled)))


def stream_stop_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop commands for speeding vehicles, decided from the vehicle stream at each trigger step."""
    return stops_online(spark, table_stream(spark, data_dir, "vehicle_log"), read_table(spark, data_dir, "lane_network"),
                        trigger_steps(spark, data_dir, "speeding"), run_dir(spark, "stop-stream"))

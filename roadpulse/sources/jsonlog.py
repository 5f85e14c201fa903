"""Append-only JSON-lines logs of vehicle and lane readings.

Writers append one flat JSON object per row (every field present, NULL as
null, timestamps as ``yyyy-MM-dd HH:mm:ss``).  Readers apply the fixed
schema on read, with no inference, and fail on a malformed record unless
asked to keep it aside.  A folder written by a streaming file sink follows
that sink's commit log, so rows appended by a batch job would be invisible
to its readers: the writers refuse such a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.functions.columns import JSON_READ_OPTIONS, encode_event, step_of
from roadpulse.schemas import LANE_COLUMNS, LANE_SCHEMA, VEHICLE_COLUMNS, VEHICLE_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path's scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def refuse_streaming_folder(spark: SparkSession, path: str) -> None:
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} is written by a streaming sink; batch appends would be invisible")


def with_step_layout(df: DataFrame, shards: int = 3, bucket_steps: int = 3600) -> DataFrame:
    """Add step, shard and step_bucket so all records of one step land in one partition folder."""
    step = step_of("timestep")
    return df.select("*", step.alias("step"),
                     F.pmod(step, F.lit(shards)).cast("int").alias("shard"),
                     F.floor(step / F.lit(bucket_steps)).cast("bigint").alias("step_bucket"))


def append_records(df: DataFrame, path: str, schema: StructType, by_step: bool = False, fmt: str = "json",
                   **options: str) -> None:
    """Append rows to a log; with ``by_step`` under step_bucket=/shard= folders.

    The default is JSON lines. Any other ``fmt`` and its ``options`` go to Spark's
    writer as they are, so a log can live wherever Spark has a connector for.
    """
    refuse_streaming_folder(df.sparkSession, path)
    laid = with_step_layout(df) if by_step else df
    layout = ["step_bucket", "shard"] if by_step else []
    fields = [encode_event(schema).alias("value")] if fmt == "json" else schema.fieldNames()
    writer = laid.select(*fields, *layout).write.mode("append").options(**options)
    if layout:
        writer = writer.partitionBy(*layout)
    writer.format("text" if fmt == "json" else fmt).save(path)


def append_vehicles(df: DataFrame, path: str, by_step: bool = False, fmt: str = "json", **options: str) -> None:
    append_records(df, path, VEHICLE_SCHEMA, by_step, fmt, **options)


def append_lanes(df: DataFrame, path: str, by_step: bool = False, fmt: str = "json", **options: str) -> None:
    append_records(df, path, LANE_SCHEMA, by_step, fmt, **options)


def scan_records(spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST",
                 keep_layout: bool = False, fmt: str = "json", **options: str) -> DataFrame:
    """Bounded scan of a log under the fixed schema.

    ``FAILFAST`` raises on a malformed record; ``PERMISSIVE`` keeps it in
    ``_corrupt_record``.  Step-layout partition columns are dropped unless
    ``keep_layout`` (filter on them to prune folders).  ``fmt`` and ``options``
    are those that the log was written with.
    """
    read_schema = schema
    if fmt == "json":
        if mode.upper() == "PERMISSIVE":
            read_schema = StructType(schema.fields).add("_corrupt_record", "string")
        options = {**JSON_READ_OPTIONS, "mode": mode, "columnNameOfCorruptRecord": "_corrupt_record", **options}
    df = spark.read.format(fmt).schema(read_schema).options(**options).load(path)
    return df if keep_layout else df.select(*read_schema.fieldNames())


def scan_vehicles(spark: SparkSession, path: str, mode: str = "FAILFAST", keep_layout: bool = False,
                  fmt: str = "json", **options: str) -> DataFrame:
    return scan_records(spark, path, VEHICLE_SCHEMA, mode, keep_layout, fmt, **options)


def scan_lanes(spark: SparkSession, path: str, mode: str = "FAILFAST", keep_layout: bool = False,
               fmt: str = "json", **options: str) -> DataFrame:
    return scan_records(spark, path, LANE_SCHEMA, mode, keep_layout, fmt, **options)


__all__ = ["append_vehicles", "append_lanes", "scan_vehicles", "scan_lanes", "with_step_layout",
           "refuse_streaming_folder", "VEHICLE_COLUMNS", "LANE_COLUMNS"]

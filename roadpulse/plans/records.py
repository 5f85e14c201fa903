"""Jobs that shape, store, decode and export the readings.

Jobs that write do so into a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.columns import format_ts, step_of, step_timestamp
from roadpulse.operators.actions import with_lane_geometry
from roadpulse.operators.measures import lane_grid
from roadpulse.operators.readings import lane_events, vehicle_events
from roadpulse.operators.routes import vehicle_routes
from roadpulse.schemas import LANE_COLUMNS, LANE_STREAM, LOOKBACK_STEPS, SPEED_LIMIT, VEHICLE_COLUMNS, VEHICLE_STREAM
from roadpulse.session import run_dir
from roadpulse.sources import documents, jsonlog, routefile, streamstore
from roadpulse.sources.tables import read_table

SPEEDING_AT_STEP_SQL = """
SELECT DISTINCT CAST(:step AS BIGINT) AS eval_step, id
FROM {vehicles}
WHERE step_bucket BETWEEN floor((:step - :lookback) / 3600) AND floor(:step / 3600)
  AND id IS NOT NULL
  AND CAST(timestep AS DOUBLE) > :step - :lookback AND CAST(timestep AS DOUBLE) <= :step
  AND NOT isnan(speed) AND speed > CAST(:limit AS FLOAT)
"""


def speeding_at_step(spark: SparkSession, log_path: str, step: int = 25, limit: float = SPEED_LIMIT,
                     lookback: int = LOOKBACK_STEPS) -> DataFrame:
    """Answer the speeding question for one step over a stored log, with the step as a parameter.

    The step-bucket predicate prunes the log's partition folders.
    """
    vehicles = jsonlog.scan_vehicles(spark, log_path, mode="FAILFAST", keep_layout=True)
    return spark.sql(SPEEDING_AT_STEP_SQL, args={"step": step, "limit": limit, "lookback": lookback},
                     vehicles=vehicles)


def speeding_entry_point(spark: SparkSession, data_dir: str, step: int = 25) -> DataFrame:
    """Append the readings to a fresh JSON-lines log, scan it back and run the speeding rule at ``step``."""
    log = f"{run_dir(spark, 'vehicle-log')}"
    jsonlog.append_vehicles(read_table(spark, data_dir, "vehicle_log"), log, by_step=True)
    return speeding_at_step(spark, log, step)


def append_vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the vehicle readings to an empty JSON-lines log and read it back."""
    log = run_dir(spark, "vehicle-log")
    jsonlog.append_vehicles(read_table(spark, data_dir, "vehicle_log"), log)
    return jsonlog.scan_vehicles(spark, log)


def append_lane_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lane readings to an empty JSON-lines log and read it back."""
    log = run_dir(spark, "lane-log")
    jsonlog.append_lanes(read_table(spark, data_dir, "lane_log"), log)
    return jsonlog.scan_lanes(spark, log)


def publish_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp every raw reading with its step's time, publish it to its stream's log and read both logs back."""
    out = run_dir(spark, "published")
    streamstore.publish(vehicle_events(read_table(spark, data_dir, "vehicle_log").drop("ts")), VEHICLE_STREAM, out,
                        **documents.COMPRESSED)
    streamstore.publish(lane_events(read_table(spark, data_dir, "lane_log").drop("ts")), LANE_STREAM, out,
                        **documents.COMPRESSED)
    return streamstore.published_records(spark, VEHICLE_STREAM, out).unionByName(
        streamstore.published_records(spark, LANE_STREAM, out))


def rebuild_route_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the simulator's route file from the recorded vehicles, so that the run can be simulated again."""
    out = run_dir(spark, "routes")
    vehicle_routes(read_table(spark, data_dir, "vehicle_log"), read_table(spark, data_dir, "lane_network")).write.parquet(f"{out}/table")
    routes = spark.read.parquet(f"{out}/table")
    routefile.write_routes(routes, f"{out}/files")
    return routes


def partition_vehicle_log_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by step bucket and shard; read the table back."""
    out = run_dir(spark, "vehicle-table")
    laid = jsonlog.with_step_layout(read_table(spark, data_dir, "vehicle_log"))
    laid.write.mode("append").partitionBy("step_bucket", "shard").parquet(out)
    back = spark.read.schema(laid.schema).parquet(out)
    return back.select(*VEHICLE_COLUMNS, "step", F.col("shard").cast("int").alias("shard"),
                       F.col("step_bucket").cast("bigint").alias("step_bucket"))


def export_vehicle_index(spark: SparkSession, data_dir: str, through: int = 150) -> DataFrame:
    """Export vehicle readings up to ``through`` as documents of the 'vehicle' index."""
    out = run_dir(spark, "export")
    documents.export_vehicles(read_table(spark, data_dir, "vehicle_log"), out, through)
    return documents.read_documents(spark, out)


def export_lane_index(spark: SparkSession, data_dir: str, through: int = 150) -> DataFrame:
    """Export lane readings up to ``through`` as documents of the 'lane' index."""
    out = run_dir(spark, "export")
    documents.export_lanes(read_table(spark, data_dir, "lane_log"), out, through)
    return documents.read_documents(spark, out)


def export_documents_at_triggers(spark: SparkSession, vehicles: DataFrame, lanes: DataFrame,
                                 export_steps: DataFrame, out: str) -> DataFrame:
    """At each export step, export the readings since the previous export step, each once.

    Run again on the same folder, an export replaces its own documents.
    """
    steps = documents.export_steps_of(export_steps)
    docs = (documents.vehicle_documents(documents.at_exports(vehicles, steps), "export_step")
            .unionByName(documents.lane_documents(documents.at_exports(lanes, steps), "export_step")))
    documents.write_documents(docs, out, "export_step", replace=True)
    return documents.read_documents(spark, out, by_export_step=True)


def export_at_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    triggers = (read_table(spark, data_dir, "rule_triggers").where(F.col("rule") == "export")
                .select(F.col("step").cast("bigint").alias("export_step")).distinct())
    return export_documents_at_triggers(spark, read_table(spark, data_dir, "vehicle_log"),
                                        read_table(spark, data_dir, "lane_log"), triggers,
                                        run_dir(spark, "export"))


def _ingest(spark: SparkSession, data_dir: str, stream: str, columns: list[str], name: str) -> DataFrame:
    out = run_dir(spark, name)
    records = read_table(spark, data_dir, "stream_records").where(F.col("stream") == stream)
    laid = jsonlog.with_step_layout(streamstore.decode_stream(records, stream))
    laid.write.mode("append").partitionBy("step_bucket", "shard").parquet(f"{out}/table")
    streamstore.quarantine(records).write.mode("append").parquet(f"{out}/quarantine")
    return spark.read.schema(laid.schema).parquet(f"{out}/table").select("offset", *columns)


def ingest_vehicle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode vehicleStream records into the partitioned vehicle table; quarantine the malformed."""
    return _ingest(spark, data_dir, VEHICLE_STREAM, VEHICLE_COLUMNS, "vehicle-ingest")


def ingest_lane_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode laneStream records into the partitioned lane table; quarantine the malformed."""
    return _ingest(spark, data_dir, LANE_STREAM, LANE_COLUMNS, "lane-ingest")


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose payload its stream's schema cannot decode."""
    return streamstore.quarantine(read_table(spark, data_dir, "stream_records"))


def deduplicated_vehicle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vehicle records decoded once per distinct payload, first copy kept."""
    return streamstore.deduplicated_vehicles(read_table(spark, data_dir, "stream_records"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records written more than 30 s after their step."""
    return streamstore.late_arrivals(read_table(spark, data_dir, "stream_records"))


def stream_lag_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and segment: volume, re-sent records, write lag and late records."""
    return streamstore.lag_by_segment(read_table(spark, data_dir, "stream_records"))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the stream store holds more than once."""
    return streamstore.resent_records(read_table(spark, data_dir, "stream_records"))


def step_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock label per step and the readings whose stored ts disagrees with it."""
    def stamped(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name).select(step_of("timestep").alias("step"), "ts")
        return df
    both = stamped("vehicle_log").unionByName(stamped("lane_log"))
    label = step_timestamp("step")
    return (both.groupBy("step")
            .agg(F.count(F.when(F.col("ts").isNull() | (F.col("ts") != label), True)).alias("mismatched"))
            .select("step", label.alias("ts"), format_ts(label).alias("ts_text"), "mismatched"))


def dedup_vehicle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated readings removed (NULL equals NULL, NaN equals NaN)."""
    return read_table(spark, data_dir, "vehicle_log").distinct()


def vehicle_readings_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lane_geometry(read_table(spark, data_dir, "vehicle_log"),
                              read_table(spark, data_dir, "lane_network"))


def lane_step_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per network lane and step 0..599, so empty lanes can be reported."""
    return lane_grid(read_table(spark, data_dir, "lane_network")).select("lane_id", "step", "edge_id")


# DuckDB statements of what the record jobs return, over the tables as views.

VEHICLE_LOG_SQL = "SELECT * FROM vehicle_log"

LANE_LOG_SQL = "SELECT * FROM lane_log"

DEDUP_VEHICLE_LOG_SQL = "SELECT DISTINCT * FROM vehicle_log"

PARTITION_BY_STEP_SQL = """
SELECT *, CAST(floor(timestep) AS BIGINT) AS step, CAST(floor(timestep) % 3 AS INTEGER) AS shard,
       CAST(floor(floor(timestep) / 3600) AS BIGINT) AS step_bucket
FROM vehicle_log
"""

STEP_CLOCK_SQL = """
WITH r AS (SELECT CAST(floor(timestep) AS BIGINT) AS step, ts FROM vehicle_log
           UNION ALL SELECT CAST(floor(timestep) AS BIGINT), ts FROM lane_log),
l AS (SELECT step, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(1704096000 - 28800 + step) AS label, ts FROM r)
SELECT step, label AS ts, strftime(label, '%Y-%m-%d %H:%M:%S') AS ts_text,
       count(*) FILTER (WHERE ts IS NULL OR ts <> label) AS mismatched
FROM l GROUP BY step, label
"""

READINGS_WITH_GEOMETRY_SQL = """
SELECT v.*, n.edge_id, n.lane_index, n.length, n.maxspeed AS lane_maxspeed
FROM vehicle_log v LEFT JOIN lane_network n ON n.lane_id = v.lane
"""

LANE_STEP_GRID_SQL = """
SELECT n.lane_id, s.range AS step, n.edge_id FROM lane_network n, range(0, 600) s
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT "offset", stream, CAST(routing_key AS BIGINT) AS step, write_time FROM stream_records),
l AS (SELECT "offset", stream, step,
             date_diff('microsecond', TIMESTAMP '2024-01-01 00:00:00' + to_seconds(step), write_time) / 1e6 AS lag_seconds
      FROM r)
SELECT * FROM l WHERE lag_seconds > 30
"""

LAG_BY_SEGMENT_SQL = """
WITH l AS (SELECT stream, segment, payload,
                  date_diff('microsecond', TIMESTAMP '2024-01-01 00:00:00' + to_seconds(CAST(routing_key AS BIGINT)),
                            write_time) / 1e6 AS lag
           FROM stream_records)
SELECT stream, segment, count(*) AS records, count(*) - count(DISTINCT payload) AS resent,
       avg(lag) AS mean_lag, max(lag) AS max_lag, count(*) FILTER (WHERE lag > 30) AS late
FROM l GROUP BY stream, segment
"""

RESENT_RECORDS_SQL = """
SELECT stream, payload, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       min(write_time) AS first_write, max(write_time) AS last_write
FROM stream_records GROUP BY stream, payload HAVING count(*) > 1
"""

SPEEDING_ENTRY_POINT_SQL = """
SELECT DISTINCT CAST(25 AS BIGINT) AS eval_step, id FROM vehicle_log
WHERE id IS NOT NULL AND timestep > 15 AND timestep <= 25 AND NOT isnan(speed) AND speed > CAST(14.0 AS FLOAT)
"""

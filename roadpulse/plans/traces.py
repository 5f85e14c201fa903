"""Jobs that rebuild, audit and mine the traces of a run, each over a telemetry data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import audit, connections, corridors, demand, repairs, shifts
from roadpulse.operators.routes import route_passages
from roadpulse.plans.graphs import components
from roadpulse.schemas import LANE_STREAM, VEHICLE_STREAM
from roadpulse.session import run_dir
from roadpulse.sources.networkfile import write_network
from roadpulse.sources.streamstore import decode_stream
from roadpulse.sources.tables import read_table, trigger_steps


def repaired_vehicle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle log as gap-free traces, for replay and analysis."""
    return repairs.repaired_traces(read_table(spark, data_dir, "vehicle_log"))


def late_decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding and congestion decisions that were right, missed or wrong when they were due."""
    records = read_table(spark, data_dir, "stream_records")
    speeding = audit.audit_speeding(decode_stream(records, VEHICLE_STREAM, "write_time"), trigger_steps(spark, data_dir, "speeding"))
    congestion = audit.audit_congestion(decode_stream(records, LANE_STREAM, "write_time"), trigger_steps(spark, data_dir, "congestion"))
    return (speeding.withColumn("rule", F.lit("speeding")).unionByName(congestion.withColumn("rule", F.lit("congestion")))
            .select("rule", "eval_step", "id", "outcome"))


def lane_count_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the traffic on each lane shifted to a lasting new level."""
    return shifts.count_shifts(read_table(spark, data_dir, "lane_log"))


def _passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_passages(read_table(spark, data_dir, "vehicle_log"), read_table(spark, data_dir, "lane_network"))


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vehicles that drove the same roads in the same order at nearly the same time."""
    return corridors.travel_companions(_passages(spark, data_dir))


def frequent_route_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main corridors: stretches of road that many vehicles drive from end to end."""
    return corridors.frequent_sections(_passages(spark, data_dir))


def rebuild_network_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the simulator's network file from the known lanes and the moves between them; returns the connections."""
    out, network = run_dir(spark, "network"), read_table(spark, data_dir, "lane_network")
    driven = connections.lane_connections(read_table(spark, data_dir, "vehicle_log"), network).checkpoint()
    links = connections.junction_links(driven)
    ends = components(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), links)
    junctions = ends.where("edge_id.side = 0").select(F.col("edge_id.edge").alias("from_edge"), F.col("component.edge").alias("junction"))
    (driven.join(junctions, "from_edge").select("from_edge", "from_lane", "to_edge", "to_lane", "junction", "vehicles")
     .write.parquet(f"{out}/connections"))
    found = spark.read.parquet(f"{out}/connections")
    write_network(network, found, f"{out}/file")
    return found


def origin_destination_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between road edges, recorded and estimated from the vehicle counts of the lanes."""
    network = read_table(spark, data_dir, "lane_network")
    pairs, use = demand.trip_use(read_table(spark, data_dir, "vehicle_log"), network)
    return demand.estimate_trips(pairs, use, demand.measured_load(read_table(spark, data_dir, "lane_log"), network))

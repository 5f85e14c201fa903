"""Traffic analytics jobs over a telemetry data folder (one function per report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import measures, quality, rankings, safety, visits
from roadpulse.sources.tables import read_table


def _v(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_log")


def _l(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lane_log")


def _n(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lane_network")


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_types")


def lane_metrics_from_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network lane and step: vehicles, mean speed and occupancy rebuilt from the vehicle readings."""
    return measures.lane_metrics(_v(spark, data_dir), _n(spark, data_dir))


def derived_waiting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps each vehicle has spent in its current unbroken halt, from its speeds."""
    return measures.waiting_time(_v(spark, data_dir))


def vehicle_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: first and last step, steps present, lanes used, top and mean speed, halted steps."""
    return measures.trip_summary(_v(spark, data_dir))


def network_step_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: vehicles present, mean speed, halted and speeding vehicles."""
    return measures.step_kpis(_v(spark, data_dir))


def lane_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lane and minute: readings, vehicles, mean speed and halted readings."""
    return measures.lane_minute_summary(_v(spark, data_dir))


def vehicle_lane_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's path as runs of consecutive steps on one lane."""
    return visits.lane_visits(_v(spark, data_dir))


def lane_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lane: steps to traverse it, over visits that end by moving to another lane."""
    return visits.lane_travel_times(visits.lane_visits(_v(spark, data_dir)))


def edge_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often vehicles move from one road edge directly to another."""
    return visits.edge_transitions(visits.lane_visits(_v(spark, data_dir)), _n(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles counted by the edge where they were first and last seen."""
    return visits.origin_destination(_v(spark, data_dir), _n(spark, data_dir))


def top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles with the highest top speed, ties kept."""
    return rankings.top_speeders(_v(spark, data_dir))


def busiest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lanes used by the most distinct vehicles, ties kept."""
    return rankings.busiest_lanes(_v(spark, data_dir))


def speeding_share_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lane: shares of readings above 14 m/s and above the lane's own limit."""
    return safety.speeding_share_by_lane(_v(spark, data_dir), _n(spark, data_dir))


def over_lane_limit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings faster than their lane's limit, with the excess."""
    return safety.over_lane_limit(_v(spark, data_dir), _n(spark, data_dir))


def hard_braking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps where a vehicle lost at least 4.5 m/s since the previous step."""
    return safety.hard_braking(_v(spark, data_dir))


def queue_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane and step cells where three or more vehicles stand still."""
    return safety.queue_lengths(_v(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive steps in which a lane is at least half occupied."""
    return safety.congestion_episodes(_l(spark, data_dir))


def edge_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge and step: total count, mean occupancy and speed relative to the limit."""
    return safety.edge_congestion_index(_l(spark, data_dir), _n(spark, data_dir))


def lane_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles and readings of each vehicle class per lane."""
    return safety.lane_class_mix(_v(spark, data_dir), _t(spark, data_dir))


def restricted_lane_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of vehicles on lanes that do not permit their class."""
    return safety.restricted_lane_violations(_v(spark, data_dir), _t(spark, data_dir), _n(spark, data_dir))


def closure_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger vehicles on a lane while it was closed after the step-45 decision."""
    return safety.closure_violations(_v(spark, data_dir), _l(spark, data_dir), _t(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than 2.5 standard deviations above their lane's mean speed."""
    return safety.speed_anomalies(_v(spark, data_dir))


def moving_average_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lane and step: trailing 60-step mean occupancy and count."""
    return safety.moving_average_occupancy(_l(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane readings whose count differs from the vehicles logged on the lane."""
    return safety.count_reconciliation(_l(spark, data_dir), _v(spark, data_dir))


def speeding_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle class: vehicles seen and the share that ever sped."""
    return safety.speeding_by_vehicle_class(_v(spark, data_dir), _t(spark, data_dir))


def vehicle_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the vehicle log."""
    return quality.vehicle_log_quality(_v(spark, data_dir), _n(spark, data_dir), _t(spark, data_dir))


def lane_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the lane log, missing readings included."""
    return quality.lane_log_quality(_l(spark, data_dir), _n(spark, data_dir))


def unknown_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes that readings report but the network lacks, with their traffic."""
    return quality.unknown_lanes(_v(spark, data_dir), _n(spark, data_dir))


def unknown_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type values with no definition, NULL included, with their traffic."""
    return quality.unknown_vehicle_types(_v(spark, data_dir), _t(spark, data_dir))


def waiting_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose stored waiting time disagrees with the halt length derived from speeds."""
    return measures.waiting_check(_v(spark, data_dir))


def near_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles about to hit the one ahead of them, at every step."""
    return safety.near_collisions(_v(spark, data_dir), _t(spark, data_dir))

"""Jobs of the control rules over a telemetry data folder.

Each job takes a session and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import actions, congestion, speeding
from roadpulse.session import run_dir
from roadpulse.sources.tables import read_table, trigger_steps


def speeding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles over 14 m/s in the ten steps up to each speeding trigger step."""
    return speeding.speeding_vehicles(read_table(spark, data_dir, "vehicle_log"),
                                      trigger_steps(spark, data_dir, "speeding"))


def speeding_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading over 14 m/s in steps 16..25, duplicates kept."""
    return speeding.speeding_observations(read_table(spark, data_dir, "vehicle_log"), step=25)


def speeding_vehicles_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speeding rule at every step of the run."""
    return speeding.speeding_vehicles_all_steps(read_table(spark, data_dir, "vehicle_log"))


def departed_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeders at a trigger step that have already left, so no stop can be issued."""
    profile = speeding.window_profile(read_table(spark, data_dir, "vehicle_log"),
                                      trigger_steps(spark, data_dir, "speeding"))
    return speeding.departed_speeders(profile)


def speeding_stop_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stop at the end of its current lane for each speeder at each speeding trigger."""
    return actions.stop_commands(read_table(spark, data_dir, "vehicle_log"),
                                 read_table(spark, data_dir, "lane_network"),
                                 trigger_steps(spark, data_dir, "speeding"))


def congestion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes tied for the highest count at each congestion trigger step."""
    return congestion.congested_lanes(read_table(spark, data_dir, "lane_log"),
                                      trigger_steps(spark, data_dir, "congestion"))


def congested_lanes_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion rule at every step present in the lane log."""
    return congestion.congested_lanes(read_table(spark, data_dir, "lane_log"))


def peak_lane_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak lane count per step, floored at zero, with the number of lanes at it."""
    return congestion.peak_lane_load(read_table(spark, data_dir, "lane_log"))


def merged_lane_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure intervals per lane when the congestion rule runs at every step."""
    winners = congestion.congested_lanes(read_table(spark, data_dir, "lane_log"))
    return congestion.merge_closures(winners)


def lane_closure_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the congested lanes of step 45 to passenger cars; reopen them at step 65."""
    return actions.lane_closure_commands(read_table(spark, data_dir, "lane_log"), step=45)


def control_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop, close and reopen decision at the rule trigger steps, written as one ordered timeline.

    The actions table is written range-partitioned and sorted by step,
    action and target, so its files read back in timeline order.
    """
    timeline = actions.control_actions(read_table(spark, data_dir, "vehicle_log"),
                                       read_table(spark, data_dir, "lane_log"),
                                       read_table(spark, data_dir, "lane_network"),
                                       trigger_steps(spark, data_dir, "speeding"),
                                       trigger_steps(spark, data_dir, "congestion"))
    out = run_dir(spark, "actions")
    timeline.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*actions.ACTION_COLUMNS)


def speeding_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles caught by the speeding rule at two or more trigger steps."""
    return speeding.repeat_offenders(speeding_check(spark, data_dir))


def lane_closure_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger vehicles on each closed lane in the 20 steps before, during and after its closure."""
    from roadpulse.operators import safety
    closed = congestion.congested_lanes(read_table(spark, data_dir, "lane_log"),
                                        trigger_steps(spark, data_dir, "congestion")).select("eval_step", "id")
    return safety.closure_effect(read_table(spark, data_dir, "vehicle_log"), closed,
                                 read_table(spark, data_dir, "vehicle_types"))


def stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each stopped vehicle to the end of its lane, where its stop is placed."""
    vehicles = read_table(spark, data_dir, "vehicle_log")
    stops = actions.stop_commands(vehicles, read_table(spark, data_dir, "lane_network"),
                                  trigger_steps(spark, data_dir, "speeding"))
    return actions.stop_distances(stops, vehicles)

"""Latest-state tables: the final state, any batch split, and replayed batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.state import (LANE_STATE_SQL, VEHICLE_STATE_SQL, lane_state_view, merge_lane_state,
                                       merge_vehicle_state, vehicle_state_view)
from roadpulse.plans import state as S
from roadpulse.sources import statetable
from roadpulse.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck


@pytest.mark.parametrize("job,sql", [(S.upsert_vehicle_state, VEHICLE_STATE_SQL), (S.upsert_lane_state, LANE_STATE_SQL)])
def test_final_state_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_split_and_replay_do_not_change_the_state(spark, sf_tiny, scratch):
    vehicles = read_table(spark, sf_tiny, "vehicle_log")
    once = vehicle_state_view(merge_vehicle_state(None, vehicles))
    # Late rows first, then the rest in two halves, then the first half replayed.
    late_first = vehicles.where(F.col("timestep") >= 300)
    early = vehicles.where(F.col("timestep") < 300)
    root = f"{scratch}/state"
    for batch in (late_first, early.where(F.col("timestep") < 100), early.where(F.col("timestep") >= 100),
                  early.where(F.col("timestep") < 100)):
        S.merge_vehicle_batch(spark, root, batch, bucket_steps=50)
    assert statetable.committed_versions(spark, root) == [1, 2, 3, 4]
    assert rows_of_spark(vehicle_state_view(statetable.latest(spark, root))) == rows_of_spark(once)


def test_rerun_after_a_merge_died_before_commit(spark, sf_tiny, scratch):
    vehicles = read_table(spark, sf_tiny, "vehicle_log")
    once = vehicle_state_view(merge_vehicle_state(None, vehicles))
    root = f"{scratch}/state"
    first, second = vehicles.where(F.col("timestep") < 200), vehicles.where(F.col("timestep") >= 150)
    S.merge_vehicle_batch(spark, root, first, bucket_steps=50)
    S.merge_vehicle_batch(spark, root, second, bucket_steps=50)
    # Drop the commit marker of version 2: its counted pairs stay on disk, as after a crash.
    fs, path = statetable._fs(spark, f"{root}/v=0000000002/_SUCCESS")
    fs.delete(path, False)
    assert statetable.committed_versions(spark, root) == [1]
    S.merge_vehicle_batch(spark, root, second, bucket_steps=50)
    assert rows_of_spark(vehicle_state_view(statetable.latest(spark, root))) == rows_of_spark(once)


def test_lane_state_replay(spark, sf_tiny, scratch):
    lanes = read_table(spark, sf_tiny, "lane_log")
    once = lane_state_view(merge_lane_state(None, lanes))
    twice = lane_state_view(merge_lane_state(merge_lane_state(None, lanes), lanes))
    assert rows_of_spark(once) == rows_of_spark(twice)

"""Streaming jobs: equal to the batch rules, and restartable without loss or repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from roadpulse.operators.measures import LANE_MINUTE_SUMMARY_SQL
from roadpulse.operators.state import VEHICLE_STATE_SQL
from roadpulse.plans import records
from roadpulse.sources.tables import read_table, trigger_steps
from roadpulse.streaming import lateness, stops
from tests.compare import rows_of_spark


def records_ingest(spark, sf_dir):
    return records.ingest_vehicle_stream(spark, sf_dir)


def landing_stream(spark, table, scratch):
    """A stream over files that are landed one by one, a file per micro-batch."""
    return (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(f"{scratch}/landing"))


def test_stop_commands_restart_with_late_files(spark, odd_dir, scratch):
    vehicles, network = read_table(spark, odd_dir, "vehicle_log"), read_table(spark, odd_dir, "lane_network")
    for i in range(2):
        vehicles.where(F.pmod(F.xxhash64("speed"), F.lit(2)) == i).coalesce(1).write.parquet(f"{scratch}/landing/part{i}")
        got = stops.stops_online(spark, landing_stream(spark, vehicles, scratch), network,
                                trigger_steps(spark, odd_dir, "speeding"), f"{scratch}/online")
    want = stops.stream_stop_commands(spark, odd_dir)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stops_are_given_before_the_input_ends_and_only_once(spark, scratch):
    # Made up for the test: v speeds at step 20 and is still there at the trigger steps 25 and 125, w only at 125.
    rows = [(float(s), v, f"{v}_0", 20.0 if s in (20, 120) else 5.0) for s in range(0, 300, 5) for v in ("v", "w") if v == "v" or s > 100]
    vehicles = spark.createDataFrame(rows, "timestep float, id string, lane string, speed float")
    network = spark.createDataFrame([("v_0", "v", 0, 50.0, 13.9)], "lane_id string, edge_id string, lane_index int, length double, maxspeed float")
    triggers = spark.createDataFrame([(25,), (125,), (290,)], "eval_step bigint")

    def run(low, high):
        vehicles.where(f"timestep >= {low} AND timestep < {high}").coalesce(1).write.parquet(f"{scratch}/landing/from{low}")
        final = stops.stops_online(spark, landing_stream(spark, vehicles, scratch), network, triggers, f"{scratch}/online", 30)
        return [sorted((r["eval_step"], r["id"], r["pos"]) for r in t.collect()) for t in (final, stops.given_stops(spark, f"{scratch}/online"))]

    first, second = (25, "v", 50.0), [(125, "v", 50.0), (125, "w", None)]
    assert run(0, 40) == [[first], []]  # step 25 isn't settled yet
    assert run(40, 130) == [[first, *second], [first]]  # given while the input goes on
    assert run(130, 300) == [[first, *second]] * 2


def test_late_records_are_decided_on_or_set_aside_across_restarts(spark, scratch):
    # Made up for the test: each run's steps and speeds; the third run replays nothing and adds one late reading.
    runs = [[("v", 100, 20.0), ("v", 100, 20.0), ("v", 98, 15.0), ("w", 90, 5.0)],
            [("v", 50, 20.0), ("v", 60, 20.0), ("v", 65, 20.0), ("w", 61, 3.0), ("x", 66, 14.0), (None, 66, 20.0)],
            [("v", 62, 20.0), ("v", 64, 20.0), ("x", 40, 1.0)]]
    ddl = "offset bigint, stream string, payload string"
    offset = 0
    for i, rows in enumerate(runs):
        payloads = [(offset + n, "vehicleStream", f'{{"id": {"null" if v is None else chr(34) + v + chr(34)}, "timestep": {t}, "speed": {speed}}}')
                    for n, (v, t, speed) in enumerate(rows)]
        offset += len(rows)
        spark.createDataFrame(payloads, ddl).coalesce(1).write.parquet(f"{scratch}/landing/run{i}")
        records = spark.readStream.schema(ddl).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
        got = lateness.run_late_drops(spark, records, f"{scratch}/online", allowed_seconds=30).collect()
        late = {r["offset"] for r in got if r["late"]}
        decided = sorted((r["id"], r["eval_step"]) for r in got if not r["late"])
        # Steps up to 70 have closed after the first run, so readings up to step 61 come too late.
        assert late == [set(), {4, 5, 7}, {4, 5, 7, 12}][i]
        assert decided == [("v", s) for s in [range(98, 110), [*range(71, 75), *range(98, 110)]][i > 0]]

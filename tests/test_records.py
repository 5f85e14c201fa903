"""Record jobs: logs, layout, clock, stream-store measures and exports."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest
from roadpulse.plans import records as R
from roadpulse.schemas import LANE_COLUMNS, VEHICLE_COLUMNS
from roadpulse.sources import jsonlog
from roadpulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (R.partition_vehicle_log_by_step, R.PARTITION_BY_STEP_SQL),
    (R.append_vehicle_records, R.VEHICLE_LOG_SQL),
    (R.append_lane_records, R.LANE_LOG_SQL),
    (R.step_clock, R.STEP_CLOCK_SQL),
    (R.dedup_vehicle_log, R.DEDUP_VEHICLE_LOG_SQL),
    (R.vehicle_readings_with_geometry, R.READINGS_WITH_GEOMETRY_SQL),
    (R.lane_step_grid, R.LANE_STEP_GRID_SQL),
    (R.late_arrivals, R.LATE_ARRIVALS_SQL),
    (R.stream_lag_by_segment, R.LAG_BY_SEGMENT_SQL),
    (R.resent_records, R.RESENT_RECORDS_SQL),
    (R.speeding_entry_point, R.SPEEDING_ENTRY_POINT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_record_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("job,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_record_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_second_append_doubles_the_log(spark, sf_tiny, scratch):
    vehicles = read_table(spark, sf_tiny, "vehicle_log")
    jsonlog.append_vehicles(vehicles, scratch)
    jsonlog.append_vehicles(vehicles, scratch)
    assert jsonlog.scan_vehicles(spark, scratch).count() == 2 * vehicles.count()


def test_append_refuses_a_streaming_folder(spark, sf_tiny, scratch):
    from roadpulse.streaming.sources import run_to_end, table_stream
    stream = table_stream(spark, sf_tiny, "vehicle_log")
    run_to_end(stream.writeStream.format("json").option("checkpointLocation", f"{scratch}-checkpoint")
               .trigger(availableNow=True).start(scratch))
    with pytest.raises(ValueError):
        jsonlog.append_vehicles(read_table(spark, sf_tiny, "vehicle_log"), scratch)


def _doc_key(doc: str, columns: list[str]):
    obj = json.loads(doc)
    assert sorted(obj) == sorted(columns), obj
    out = []
    for c in columns:
        v = obj[c]
        if isinstance(v, float) and math.isnan(v):
            v = "NaN"
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            v = float(np.float32(v))
        out.append(v)
    return tuple(out)


def _row_key(row, columns):
    out = []
    for c in columns:
        v = row[c]
        if c == "ts":
            v = None if v is None else v.strftime("%Y-%m-%d %H:%M:%S")
        elif isinstance(v, float):
            v = "NaN" if math.isnan(v) else float(np.float32(v))
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("job,table,columns,index", [
    (R.export_vehicle_index, "vehicle_log", VEHICLE_COLUMNS, ("vehicle", "VehicleTable")),
    (R.export_lane_index, "lane_log", LANE_COLUMNS, ("lane", "LaneTable")),
])
def test_export_documents_parse_back_to_the_rows(spark, odd_dir, job, table, columns, index):
    docs = job(spark, odd_dir).collect()
    assert {(d["index"], d["doc_type"]) for d in docs} == {index}
    got = Counter(_doc_key(d["doc"], columns) for d in docs)
    rows = read_table(spark, odd_dir, table).where("timestep <= 150").collect()
    assert got == Counter(_row_key(r, columns) for r in rows)


def test_export_at_triggers_takes_each_reading_once(spark, sf_small):
    docs = R.export_at_triggers(spark, sf_small)
    counts = {(r["export_step"], r["index"]): r["count"] for r in docs.groupBy("export_step", "index").count().collect()}
    con = duck(sf_small)
    for table, index in (("vehicle_log", "vehicle"), ("lane_log", "lane")):
        for lo, hi in ((None, 150), (150, 300), (300, 450)):
            where = f"timestep <= {hi}" + (f" AND timestep > {lo}" if lo is not None else "")
            want = con.execute(f"SELECT count(*) FROM {table} WHERE {where}").fetchone()[0]
            assert counts.get((hi, index), 0) == want


def test_every_record_is_decoded_or_quarantined_once(spark, odd_dir):
    records = read_table(spark, odd_dir, "stream_records")
    v = R.ingest_vehicle_stream(spark, odd_dir).select("offset")
    lanes = R.ingest_lane_stream(spark, odd_dir).select("offset")
    bad = R.quarantine_malformed_records(spark, odd_dir).select("offset")
    all_offsets = [r[0] for r in v.union(lanes).union(bad).collect()]
    assert len(all_offsets) == len(set(all_offsets)) == records.count()

"""Traffic jams and rebuilt routes: reference SQL, and small cases made up for the tests."""

from __future__ import annotations

from xml.etree import ElementTree

import pytest

from roadpulse.operators import jams, routes
from roadpulse.plans import records
from roadpulse.sources import routefile
from roadpulse.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck

NETWORK = [(f"{e}_{i}", e, i, 100.0, 13.9, ["passenger"]) for e in ("a", "b", "c", ":j") for i in (0, 1)]
NETWORK_DDL = "lane_id string, edge_id string, lane_index int, length double, maxspeed float, allowed array<string>"


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
@pytest.mark.parametrize(("job", "sql"), [
                                          (records.rebuild_route_file, routes.VEHICLE_ROUTES_SQL)])
def test_job_matches_its_statement(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_routes_name_each_edge_driven_once_in_a_row(spark):
    rows = [(3.0, "v", "car", "a_1"), (1.0, "v", None, ":j_0"), (4.0, "v", "car", ":j_0"), (5.0, "v", "car", "a_0"), (9.0, "v", "bus", "b_0"),
            (9.0, "v", "car", "b_1"), (11.0, "v", "car", "a_0"), (11.0, "v", "car", "c_0"), (2.0, "v", "truck", None), (2.0, "v", "bus", "x"),
            (1.0, "junction", "car", ":j_1"), (1.0, None, "car", "a_0"), (7.0, "V", None, "c_0")]
    vehicles = spark.createDataFrame(rows + rows[:4], "timestep float, id string, type string, lane string")
    got = {tuple(r) for r in routes.vehicle_routes(vehicles, spark.createDataFrame(NETWORK, NETWORK_DDL))
           .selectExpr("id", "type", "depart", "array_join(edges, ' ')").collect()}
    assert got == {("v", "bus", 3, "a b a"), ("V", None, 7, "c")}


def test_route_files_are_complete_and_in_order_of_departure(spark, odd_dir, scratch):
    table = routes.vehicle_routes(read_table(spark, odd_dir, "vehicle_log"), read_table(spark, odd_dir, "lane_network")).checkpoint()
    files = {}
    for size in (100, 10_000_000):
        routefile.write_routes(table, f"{scratch}/{size}", size)
        assert rows_of_spark(routefile.read_routes(spark, f"{scratch}/{size}")) == rows_of_spark(table)
        names = sorted(r[0] for r in spark.read.format("binaryFile").load(f"{scratch}/{size}").select("path").collect())
        files[size] = [ElementTree.fromstring(bytes(spark.read.format("binaryFile").load(n).first()["content"])) for n in names]
    assert len(files[10_000_000]) == 1 and len(files[100]) > 1
    for roots in files.values():
        departures = [int(v.get("depart")) for root in roots for v in root]
        assert len(departures) == table.count() and departures == sorted(departures)

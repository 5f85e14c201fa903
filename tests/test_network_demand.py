"""The rebuilt network file and the estimate of trips: reference SQL, and small cases made up for the tests."""

from __future__ import annotations

from xml.etree import ElementTree

import pytest

from roadpulse.operators import connections, demand
from roadpulse.plans import traces
from roadpulse.sources import networkfile
from roadpulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_connections_match_their_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(traces.rebuild_network_file(spark, data_dir), duck(data_dir), connections.LANE_CONNECTIONS_SQL)


def test_network_file_is_one_document_with_every_road(spark, odd_dir, scratch):
    network = read_table(spark, odd_dir, "lane_network")
    found = traces.rebuild_network_file(spark, odd_dir)
    networkfile.write_network(network, found, f"{scratch}/net")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{scratch}/net").collect()
    assert len(files) == 1
    root = ElementTree.fromstring(bytes(files[0]["content"]))
    want = {(r["lane_id"], r["edge_id"], r["length"], " ".join(sorted(r["allowed"]))) for r in network.collect() if not r["edge_id"].startswith(":")}
    assert {(x.get("id"), e.get("id"), float(x.get("length")), x.get("allow")) for e in root.iter("edge") for x in e} == want
    junctions = {j.get("id") for j in root.iter("junction")}
    edges = {e.get("id"): (e.get("from"), e.get("to")) for e in root.iter("edge")}
    assert {j for ends in edges.values() for j in ends} == junctions
    links = list(root.iter("connection"))
    assert len(links) == found.count() > 0
    assert all(edges[c.get("from")][1] == edges[c.get("to")][0] for c in links)


def test_trips_are_found_from_counts(spark):
    # Made up for the test: three pairs share edges; the loads follow from 30, 5 and 12 trips.
    uses = {("a", "c"): {"a": 1.0, "c": 3.0}, ("a", "b"): {"a": 4.0, "b": 1.0}, ("b", "c"): {"b": 3.0, "c": 1.0}}
    real = {("a", "c"): 30.0, ("a", "b"): 5.0, ("b", "c"): 12.0}
    load = {e: sum(real[p] * u.get(e, 0.0) for p, u in uses.items()) for e in "abc"}
    pairs = spark.createDataFrame([(*p, 10.0) for p in uses], "origin string, destination string, trips double")
    use = spark.createDataFrame([(*p, e, n) for p, u in uses.items() for e, n in u.items()], "origin string, destination string, edge string, use double")
    loads = spark.createDataFrame(list(load.items()), "edge string, load double")
    got = {(r["origin"], r["destination"]): r["estimated"] for r in demand.estimate_trips(pairs, use, loads).collect()}
    explained = {e: sum(got[p] * u.get(e, 0.0) for p, u in uses.items()) for e in "abc"}
    assert explained == pytest.approx(load, rel=0.02)
    assert got == pytest.approx(real, rel=0.1)

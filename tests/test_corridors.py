"""Travel companions and frequent route sections: reference SQL, and small cases made up for the tests."""

from __future__ import annotations

import pytest

from roadpulse.operators import corridors
from roadpulse.plans import traces
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
@pytest.mark.parametrize(("job", "sql"), [(traces.travel_companions, corridors.TRAVEL_COMPANIONS_SQL),
                                          (traces.frequent_route_sections, corridors.FREQUENT_SECTIONS_SQL)])
def test_job_matches_its_statement(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def passages(spark, routes: dict[str, list[tuple[str, int]]]):
    rows = [(name, place, edge, step) for name, route in routes.items() for place, (edge, step) in enumerate(route, 1)]
    return spark.createDataFrame(rows, "id string, place int, edge string, step bigint")


def test_companions_may_circle_and_part(spark):
    table = passages(spark, {
        "a": [("x", 0), ("y", 10), ("z", 20), ("x", 30), ("y", 40), ("z", 50), ("w", 60)],
        "b": [("x", 10), ("y", 20), ("z", 30), ("x", 38), ("y", 51), ("z", 60), ("w", 70)],  # 11 steps apart once
        "c": [("z", 20), ("y", 30), ("x", 40)], "d": [("x", 20), ("y", 30), ("z", 30), ("w", 40)]})
    got = {tuple(r)[:4] + (" ".join(r["edges"]),) for r in corridors.travel_companions(table).collect()}
    assert got == {("a", "b", 0, 10, "x y z x"), ("b", "d", 10, 20, "x y z")}


def test_sections_count_vehicles_once_and_give_way_to_longer_ones(spark):
    table = passages(spark, {name: [(e, i) for i, e in enumerate(route)] for name, route in
                             {"a": "xyxyz", "b": "xyz", "c": "wxy", "d": "q", "e": "zy"}.items()})
    assert {("".join(r["edges"]), r["vehicles"]) for r in corridors.frequent_sections(table).collect()} == {("xy", 3), ("xyz", 2)}
    assert corridors.frequent_sections(table.where("id = 'd'")).count() == 0
    assert corridors.frequent_sections(table.where("id in ('a', 'e')")).count() == 0

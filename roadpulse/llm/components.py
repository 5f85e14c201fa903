"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import written


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: link each node's neighbours to the least node it knows.

    The large star moves the neighbours above a node, the small star those below
    it. The least neighbour comes from a partial aggregate, so a hub is never
    gathered in one place.
    """
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    sides = down.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other"))) if large else down
    least = sides.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    linked = sides.join(least, "node")
    moved = linked.where(F.col("other") > F.col("node")) if large else linked
    pairs = moved.select(F.col("other").alias("high"), F.col("least").alias("low"))
    if not large:
        pairs = pairs.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return pairs.where(F.col("high") > F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node, component (the least node reachable) for every node of ``edges`` above its component.

    ``edges`` has integer columns a and b, in any direction; nulls, loops and
    repeats are ignored. Nodes that are their own component's least are left out.
    Every round is written to the shared folder, and the rounds end when an
    order-free digest of the edges no longer changes.
    """
    current = written(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                   F.least("a", "b").alias("low")).distinct(), "links")
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = None
    while True:
        now = current.agg(digest.alias("digest")).first()["digest"]
        if now == before or now[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
        current = written(_contract(_contract(current, large=True), large=False), "stars")

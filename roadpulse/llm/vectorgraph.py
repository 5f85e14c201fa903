"""Approximate nearest neighbours by largest inner product, with a pruned graph per shard.

Each shard links its vectors in a directed graph. Greedy searches propose
neighbours for a vector; robust pruning drops a proposal that is much nearer to a
kept neighbour than to the vector itself, which leaves short and long edges in
many directions. A query walks every shard's graph with a beam, and the shards'
best vectors are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import written

SHARD_VECTORS = 16384
DEGREE = 32
BEAM, SEARCH_BEAM = 64, 256
RELAX = 1.2
BATCH = 512
QUERY_BLOCK = 4096
INDEX_SCHEMA = "shard long, dims int, nodes binary, vectors binary, graph binary, entry int"


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, targets: np.ndarray, beam: int) -> np.ndarray:
    """For each target, the ``beam`` nearest points found, nearest first; -1 where fewer were found.

    All targets walk at once: in each step every target expands its nearest point
    not expanded yet, until its beam holds no such point. A point is compared with
    a target only the first time it is met: one that left the beam can't come back.
    """
    ids = np.full((len(targets), beam), -1)
    near = np.full((len(targets), beam), -np.inf, np.float32)
    done = np.ones((len(targets), beam), bool)
    met = np.zeros((len(targets), len(points)), bool)
    ids[:, 0], near[:, 0], done[:, 0], met[:, entry] = entry, targets @ points[entry], False, True
    active = np.arange(len(targets))
    while len(active):
        pick = np.argmin(done[active], axis=1)
        done[active, pick] = True
        found = graph[ids[active, pick]]
        row, place = np.nonzero((found >= 0) & ~met.take(active[:, None] * len(points) + found))
        new, asking = found[row, place], active[row]
        met[asking, new] = True
        score = np.full(found.shape, -np.inf, np.float32)
        score[row, place] = np.einsum("nd,nd->n", points.take(new, axis=0), targets.take(asking, axis=0))
        better = score > near[active, -1:]
        some = better.any(axis=1)
        change, better = active[some], better[some]
        every = np.concatenate([near[change], np.where(better, score[some], -np.inf)], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :beam] + np.arange(len(change))[:, None] * every.shape[1]
        ids[change] = np.concatenate([ids[change], found[some]], axis=1).take(best)
        done[change] = np.concatenate([done[change], ~better], axis=1).take(best)
        near[change] = every.take(best)
        active = active[~done[active].all(axis=1)]
    return ids


def robust_prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours for each of ``own`` from its row of ``proposed`` (-1: none)."""
    proposed = np.sort(proposed, axis=1)
    proposed = proposed[:, (proposed[:, :-1] < 0).sum(axis=1).min():]  # without columns that propose nothing
    open_ = (proposed >= 0) & (proposed != own[:, None])
    open_[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
    norm = (points[0] ** 2).sum()
    distance = 2 * norm - 2 * np.einsum("bcd,bd->bc", points.take(proposed, axis=0), points[own])
    order = np.argsort(np.where(open_, distance, np.inf), axis=1, kind="stable")
    proposed, distance, open_ = (np.take_along_axis(x, order, axis=1) for x in (proposed, distance, open_))
    vectors = points.take(proposed, axis=0)
    products = np.matmul(vectors, vectors.transpose(0, 2, 1))
    for i in range(proposed.shape[1] - 1):  # nearest first: those still open are kept and close others behind them
        apart = relax ** 2 * (2 * norm - 2 * products[:, i, i + 1:]) > distance[:, i + 1:]
        open_[:, i + 1:] &= apart | ~open_[:, i, None]
    place = np.cumsum(open_, axis=1) - 1
    row, column = np.nonzero(open_ & (place < degree))
    kept = np.full((len(own), degree), -1, np.int32)
    kept[row, place[row, column]] = proposed[row, column]
    return kept


def link(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """Build the graph over ``points``, which all have the same length, and choose where searches start."""
    count, random = len(points), np.random.default_rng(0)
    entry = int(np.argmax(points @ points.mean(axis=0)))
    graph = random.integers(0, count, (count, degree), dtype=np.int32)
    order = random.permutation(count)
    for first in range(0, count, BATCH):
        batch = order[first: first + BATCH]
        seen = beam_search(points, graph, entry, points[batch], beam)
        graph[batch] = robust_prune(points, batch, np.concatenate([seen, graph[batch]], axis=1), degree, relax)
        source, target = np.repeat(batch, degree), graph[batch].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        while len(target):
            turn = np.argsort(target, kind="stable")
            source, target = source[turn], target[turn]
            place = np.arange(len(target)) - np.searchsorted(target, target)
            now = place < degree
            ends, row, links = np.unique(target[now], return_inverse=True, return_counts=True)
            back = np.full((len(ends), degree), -1)
            back[row, place[now]] = source[now]
            alike = np.argsort(links + (graph[ends] >= 0).sum(axis=1))  # rows with as many proposals are pruned together
            ends, back = ends[alike], back[alike]
            for i in range(0, len(ends), BATCH):  # pruning compares all proposals of a row, so few rows at a time
                own = ends[i: i + BATCH]
                proposed = np.concatenate([graph[own], back[i: i + BATCH]], axis=1)
                graph[own] = robust_prune(points, own, proposed, degree, relax)
            source, target = source[~now], target[~now]
    return graph, entry


def same_length(vectors: np.ndarray) -> np.ndarray:
    """Add a component that makes all vectors equally long; the largest inner product is then the least distance."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, all components finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(nodes: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A graph for each shard of distinct vectors (node, vector), as one row of arrays per shard."""
    shards = nodes.count() // shard_vectors + 1

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
        graph, entry = link(same_length(vectors))
        return pd.DataFrame([{"shard": key[0], "dims": vectors.shape[1], "vectors": vectors.tobytes(), "entry": entry,
                              "nodes": group["node"].to_numpy(np.int64).tobytes(), "graph": graph.tobytes()}])

    return written(nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)))
                   .repartitionByRange(shards, "shard").groupBy("shard").applyInPandas(build, INDEX_SCHEMA), "vector-graphs")


def search_index(index: DataFrame, queries: DataFrame, nearest: int, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``nearest`` nodes of every shard for each query (query_id, vector), with their exact inner products.

    Queries go to the shards in blocks, so a task holds one graph and one block.
    """
    last, blocks = index.agg(F.max("shard")).first()[0] or 0, queries.count() // QUERY_BLOCK + 1
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long")))
    asked = queries.select("query_id", "vector", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"),
                           upto(last).alias("shard"))
    graphs = index.withColumn("block", upto(blocks - 1))

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "node": [], "score": []})
        row = graph.iloc[0]
        nodes = np.frombuffer(row["nodes"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(len(nodes), row["dims"])
        links = np.frombuffer(row["graph"], np.int32).reshape(len(nodes), -1)
        points, out = same_length(vectors), []
        for first in range(0, len(asked), BATCH):
            part = asked.iloc[first: first + BATCH]
            targets = np.stack(part["vector"].to_numpy()).astype(np.float64)
            flat = np.column_stack([targets, np.zeros(len(targets))]).astype(np.float32)
            found = beam_search(points, links, row["entry"], flat, max(beam, nearest))
            score = np.where(found >= 0, np.einsum("bcd,bd->bc", vectors[found], targets), -np.inf)
            best = np.lexsort([nodes[found], -score], axis=1)[:, :nearest]
            score, ids = np.take_along_axis(score, best, axis=1), nodes[np.take_along_axis(found, best, axis=1)]
            real = score > -np.inf
            out.append(pd.DataFrame({"query_id": np.repeat(part["query_id"].to_numpy(), real.sum(axis=1)),
                                     "node": ids[real], "score": score[real]}))
        return pd.concat(out)

    return graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, node long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int) -> DataFrame:
    """The ``nearest`` other rows for every query row, by largest inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Equal vectors are one node of the graph, and only their ``nearest`` + 1
    smallest ids can be in any answer. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those whose number of components
    differs from the most common one. Other columns are ignored.
    """
    known = vectors.select(vectors["vec_id"].alias("vec_id"), vectors["embedding"].alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    dims = known.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    known = known.where(F.size("vector") == (dims["dims"] if dims else 0))
    by_id = Window.partitionBy("vector").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = written(known.withColumn("copy", F.row_number().over(by_id)).withColumn("node", F.first("vec_id").over(by_id))
                      .where(F.col("copy") <= nearest + 1), "distinct-vectors")
    index = build_index(members.where("copy = 1").select("node", "vector"))
    queries = known.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    best_nodes = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    best_rows = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nodes = (search_index(index, queries, nearest + 1)
             .withColumn("place", F.row_number().over(best_nodes)).where(F.col("place") <= nearest + 1))
    return (nodes.join(members.select("node", "vec_id"), "node").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(best_rows)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))

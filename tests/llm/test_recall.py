"""How many of the true nearest vectors a search finds in a graph of full size."""

from __future__ import annotations

import os

import duckdb
import numpy as np

from roadpulse.llm import vectorgraph


def test_a_full_graph_finds_nine_in_ten_neighbours(data_root):
    path = os.path.join(data_root, "sf0.1", "embeddings.parquet")
    given = np.array([r[0] for r in duckdb.sql(f"SELECT embedding FROM '{path}' WHERE embedding IS NOT NULL").fetchall()])
    pick = np.random.default_rng(0)
    # Made up for the test: noisy copies of the given vectors, as many as one graph holds.
    vectors = given[pick.integers(0, len(given), vectorgraph.SHARD_VECTORS)]
    vectors = vectors + pick.normal(size=vectors.shape) * 0.05
    points = vectorgraph.same_length(vectors)
    graph, entry = vectorgraph.link(points)
    asked = np.arange(0, len(vectors), 80)
    targets = np.column_stack([vectors[asked], np.zeros(len(asked))]).astype(np.float32)
    found = vectorgraph.beam_search(points, graph, entry, targets, vectorgraph.SEARCH_BEAM)
    score = vectors[asked] @ vectors.T
    score[np.arange(len(asked)), asked] = -np.inf
    nearest = np.argsort(-score, axis=1)[:, :20]
    recall = [len(set(n.tolist()) & set(f.tolist())) / 20 for n, f in zip(nearest, found, strict=True)]
    assert np.mean(recall) >= 0.9

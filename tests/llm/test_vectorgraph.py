"""Walks and pruning of the vector graph against the same rules applied to one vector at a time.

All vectors are made up: small whole numbers, so that products are exact and many distances are equal.
"""

from __future__ import annotations

import numpy as np

from roadpulse.llm import vectorgraph


def _points(count: int) -> np.ndarray:
    points = np.random.default_rng(4).integers(-2, 3, (count, 6)).astype(np.float32)
    points[count // 2: count // 2 + 5] = points[0]
    return vectorgraph.same_length(points).round()


def _walk(points: np.ndarray, graph: np.ndarray, entry: int, target: np.ndarray, beam: int) -> list[int]:
    held, done = [entry], set()
    while waiting := [p for p in held if p not in done]:
        done.add(waiting[0])
        fresh = [p for p in graph[waiting[0]].tolist() if p >= 0 and p not in held]
        held = sorted(held + fresh, key=lambda p: -float(points[p] @ target))[:beam]
    return held


def _prune(points: np.ndarray, own: int, proposed: list[int], degree: int, relax: float) -> list[int]:
    norm = (points[0] ** 2).sum()
    distance = lambda a, b: 2 * norm - 2 * (points[a] @ points[b])
    left, kept = sorted({p for p in proposed if p >= 0 and p != own}), []
    while left and len(kept) < degree:
        kept.append(min(left, key=lambda p: distance(own, p)))
        left = [p for p in left if p != kept[-1] and relax ** 2 * distance(kept[-1], p) > distance(own, p)]
    return kept


def test_walks_of_many_targets_equal_single_ones():
    points, random = _points(300), np.random.default_rng(5)
    graph = np.array([random.choice(300, 8, replace=False) for _ in points], np.int32)
    graph[random.random(graph.shape) < 0.3] = -1
    for beam in (1, 7, 400):
        found = vectorgraph.beam_search(points, graph, 3, points[:60], beam)
        assert [[p for p in row if p >= 0] for row in found.tolist()] == [
            _walk(points, graph, 3, target, beam) for target in points[:60]]


def test_pruning_keeps_the_nearest_diverse_proposals():
    points, random = _points(300), np.random.default_rng(6)
    own, proposed = np.arange(80), random.integers(-20, 300, (80, 40)).clip(-1)
    proposed[:5], proposed[5:10, 1:] = -1, -1
    for degree in (3, 50):
        kept = vectorgraph.robust_prune(points, own, proposed, degree, 1.2)
        assert kept.shape == (80, degree)
        assert [[p for p in row if p >= 0] for row in kept.tolist()] == [
            _prune(points, i, row, degree, 1.2) for i, row in enumerate(proposed.tolist())]
    assert (vectorgraph.robust_prune(points, own[:5], proposed[:5], 3, 1.2) == -1).all()


def test_graph_rows_with_few_proposals_are_pruned_without_empty_columns(monkeypatch):
    shapes, matmul = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b: shapes.append(a.shape) or matmul(a, b))
    points = _points(300)
    proposed = np.full((10, 64), -1)
    proposed[:, 7:11] = np.arange(20, 60).reshape(10, 4)
    vectorgraph.robust_prune(points, np.arange(10), proposed, 32, 1.2)
    assert shapes == [(10, 4, 7)]

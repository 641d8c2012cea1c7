"""Clustering against a plain implementation, on small made-up vectors with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from crashlens.llm import clusters
from crashlens.llm.clusters import assign, cluster_vectors, nearer_by, plan_moves

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def made_up_vectors():
    random = np.random.default_rng(5)
    middles = random.normal(0, 1, (9, 4))
    points = middles[random.integers(0, 9, 700)] + random.normal(0, 0.3, (700, 4))
    rows = [(n, point.tolist(), "x") for n, point in enumerate(points)]
    odd = [None, [], [1.0, 2.0, 3.0], [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0],
           [0.0, float("-inf"), 0.0, 0.0], [1e30, 0.0, 0.0, 0.0]]
    rows += [(1000 + n, point, "x") for n, point in enumerate(odd)]
    return rows + [rows[3], rows[3], (None, [0.5, 0.5, 0.5, 0.5], None), (2000, [900.0, -900.0, 0.0, 0.0], None)]


def plain_clusters(rows, count, rounds):
    kept = [(key, point) for key, point, _ in rows if point is not None and len(point) == 4
            and all(x is not None and abs(x) < 1e20 for x in point)]
    points = np.floor(256 * np.array([point for _, point in kept])).astype(np.int64)
    digests = [hashlib.sha256(f"2:{'' if key is None else key}".encode()).hexdigest() for key, _ in kept]
    centroids = points[sorted(range(len(kept)), key=digests.__getitem__)[:count]].copy()
    for turn in range(rounds + 1):
        squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
        homes = squares.argmin(axis=1)
        for n in range(len(centroids)) if turn < rounds else ():
            if (homes == n).any():
                centroids[n] = points[homes == n].sum(axis=0) // (homes == n).sum()
    members = [(key, int(home), int(row[home])) for (key, _), home, row in zip(kept, homes, squares, strict=True)]
    return sorted(members, key=str), centroids


@pytest.mark.parametrize(("count", "rounds", "block"), [(12, 5, 64), (1, 2, 4096), (12, 0, 64), (3, 9, 100)])
def test_clusters_match_a_plain_implementation(spark, monkeypatch, count, rounds, block):
    monkeypatch.setattr(clusters, "BLOCK_VECTORS", block)
    rows = made_up_vectors()
    members, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), count, rounds, 4)
    want, want_centroids = plain_clusters(rows, count, rounds)
    assert centroids.tolist() == want_centroids.tolist()
    assert sorted(map(tuple, members.collect()), key=str) == want


def test_clusters_of_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, None), (2, [1.0], None)]):
        members, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), components=4)
        assert members.columns == ["vec_id", "cluster", "distance"] and members.count() == 0 and len(centroids) == 0


def test_moved_centroids_come_no_nearer_than_the_bound():
    random = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        centre, before = random.normal(0, 5, (2, 3))
        after, radius = before + random.normal(0, 2, 3), random.uniform(0, 6)
        points = random.normal(0, 1, (400, 3))
        points = centre + radius * points / np.linalg.norm(points, axis=1, keepdims=True)
        gain = np.linalg.norm(points - before, axis=1) - np.linalg.norm(points - after, axis=1)
        bound = nearer_by(centre, radius, before[None], after[None])[0]
        assert gain.max() <= bound + 1e-9
        tighter += bound < 0.9 * np.linalg.norm(after - before)
    assert tighter > 150


def test_settled_vectors_are_not_scanned(monkeypatch):
    points = np.concatenate([np.random.default_rng(2).integers(0, 50, (200, 4)) + 1000 * n for n in range(3)])
    centroids = np.array([[20] * 4, [1020] * 4, [2020] * 4])
    start = plan_moves(centroids, centroids, np.zeros(3))
    homes, upper, lower = assign(points, np.zeros(600, dtype=int), np.full(600, np.inf), np.zeros(600), start)
    radii = np.array([upper[homes == n].max() for n in range(3)])
    moves = plan_moves(centroids, centroids + 4, radii)
    monkeypatch.setattr(clusters, "_squares", None)
    assert (assign(points, homes, upper, lower, moves)[0] == homes).all()


def test_distances_of_large_integers_are_exact():
    points = np.array([[2**27 - 1, -(2**27) + 1], [5, 7]])
    assert clusters._squares(points, -points).tolist() == [
        [sum((int(a) + int(b)) ** 2 for a, b in zip(x, c, strict=True)) for c in points] for x in points]

import math
import random
from hashlib import sha256

import numpy as np

from vigil.llm.clusters import OrchardSearch, kmeans


def brute_kmeans(rows, k, rounds, dimensions, scale=64):
    kept = [
        (i, tuple(math.floor(scale * x) for x in vector))
        for i, vector in rows
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)
    ]
    first = sorted(kept, key=lambda row: (sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))[:k]
    centroids = [vector for _, vector in first]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, vector in kept:
            members.setdefault(nearest(vector)[1], []).append(vector)
        for number, vectors in members.items():
            centroids[number] = tuple(sum(values) // len(vectors) for values in zip(*vectors, strict=True))
    found = [(i, *reversed(nearest(vector))) for i, vector in kept]
    sums = {}
    for _, number, distance in found:
        sums[number] = sums.get(number, 0) + distance
    return sorted((i, n, d, sums[n], sum(sums.values()), list(centroids[n])) for i, n, d in found)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS cluster", "3 AS vector")


def test_clusters_equal_brute_force(spark):
    rng = random.Random(8)
    # Few distinct values, so that many distances tie.
    rows = [(i, [rng.choice([-0.5, -0.02, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(400)]
    rows += [(3, rows[3][1]), (3, rows[3][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0])]
    rows += [(904, [1.0, float("nan"), 1.0, 1.0]), (905, [float("-inf"), 1.0, 1.0, 1.0])]
    found = kmeans(vectors(spark, rows).repartition(7), k=9, rounds=3, dimensions=4)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(tuple(row) for row in found.collect()) == brute_kmeans(rows, 9, 3, 4)


def test_search_finds_the_nearest_with_the_smallest_number():
    rng = np.random.default_rng(3)
    for spread in (2, 40):
        centroids = rng.integers(-spread, spread, (24, 3))
        points = rng.integers(-spread, spread, (2_000, 3))
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        best, distance = OrchardSearch(centroids).nearest(points)
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_search_skips_most_distances(monkeypatch):
    rng = np.random.default_rng(4)
    centroids = rng.integers(-1_000, 1_000, (32, 2))
    compared = []
    plain = OrchardSearch._distances
    monkeypatch.setattr(OrchardSearch, "_distances", lambda self, rows, n: compared.append(len(rows)) or plain(self, rows, n))
    OrchardSearch(centroids).nearest(centroids[rng.integers(0, 32, 5_000)] + 1)
    assert sum(compared) < 5_000 * 32 / 2


def test_few_or_no_vectors(spark):
    assert kmeans(vectors(spark, []), k=3, rounds=2, dimensions=2).collect() == []
    rows = [(1, [0.5, 0.5]), (2, [0.0, 1.0])]
    found = kmeans(vectors(spark, rows), k=16, rounds=2, dimensions=2).collect()
    assert sorted(tuple(row) for row in found) == brute_kmeans(rows, 16, 2, 2)

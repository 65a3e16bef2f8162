"""Vector clusters against an exhaustive search in plain integers."""

import math
from hashlib import sha256

import numpy as np
import pytest

from pricebandit.llm.centroid_clusters import cluster_vectors, nearest_centroids


@pytest.mark.parametrize("size", [3, 300, 1 << 27])
def test_nearest_centroid_is_exact(size):
    rng = np.random.default_rng(size)
    x, c = rng.integers(-size, size, (3000, 5)), rng.integers(-size, size, (17, 5))
    c[3] = c[9]
    x[:17] = c
    x[20:40] += rng.integers(0, 2, (20, 5))
    distance = ((x[:, None] - c) ** 2).sum(2)
    label, best = nearest_centroids(x, c)
    assert (best == distance.min(1)).all() and (label == distance.argmin(1)).all()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(1)
    good = {i: rng.normal(size=4).tolist() for i in range(200)}
    good[7] = good[8] = [0.0, 0.0, 0.0, 0.0]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (905, [math.inf, 0.0, 0.0, 0.0]), (906, [1e30] * 4)]
    vectors = spark.createDataFrame([*good.items(), *odd], "vec_id bigint, embedding array<float>").repartition(4)
    x = {i: [math.floor(256 * float(np.float32(v))) for v in e] for i, e in good.items()}
    centroids = [x[i] for i in sorted(x, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:6]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        groups = {}
        for v in x.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(p) // len(p) for p in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    got, found = cluster_vectors(vectors, 6, 3, 4)
    assert found.tolist() == centroids
    assert {r.vec_id: (r.distance, r.cluster) for r in got.collect()} == {i: nearest(v) for i, v in x.items()}


def test_no_vectors_and_repeated_ones(spark):
    kind = "vec_id bigint, embedding array<float>"
    got, centroids = cluster_vectors(spark.createDataFrame([], kind))
    assert got.isEmpty() and len(centroids) == 0
    got, centroids = cluster_vectors(spark.createDataFrame([(1, [0.5]), (1, [0.5]), (None, [0.75])], kind), 2, 2, 1)
    # Both begin at 128; ties go to the first one, which then moves towards the vector without an id.
    assert centroids.tolist() == [[192], [128]] and sorted((r.cluster, r.distance) for r in got.collect()) == [(0, 0), (1, 0), (1, 0)]

"""Clusters of vectors around integer centroids, found without comparing all of them.

The search for a vector's nearest centroid rests on two lower bounds.  With sums ``S`` and
spreads ``V`` (the length of a vector after its mean is taken off, times the root of the
number of components ``d``), the squared distance of x and c is at least
``((S_x - S_c)^2 + (V_x - V_c)^2) / d``.  Centroids are sorted by their sum and visited
outwards from the vector's own: once the first term alone is too large, all that follow
are out.  What passes both bounds is measured exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.session import cut_lineage

#: Vectors with larger components have no distance that fits into 64 bits.
MAX_COMPONENT = 1 << 19
_ROWS = 2048
#: Bounds are floating-point numbers; they reject only by more than their error.
_SURE = 1 - 1e-9


def _spread(vectors: np.ndarray) -> np.ndarray:
    centred = vectors - vectors.mean(1, keepdims=True)
    return np.sqrt(vectors.shape[1] * (centred * centred).sum(1))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, ties to the smaller one, and the squared distance."""
    number = np.argsort(centroids.sum(1), kind="stable")
    ordered = centroids[number]
    sums, spreads = ordered.sum(1), _spread(ordered)
    # A centroid at either end that is never reached.
    edge = np.concatenate([[-np.inf], sums.astype(float), [np.inf]])
    sum_x, spread_x, d = vectors.sum(1), _spread(vectors), vectors.shape[1]
    below = np.searchsorted(sums, sum_x)
    above = below + 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    label = np.full(len(vectors), len(centroids))
    open_ = np.arange(len(vectors))
    while len(open_):
        down, up = sum_x[open_] - edge[below[open_]], edge[above[open_]] - sum_x[open_]
        gap = np.minimum(down, up)
        limit = d * best[open_].astype(float) + 1
        going = (gap * gap * _SURE <= limit) & np.isfinite(gap)
        open_, gap, limit, go_down = open_[going], gap[going], limit[going], (down <= up)[going]
        at = np.where(go_down, below[open_], above[open_]) - 1
        below[open_] -= go_down
        above[open_] += ~go_down
        apart = spread_x[open_] - spreads[at]
        near = (gap * gap + apart * apart) * _SURE <= limit
        rows, at = open_[near], at[near]
        difference = vectors[rows] - ordered[at]
        distance = np.einsum("ij,ij->i", difference, difference)
        better = (distance < best[rows]) | (distance == best[rows]) & (number[at] < label[rows])
        best[rows[better]], label[rows[better]] = distance[better], number[at[better]]
    return label, best


def _integers(batch: pa.RecordBatch, components: int, scale: int) -> Iterator[tuple[int, np.ndarray]]:
    """Some rows of a batch at a time: the first one's place, and their vectors as integers."""
    for first in range(0, batch.num_rows, _ROWS):
        values = batch.column("embedding").slice(first, _ROWS).flatten().to_numpy(zero_copy_only=False)
        yield first, np.floor(scale * values.astype(np.float64)).astype(np.int64).reshape(-1, components)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256, seed: str = "2") -> tuple[DataFrame, np.ndarray]:
    """Group ``vectors`` (vec_id, embedding) by the nearest of ``clusters`` centroids.

    Components are scaled and rounded down to integers, and so are the centroids, so the
    result is the same however rows are spread.  The first centroids are the vectors whose
    ids hash lowest with ``seed``.  In each round every centroid moves to the mean of its
    vectors; one without any stays.

    Returns (vec_id, cluster, distance) and the final centroids.  Left out are vectors of
    another length, and those with a component that is null, not finite, or of
    ``MAX_COMPONENT`` and more.  Vectors without a vec_id are clustered too, and equal rows
    count as often as they occur.  With fewer vectors than clusters there are fewer of these.
    """
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT, F.lit(False)))
    kept = vectors.select("vec_id", "embedding").where(usable)
    order = F.sha2(F.concat(F.lit(seed + ":"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).toArrow()
    centroids = np.concatenate([np.zeros((0, components), np.int64), *[rows for batch in first.to_batches() for _, rows in _integers(batch, components, scale)]])

    def sums_around(centroids: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                for _, rows in _integers(batch, components, scale):
                    label, _ = nearest_centroids(rows, centroids)
                    count += np.bincount(label, minlength=len(centroids))
                    np.add.at(total, label, rows)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

        added = kept.select("embedding").mapInArrow(add, "cluster bigint, n bigint, total array<bigint>")
        return added.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(components)]).alias("total"))

    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for row in sums_around(centroids).collect():
            moved[row["cluster"]] = [total // row["n"] for total in row["total"]]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in _integers(batch, components, scale):
                label, distance = nearest_centroids(rows, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(first, len(rows)), pa.array(label.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return cut_lineage(kept.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters"), centroids

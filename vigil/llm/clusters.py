"""k-means over embeddings with Orchard's search for the nearest centroid.

Components are rounded down to whole numbers first, so distances, sums and centroids
are exact and don't depend on the order in which Spark adds them up.

For every centroid there is a list of the others, nearest first. The search for a
vector walks the list of the best centroid found so far. When it meets a closer one,
it jumps to that one's list; centroids already compared are marked and passed over.
It stops at the first entry that lies strictly beyond twice the current distance: by
the triangle inequality, neither it nor any after it can be closer, or as close.

Each round is one pass over the vectors. A task sends one sum for each centroid, so
only ``k`` centroids ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.components import stored

BATCH = 4_096


class OrchardSearch:
    """Exact nearest-centroid search; among equally near centroids, the smallest number wins."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        between = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        np.fill_diagonal(between, -1)  # each list would begin with its own centroid
        self.lists = np.argsort(between, axis=1, kind="stable")[:, 1:]
        # Distances are squared: twice as far is four times as much. Rounding up keeps the comparison exact.
        self.quarter = -(-np.take_along_axis(between, self.lists, axis=1) // 4)

    def _distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        difference = vectors - self.centroids[numbers]
        return np.einsum("ij,ij->i", difference, difference)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid to each vector. All
        vectors take their next step together."""
        best = np.zeros(len(vectors), dtype=np.int64)
        distance = self._distances(vectors, best)
        seen = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        seen[:, 0] = True
        place = np.zeros(len(vectors), dtype=np.int64)  # in the list of the best centroid
        walking = np.arange(len(vectors))
        while len(walking := walking[place[walking] < self.lists.shape[1]]):
            walking = walking[self.quarter[best[walking], place[walking]] <= distance[walking]]
            met = self.lists[best[walking], place[walking]]
            place[walking] += 1
            new = ~seen[walking, met]
            rows, met = walking[new], met[new]
            seen[rows, met] = True
            found = self._distances(vectors[rows], met)
            closer = (found < distance[rows]) | (found == distance[rows]) & (met < best[rows])
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = met[closer], found[closer], 0
        return best, distance


def _whole_numbers(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Each component times ``scale``, rounded down."""
    return np.floor(scale * vectors.flatten().to_numpy().reshape(-1, dimensions)).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            yield part, _whole_numbers(part.column("vector"), dimensions, scale)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """For each centroid, how many vectors of this task are nearest to it, and their sum."""
    search = OrchardSearch(centroids)
    sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
    for _, vectors in _slices(batches, centroids.shape[1], scale):
        best, _ = search.nearest(vectors)
        np.add.at(sums, best, vectors)
        counts += np.bincount(best, minlength=len(centroids))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
    )


def _assignments(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    search = OrchardSearch(centroids)
    for part, vectors in _slices(batches, centroids.shape[1], scale):
        best, distance = search.nearest(vectors)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
        )


def _next_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The mean of the vectors nearest to each centroid, rounded down; one without any stays."""
    sums = vectors.mapInArrow(partial(_sums, centroids=centroids, scale=scale), "cluster long, n long, sums array<long>")
    totals = (
        sums.select("cluster", "n", F.posexplode("sums").alias("component", "value"))
        .groupBy("cluster", "component")
        .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        .collect()
    )
    moved = centroids.copy()
    for row in totals:
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def kmeans(
    docs: DataFrame,
    k: int,
    rounds: int,
    dimensions: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` for each vector.

    Each component counts as ``floor(scale * component)``. The first centroids are the
    ``k`` vectors whose ids have the smallest SHA-256 together with ``seed``. Then, in
    each round, every vector goes to its nearest centroid (equally near: the smaller
    number) and each centroid moves to the mean of its vectors, rounded down; one
    without vectors stays. ``distance`` is squared; the inertias are its sums over the
    cluster and over all vectors.

    Left out are vectors that are NULL, have another number of components than
    ``dimensions``, or have one that is NULL, not finite, or so large that squared
    distances would not fit into 64 bits. Repeated rows count each time. If there are
    fewer than ``k`` vectors, each is a first centroid; without any the result is
    empty. Other columns of ``docs`` are not read.
    """
    if min(k, dimensions, scale) < 1 or rounds < 0:
        raise ValueError("k, dimensions and scale must be 1 or more, and rounds 0 or more")
    largest = 2.0**30 / (dimensions**0.5 * scale)
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= largest)
    vectors = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector")).where(
        (F.size("vector") == dimensions) & F.forall("vector", usable)
    )
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = [row.vector for row in vectors.orderBy(order, "vector").limit(k).collect()]
    centroids = np.floor(scale * np.array(first, dtype=float).reshape(-1, dimensions)).astype(np.int64)
    for _ in range(rounds if first else 0):
        centroids = _next_centroids(vectors, centroids, scale)

    id_type = vectors.schema["id"].dataType.simpleString()
    nearest = partial(_assignments, centroids=centroids, scale=scale)
    assigned = stored(vectors.mapInArrow(nearest, f"id {id_type}, cluster int, distance long"))
    inertias = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row for each centroid.
    facts = docs.sparkSession.createDataFrame(
        [(number, inertia, sum(inertias.values()), centroids[number].tolist()) for number, inertia in inertias.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )

"""Clusters of integer vectors; each vector finds its nearest centroid by the threshold algorithm.

For every dimension the centroids are kept in a list sorted by their value
there. A vector walks all lists at once, outwards from its own values, nearest
entry first. Each centroid that turns up is measured exactly. The squared steps
that the walk has reached in all dimensions add up to the least distance that a
centroid not yet seen can have, so the search ends when that sum exceeds the
best exact distance. It must exceed it: at equality an unseen centroid of a
smaller number could still win the tie.

Vectors, centroids and sums are whole numbers, so results do not depend on how
the rows are spread. In each round tasks add up their own vectors per centroid
and only those sums are shuffled; the driver holds the centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.shipping import shipped
from settlekit.session import work_dir

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Whole components stay below this, so that distances fit in 64 bits.
MAX_COMPONENT = 1 << 27
BLOCK_ROWS = 2048

_FAR = np.int64(1) << np.int64(28)


@dataclass(frozen=True)
class Clustering:
    """Final centroids (a row each), and the number and summed squared distance of each one's vectors."""

    centroids: np.ndarray
    sizes: list[int]
    inertia: list[int]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid, the smallest of equals, and its squared distance."""
    n, (k, dimensions) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    best, distance = np.full(n, k), np.full(n, np.iinfo(np.int64).max)
    seen = np.zeros((n, k), dtype=bool)
    after = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in range(dimensions)], axis=1)
    before = after - 1
    active, column = np.arange(n), np.arange(dimensions)
    while len(active):
        x, low, high = vectors[active], before[active], after[active]
        down = np.where(low >= 0, x - values[np.maximum(low, 0), column], _FAR)
        up = np.where(high < k, values[np.minimum(high, k - 1), column] - x, _FAR)
        go_down = down <= up
        step = np.minimum(down, up)
        met = order[np.where(go_down, low, np.minimum(high, k - 1)), column]
        before[active], after[active] = low - go_down, high + ~go_down
        new = np.zeros((len(active), k), dtype=bool)
        new[np.arange(len(active))[:, None], met] = True
        new &= ~seen[active]
        seen[active] |= new
        for c in range(k):
            rows = active[new[:, c]]
            exact = np.square(vectors[rows] - centroids[c]).sum(axis=1)
            better = (exact < distance[rows]) | ((exact == distance[rows]) & (c < best[rows]))
            best[rows[better]], distance[rows[better]] = c, exact[better]
        active = active[(np.square(step).sum(axis=1) <= distance[active]) & ~seen[active].all(axis=1)]
    return best, distance


def whole_vectors(table: DataFrame, vector: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """The rows with exactly ``dimensions`` finite components, with ``components``: each times ``scale``, rounded down."""
    value = lambda x: x.cast("double")
    finite = lambda x: x.isNotNull() & (F.abs(value(x)) < float("inf"))
    good = table.where((F.size(vector) == dimensions) & F.forall(vector, finite))
    return good.withColumn("components", F.transform(vector, lambda x: F.floor(value(x) * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    if len(vectors) and max(vectors.max(), -vectors.min()) >= MAX_COMPONENT:
        raise ValueError(f"whole components of {MAX_COMPONENT} and more are not supported")
    return vectors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(low, BLOCK_ROWS)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Per centroid: its vectors' componentwise sum, their number and their summed distance."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places hold the number of vectors and their distance.
        total = np.zeros((k, dimensions + 2), dtype=np.int64)
        for block in _blocks(batches):
            x = _matrix(block.column("components"))
            best, distance = nearest_centroids(x, centroids)
            np.add.at(total, best, np.hstack([x, np.ones((len(x), 1), dtype=np.int64), distance[:, None]]))
        cluster, place = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total.ravel())], ["cluster", "place", "value"])

    parts = shipped(vectors.select("components")).mapInArrow(run, "cluster bigint, place bigint, value bigint")
    total = np.zeros((k, dimensions + 2), dtype=object)
    for row in parts.groupBy("cluster", "place").agg(F.sum("value").alias("value")).collect():
        total[row.cluster, row.place] = row.value
    return total[:, :dimensions], total[:, dimensions], total[:, dimensions + 1].tolist()


def fit(vectors: DataFrame, order: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> Clustering | None:
    """Centroids after ``rounds`` rounds from the first ``clusters`` vectors by ``order``.

    A round gives every vector to its nearest centroid and moves each centroid
    that has vectors to their mean, rounded down. Fewer vectors than
    ``clusters`` make fewer centroids; None without any.
    """
    first = vectors.orderBy(order.asc_nulls_last(), "components").limit(clusters).select("components").collect()
    if not first:
        return None
    centroids = np.array([r.components for r in first], dtype=np.int64)
    for _ in range(rounds):
        sums, sizes, _ = _sums(vectors, centroids)
        centroids = np.array(
            [[s // n for s in row] if n else old.tolist() for row, n, old in zip(sums, sizes, centroids, strict=True)], dtype=np.int64
        )
    _, sizes, inertia = _sums(vectors, centroids)
    return Clustering(centroids, sizes.tolist(), inertia)


def assign(vectors: DataFrame, model: Clustering, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with its ``cluster`` and squared ``distance``."""
    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            best, distance = nearest_centroids(_matrix(block.column("components")), model.centroids)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(best, pa.int32()), pa.array(distance)], [*keep, "cluster", "distance"]
            )

    return shipped(vectors.select(*keep, "components")).mapInArrow(run, f"{schema}, cluster int, distance bigint")


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", seed: int = 3) -> tuple[DataFrame, Clustering | None]:
    """``key``, ``cluster`` and ``distance`` of every usable vector, and the clustering itself.

    Vectors with another number of components than ``DIMENSIONS``, with null or
    infinite ones or not-a-number are left out, and null vectors; a component too
    large for exact distances (``MAX_COMPONENT``) raises an error. Repeated rows
    count each. The first centroids are the vectors whose ``seed:key`` has the
    smallest digests; rows without a key are assigned but come last there. An
    empty table gives an empty result. Further columns are not read.
    """
    folder = work_dir(table.sparkSession, "whole-vectors")
    whole_vectors(table.select(key, vector), vector).select(key, "components").write.parquet(folder)
    vectors = table.sparkSession.read.parquet(folder)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    model = fit(vectors, digest)
    if model is None:
        return vectors.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), None
    return assign(vectors, model, [key]), model

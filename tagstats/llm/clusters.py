"""Clusters of vectors around centroids, with Orchard's search for the nearest one.

Every centroid has a list of all centroids, nearest first. A vector walks along the
list of the closest centroid it knows; whenever it finds a closer one it goes on in
that one's list. It stops where the list's centroids are more than twice as far from
the list's owner as the vector is: by the triangle inequality none of them is closer.

Distances are squared and whole numbers. They are exact for components below 2**27.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstats.llm.columns import with_computed
from tagstats.llm.vectors import matrix
from tagstats.sources.scratch import scratch_path

SLICE_ROWS = 2048
SUMMARY = "cluster int, cluster_inertia long, inertia long, centroid array<long>"


class OrchardSearch:
    """The nearest of some centroids, the one with the least number among equals."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        apart = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        parts = [self._walk(vectors[i : i + SLICE_ROWS]) for i in range(0, len(vectors), SLICE_ROWS)]
        return np.concatenate([own for own, _ in parts]), np.concatenate([distance for _, distance in parts])

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, step = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(1)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, 0] = True
        live = np.arange(len(vectors))
        while len(live):
            live = live[self.apart[own[live], step[live]] <= 4 * distance[live]]
            found = self.neighbours[own[live], step[live]]
            step[live] += 1
            fresh = ~visited[live, found]
            rows, found = live[fresh], found[fresh]
            visited[rows, found] = True
            away = vectors[rows] - self.centroids[found]
            away = np.einsum("ij,ij->i", away, away)
            closer = (away < distance[rows]) | (away == distance[rows]) & (found < own[rows])
            rows = rows[closer]
            own[rows], distance[rows], step[rows] = found[closer], away[closer], 0
            live = live[step[live] < len(self.centroids)]
        return own, distance


def _moved(vectors: DataFrame, vector: str, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    search, (count, width) = OrchardSearch(centroids), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            rows = matrix(batch.column(vector), width)
            if len(rows):
                own, _ = search.nearest(rows)
                np.add.at(sums, own, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = vectors.select(vector).mapInArrow(add_up, "cluster int, sums array<long>")
    totals = parts.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("part").alias("total"))
    sums = np.zeros((count, width + 1), np.int64)
    for row in totals.collect():  # a row for each component of each centroid
        sums[row["cluster"], row["at"]] = row["total"]
    filled = sums[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = sums[filled, :-1] // sums[filled, -1:]
    return moved


def cluster_vectors(vectors: DataFrame, start_order: Column, clusters: int, rounds: int, vector: str = "vector") -> DataFrame:
    """The rows with ``cluster``, ``distance`` (squared, to the cluster's centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all
    rows) and ``centroid``.

    ``vector`` holds arrays of whole numbers, all of one length and none null. The rows
    that come first in ``start_order`` are the first centroids; rows for which it is null
    are not, and rows with equal places go by their vector. With fewer rows than
    ``clusters`` there are fewer clusters. Repeated rows count as often as they occur.
    Columns named like the new ones are replaced.
    """
    spark = vectors.sparkSession
    rows = vectors.drop("cluster", "distance", "cluster_inertia", "inertia", "centroid")
    first = rows.select(start_order.alias("place"), F.col(vector).alias("vector")).where("place is not null").orderBy("place", "vector").limit(clusters)
    centroids = np.array([row["vector"] for row in first.collect()], np.int64)
    if not len(centroids):
        return rows.limit(0).join(spark.createDataFrame([], f"distance long, {SUMMARY}"))
    for _ in range(rounds):
        centroids = _moved(rows, vector, centroids)
    search, width = OrchardSearch(centroids), centroids.shape[1]

    def assign(batch: pa.RecordBatch) -> list[pa.Array]:
        own, distance = search.nearest(matrix(batch.column(vector), width))
        return [pa.array(own, pa.int32()), pa.array(distance)]

    path = scratch_path(spark, "clusters")
    with_computed(rows, "cluster int, distance long", assign).write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = [(i, inertia[i], sum(inertia.values()), centroids[i].tolist()) for i in sorted(inertia)]
    return assigned.join(F.broadcast(spark.createDataFrame(summary, SUMMARY)), "cluster").select(*rows.columns, "cluster", "distance", "cluster_inertia", "inertia", "centroid")

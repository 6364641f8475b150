"""Exact k-means over integer vectors with bounded search for the nearest centroid.

Every vector remembers its nearest and second-nearest centroid and bounds on both distances. While
the bounds, loosened by how far centroids moved, still part the two, nothing is computed. Otherwise
the search starts from the closer of the two remembered centroids and looks at that centroid's
neighbours in order of distance. A neighbour further away than the vector's distances to its start
and to the second best found so far together can't be among the two nearest, so this ball shrinks
while the search runs. Those that remain are compared by squared distances in integers, ties going
to the smaller number, so the result equals a search through all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.integers import is_finite, whole
from riskloom.llm.texts import Scratch

SLACK = 1e-6      # relative and absolute; bounds are floating point, decisions are not
SLICE = 1 << 14   # vectors searched at once
STATE = "vec_id long, point array<int>, cluster int, second int, upper double, lower double"


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``points`` to the same row of ``others``, as integers."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Found:
    """Two nearest centroids of each vector, with an upper and a lower bound on their distances."""
    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


class Search:
    """Nearest-centroid search for one set of centroids that moved by ``moved`` since the last one."""

    def __init__(self, centres: np.ndarray, moved: np.ndarray | None = None):
        self.centres, count = centres, len(centres)
        self.moved = np.zeros(count) if moved is None else moved
        others = np.where(np.eye(count, dtype=bool), 0.0, self.moved)
        self.others_moved = others.max(axis=1, initial=0)
        gaps = np.sqrt(np.stack([squared(centres, np.broadcast_to(c, centres.shape)) for c in centres]).astype(float))
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.half_gap = self.gaps[:, 1] / 2 if count > 1 else np.full(1, np.inf)

    def start(self, count: int) -> Found:
        """State of vectors that have not been searched for yet."""
        return Found(np.zeros(count, np.int32), np.full(count, min(1, len(self.centres) - 1), np.int32),
                     np.full(count, np.inf), np.zeros(count))

    def update(self, points: np.ndarray, found: Found) -> Found:
        """Nearest centroids of ``points``, given what the last search found."""
        if len(self.centres) == 1:
            return found
        cluster, second = found.cluster.copy(), found.second.copy()
        upper = found.upper + self.moved[cluster]
        lower = found.lower - self.others_moved[cluster]

        def unsure(rows: np.ndarray) -> np.ndarray:
            bound = np.maximum(lower[rows], self.half_gap[cluster[rows]])
            return rows[upper[rows] * (1 + SLACK) + SLACK >= bound * (1 - SLACK)]

        rows = unsure(np.arange(len(points)))
        upper[rows] = np.sqrt(squared(points[rows], self.centres[cluster[rows]]))
        rows = unsure(rows)
        if len(rows):
            cluster[rows], second[rows], near, next_near = self._nearest_two(points[rows], cluster[rows], second[rows])
            upper[rows], lower[rows] = np.sqrt(near), np.sqrt(next_near)
        return Found(cluster, second, upper, lower)

    def _nearest_two(self, points: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
        first, second = one.copy(), two.copy()
        near, next_near = squared(points, self.centres[one]), squared(points, self.centres[two])
        swap = (next_near < near) | (next_near == near) & (second < first)
        first[swap], second[swap] = two[swap], one[swap]
        near[swap], next_near[swap] = next_near[swap], near[swap]
        origin, known, reach = first.copy(), second.copy(), np.sqrt(near)
        rows = np.arange(len(points))
        for rank in range(1, len(self.centres)):
            ball = (reach[rows] + np.sqrt(next_near[rows])) * (1 + SLACK)
            rows = rows[self.gaps[origin[rows], rank] <= ball]
            if not len(rows):
                break
            new = self.order[origin[rows], rank].astype(np.int32)
            fresh = new != known[rows]
            at, new = rows[fresh], new[fresh]
            distance = squared(points[at], self.centres[new])
            best = (distance < near[at]) | (distance == near[at]) & (new < first[at])
            better = ~best & ((distance < next_near[at]) | (distance == next_near[at]) & (new < second[at]))
            won, also = at[best], at[better]
            second[won], next_near[won] = first[won], near[won]
            first[won], near[won] = new[best], distance[best]
            second[also], next_near[also] = new[better], distance[better]
        return first, second, near, next_near


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def assign(state: DataFrame, centres: np.ndarray, moved: np.ndarray | None, last: bool = False) -> DataFrame:
    """One search for every vector. Without ``moved`` the vectors have no remembered centroids yet.

    The ``last`` search returns vec_id, cluster and squared distance instead of the state to go on from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centres, moved)
        for whole_batch in batches:
            for begin in range(0, whole_batch.num_rows, SLICE):
                batch = whole_batch.slice(begin, SLICE)
                points = _points(batch, centres.shape[1])
                known = search.start(len(points)) if moved is None else Found(
                    *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "second", "upper", "lower")))
                found = search.update(points, known)
                if last:
                    yield pa.record_batch([batch.column("vec_id"), pa.array(found.cluster),
                                           pa.array(squared(points, centres[found.cluster]))], ["vec_id", "cluster", "distance"])
                    continue
                yield pa.record_batch([batch.column("vec_id"), batch.column("point"), pa.array(found.cluster),
                                       pa.array(found.second), pa.array(found.upper), pa.array(found.lower)],
                                      ["vec_id", "point", "cluster", "second", "upper", "lower"])

    return state.mapInArrow(run, "vec_id long, cluster int, distance long" if last else STATE)


def means(state: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Floored mean of every cluster's vectors; empty clusters keep their centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
        for batch in batches:
            cluster, points = batch.column("cluster").to_numpy(), _points(batch, centres.shape[1])
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(points[order], first, axis=0)
                counts += np.bincount(cluster, minlength=len(centres))
        yield pa.record_batch([pa.array(np.arange(len(centres), dtype=np.int32)), pa.array(counts), pa.array(list(sums))],
                              ["cluster", "members", "sums"])

    partial = state.select("cluster", "point").mapInArrow(run, "cluster int, members long, sums array<long>")
    totals = (partial.select("cluster", "members", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(F.sum("members").alias("members"),
                                               F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    new = centres.copy()
    for row in totals.filter("members > 0").collect():   # one row for each centroid and component
        new[row["cluster"], row["place"]] = int(row["total"]) // row["members"]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding) by k-means on ``floor(scale * x)``.

    Vectors that are NULL, have another length than ``size`` or a NULL, NaN or infinite component are
    left out. The first centroids are the vectors with the least SHA-256 of ``seed:vec_id``; a table
    with fewer vectors gives fewer clusters. Each of ``rounds`` rounds assigns all vectors and moves
    the centroids to their floored means; then all are assigned once more. Rows that repeat a vec_id
    count each; other columns are not read.

    Returns vec_id, cluster, distance (squared, to its centroid), cluster_inertia and inertia (the
    distances summed over the cluster and over all) and centroid_sha256.
    """
    scratch = Scratch(vectors.sparkSession)
    state = (vectors.filter((F.size("embedding") == size) & is_finite("embedding"))
             .select("vec_id", whole("embedding", scale).alias("point")))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("NULL"))), 256)
    chosen = state.orderBy(lot, "point").limit(clusters).collect()
    centres = np.array([row["point"] for row in chosen], np.int64).reshape(-1, size)
    if not len(centres):
        return state.select("vec_id", *(F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))))
    moved = None
    for _ in range(rounds):
        state = scratch.store(assign(state, centres, moved), "clusters")
        scratch.drop(keep=1)
        new = means(state, centres)
        centres, moved = new, np.sqrt(squared(new, centres).astype(float))

    placed = scratch.store(assign(state, centres, moved, last=True), "clustered")
    scratch.drop(keep=1)
    sums = {row["cluster"]: row["s"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    told = vectors.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest())
         for c, s in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(told), "cluster").select(   # one row for each cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

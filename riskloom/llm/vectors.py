"""Embedding near-duplicates by comparing every pair of distinct vectors once.

Embeddings have many directions that matter, so no cheap bound rules out many pairs. The vectors are
dealt into groups, and each pair of groups is one task: it holds one group while the other streams past
as one matrix product. A vector is copied once per group, and groups are large, so few copies are
shuffled. Pairs that single precision cannot rule out are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components, forest
from riskloom.llm.texts import stored

GROUP_ROWS = 65_536    # vectors that a task holds; the others stream past them
SMALL_GROUP_ROWS, FEW_GROUPS = 8_192, 4   # up to so many groups may be smaller, to occupy more cores
TILE_ROWS = 128


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scale to length one; dividing by the largest entry first keeps squares in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable(embedding: str) -> Column:
    """Neither NULL, empty nor zero, and without NULL or non-finite components."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Link all pairs of ``vectors`` (vec_id, embedding) with a cosine of ``similarity`` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (the least vec_id reachable,
    itself included) and kept (vec_id = component_id). Vectors of different lengths do not link; unusable
    vectors and rows without a vec_id link with nothing. Equal vectors are compared once. Other columns
    are not read.
    """
    rows = vectors.select("vec_id", "embedding")
    good = rows.filter(F.col("vec_id").isNotNull() & usable("embedding"))
    sizes = sorted(row["n"] for row in good.select(F.size("embedding").alias("n")).distinct().collect())
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    classes = stored(good.groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count("vec_id").alias("copies")), "vector-classes")
    found = stored(reduce(DataFrame.unionByName, [
        _links(classes.filter(F.size("embedding") == size), similarity) for size in sizes]), "vector-links")
    counts = found.filter("other is null").groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.filter("other is not null").select("rep", "other")).withColumnRenamed("node", "rep")
    known = classes.join(counts, "rep", "left").join(groups, "rep", "left")
    joined = rows.join(known, "embedding", "left").withColumn(
        "component_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "rep", "vec_id")))
    return joined.select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
        .otherwise(0).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _groups(count: int) -> int:
    """How many groups ``count`` vectors are dealt into."""
    return max(1, -(-count // GROUP_ROWS), min(FEW_GROUPS, -(-count // SMALL_GROUP_ROWS)))


def _links(classes: DataFrame, similarity: float) -> DataFrame:
    """Link counts (other is NULL) and spanning links of the distinct vectors, all of one length."""
    groups = _groups(classes.count())
    own = F.pmod(F.xxhash64("rep"), F.lit(groups)).cast("int")
    # The greater group of a pair passes by the smaller one; within a group, all rows do both.
    meetings = [F.struct(F.least(own, F.lit(g)).alias("one"), F.greatest(own, F.lit(g)).alias("two"), (own > g).alias("passing"))
                for g in range(groups)]
    inside = F.struct(own.alias("one"), own.alias("two"), F.lit(True).alias("passing"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold one group of each pair and compare those that pass by."""
        current, held, passed = None, [], False
        for batch in batches:
            task = np.stack([batch.column("one").to_numpy(), batch.column("two").to_numpy(),
                             batch.column("passing").to_numpy(zero_copy_only=False)], axis=1)
            edges = np.concatenate([[0], np.flatnonzero((np.diff(task, axis=0) != 0).any(axis=1)) + 1, [len(task)]])
            for first, end in zip(edges[:-1], edges[1:], strict=True):
                if first == end:
                    continue
                if (key := tuple(task[first][:2])) != current:
                    current, held, passed = key, [], False
                some = batch.slice(first, end - first)
                rows = (*(some.column(c).to_numpy() for c in ("rep", "copies")), _unit(_matrix(some.column("embedding"))))
                if not task[first][2]:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if not passed:
                    held, passed = [tuple(np.concatenate(x) for x in zip(*held, strict=True))], True
                    rough = held[0][2].astype(np.float32)
                for part in range(0, len(rows[0]), TILE_ROWS):
                    yield from compare(held[0], rough, tuple(x[part:part + TILE_ROWS] for x in rows), key[0] == key[1])

    def compare(held, rough: np.ndarray, passing, same_group: bool) -> Iterator[pa.RecordBatch]:
        (ids, copies, unit), (others, their_copies, theirs) = held, passing
        slack = 1e-5 + 2e-7 * unit.shape[1]   # more than single precision can be off
        j, i = np.nonzero(theirs.astype(np.float32) @ rough.T >= np.float32(similarity - slack))
        if same_group:
            once = ids[i] < others[j]
            i, j = i[once], j[once]
        for part in range(0, len(i), 65_536):
            x, y = i[part:part + 65_536], j[part:part + 65_536]
            linked = np.einsum("ij,ij->i", unit[x], theirs[y]) >= similarity
            x, y = x[linked], y[linked]
            if len(x):
                ends, at = np.unique(np.concatenate([ids[x], others[y]]), return_inverse=True)
                totals = np.bincount(at, np.concatenate([their_copies[y], copies[x]])).astype(np.int64)
                nodes, roots = forest(ids[x], others[y])
                yield pa.record_batch([
                    pa.array(np.concatenate([ends, nodes])),
                    pa.array(np.concatenate([np.zeros(len(ends), np.int64), roots]),
                             mask=np.repeat([True, False], [len(ends), len(nodes)])),
                    pa.array(np.concatenate([totals, np.zeros(len(nodes), np.int64)]))], ["rep", "other", "links"])

    dealt = classes.select("rep", "copies", "embedding", F.explode(F.array(*meetings, inside)).alias("m")).select(
        "m.*", "rep", "copies", "embedding")
    return (dealt.repartition(2 * groups * (groups + 1), "one", "two").sortWithinPartitions("one", "two", "passing")
            .mapInArrow(meet, "rep long, other long, links long"))

"""MinHash near-duplicates: fast similarity sketches, banding, and exact verification.

Documents are nodes and a link is a Jaccard similarity of at least ``similarity`` between their sets
of word shingles. Equal sets are merged first, so copies cost one comparison however many there are.
Sets that share a band hash of their sketches may be alike. First each set is judged against the
least one that it shares a band with, which connects most near copies at linear cost. Only where a
band still holds sets that are not connected, those are judged against all others there. Judging
compares full sets. Large groups are judged in blocks, and a task returns a spanning forest, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components, forest
from riskloom.llm.shingles import bands, shingle_sets, sketch
from riskloom.llm.texts import Scratch, utf8_slices

WORDS = 5
SIMILARITY = 0.8
COORDINATES = 128     # with bands of 4 rows a pair at similarity 0.8 is missed once in 20 million
BAND_ROWS = 4
BLOCK = 512           # documents of a block; two blocks are judged against each other in a task


def document_sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, two hashes of the set, and its band hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in utf8_slices(batch, "text"):
                sets = shingle_sets(data, offsets, words)
                found = [bands(sketch(s, COORDINATES), BAND_ROWS).view(np.int64) if len(s) else np.zeros(0, np.int64)
                         for s in sets]
                lengths = np.array([len(x) for x in found])
                yield pa.record_batch([
                    batch.column("doc_id").slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(s * s).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32),
                                             pa.array(np.concatenate([*found, np.zeros(0, np.int64)]), pa.int64())),
                ], ["doc_id", "n_shingles", "sum_hash", "xor_hash", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum_hash long, xor_hash long, bands array<long>")


def judge(members: pd.DataFrame, words: int, similarity: float) -> pd.DataFrame:
    """Links within one block, or between two blocks, as a spanning forest.

    A set's shingles are marked among all shingles of the task; counting marks gives the size of its
    intersection with every other set at once.
    """
    texts = [(t or "").encode() for t in members["text"]]
    sets: list[np.ndarray] = []
    for part in range(0, len(texts), 64):
        some = texts[part:part + 64]
        sets += shingle_sets(np.frombuffer(b"".join(some), np.uint8), np.cumsum([0, *map(len, some)]), words)
    filled = np.array([i for i, s in enumerate(sets) if len(s)], int)   # sets without shingles link with nothing
    if not len(filled):
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    ids, block, sizes = members["doc_id"].to_numpy()[filled], members["block"].to_numpy()[filled], np.array([len(sets[i]) for i in filled])
    _, root = np.unique(members["label"].to_numpy()[filled], return_inverse=True)   # what is connected isn't judged again
    _, shingles = np.unique(np.concatenate([sets[i] for i in filled]), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    marked = np.zeros(shingles.max() + 1, np.int32)
    percent = round(100 * similarity)
    first, second = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
    within = np.concatenate([shingles[begins[j]:begins[j] + sizes[j]] for j in second])
    starts = np.cumsum(sizes[second]) - sizes[second]
    left, right = [], []
    for i in first:
        own = shingles[begins[i]:begins[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[within], starts)
        marked[own] = 0
        near = second[(100 * common >= percent * (sizes[i] + sizes[second] - common)) & (root[second] != root[i])]
        for j in near[np.unique(root[near], return_index=True)[1]]:   # one link to each part that isn't connected yet
            left.append(ids[i])
            right.append(ids[j])
            root[root == root[j]] = root[i]
    return pd.DataFrame(dict(zip(("a", "b"), forest(np.array(left, np.int64), np.array(right, np.int64)))))


def _tasks_with_least(banded: DataFrame) -> DataFrame:
    """Each set together with the least one that it shares a band with, up to a block of sets in a task."""
    pairs = banded.groupBy("rep").agg(F.min("hub").alias("hub")).filter("rep != hub")
    sized = pairs.join(pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "hub")
    members = sized.select(F.col("rep").alias("doc_id"), F.col("hub").alias("task"),
                           F.pmod(F.xxhash64("rep"), F.col("blocks")).alias("low"), F.lit(1).alias("block"))
    hubs = members.select(F.col("task").alias("doc_id"), "task", "low", F.lit(0).alias("block")).distinct()
    return members.unionByName(hubs).withColumn("high", F.col("low")).withColumn("label", F.col("doc_id"))


def _tasks_within_bands(banded: DataFrame, labels: DataFrame) -> DataFrame:
    """Sets of bands that hold sets not connected yet, block against block.

    The members of a group's largest connected part are judged against the others, not each other.
    """
    known = banded.join(labels.withColumnRenamed("node", "rep"), "rep", "left").withColumn("label", F.coalesce("component", "rep"))
    unsettled = known.groupBy("band").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a < b").select("band")
    known = known.join(unsettled, "band", "left_semi")
    groups = components(known.select("rep", "hub")).select(F.col("node").alias("rep"), F.col("component").alias("task"))
    members = groups.join(known.select("rep", "label").distinct(), "rep")
    largest = members.groupBy("task", "label").agg(F.count("*").alias("n")).groupBy("task").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.ceil(F.max("n") / BLOCK).alias("mains"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("others"))
    placed = members.join(largest, "task").withColumn("in_main", F.col("label") == F.col("main"))
    block = F.when(F.col("in_main"), F.col("others") + F.pmod(F.xxhash64("rep"), F.col("mains"))).otherwise(
        F.pmod(F.xxhash64("rep"), F.col("others")))
    last = F.when(F.col("in_main"), F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1)
    return placed.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        F.col("rep").alias("doc_id"), "task", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "label")


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                    scratch: Scratch | None = None) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-equal texts.

    Returns doc_id, n_shingles, component_id (the least doc_id reachable over links) and kept
    (doc_id = component_id). A text without words links with nothing. Rows that repeat a doc_id are
    one document. A NULL doc_id is kept and links with nothing. Other columns are not read.
    The result reads the tables of ``scratch``, which the caller may drop after writing it.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    same = ["n_shingles", "sum_hash", "xor_hash"]
    sketches = scratch.store(document_sketches(docs, words), "sketches")
    classes = scratch.store(sketches.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands")).filter("rep is not null"), "classes")
    banded = classes.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("top")).filter("hub < top").drop("top")
    banded = scratch.store(banded.join(hubs, "band"), "bands")
    texts = scratch.store(docs.select("doc_id", "text").join(
        banded.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi"), "candidates")

    def judged(tasks: DataFrame) -> DataFrame:
        return scratch.store(texts.join(tasks, "doc_id").groupBy("task", "low", "high").applyInPandas(
            lambda members: judge(members, words, similarity), "a long, b long"), "links")

    links = judged(_tasks_with_least(banded))
    links = links.unionByName(judged(_tasks_within_bands(banded, components(links))))
    of_class = classes.select(*same, "rep").join(components(links).withColumnRenamed("node", "rep"), "rep", "left")
    linked = sketches.select("doc_id", *same).join(of_class, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))

"""Exact removal of repeated substrings across a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document with a
smaller doc_id, or further up in the same one.

Every window of ``length`` bytes is assigned to an anchor, the k-gram in it with the least hash, so
equal windows have equal anchors and the windows of one anchor lie in one fragment of text. Equal
fragments are settled by their order alone. Only fragments that share an anchor but differ (the
edges of repeated passages) are compared by text: anchors are the buckets of a suffix array, which
is built one bucket after the other, long ties being settled by the ranks of a difference cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskloom.llm.shingles import mix, prefix_sums, span_hashes
from riskloom.llm.suffixes import DEPTH, same_start, sort_suffixes, words
from riskloom.llm.texts import Scratch, utf8_slices

LENGTH = 100
GRAM = 32
SORTED_BYTES = 1 << 20    # text whose suffixes are sorted at once
LARGE_BUCKET = 20_000     # fragments of an anchor above which windows are grouped one by one
PLACE = 1 << 40           # places are counted from a number that the text fixes


def base(text: str = "text") -> Column:
    """Start of the places in a text; tells apart different texts under one doc_id."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND((1 << 22) - 1) * PLACE


def anchors(data: np.ndarray, length: int, gram: int, sums: np.ndarray) -> np.ndarray:
    """For each window of ``length`` bytes, the position of its k-gram with the least hash."""
    count = len(data) - gram + 1
    at = np.arange(count)
    best = (span_hashes(sums, at, at + gram) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < span:
        best = np.minimum(best[:-(span - width)], best[span - width:])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def fragments(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, windows, anchor and whole hash."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_sums(data)
    anchor = anchors(data, length, gram, sums)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    anchored = span_hashes(sums, anchor[first], anchor[first] + gram)
    whole = mix(span_hashes(sums, first, last + length) + (anchor[first] - first).astype(np.uint64) + anchored)
    return text[first], first - offsets[text[first]], last - first + 1, anchored, whole


def new_runs(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _fragment_rows(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """All fragments; those that a task has already met are marked as repeated on the spot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = (batch.column(c).to_numpy() for c in ("doc_id", "base"))
            for top, end, data, offsets in utf8_slices(batch, "text", 1 << 20):
                text, at, count, anchor, whole = fragments(data, offsets, length, gram)
                doc, at = ids[top:end][text], at + starts[top:end][text]
                order = np.lexsort((at, doc, whole))
                heads = np.flatnonzero(new_runs(whole[order]))
                head = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
                known = np.zeros(len(order), bool)
                known[order] = (doc[order] != doc[head]) | (at[order] != at[head])
                anchor = np.where(known, mix(whole + np.arange(len(whole)).astype(np.uint64)), anchor)
                yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc),
                                       pa.array(at), pa.array(count.astype(np.int32)), pa.array(known)],
                                      ["anchor", "whole", "doc_id", "at", "windows", "known"])

    return docs.select("doc_id", base().alias("base"), "text").mapInArrow(
        run, "anchor long, whole long, doc_id long, at long, windows int, known boolean")


def _judged(pieces: DataFrame) -> DataFrame:
    """Fragments that are repeated as a whole, and those whose windows must be compared."""
    equal, bucket = Window.partitionBy("anchor", "whole"), Window.partitionBy("anchor")
    place = F.struct("doc_id", "at")
    return (pieces.repartition("anchor")
            .withColumn("repeated", F.col("known") | (place > F.min(place).over(equal)))
            .withColumn("differ", F.min("whole").over(bucket) != F.max("whole").over(bucket))
            .withColumn("members", F.sum((~F.col("repeated")).cast("int")).over(bucket))
            .filter("repeated or differ").select("anchor", "doc_id", "at", "windows", "repeated", "members"))


def _with_lists(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Join to each document the marks (struct columns) that lie in it."""
    lists = marks.withColumn("base", F.col("at") - F.col("at") % PLACE).groupBy("doc_id", "base").agg(
        F.collect_list(F.struct(*[c for c in marks.columns if c != "doc_id"])).alias("marks"))
    return docs.withColumn("base", base()).join(lists, ["doc_id", "base"], how)


def _cut_out(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of each wanted fragment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                some, rows = batch.slice(part, 256), []
                for doc, text, marks in zip(*(some.column(c).to_pylist() for c in ("doc_id", "text", "marks")), strict=True):
                    data = (text or "").encode()
                    for m in marks:
                        start = m["at"] % PLACE
                        rows.append((m["anchor"], doc, m["at"], m["windows"], m["members"],
                                     data[start:start + m["windows"] + length - 1]))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                    ["anchor", "doc_id", "at", "windows", "members", "text"])

    joined = _with_lists(docs, wanted.select("doc_id", "anchor", "at", "windows", "members"), "inner")
    return joined.select("doc_id", "text", "marks").mapInArrow(
        run, "anchor long, doc_id long, at long, windows int, members long, text binary")


def _single_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of very large buckets, grouped by a hash of each window, counts merging early."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.arange(row["windows"])
                hashed = span_hashes(prefix_sums(np.frombuffer(row["text"], np.uint8)), at, at + length)
                yield pa.record_batch([pa.array(np.full(len(at), row["anchor"])), pa.array(hashed.view(np.int64)),
                                       pa.array(np.full(len(at), row["doc_id"])), pa.array(at + row["at"])],
                                      ["anchor", "whole", "doc_id", "at"])

    windows = pieces.mapInArrow(run, "anchor long, whole long, doc_id long, at long")
    first = windows.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    return (windows.join(first, ["anchor", "whole"]).filter(F.struct("doc_id", "at") > F.col("first"))
            .select("doc_id", "at", F.lit(1).alias("windows")))


def _sort_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of fragments that share an anchor, in runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1), len(anchor)]
            lengths = np.cumsum([0, *(batch.column("windows").to_numpy() + length - 1)])
            begun = 0
            for cut in cuts[:-1]:
                full = size + lengths[cut] - lengths[begun] >= SORTED_BYTES
                apart = cut or not held or held[-1].column("anchor")[-1].as_py() != anchor[0]
                if full and apart:
                    held.append(batch.slice(begun, cut - begun))
                    yield repeated_windows(held, length)
                    held, size, begun = [], 0, cut
            held.append(batch.slice(begun))
            size += lengths[-1] - lengths[begun]
        if held:
            yield repeated_windows(held, length)

    return pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "at").mapInArrow(
        run, "doc_id long, at long, windows int")


def repeated_windows(batches: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """Sort the suffixes of whole buckets and tell which windows also start earlier."""
    table = pa.Table.from_batches(batches).combine_chunks()
    place = [table.column(c).to_numpy() for c in ("anchor", "doc_id", "at")]
    table = table.filter(pa.array(np.logical_or.reduce([new_runs(x) for x in place])))   # rows alike are one
    doc, at, count = (table.column(c).to_numpy() for c in ("doc_id", "at", "windows"))
    text = np.frombuffer(b"".join(table.column("text").to_pylist()) + bytes(2 * DEPTH + 8), np.uint8)
    packed = words(text)
    begins = np.cumsum([0, *(count + length - 1)])[:-1]
    piece = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    starts = begins[piece] + inside
    order = sort_suffixes(packed, starts)
    alike = np.zeros(len(order), bool)
    alike[1:] = same_start(packed, starts[order[1:]], starts[order[:-1]], length)
    heads = np.flatnonzero(~alike)
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order)))) if len(order) else order
    again = np.zeros(len(order), bool)
    again[order] = order != earliest
    first = np.flatnonzero(again & ~np.append(False, again[:-1] & (piece[1:] == piece[:-1])))
    last = np.flatnonzero(again & ~np.append(again[1:] & (piece[1:] == piece[:-1]), False))
    return pa.record_batch([pa.array(doc[piece[first]]), pa.array(at[piece[first]] + inside[first]),
                            pa.array((last - first + 1).astype(np.int32))], ["doc_id", "at", "windows"])


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, scratch: Scratch | None = None) -> DataFrame:
    """Runs of repeated windows as (doc_id, at, windows); ``at`` counts from ``base`` of the text."""
    scratch = scratch or Scratch(docs.sparkSession)
    judged = scratch.store(_judged(_fragment_rows(docs, length, gram)), "fragments")
    pieces = scratch.store(_cut_out(docs, judged.filter("not repeated"), length), "fragment-texts")
    large = F.col("members") > LARGE_BUCKET
    return (judged.filter("repeated").select("doc_id", "at", "windows")
            .unionByName(_sort_buckets(pieces.filter(~large), length))
            .unionByName(_single_windows(pieces.filter(large), length)))


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False,
                   scratch: Scratch | None = None) -> DataFrame:
    """Remove repeated substrings from every row of ``docs`` (doc_id, text).

    Returns the columns of ``docs`` without those named here, then n_bytes, n_removed, n_spans
    (maximal removed runs) and ``kept`` (the remaining bytes). With ``whole_characters`` a removed run
    shrinks to the characters that lie in it entirely, so that ``kept`` stays valid UTF-8. A NULL
    text is empty; texts shorter than ``length`` lose nothing. A NULL doc_id comes before all others;
    texts that share a doc_id are told apart and ordered by a hash; rows alike in both are one
    document and get equal results. The result reads a table of ``scratch``, which the caller may drop
    after writing it.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    named = docs.drop(*added, "base", "marks", "source_doc_id").withColumn("source_doc_id", F.col("doc_id")).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    scratch = scratch or Scratch(docs.sparkSession)
    spans = scratch.store(repeated_spans(named.select("doc_id", "text"), length, scratch=scratch), "spans")
    scratch.drop(keep=1)
    joined = _with_lists(named, spans, "left").drop("base", "doc_id").withColumnRenamed("source_doc_id", "doc_id")
    result = T.StructType([*[f for f in joined.schema if f.name != "marks"], *T.StructType.fromDDL(
        "n_bytes long, n_removed long, n_spans long, kept binary")])

    def cut(text: str | None, marks: list[dict] | None) -> tuple[int, int, int, bytes]:
        data = np.frombuffer((text or "").encode(), np.uint8)
        if not marks:
            return len(data), 0, 0, data.tobytes()
        edges = np.zeros(len(data) + 1, np.int64)
        at = np.array([m["at"] % PLACE for m in marks])
        np.add.at(edges, at, 1)
        np.add.at(edges, at + np.array([m["windows"] for m in marks]) + length - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        if whole_characters:
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_and.reduceat(gone, starts), np.diff(np.append(starts, len(data))))
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return len(data), int(gone.sum()), spans, data[~gone].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                some = batch.slice(part, 512)
                rows = [cut(*x) for x in zip(some.column("text").to_pylist(), some.column("marks").to_pylist(), strict=True)]
                kept = some.drop_columns("marks")
                yield pa.record_batch([*kept.columns, *(pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                    [*kept.schema.names, *added])

    return joined.mapInArrow(run, result)


def removal_digests(docs: DataFrame) -> DataFrame:
    """Counts of removed bytes and a digest of what is left of each document."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

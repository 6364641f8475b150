"""Benchmark decontamination by latent semantic retrieval.

TF-IDF passages of the whole corpus give a latent space by a distributed randomised SVD. Windows of
each document, as long as the benchmark items, are compared with the items in that space by
cosine. Places that share a few words in a row with an item are candidates too, so a copy is found
however common its words are. Candidates are confirmed on the words themselves: the longest common
subsequence must hold most of the item, or half of it and nearly all of its answer, so paraphrases
count and chance does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.shingles import CASELESS, prefix_sums, span_hashes, word_spans
from riskloom.llm.texts import Scratch, utf8_slices

BUCKETS = 1 << 14      # hashed vocabulary of the latent space
RANK = 64
COMMON = 16            # leading directions left out: they tell languages and frequent words, not contents
PASSAGE = 64           # words of a passage that the space is fitted on
STEP = 4               # windows begin and end at every fourth word
CLOSE = 0.45           # cosine from which a window is a candidate
RUN = 3                # words in a row that make a place a candidate; shorter items are sought whole
SHARED = 0.7           # share of an item's words that a leak holds in order
HALF, ANSWER = 0.5, 0.8
MAX_ITEMS = 100_000    # benchmarks are small; a larger one must be split by the caller
SLICE = 1 << 17
TASK_BYTES = 1 << 28    # text that a task reads when the space is fitted


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z as a-z and without ASCII punctuation at its ends; words before each text."""
    starts, ends, first = word_spans(data, offsets)
    punctuation = np.zeros(256, bool)
    punctuation[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
    for _ in range(3):
        starts = starts + (punctuation[data[starts]] & (starts + 1 < ends))
        ends = ends - (punctuation[data[ends - 1]] & (starts + 1 < ends))
    return (span_hashes(prefix_sums(data, CASELESS), starts, ends) if len(starts) else np.zeros(0, np.uint64)), first


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) & (BUCKETS - 1)


def _summed(docs: DataFrame, per_slice, width: int) -> np.ndarray:
    """Sum a BUCKETS × width matrix over all documents: in each task, then by row across tasks.

    A task's matrix takes a few megabytes, so tasks should read far more text than that.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, width))
        for batch in batches:
            for _, _, data, offsets in utf8_slices(batch, "text", SLICE):
                per_slice(total, tokens(data, offsets)[0])
        rows = total.reshape(BUCKETS // 256, -1)
        yield pa.record_batch([pa.array(np.arange(len(rows))), pa.array(list(rows.astype(np.float32)))], ["part", "sums"])

    def add(key, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.asarray(b.column("sums").flatten(), np.float64).reshape(b.num_rows, -1).sum(axis=0) for b in batches)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([total])], ["part", "sums"])

    parts = (docs.select("text").mapInArrow(run, "part long, sums array<float>").groupBy("part")
             .applyInArrow(lambda key, table: pa.Table.from_batches(add(key, table.to_batches())), "part long, sums array<double>"))
    total = np.zeros((BUCKETS // 256, 256 * width))
    for row in parts.toLocalIterator():
        total[row["part"]] = row["sums"]
    return total.reshape(BUCKETS, width)


def _passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (passage, bucket) pairs with their counts."""
    keys, counts = np.unique(np.arange(len(words)) // PASSAGE * BUCKETS + _buckets(words), return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


def fit_space(docs: DataFrame) -> np.ndarray:
    """Word weights times latent directions (BUCKETS × RANK), from all passages of the distinct texts.

    One pass counts passages by word, a second multiplies the passage matrix and its transpose with a
    random matrix; the directions are the singular vectors of the result after the ``COMMON`` first.
    """
    def count(total: np.ndarray, words: np.ndarray) -> None:
        total[:, 0] += np.bincount(_passages(words)[1], minlength=BUCKETS)
        total[0, 1] += -(-len(words) // PASSAGE)

    def project(total: np.ndarray, words: np.ndarray) -> None:
        if not len(words):
            return
        row, column, n = _passages(words)
        value = (1 + np.log(n)) * rarity[column]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        norm = np.sqrt(np.add.reduceat(value ** 2, first)) + 1e-12
        value = (value / norm[row]).astype(np.float32)
        for a, b in zip(first, np.append(first[1:], len(row)), strict=True):   # columns of a passage are distinct
            own, passage = column[a:b], value[a:b]
            total[own] += passage[:, None] * (passage @ random[own])

    scratch = Scratch(docs.sparkSession)
    docs = scratch.store(docs.select("text").distinct(), "distinct-texts")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES))
    counted = _summed(docs, count, 2)
    rarity = np.log((2 + counted[0, 1]) / (1 + counted[:, 0])) ** 2   # above 0 for words in every passage
    random = np.random.default_rng(3).normal(size=(BUCKETS, COMMON + RANK)).astype(np.float32)
    directions = np.linalg.svd(_summed(docs, project, COMMON + RANK), full_matrices=False)[0][:, COMMON:]
    scratch.drop()
    return (rarity[:, None] * directions).astype(np.float32)


def runs(words: np.ndarray, gaps: tuple[int, ...]) -> np.ndarray:
    """Hash of the words met from every place on by steps of ``gaps``."""
    count = max(0, len(words) - sum(gaps))
    total, place = words[:count].copy(), 0
    for i, gap in enumerate(gaps):
        place += gap
        total += words[place:place + count] * np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64))
    return total


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, all of ``a`` advancing at once as bits of a number."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = left = (1 << len(a)) - 1
    for x in b.tolist():
        if hit := left & places.get(x, 0):
            left = ((left + hit) | (left - hit)) & full
    return len(a) - left.bit_count()


@dataclass
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


def read_items(benchmark: DataFrame) -> list[Item]:
    """Benchmark items with words; the last sentence of an item counts as its answer."""
    told = benchmark.filter("item_id is not null and text is not null").select("item_id", F.lower("text").alias("text"))
    rows = told.distinct().limit(MAX_ITEMS + 1).collect()
    if len(rows) > MAX_ITEMS:
        raise ValueError(f"more than {MAX_ITEMS} benchmark items; split the benchmark")
    items = []
    for row in rows:
        data = row["text"].encode()
        words, _ = tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        last = row["text"].strip().rstrip(".!?").replace("\n", ". ").rpartition(". ")[2].encode()
        if len(words):
            items.append(Item(row["item_id"], words, tokens(np.frombuffer(last, np.uint8), np.array([0, len(last)]))[0]))
    return items


class Searcher:
    """Finds items in slices of text; built once in each task."""

    def __init__(self, items: list[Item], space: np.ndarray):
        self.items, self.space = items, space
        sizes, self.groups = np.array([len(i.words) for i in items]), []
        length, above = STEP, 0.0
        while above < sizes.max(initial=0):   # items share a window length that is close to their own
            longer = max(length + STEP, round(length * 1.3 / STEP) * STEP)
            below, above = above, (length + longer) / 2
            inside = np.flatnonzero((sizes > below) & (sizes <= above))
            if len(inside):
                vectors = np.stack([space[_buckets(items[i].words)].sum(axis=0) for i in inside])
                self.groups.append((length, inside, vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)))
            length = longer
        self.sizes, self.runs = sizes, []
        for size in range(1, RUN + 1):
            inside = np.flatnonzero(np.minimum(sizes, RUN) == size)
            if len(inside):
                hashes = [runs(items[i].words, (1,) * (size - 1)) for i in inside]
                item = np.repeat(inside, [len(h) for h in hashes])
                place = np.concatenate([np.arange(len(h)) for h in hashes])
                known = np.concatenate(hashes)
                order, seen = np.argsort(known), np.zeros(1 << 20, bool)
                seen[known >> np.uint64(44)] = True
                self.runs.append((size, known[order], item[order], place[order], seen))

    def copied(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, middle of the item and place of the run wherever ``words`` hold a run of an item.

        A word put in between two words of the run does no harm.
        """
        for size, known, items, places, seen in self.runs:
            met = []
            for gaps in product((1, 2), repeat=size - 1):
                hashes = runs(words, gaps)
                at = np.flatnonzero(seen[hashes >> np.uint64(44)])
                low, high = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
                many = high - low
                row = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
                at = np.repeat(at, many)
                met.append(np.stack([items[row], at - places[row] + self.sizes[items[row]] // 2, at]))
            met = np.concatenate(met, axis=1)
            yield from met[:, np.unique(met[:2], axis=1, return_index=True)[1]].T.tolist()

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], float]:
        """Share of the item found in order, by text number and item number."""
        words, first = tokens(data, offsets)
        if not len(words):
            return {}
        buckets = _buckets(words)
        steps = self.space[buckets[::STEP]]
        for i in range(1, STEP):
            more = buckets[i::STEP]
            steps[:len(more)] += self.space[more]
        sums = np.zeros((len(steps) + 1, steps.shape[1]), np.float32)
        np.cumsum(steps, axis=0, out=sums[1:])
        found: dict[tuple[int, int], float] = {}

        def check(item: int, at: int, middle: int, length: int) -> None:
            text = int(np.searchsorted(first, at, side="right")) - 1
            if found.get((text, item), 0) < 1:
                share = self.confirm(self.items[item], words[max(first[text], middle - length):
                                                             max(first[text], min(first[text + 1], middle + length))])
                if share > found.get((text, item), 0):
                    found[text, item] = share

        for item, middle, at in self.copied(words):
            check(item, at, middle, int(self.sizes[item]))
        for length, inside, vectors in self.groups:
            span, stride = length // STEP, max(1, length // (8 * STEP))
            begins = np.arange(-(span // 2), len(steps) - span // 2, stride)
            ends = np.minimum(begins + span, len(steps))
            begins = begins.clip(0)
            window = sums[ends] - sums[begins]
            least = np.float32(CLOSE) * np.sqrt(np.einsum("ij,ij->i", window, window)) + np.float32(1e-9)
            for w, i in zip(*np.nonzero(window @ vectors.T >= least[:, None]), strict=True):
                middle = min((begins[w] + ends[w]) * STEP // 2, len(words) - 1)
                check(int(inside[i]), middle, middle, length)
        return found

    def confirm(self, item: Item, words: np.ndarray) -> float:
        share = common_length(item.words, words) / len(item.words)
        if share >= SHARED or share >= HALF and len(item.answer) and (
                common_length(item.answer, words) >= ANSWER * len(item.answer)):
            return share
        return 0.0


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All benchmark items in ``docs`` (doc_id, text): doc_id, item_id and the share of words found.

    ``benchmark`` has item_id and text. Rows with NULL or empty text or a NULL item_id hold nothing
    to find. Upper and lower case are alike. Repeated documents are all reported; other columns are not read.
    """
    items = read_items(benchmark)
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    space = fit_space(texts) if items else np.zeros((BUCKETS, RANK), np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((items, space))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shared.value)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, _, data, offsets in utf8_slices(batch, "text", SLICE):
                found = searcher.find(data, offsets)
                yield pa.record_batch([
                    pa.array([ids[first + text] for text, _ in found], pa.int64()),
                    pa.array([items[item].item_id for _, item in found], pa.int64()),
                    pa.array(list(found.values()), pa.float64())], ["doc_id", "item_id", "share"])

    return texts.mapInArrow(run, "doc_id long, item_id long, share double")

"""Packing documents into training sequences that keep the corpus mixture.

Each source is a queue of documents. A sequence is filled by deficit round-robin: every queue earns
credit for its share of the sequence, pays with the tokens that it puts in, and carries what is left,
or owed, to the next sequence. Documents are cut where credit or the sequence ends, but hardly into
crumbs. So that this runs in parallel, the sequences are dealt in blocks: how many tokens of a queue
lie before a block follows from the shares alone, and so does the credit that the queue brings along.
Within one task, a block's documents then fill its sequences without a gap.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.texts import Scratch, utf8_slices

LENGTH = 2048       # tokens of a sequence
PIECE = 64          # a document isn't cut into pieces shorter than this, except at the end of a sequence
OWN_QUEUE = 0.01    # share of all tokens from which a source has a queue of its own; the others share one
BLOCK = 256         # sequences filled in one task; the last task may fill nearly twice as many
KNOWN_WORDS = 1 << 20   # words whose ids a task remembers, about 200 MB
SLICE = 1 << 21         # bytes of text encoded at once

# Places between a letter or digit and punctuation, where the tokenizer always splits. Apostrophes can
# begin a token like 's, so they stay where they are.
WORD_ENDS = r"([A-Za-z0-9])([!-&(-/:-@\[-`{-~])", r"([!-&(-/:-@\[-`{-~])([A-Za-z0-9])"


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space and never joins letters to punctuation.

    Each distinct word is encoded once and looked up after that.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs the tasks in parallel
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True      # control strings within a text are ordinary text
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, ``end`` after each, and the offsets of the texts."""
        apart = pc.fill_null(texts.cast(pa.large_string()), "")
        for place in WORD_ENDS:
            apart = pc.replace_substring_regex(apart, place, r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = distinct
        for word, encoding in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False), strict=True):
            self.known[word] = array("I", encoding.ids).tobytes()
        coded = [*map(self.known.__getitem__, distinct), array("I", [end]).tobytes()]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat, first = np.frombuffer(b"".join(coded), np.uint32), np.cumsum(sizes) - sizes
        text_ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        order = np.insert(words.indices.to_numpy(), text_ends, len(coded) - 1)   # the end mark follows each text
        many = sizes[order]
        ends = np.cumsum(many)
        ids = flat[np.arange(many.sum()) + np.repeat(first[order] - ends + many, many)]
        return ids, np.concatenate([[0], ends[text_ends + np.arange(len(text_ends))]])


def tokenize(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Ids (little-endian 32-bit) of every document, its task, and the tokens of its source before it in that task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer), TaskContext.get().partitionId()
        before: dict[str, int] = {}
        for batch in batches:
            for row, stop, _, _ in utf8_slices(batch, "text", SLICE):
                some = batch.slice(row, stop - row)
                ids, offsets = encoder.encode(some.column("text"), end)
                sizes, position = np.diff(offsets), []
                for source, size in zip(some.column("source").to_pylist(), sizes.tolist(), strict=True):
                    position.append(before.get(source, 0))
                    before[source] = position[-1] + size
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer((offsets * 4).astype(np.int64).tobytes()), data])
                yield pa.record_batch([some.column("doc_id"), some.column("source"), pa.array([part] * len(sizes), pa.int32()),
                                       pa.array(position, pa.int64()), pa.array(sizes, pa.int64()), binary.cast(pa.binary())],
                                      ["doc_id", "source", "part", "position", "doc_tokens", "ids"])

    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    return docs.select("doc_id", "text", source.alias("source")).mapInArrow(
        run, "doc_id long, source string, part int, position long, doc_tokens long, ids binary")


@dataclass(frozen=True)
class Shares:
    """Tokens of each queue, the largest last, and how they are dealt to blocks of ``block`` tokens."""
    tokens: tuple[int, ...]
    block: int

    @property
    def blocks(self) -> int:
        return max(1, sum(self.tokens) // self.block)

    @lru_cache(maxsize=1 << 16)
    def before(self, queue: int, block: int) -> int:
        """Tokens of ``queue`` in the blocks before ``block``: its share, and the largest queue fills up."""
        total = sum(self.tokens)
        at = total if block >= self.blocks else block * self.block
        if queue < len(self.tokens) - 1:
            return at * self.tokens[queue] // total
        return at - sum(at * t // total for t in self.tokens[:-1])

    def credit(self, queue: int, block: int) -> float:
        """What ``queue`` is owed when ``block`` begins."""
        return block * self.block * self.tokens[queue] / sum(self.tokens) - self.before(queue, block)

    def cut(self, queue: int, position: int, size: int) -> Iterator[tuple[int, int, int]]:
        """Block, first and end token (within the document) of each part of a document."""
        block = min(self.blocks - 1, position * sum(self.tokens) // (self.block * self.tokens[queue]))
        while self.before(queue, block) > position:
            block -= 1
        start = 0
        while start < size:
            while self.before(queue, block + 1) <= position + start:
                block += 1
            end = min(size, self.before(queue, block + 1) - position)
            yield block, start, end
            start = end


def fill(queues: list[list[int]], credit: list[float], length: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Deficit round-robin over documents of ``queues``, given by their sizes, into sequences of ``length``.

    Yields queue, number of the document in it, first token, tokens, sequence and offset in it. Every
    sequence but the last is full.
    """
    waiting = [deque(enumerate(sizes)) for sizes in queues]
    start, credit = [0] * len(queues), list(credit)
    left = sum(map(sum, queues))
    shares = [sum(sizes) / max(1, left) for sizes in queues]
    sequence = 0

    def serve(queue: int, tokens: int, offset: int) -> tuple[int, int, int, int, int, int]:
        number, size = waiting[queue][0]
        begin = start[queue]
        start[queue] += tokens
        credit[queue] -= tokens
        if start[queue] == size:
            waiting[queue].popleft()
            start[queue] = 0
        return queue, number, begin, tokens, sequence, offset

    while left:
        room = size_now = min(length, left)
        credit = [c + size_now * s for c, s in zip(credit, shares, strict=True)]
        for turn in range(len(queues)):
            queue = (sequence + turn) % len(queues)
            while room and waiting[queue]:
                rest = waiting[queue][0][1] - start[queue]
                tokens = min(rest, int(credit[queue]))
                if tokens < min(PIECE, rest):
                    break                       # waits with its credit for a later sequence
                if rest - tokens < PIECE:
                    tokens = rest               # rather owes a few tokens than leaves a crumb
                tokens = min(tokens, room)
                yield serve(queue, tokens, size_now - room)
                room -= tokens
        while room:                             # those that are owed most fill the sequence up
            queue = max((q for q in range(len(queues)) if waiting[q]), key=credit.__getitem__)
            tokens = min(room, waiting[queue][0][1] - start[queue], max(PIECE, int(credit[queue])))
            yield serve(queue, tokens, size_now - room)
            room -= tokens
        left -= size_now
        sequence += 1


def _queue(column: str, own: list[str]) -> Column:
    """Number of a source's queue: 0 for those that share one."""
    numbers = F.lit(0)
    for number, source in enumerate(own, 1):
        numbers = F.when(F.col(column) == source, number).otherwise(numbers)
    return numbers


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1, length: int = LENGTH) -> DataFrame:
    """Pack all ``docs`` (doc_id, text, source) into sequences of ``length`` tokens; only the last may be shorter.

    ``tokenizer`` is the path of a tokenizers file; ``end`` follows each document. Sources hold the
    same share of every sequence as of the corpus, give or take one piece; a source with less than
    one percent shares a queue with others like it. A NULL or empty text is its end mark only. A NULL
    source, like an empty or absent one, is one source. Repeated rows are packed each. Other columns
    are not read.

    Returns one row per piece: doc_id, source, start (the document's tokens before it), length,
    doc_tokens, sequence_id, offset (within the sequence) and ids (little-endian 32-bit).
    """
    scratch = Scratch(docs.sparkSession)
    coded = scratch.store(tokenize(docs, tokenizer, end), "tokens")
    parts = scratch.store(coded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")), "token-counts")
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    large = sorted(((r["tokens"], r["source"]) for r in sources.filter(F.col("tokens") >= OWN_QUEUE * total).collect()))
    shares = Shares((total - sum(t for t, _ in large), *(t for t, _ in large)), BLOCK * length)
    own = [source for _, source in large]

    # Where the documents of a source in one task begin within their queue.
    parts = parts.withColumn("queue", _queue("source", own))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("queue", "part").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    of_part = parts.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens")).select(
        "queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    first = scratch.store(parts.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
                          .join(of_part, ["queue", "part"])
                          .select("source", "part", "queue", (F.col("first") + F.col("inside")).alias("first")), "token-starts")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, placed = [], []
            columns = [batch.column(c).to_pylist() for c in ("queue", "position", "doc_tokens")]
            for row, (queue, position, size) in enumerate(zip(*columns, strict=True)):
                for block, begin, stop in shares.cut(queue, position, size):
                    rows.append(row)
                    placed.append((block, position + begin, begin, stop - begin))
            block, position, begin, size = np.array(placed, np.int64).reshape(-1, 4).T
            some, ids = batch.take(pa.array(rows, pa.int64())), batch.column("ids")
            slices = [ids[r].as_buffer()[4 * b:4 * (b + n)] for r, b, n in zip(rows, begin.tolist(), size.tolist(), strict=True)]
            yield pa.record_batch([pa.array(block), some.column("queue"), pa.array(position), some.column("doc_id"), some.column("source"),
                                   pa.array(begin), some.column("doc_tokens"), pa.array([s.to_pybytes() for s in slices], pa.binary())],
                                  ["block", "queue", "position", "doc_id", "source", "start", "doc_tokens", "ids"])

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        block = key[0].as_py()
        table = table.sort_by([("queue", "ascending"), ("position", "ascending")]).combine_chunks()
        queue, size = table["queue"].to_numpy(), pc.binary_length(table["ids"]).to_numpy() // 4
        edges = np.searchsorted(queue, np.arange(len(shares.tokens) + 1))
        queues = [size[a:b].tolist() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        credit = [shares.credit(q, block) for q in range(len(queues))]
        pieces = np.array(list(fill(queues, credit, length)), np.int64)
        row, begin, tokens = edges[pieces[:, 0]] + pieces[:, 1], pieces[:, 2], pieces[:, 3]
        some, ids = table.take(pa.array(row)), table["ids"].chunk(0)
        cut = [ids[r].as_buffer()[4 * b:4 * (b + n)].to_pybytes()
               for r, b, n in zip(row.tolist(), begin.tolist(), tokens.tolist(), strict=True)]
        return pa.table([some["doc_id"], some["source"], pa.array(some["start"].to_numpy() + begin), pa.array(tokens),
                         some["doc_tokens"], pa.array(pieces[:, 4] + block * BLOCK), pa.array(pieces[:, 5]), pa.array(cut, pa.binary())],
                        ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    dealt = coded.join(first, ["source", "part"]).select(
        "queue", (F.col("first") + F.col("position")).alias("position"), "doc_id", "source", "doc_tokens", "ids")
    return dealt.mapInArrow(deal, "block long, queue int, position long, doc_id long, source string, start long, "
                                  "doc_tokens long, ids binary").groupBy("block").applyInArrow(
        pack, "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def training_sequences(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Whole sequences of packed pieces: sequence_id, tokens and ids, filled up with zeros to ``length`` ids.

    A sequence whose tokens are a power of two stays as short as it is.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    ids = F.aggregate("pieces", F.lit(b""), lambda whole, piece: F.concat(whole, piece["ids"]))
    full = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(length)
    return joined.select("sequence_id", "tokens", F.rpad(ids, (4 * full).cast("int"), F.lit(b"\0")).alias("ids"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

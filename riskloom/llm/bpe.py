"""Byte-level BPE encoding and decoding of whole corpora.

A text longer than a chunk is cut into overlapping chunks that separate tasks pre-tokenise and
encode. Two neighbouring chunks agree from the first pre-token boundary that both find in their
overlap; the later chunk's tokens before that boundary are discarded, and the rest joined in order.
The result equals encoding the whole text at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pre-token pattern of the 50k byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
LOOKAHEAD = 16   # characters before a cut whose boundaries the cut could have changed

WORD_END = regex.compile(r"\S(?=\s)")

CHUNKS = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("cut", pa.int64()),
                    ("reached", pa.int64()), ("text", pa.string())])
ENCODED = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("takeover", pa.int64()),
                     ("places", pa.list_(pa.int64())), ("before", pa.list_(pa.int64())), ("ids", pa.binary())])


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


class Codec:
    """An encoder built once in each Python worker from broadcast ranks."""

    _made: dict[int, Codec] = {}

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)

    @classmethod
    def of(cls, shared, pattern: str) -> Codec:
        key = hash((id(shared), pattern))
        if key not in cls._made:
            cls._made = {key: cls(shared.value, pattern)}
        return cls._made[key]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


def split_text(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, int, int, str]]:
    """Yield (start, next start, end of the previous chunk, chunk text with its overlap).

    The overlap is widened until a word in it ends before white space: every scan has a boundary
    there, wherever it began, so neighbouring chunks always meet.
    """
    start = reached = 0
    while True:
        cut = start + chunk
        met = WORD_END.search(text, cut + 1) if cut + overlap < len(text) else None
        end = max(cut + overlap, met.end() + 2 * LOOKAHEAD) if met else len(text)
        if end >= len(text):
            yield start, len(text), reached, text[start:]
            return
        yield start, cut, reached, text[start:end]
        start, reached = cut, end


def encode_chunk(codec: Codec, start: int, cut: int, reached: int,
                 text: str) -> tuple[np.ndarray, int, list[int], list[int]]:
    """Encode one chunk up to where the next takes over.

    Returns the ids, the character where the next chunk takes over, and for each boundary that the
    previous chunk could hand over at, its character and the number of ids before it.
    """
    ahead, takeover = cut - start, len(text)
    boundaries = [m.start() for m in codec.pattern.finditer(text)]
    if ahead < len(text):
        theirs = {ahead + m.start() for m in codec.pattern.finditer(text[ahead:])}
        takeover = next(b for b in boundaries if ahead <= b <= len(text) - LOOKAHEAD and b in theirs)
    head = [b for b in boundaries if start + b <= reached and b < takeover]
    parts, before, count = [], [], 0
    for b, following in zip(head, [*head[1:], None], strict=True):
        before.append(count)
        if following is not None:
            parts.append(codec.encode(text[b:following]))
            count += len(parts[-1])
    parts.append(codec.encode(text[head[-1] if head else 0:takeover]))
    return np.concatenate(parts), start + takeover, [start + b for b in head], before


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN,
                     chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) without special tokens.

    Returns doc_id, n_tokens and ``ids`` (little-endian unsigned 32-bit integers). A NULL text is
    empty and has no tokens; a NULL doc_id is kept; repeated rows give repeated results. Other
    columns of ``docs`` are not read. ``pattern`` must start a new pre-token where white space
    follows a word, as all byte-level BPE patterns do.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long_text = F.length("text") > chunk + overlap

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks, pattern)
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                some = batch.slice(part, 512)
                ids = [codec.encode(text) for text in some.column("text").to_pylist()]
                yield pa.record_batch([some.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                                       pa.array([x.tobytes() for x in ids], pa.binary())],
                                      ["doc_id", "n_tokens", "ids"])

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "key", "text")), strict=True):
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": doc, "key": key, "start": s, "cut": c, "reached": r, "text": t}
                     for s, c, r, t in split_text(text, chunk, overlap)], CHUNKS)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks, pattern)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                ids, takeover, places, before = encode_chunk(codec, row["start"], row["cut"], row["reached"], row["text"])
                out.append({"doc_id": row["doc_id"], "key": row["key"], "start": row["start"], "takeover": takeover,
                            "places": places, "before": before, "ids": ids.tobytes()})
            yield pa.RecordBatch.from_pylist(out, ENCODED)

    whole = rows.filter(~long_text).mapInArrow(encode_whole, "doc_id long, n_tokens long, ids binary")
    chunks = (rows.filter(long_text).withColumn("key", F.xxhash64("text", F.length("text")))
              .mapInArrow(cut_up, "doc_id long, key long, start long, cut long, reached long, text string"))
    encoded = chunks.repartition("doc_id", "key", "start").mapInArrow(
        encode_chunks, "doc_id long, key long, start long, takeover long, places array<long>, "
                       "before array<long>, ids binary")
    stitched = (encoded.repartition("doc_id", "key").sortWithinPartitions("doc_id", "key", "start")
                .mapInArrow(stitch, "doc_id long, n_tokens long, ids binary"))
    return whole.unionByName(stitched)


def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the chunks of each text, which arrive in order.

    Repeated rows of one document arrive as repeated chunks; the text is joined once and given back
    as often as its first chunk came.
    """
    current, copies, takeover, last, parts = None, 0, 0, -1, []

    def joined() -> pa.RecordBatch:
        ids = b"".join(parts)
        return pa.record_batch([pa.array([current[0]] * copies, pa.int64()),
                                pa.array([len(ids) // 4] * copies, pa.int64()),
                                pa.array([ids] * copies, pa.binary())], ["doc_id", "n_tokens", "ids"])

    for batch in batches:
        for row in batch.to_pylist():
            if (key := (row["doc_id"], row["key"])) != current:
                if current is not None:
                    yield joined()
                current, copies, takeover, last, parts = key, 0, 0, -1, []
            copies += row["start"] == 0
            if row["start"] == last:
                continue
            last = row["start"]
            if row["takeover"] > takeover:   # else one long pre-token runs past the whole chunk
                parts.append(row["ids"][4 * row["before"][row["places"].index(takeover)]:])
                takeover = row["takeover"]
    if current is not None:
        yield joined()


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``; NULL ids decode to no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks, PATTERN)
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                some = batch.slice(part, 512)
                texts = [codec.decode(np.frombuffer(ids or b"", "<u4")) for ids in some.column("ids").to_pylist()]
                yield pa.record_batch([*some.columns, pa.array(texts, pa.binary())], [*some.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, T.StructType([*kept.schema, T.StructField("decoded", T.BinaryType())]))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode all documents; the digests prove ids and recovered bytes."""
    coded = decode_documents(encode_documents(docs, ranks_path), ranks_path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Clustering, packing and hard negatives against plain versions of the same definitions."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm import centroids, negatives, packing

VECTORS = "vec_id long, embedding array<float>, label int, rank string"
TOKENIZER = "word_bpe_49k.json"


def plain_clusters(rows, k, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([p for _, p in kept])
    lot = sorted(range(len(kept)), key=lambda n: (hashlib.sha256(f"1:{kept[n][0]}".encode()).hexdigest(), kept[n][1]))
    centres = points[lot[:k]].copy()

    def nearest():
        distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        cluster, _ = nearest()
        for c in set(cluster.tolist()):
            centres[c] = [int(s) // int((cluster == c).sum()) for s in points[cluster == c].sum(axis=0)]
    cluster, distance = nearest()
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(kept, cluster, distance, strict=True))


@pytest.fixture(scope="module")
def vector_rows():
    """Vectors on a coarse grid, so that many distances and scores tie, and odd rows among them."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 4], int(rng.integers(0, 4)), "r") for i in range(700)]
    odd = [(900, None, 1, "r"), (901, [1.0] * 7, 1, None), (902, [float("nan"), *[1.0] * 7], 2, "r"), (903, [None, *[1.0] * 7], 2, "r"),
           (904, [float("inf"), *[1.0] * 7], 2, "r"), (905, [0.0] * 8, None, "r"), (906, [], 0, "r")]
    return rows + odd + rows[:3]


@pytest.mark.parametrize(("k", "rounds"), [(16, 3), (40, 5), (1, 2)])
def test_clusters_equal_a_search_through_all_centroids(spark, vector_rows, k, rounds):
    found = centroids.cluster_vectors(spark.createDataFrame(vector_rows, VECTORS), k, rounds, 8, 4)
    assert sorted(map(tuple, found.collect())) == plain_clusters(vector_rows, k, rounds, 8, 4)


def test_few_vectors_and_none(spark, vector_rows):
    few = [(None, [0.5] * 8, 1, "r"), *vector_rows[:2]]
    found = centroids.cluster_vectors(spark.createDataFrame(few, VECTORS), 16, 3, 8, 4).collect()
    assert sorted(r["distance"] for r in found) == [0, 0, 0] and len({r["cluster"] for r in found}) == 3
    empty = spark.createDataFrame([], VECTORS)
    assert centroids.cluster_vectors(empty).count() == 0
    assert negatives.hard_negatives(empty, empty["vec_id"] > 0).count() == 0


def test_bounded_search_looks_at_few_centroids(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (64, 8))
    points = centres[rng.integers(0, 64, 5000)] + rng.integers(-20, 20, (5000, 8))
    search = centroids.Search(centres)
    found = search.update(points, search.start(len(points)))
    assert (found.cluster == ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()
    computed = []
    real = centroids.squared
    monkeypatch.setattr(centroids, "squared", lambda a, b: computed.append(len(a)) or real(a, b))
    again = centroids.Search(centres, np.full(64, 0.5))
    computed.clear()
    again.update(points, found)
    assert sum(computed) < len(points) / 10


def plain_negatives(rows, every, positives, count, low, high, scale):
    kept = {i: (label, [math.floor(scale * x) for x in v]) for i, v, label, _ in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in (i for i in kept if i % every == 0):
        label, vector = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for i, (other, v) in kept.items()
                        if i != anchor and len(v) == len(vector))
        for score, positive in [(-s, i) for s, i, other in scored if other == label][:positives]:
            best = [(-s, i) for s, i, other in scored if other != label and low * score <= -100 * s <= high * score][:count]
            out += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_sort(spark, vector_rows, monkeypatch):
    df = spark.createDataFrame(vector_rows, VECTORS)
    want = plain_negatives(vector_rows, 10, 5, 3, 50, 95, 16)
    assert len(want) > 300
    found = negatives.hard_negatives(df, df["vec_id"] % 10 == 0, scale=16)
    assert sorted(map(tuple, found.collect())) == want
    for name, size in (("ANCHORS", 20), ("ROWS", 150), ("TILE", 1000)):
        monkeypatch.setattr(negatives, name, size)
    found = negatives.hard_negatives(df, df["vec_id"] % 10 == 0, scale=16)
    assert sorted(map(tuple, found.collect())) == want


def test_scores_from_residues_are_exact():
    rng = np.random.default_rng(2)
    for reach in (3, 300, 40_000, 1 << 20):
        a, b = rng.integers(-reach, reach, (30, 130)), rng.integers(-reach, reach, (50, 130))
        assert (negatives.exact_scores(a, b) == a @ b.T).all()
    with pytest.raises(OverflowError):
        negatives.exact_scores(np.full((1, 64), 1 << 26), np.full((1, 64), 1 << 26))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@functools.cache
def plain_tokenizer(path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(path, text):
    return [*plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1]


def check_packing(pieces, docs, path, length):
    """Every id of every document lies in one piece, and the pieces fill the sequences without a gap."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text in docs:
        ids = []
        for p in sorted(by_doc.pop(doc_id), key=lambda p: p["start"]):
            assert p["start"] == len(ids) and len(p["ids"]) == 4 * p["length"]
            ids += np.frombuffer(p["ids"], "<u4").tolist()
        assert ids == plain_ids(path, text) and len(ids) == p["doc_tokens"]
    assert not by_doc
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for number, inside in by_sequence.items():
        at = 0
        for p in sorted(inside, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == length or at < length and number == len(by_sequence) - 1
    return by_sequence


def test_packing_keeps_every_token_and_the_mixture(spark, words, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 4)
    rng = random.Random(4)
    docs = [(i, " ".join(words(rng.choice([3, 40, 200, 900]))), "abbccc"[i % 6]) for i in range(300)]
    docs += [(300, None, "a"), (301, "", None), (302, "Ünï <|endoftext|> é  x\x85y\t́z", "tiny"), (303, "   \n ", "tiny")]
    docs += [(304, "It's \"fine\", isn't.'s it? x'll,'re a.b's--c 3.5% don''t [#tag]'d e.g.'ve", "tiny")]
    df = spark.createDataFrame([(*d, "0", 1) for d in docs], "doc_id long, text string, source string, start string, length int")
    found = packing.pack_documents(df, tokenizer, length=256).collect()
    sequences = check_packing(found, [d[:2] for d in docs], tokenizer, 256)
    total = sum(p["length"] for p in found)
    for source in "abc":
        share = sum(p["length"] for p in found if p["source"] == source) / total
        placed = 0
        for number in range(len(sequences) - 1):
            placed += sum(p["length"] for p in sequences[number] if p["source"] == source)
            assert abs(placed - 256 * (number + 1) * share) <= 2 * packing.PIECE + 3
    whole = packing.training_sequences(packing.pack_documents(df, tokenizer, length=256), 256).collect()
    assert len(whole) == len(sequences)
    assert all(len(s["ids"]) == 4 * (s["tokens"] if s["tokens"].bit_count() == 1 else 256) for s in whole)


def test_packing_odd_tables(spark, odd_docs, tokenizer):
    found = packing.piece_digests(packing.pack_documents(odd_docs, tokenizer))
    assert found.agg({"length": "sum"}).first()[0] == sum(len(plain_ids(tokenizer, r["text"])) for r in odd_docs.collect())
    assert packing.pack_documents(odd_docs.limit(0), tokenizer).count() == 0
    bare = packing.pack_documents(odd_docs.select("doc_id", "text"), tokenizer)
    assert bare.agg({"length": "sum"}).first()[0] == found.agg({"length": "sum"}).first()[0]


def test_shares_are_dealt_whole():
    shares = packing.Shares((1, 700, 5_000, 20_001), 1000)
    for queue, tokens in enumerate(shares.tokens):
        counts = [shares.before(queue, b + 1) - shares.before(queue, b) for b in range(shares.blocks)]
        assert min(counts) >= 0 and sum(counts) == tokens
        cut = [c for position in range(0, tokens, 97) for c in shares.cut(queue, position, min(97, tokens - position))]
        assert [sum(e - s for b, s, e in cut if b == block) for block in range(shares.blocks)] == counts

"""Hard negatives for contrastive training, by exact integer scores.

Scores are inner products of whole-number vectors. They are computed in a residue number system: both
matrices are taken modulo several small primes, multiplied in 32-bit floating point, where every sum
stays exact, and the signed scores follow from the residues by the Chinese remainder theorem. Anchors
meet rows in blocks; a pair of blocks is one task and returns only the few best rows of each anchor.
First each anchor finds its positives among rows of its own label, then, for each positive, the best
rows of other labels whose score lies in a window below the positive's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.integers import is_finite, whole
from riskloom.llm.texts import Scratch

PRIMES = (1021, 1019, 1013, 1009, 997)   # sums of 64 products of their residues are exact in 32-bit floats
ANCHORS, ROWS = 4096, 8192               # vectors of a block
TILE = 1 << 22                           # scores held at once


def residue_product(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    """``a @ b.T`` modulo ``prime``, multiplied in float32."""
    half = prime // 2
    left, right = (((x + half) % prime - half).astype(np.float32) for x in (a, b))
    width = (1 << 24) // half ** 2
    total = np.zeros((len(a), len(b)), np.int64)
    for k in range(0, a.shape[1], width):
        total += (left[:, k:k + width] @ right[:, k:k + width].T).astype(np.int64)
    return total % prime


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices."""
    longest = [np.sqrt(np.einsum("ij,ij->i", x.astype(float), x.astype(float)).max(initial=0)) for x in (a, b)]
    bound = int(longest[0] * longest[1] * (1 + 1e-9)) + 1
    scores, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        if product > 2 * bound:
            break
        step = (residue_product(a, b, prime) - scores) * pow(product, -1, prime) % prime
        scores += product * step
        product *= prime
    if product <= 2 * bound:
        raise OverflowError(f"scores up to {bound} need more primes")
    scores[scores > product // 2] -= product
    return scores


def _vectors(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return np.asarray(values.flatten(), np.int64).reshape(len(values), -1)


def _tiles(anchors: pa.Table, rows: pa.Table):
    """Scores of a few anchors at a time against all rows, which are sorted by id."""
    rows = rows.sort_by("vec_id")
    size = max(1, TILE // max(1, rows.num_rows))
    right = _vectors(rows, "vector")
    for begin in range(0, anchors.num_rows, size):
        some = anchors.slice(begin, size)
        yield some, rows, exact_scores(_vectors(some, "vector"), right)


def _in_blocks(anchors: DataFrame, rows: DataFrame, by: list[str], scratch: Scratch, run, schema: str) -> DataFrame:
    """Apply ``run`` to every block of anchors with every block of rows that agrees with it in ``by``."""
    sizes = scratch.store(
        anchors.groupBy(*by).agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("anchor_blocks")).join(
            rows.groupBy(*by).agg(F.ceil(F.count("*") / ROWS).cast("int").alias("row_blocks")), by), "block-sizes")

    def placed(side: DataFrame, own: str, other: str):
        number = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        side = side.toDF(*side.columns)   # both sides may come from one table
        return (side.join(sizes, by).withColumn(f"{own}_block", number).withColumn(f"{other}_block", every)
                .drop("anchor_blocks", "row_blocks").groupBy(*by, "anchor_block", "row_block"))

    return placed(anchors, "anchor", "row").cogroup(placed(rows, "row", "anchor")).applyInArrow(run, schema)


def _best(df: DataFrame, by: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), vec_id)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _positives(count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        for some, others, scores in _tiles(anchors, rows):
            own, ids = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            order = scores * len(ids) + np.arange(len(ids))[::-1]            # distinct: ties go to the smaller id
            order[own[:, None] == ids] = np.iinfo(np.int64).min
            kept = min(count, len(ids))
            top = np.argpartition(order, len(ids) - kept, axis=1)[:, len(ids) - kept:]
            anchor, row = np.repeat(np.arange(len(own)), kept), top.ravel()
            other = own[anchor] != ids[row]
            found.append(np.stack([own[anchor], ids[row], scores[anchor, row]], axis=1)[other])
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found).T.copy())))

    return run


def _negatives(count: int, low: int, high: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 5), np.int64)]
        for some, others, scores in _tiles(anchors, rows):
            own, ids = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            lists = some["positives"].combine_chunks()
            of = np.repeat(np.arange(len(own)), np.diff(lists.offsets.to_numpy()))
            positive, wanted = (np.asarray(lists.flatten().field(f), np.int64) for f in ("positive_id", "positive_score"))
            least, most = -(-low * wanted // 100), high * wanted // 100
            apart = _numbers(some["label"], others["label"])
            lowest, highest = np.full(len(own), np.iinfo(np.int64).max), np.full(len(own), np.iinfo(np.int64).min)
            np.minimum.at(lowest, of, least)
            np.maximum.at(highest, of, most)
            anchor, row = np.nonzero((scores >= lowest[:, None]) & (scores <= highest[:, None]) & apart)
            score = scores[anchor, row]
            order = np.lexsort((row, -score, anchor))                         # rows are in order of their ids
            anchor, row, score = anchor[order], row[order], score[order]
            edges = np.searchsorted(anchor, np.arange(len(own) + 1))
            for i, (a, top, bottom) in enumerate(zip(of.tolist(), most.tolist(), least.tolist(), strict=True)):
                mine = -score[edges[a]:edges[a + 1]]
                begin = int(np.searchsorted(mine, -top))
                end = min(begin + count, int(np.searchsorted(mine, -bottom, side="right")))
                at = np.arange(begin, end) + edges[a]
                if len(at):
                    fixed = np.array([own[a], positive[i], wanted[i]])
                    found.append(np.column_stack([np.tile(fixed, (len(at), 1)), ids[row[at]], score[at]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"),
                                 np.concatenate(found).T.copy())))

    return run


def _numbers(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Whether labels of anchors and rows differ."""
    _, number = np.unique(np.concatenate([left.to_numpy(), right.to_numpy()]), return_inverse=True)
    return number[:len(left), None] != number[None, len(left):]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives from ``vectors`` (vec_id, embedding, label) for the rows that ``is_anchor`` picks.

    Scores are inner products of ``floor(scale * x)``; a higher score comes first, then a smaller
    vec_id. An anchor's positives are its first ``positives`` other rows of its label; each gets the
    first ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of it. Rows
    without a vec_id, label or vector, or with a NULL, NaN or infinite component, take no part. Rows
    that repeat a vec_id count as one, the least by label and vector. Vectors of different lengths
    have no score. Other columns are not read.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    scratch = Scratch(vectors.sparkSession)
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
    one = (usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
           .select("vec_id", "row.label", "row.embedding"))
    rows = scratch.store(one.select("vec_id", "label", F.size("embedding").alias("size"), whole("embedding", scale).alias("vector"),
                                    is_anchor.alias("is_anchor")), "scored-vectors")
    anchors, rows = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    near = _best(_in_blocks(anchors, rows, ["size", "label"], scratch, _positives(positives),
                            "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    told = scratch.store(anchors.join(lists, "vec_id"), "anchors")
    found = _in_blocks(told, rows, ["size"], scratch, _negatives(negatives, low, high),
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

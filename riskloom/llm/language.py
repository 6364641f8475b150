"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities (hash buckets × languages), small enough to broadcast
at any corpus size. Texts are scored in NumPy batches: every character n-gram looks up its row, and
rows are summed for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.texts import utf8_slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
TRAIN_DOCUMENTS = 20_000   # bound on the labelled documents a model is fitted on
UNKNOWN = "und"

_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x20000):
        if (char := chr(code)).isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    table[0x20000:0x32000] = np.arange(0x20000, 0x32000)   # ideographs have no case
    return table


_TABLE: list[np.ndarray] = []


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashed n-grams of UTF-8 texts that lie back to back.

    Returns the character offset of each text, whether it has letters, and for each order an array
    with one bucket per character. Non-letters count as one separator symbol; texts are parted by
    their bounds, so the n-grams that would run over an end use separators instead.
    """
    if not _TABLE:
        _TABLE.append(_letters())
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = _TABLE[0][np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    counts = np.concatenate([[0], np.cumsum(codes != 0)])
    has_letters = counts[starts[1:]] > counts[starts[:-1]]
    hashed, grams = np.zeros(len(codes), np.uint32), []
    left = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))   # characters before it in its text
    for order, factor in zip(ORDERS, _FACTORS, strict=True):
        back = np.zeros_like(codes)
        back[order - 1:] = codes[:len(codes) - order + 1]
        back[left < order - 1] = 0
        hashed = (hashed + back + np.uint32(order)) * factor
        grams.append((hashed ^ (hashed >> np.uint32(15))) & np.uint32(BUCKETS - 1))
    return starts, has_letters, grams


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray     # per language
    log_likelihood: np.ndarray   # BUCKETS × languages, for each order stacked below the last

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Best language and its posterior for each text; ``und`` and 0 without letters."""
        starts, has_letters, grams = ngrams(data, offsets)
        totals = np.tile(self.log_prior, (len(starts) - 1, 1))
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            for k, buckets in enumerate(grams):
                rows = self.log_likelihood[k * BUCKETS:(k + 1) * BUCKETS][buckets]
                totals[filled] += np.add.reduceat(rows, starts[:-1][filled], axis=0, dtype=np.float64)
        best = totals.argmax(axis=1)
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letters, strict=True)]
        return names, np.where(has_letters, posterior, 0.0)


def fit(labelled: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> LanguageModel:
    """Fit on ``labelled`` (text, lang), rows without a language left out.

    With more rows than ``max_documents``, a sample of about that size is drawn by a hash of the
    text, so that equal inputs give equal models. Whole texts are counted in the tasks; the driver
    gets one count for each language and bucket. Without any labelled row the model knows no language
    and answers ``und``.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    documents = labelled.filter(F.col("lang").isNotNull()).select("lang").count()
    if documents == 0:
        return LanguageModel([UNKNOWN], np.zeros(1), np.zeros((len(ORDERS) * BUCKETS, 1), np.float32))
    if documents > max_documents:
        share = int(max_documents / documents * 1_000_000)
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist())
            for first, end, data, offsets in utf8_slices(batch, "text"):
                starts, _, grams = ngrams(data, offsets)
                langs = np.repeat(names[first:end], np.diff(starts))
                for lang in np.unique(names[first:end]):
                    total = sums.setdefault(str(lang), np.zeros(len(ORDERS) * BUCKETS, np.int64))
                    for k, buckets in enumerate(grams):
                        total[k * BUCKETS:(k + 1) * BUCKETS] += np.bincount(buckets[langs == lang], minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()),
                                   pa.array(total[used], pa.int64())], ["lang", "bucket", "n"])

    counts = (rows.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    priors = dict(labelled.filter(F.col("lang").isNotNull()).groupBy("lang").count().collect())
    languages = sorted(counts["lang"].unique()) or sorted(priors)
    matrix = np.full((len(ORDERS) * BUCKETS, len(languages)), 0.1)
    matrix[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    stacked = matrix.reshape(len(ORDERS), BUCKETS, -1)
    likelihood = np.log(stacked / stacked.sum(axis=1, keepdims=True)).reshape(matrix.shape)
    prior = np.array([priors[x] for x in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), likelihood.astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (posterior, 0 to 1) to ``docs``, read from ``text`` alone.

    A NULL text or one without letters gets ``und`` and 0. Columns of ``docs`` are kept; earlier
    ``lang_pred`` and ``score`` columns are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, _, data, offsets in utf8_slices(batch, "text"):
                some, score = shared.value.score(data, offsets)
                names += some
                scores.append(score)
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()),
                                   pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())],
                                  [*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(label, schema)


def held_out() -> Column:
    """Whether a document is left out of fitting: a fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Fit on all but the held-out fifth of ``docs`` and label every document."""
    model = fit(docs.filter(~held_out()))
    narrow = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict(narrow, model).select("doc_id", "held_out", "lang_pred", "score")

"""Corpus cleaning pipeline: each stage works on the documents that the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, language
from riskloom.llm.decontaminate import find_leaks
from riskloom.llm.jobs import ranks_path
from riskloom.llm.neardup import near_duplicates
from riskloom.llm.substrings import remove_repeats
from riskloom.llm.texts import Scratch, stored
from riskloom.sources.tables import load

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Label documents without a language, and drop those without letters, for which none can be told."""
    labelled = language.predict(docs, language.fit(docs)).filter("score > 0")
    told = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return labelled.withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies."""
    scratch = Scratch(spark)
    kept = stored(near_duplicates(docs, scratch=scratch).filter("kept").select("doc_id").distinct(), "kept")
    scratch.drop()
    return docs.filter("doc_id is null").unionByName(docs.join(kept, "doc_id", "left_semi").select(*docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that also stand in an earlier document; drop documents with nothing else in them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(F.lit(True).alias("present"), *others)   # keeps their names apart from those of the operator
    cut = remove_repeats(docs.select("doc_id", "text", row.alias("row")), whole_characters=True)
    changed = F.col("n_removed") > 0
    columns = {"doc_id": F.col("doc_id"), "text": F.when(changed, F.decode("kept", "UTF-8")).otherwise(F.col("text")),
               **{c: F.col("row")[c] for c in others}}
    if "n_chars" in others:
        columns["n_chars"] = F.when(changed, F.char_length(columns["text"]).cast(dict(docs.dtypes)["n_chars"])).otherwise(columns["n_chars"])
    kept = cut.filter(~changed | (F.trim(columns["text"]) != ""))
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(find_leaks(docs, load(spark, root, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document, decoded again to prove the round trip."""
    return bpe.round_trip_digests(docs, ranks_path())


STAGES: list[tuple[str, Stage]] = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-substring removal", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each stage's result written and read again."""
    docs = load(spark, sf_dir, "documents")
    for _, run_stage in STAGES:
        docs = stored(run_stage(spark, docs, sf_dir), "pipeline")
    return docs

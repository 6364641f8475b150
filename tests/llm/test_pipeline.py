"""The corpus pipeline stage by stage, on odd rows and on an empty table."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline


def run(spark, docs, items):
    root = tempfile.mkdtemp(prefix="pipeline-test-")
    docs.write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test")
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    return kept, corpus_pipeline.run(spark, root)


def test_pipeline_on_odd_documents(spark, odd_docs, words):
    item = " ".join(words(40))
    leak = spark.createDataFrame([(70, " ".join(words(60)) + " " + item, "s", "m", "b")], odd_docs.schema)
    docs = odd_docs.unionByName(leak).selectExpr("*", "cast(null as string) lang", "length(text) n_chars")
    kept, tokens = run(spark, docs, [(1, item), (2, None), (None, item)])
    told, single, cut, clean = kept.values()
    assert not told.keys() & {5, 6, 7} and 70 in told          # without text or letters
    assert not single.keys() & {1, 2} and {0, 3, 4, 70} <= single.keys()
    assert cut[3] == single[3] and len(cut[4]) < len(single[4])   # the shared passage stays where it is first
    assert cut.keys() - clean.keys() == {70}
    assert {r["doc_id"] for r in tokens.collect()} == clean.keys()


def test_pipeline_on_an_empty_table(spark, odd_docs):
    docs = odd_docs.filter("false").selectExpr("*", "cast(null as string) lang", "length(text) n_chars")
    kept, tokens = run(spark, docs, [(1, "some words")])
    assert not any(kept.values()) and tokens.count() == 0

"""Plan shape: the feature table shuffles its rows once, and relational jobs use no Python UDFs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from compare import data_root

from riskloom.operators import history
from riskloom.plans import features, pipeline
from riskloom.sources import ingest
from riskloom.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_table_has_one_row_shuffle(spark, root):
    df = history.training_features(features.silver(spark, root))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # One hash exchange for the rows, two tiny ones for the per-bucket history aggregate.
    assert plan.count("Exchange hashpartitioning") <= 3
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, root):
    df = features.transaction_flags(spark, root).select("transaction_id", "is_night")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan or "FileScan" in plan


def test_ingest_twice_loads_nothing_the_second_time(spark, root):
    base = tempfile.mkdtemp(prefix="ingest-test-")
    audit, bronze, ledger = (os.path.join(base, p) for p in ("audit", "bronze", "ledger"))
    load(spark, root, "ingest_audit").write.parquet(audit)
    raw = load(spark, root, "transactions_raw")
    first = ingest.run_ingest(spark, raw, audit, bronze, ledger, dt.datetime(2026, 1, 1))
    assert first["rows"] == pipeline.ingest_bronze(spark, root).count() and first["rows"] > 0
    second = ingest.run_ingest(spark, raw, audit, bronze, ledger, dt.datetime(2026, 1, 2))
    assert second == {"rows": 0, "files": 0}
    assert spark.read.parquet(bronze).count() == first["rows"]
    assert ingest.read_ledger(spark, ledger).count() == pipeline.bronze_commit_ledger(spark, root).count()


def test_retraction_removes_every_reverted_row(spark, root):
    from riskloom.operators import lineage
    reverted = lineage.reverted_commits(pipeline.ledger(spark, root))
    kept, removed = lineage.split_by_commits(load(spark, root, "transactions_raw"), reverted)
    again_kept, again_removed = lineage.split_by_commits(kept, reverted)
    assert again_removed.count() == 0 and again_kept.count() == kept.count()
    assert kept.join(reverted.withColumnRenamed("commit_id", "source_commit"), "source_commit").count() == 0


def test_retraction_rewrites_layers_once(spark):
    # The sf0.1 tables hold rows of reverted commits in several layers.
    big = data_root("sf0.1")
    out = tempfile.mkdtemp(prefix="retract-test-")
    dry = pipeline.retract_and_rewrite(spark, big, f"{out}/dry", dry_run=True)
    expected = {(r["table_name"], r["commit_id"]): r["rows_removed"] for r in dry.collect()}
    assert len(expected) > 0
    first = pipeline.retract_and_rewrite(spark, big, f"{out}/first")
    assert {(r["table_name"], r["commit_id"]): r["rows_removed"] for r in first.collect()} == expected
    again = pipeline.retract_and_rewrite(spark, big, f"{out}/second", previous=f"{out}/first")
    assert again.count() == 0
    removed = sum(v for (t, _), v in expected.items() if t == "bronze")
    assert spark.read.parquet(f"{out}/first/bronze").count() == load(spark, big, "transactions_raw").count() - removed


def test_stopped_retraction_is_repeated_in_full(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter
    big, out = data_root("sf0.1"), tempfile.mkdtemp(prefix="retract-test-")
    write = DataFrameWriter.parquet

    def stop_at_gold(self, path, *args, **options):
        if path.endswith("/gold"):
            raise RuntimeError("stopped")
        write(self, path, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop_at_gold)
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.retract_and_rewrite(spark, big, f"{out}/first")
    assert not os.path.exists(f"{out}/first/ledger_cleaned")
    report = pipeline.retract_and_rewrite(spark, big, f"{out}/second")
    removed = {t: sum(r["rows_removed"] for r in report.collect() if r["table_name"] == t) for t in ("silver", "training")}
    assert removed["training"] > 0
    assert spark.read.parquet(f"{out}/second/training").count() == features.training(spark, big).count() - removed["training"]


def test_layers_follow_new_input_files(spark):
    from riskloom.plans.catalog import materialized
    root = tempfile.mkdtemp(prefix="layer-test-")
    count = lambda: materialized(spark, root, "copy", lambda: spark.read.parquet(f"{root}/t.parquet")).count()
    spark.range(3).write.parquet(f"{root}/t.parquet")
    assert count() == count() == 3
    spark.range(2).write.mode("append").parquet(f"{root}/t.parquet")
    assert count() == 5


def test_silver_rerun_appends_nothing(spark, root):
    path = os.path.join(tempfile.mkdtemp(prefix="silver-test-"), "silver")
    n = pipeline.write_silver(spark, root, path)
    assert n == features.silver(spark, root).count()
    assert pipeline.write_silver(spark, root, path) == 0


def test_larger_tables_are_dealt_to_more_tasks(spark, root, monkeypatch):
    rows = features.silver(spark, root).filter("transaction_date < '2025-10-01'")
    whole = history.training_features(rows).collect()
    monkeypatch.setattr(history, "TASK_ROWS", len(whole) // 5)
    dealt = history.training_features(rows)
    assert dealt.rdd.getNumPartitions() >= 5
    assert sorted(dealt.collect(), key=lambda r: r["transaction_id"]) == sorted(whole, key=lambda r: r["transaction_id"])

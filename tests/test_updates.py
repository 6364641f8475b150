"""Jobs that append to stored tables: a second run adds nothing, and a stopped one is completed."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators import images as image_ops
from riskloom.operators import history, layers, lineage, monitoring, quality
from riskloom.plans import events, features, images, models, monitor, pipeline, updates
from riskloom.sources import ingest
from riskloom.sources.messages import MESSAGE_SCHEMA
from riskloom.sources.parts import finished_rows, run_in_parts
from riskloom.sources.tables import load
from riskloom.streaming import jobs


def folder() -> str:
    return tempfile.mkdtemp(prefix="updates-test-")


def test_new_files_bring_all_layers_up_to_date(spark, root, monkeypatch):
    landed = load(spark, root, "transactions_raw")
    reviews = layers.extract_review_labels(load(spark, root, "review_tasks"), lineage.reverted_commits(pipeline.ledger(spark, root)))
    target, early, late = folder(), dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    old = lineage.version_before(landed, dt.date(2025, 12, 1))
    first = {r["layer"]: r for r in updates.update_layers(spark, old, reviews, target, early).collect()}
    assert first["bronze"]["rows_added"] == old.count() and all(r["rows_before"] == r["rows_changed"] == 0 for r in first.values())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:   # gold and everything before it is written by then
        patched.setattr(updates, "update_training", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            updates.update_layers(spark, landed, reviews, target, late)
    second = {r["layer"]: r for r in updates.update_layers(spark, landed, reviews, target, late).collect()}
    assert second["bronze"]["rows_after"] == landed.count()
    assert second["silver"]["rows_after"] == second["training"]["rows_after"] == features.silver(spark, root).count()
    assert second["training"]["rows_added"] > 0 and second["training"]["rows_changed"] > 0
    third = updates.update_layers(spark, landed, reviews, target, late).collect()
    assert all(r["rows_added"] == r["rows_changed"] == 0 for r in third)
    audit = spark.read.parquet(f"{target}/audit")
    assert audit.count() == audit.select("file_path").distinct().count() == landed.select("source_file").distinct().count()

    # The stored training rows are those of the stored silver table.
    stored = updates.stored_training(spark, f"{target}/training").select("transaction_id", "transactions_before", "tx_count_30d", "max_amount_30d")
    anew = features.history.training_features(spark.read.parquet(f"{target}/silver")).select(*stored.columns)
    assert stored.exceptAll(anew).isEmpty() and anew.exceptAll(stored).isEmpty()


def test_load_report_adds_up(spark, root):
    report = {r["layer"]: r for r in updates.incremental_load(spark, root).collect()}
    assert list(report) == ["bronze", "silver", "gold", "training"]
    assert all(r["rows_after"] == r["rows_before"] + r["rows_added"] for r in report.values())
    assert report["bronze"]["rows_added"] == pipeline.ingest_bronze(spark, root).count()
    assert report["silver"]["rows_after"] == features.silver(spark, root).count()


def test_stopped_parts_are_done_again_and_others_kept(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), ("c", 5)], "part string, x int")
    target, seen = folder(), []

    def work(part):
        seen.append(sorted(r["x"] for r in part.collect()))
        if seen[-1] == [2, 3] and seen.count([2, 3]) == 1:
            raise RuntimeError("stopped")
        return part

    with pytest.raises(RuntimeError, match="stopped"):
        run_in_parts(rows, "part", work, target)
    assert run_in_parts(rows, "part", work, target) == 2
    assert seen == [[4], [1], [2, 3], [2, 3], [5]]
    assert run_in_parts(rows, "part", work, target) == 0
    assert sorted(r["x"] for r in finished_rows(spark, target).collect()) == [1, 2, 3, 4, 5]


def test_predictions_and_evaluations_are_stored_once(spark, root):
    target, log = folder(), load(spark, root, "prediction_log")
    assert updates.record_evaluation(log, f"{target}/evaluation") > 0 == updates.record_evaluation(log, f"{target}/evaluation")
    stored = finished_rows(spark, f"{target}/evaluation")
    want = {tuple(r[:9]) for r in monitor.batch_evaluation(spark, root).collect()}
    assert {tuple(r[:9]) for r in stored.select(*monitor.batch_evaluation(spark, root).columns).collect()} == want
    assert updates.record_predictions(spark, root, f"{target}/predictions") == 6 and updates.record_predictions(spark, root, f"{target}/predictions") == 0
    predictions = finished_rows(spark, f"{target}/predictions")
    assert predictions.count() == predictions.select("transaction_id").distinct().count() == features.training(spark, root).count()
    assert updates.record_training_run(spark, root, f"{target}/runs") == 1 and updates.record_training_run(spark, root, f"{target}/runs") == 0
    run = spark.read.parquet(f"{target}/runs").first()
    assert run["train_rows"] + run["test_rows"] == features.training(spark, root).count() and 0.5 < run["roc_auc"] <= 1


def test_reviews_commits_and_checks_are_stored_once(spark, root):
    target = folder()
    silver, reviewed = features.silver(spark, root), pipeline.reviewed_silver(spark, root)
    in_review = layers.mark_in_review(silver, silver.select("transaction_id"))
    assert updates.record_reviews(in_review, f"{target}/reviews") == silver.count()
    assert updates.record_reviews(reviewed, f"{target}/reviews") == reviewed.filter("review_status = 'reviewed'").count()
    assert updates.record_reviews(reviewed, f"{target}/reviews") == 0
    now = updates.with_recorded_reviews(silver, f"{target}/reviews")
    states = {r["review_status"]: r["count"] for r in now.groupBy("review_status").count().collect()}
    done = reviewed.filter("review_status = 'reviewed'").count()
    assert states == {"reviewed": done, "in_review": silver.count() - done}
    assert layers.build_gold(now).count() == pipeline.gold(spark, root).count()

    ledger = pipeline.ledger(spark, root)
    assert updates.record_commits(ledger, f"{target}/ledger", dt.datetime(2026, 1, 1)) == ledger.count()
    assert updates.record_commits(ledger, f"{target}/ledger", dt.datetime(2026, 1, 2)) == 0
    one = ledger.filter("status = 'valid'").limit(1).select("commit_id").first()[0]
    reverted = ledger.withColumn("status", F.when(F.col("commit_id") == one, "reverted").otherwise(F.col("status")))
    assert updates.record_commits(reverted, f"{target}/ledger", dt.datetime(2026, 1, 3)) == 1
    current = ingest.read_ledger(spark, f"{target}/ledger")
    assert current.count() == ledger.count() and current.filter(F.col("commit_id") == one).first()["status"] == "reverted"

    args = load(spark, root, "transactions_raw"), quality.bronze_suite(), "bronze"
    assert updates.record_expectations(*args, dt.date(2026, 1, 1), f"{target}/checks") == len(quality.bronze_suite())
    assert updates.record_expectations(*args, dt.date(2026, 1, 1), f"{target}/checks") == 0
    assert updates.record_expectations(*args, dt.date(2026, 1, 2), f"{target}/checks") == len(quality.bronze_suite())


def test_reports_on_outcomes_and_splits(spark, root):
    joined = monitor.join_outcomes(spark, root)
    rates = monitoring.outcome_rate(joined).collect()
    assert sum(r["predictions"] for r in rates) == joined.count() and sum(r["labelled"] for r in rates) == joined.filter("labelled").count()
    boxes = images.box_training_set(spark, root)
    report = image_ops.split_report(images.split_by_image(spark, root), boxes).collect()
    assert sum(r["boxes"] for r in report) == boxes.count() and {r["split"] for r in report} == {"train", "val"}


def test_backtest_learns_from_the_past_only(spark, root):
    scored = models.backtest_model(spark, root)
    report = models.backtest_report(scored).orderBy("month").collect()
    sizes = [r["train_rows"] for r in scored.select("month", "train_rows").distinct().orderBy("month").collect()]
    rows = features.training(spark, root)
    assert sizes == sorted(set(sizes)) and len(sizes) == len(report) == 5
    assert sizes[0] == rows.filter("event_timestamp < '2025-08-01'").count()
    assert scored.count() == rows.filter("event_timestamp >= '2025-08-01'").count()
    assert monitoring.stats.auc_by_group(scored.withColumn("g", F.lit(1)), ["g"], "fraud_probability", "final_label").first()["auc"] > 0.7


def test_versions_from_a_stream_that_delivers_late_and_twice(spark, root):
    source, target = folder(), folder()
    messages = load(spark, root, "topic_messages").select(*(f.name for f in MESSAGE_SCHEMA))
    part = F.pmod(F.hash("kafka_partition", "kafka_offset"), F.lit(3))
    for i in (2, 0, 1):   # in no order of time
        messages.filter(part == i).unionByName(messages.filter(part == 0).limit(50)).coalesce(1).write.mode("append").parquet(source)
        jobs.start_transaction_versions(jobs.read_message_files(spark, source), f"{target}/log", f"{target}/checkpoint").awaitTermination()
    versions = events.transaction_versions(spark, root)
    want = Counter(map(tuple, versions.collect()))
    assert want and Counter(map(tuple, jobs.stored_versions(spark, f"{target}/log").collect())) == want
    current, state = (Counter(map(tuple, df.select("transaction_id", "customer_id", "amount", "event_time").collect()))
                      for df in (versions.filter("valid_to is null"), events.cdc_transactions_upsert(spark, root)))
    assert current == state


def test_rollback_rewrites_all_layers(spark, root):
    target, commits = folder(), pipeline.commits_added(spark, root)
    pipeline.retract_and_rewrite(spark, root, f"{target}/first", commits=commits)
    report = {r["table_name"]: r["rows_kept"] for r in pipeline.propagate_rollback(spark, root).collect()}
    kept = {name: spark.read.parquet(f"{target}/first/{name}").count() for name in report}
    assert kept == report and min(kept.values()) > 0
    again = pipeline.retract_and_rewrite(spark, root, f"{target}/second", previous=f"{target}/first", commits=commits)
    assert again.count() == 0

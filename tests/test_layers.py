"""Layer jobs on small built transactions, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators import history, layers, lineage
from riskloom.sources.tables import LINEAGE_COLUMNS, TRANSACTION_COLUMNS

SCHEMA = ("transaction_id string, customer_id string, transaction_amount double, transaction_date timestamp, "
          "payment_method string, product_category string, quantity long, customer_age long, "
          "customer_location string, device_used string, ip_address string, shipping_address string, "
          "billing_address string, is_fraudulent long, account_age_days long, transaction_hour long, "
          "source_file string, source_commit string")


def _row(tx, cust, amount, file, **kw):
    # Transactions, customers and addresses here are made up for the test.
    base = dict(transaction_id=tx, customer_id=cust, transaction_amount=amount,
                transaction_date=dt.datetime(2025, 9, 1, 12), payment_method="wallet", product_category="Home",
                quantity=2, customer_age=40, customer_location="Town, US", device_used="mobile",
                ip_address="10.0.0.1", shipping_address="1 Rd, Town, US", billing_address="1 Rd, Town, US",
                is_fraudulent=0, account_age_days=100, transaction_hour=12, source_file=file, source_commit="c1")
    base.update(kw)
    return tuple(base[c] for c in TRANSACTION_COLUMNS + LINEAGE_COLUMNS)


def test_build_silver_keeps_first_landed_row_and_fills(spark):
    rows = [
        _row("T1", "C1", 50.0, "f=2025-09-02/b1"),
        _row("T1", "C1", 99.0, "f=2025-09-03/b2"),           # re-sent later with another amount
        _row("T2", "C1", 20.0, "f=2025-09-02/b1", payment_method=None, quantity=None, customer_age=None),
        _row("T2", "C1", 10.0, "f=2025-09-02/b1"),           # same file: the smaller amount wins
        _row("T3", "C2", 5.0, "f=2025-09-02/b1"),
        _row("T3", "C2", 5.0, "f=2025-09-02/b1"),            # whole-row repeat
        _row(None, "C3", 1.0, "f=2025-09-02/b1"),            # no id: dropped
        _row("T4", None, 1.0, "f=2025-09-02/b1"),            # no customer: dropped
        _row("T5", "C3", None, "f=2025-09-02/b1"),           # no amount: dropped
        _row("T6", "C3", -4.0, "f=2025-09-02/b1", transaction_date=None),  # no date: dropped
        _row("T7", "C3", -4.0, "f=2025-09-02/b1", device_used=" Mobile ", shipping_address=""),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    silver = {r["transaction_id"]: r for r in layers.build_silver(raw).collect()}
    assert set(silver) == {"T1", "T2", "T3", "T7"}
    assert silver["T1"]["transaction_amount"] == 50.0
    assert silver["T2"]["transaction_amount"] == 10.0
    assert silver["T7"]["device_used"] == " Mobile " and silver["T7"]["shipping_address"] == ""
    assert silver["T7"]["transaction_amount"] == -4.0
    assert all(r["review_status"] == "pending" and r["reviewed_label"] is None for r in silver.values())
    # NULL fills apply to the winning row only.
    t2 = [r for r in rows if r[0] == "T2" and r[2] == 20.0][0]
    filled = layers.build_silver(spark.createDataFrame([t2], SCHEMA)).first()
    assert filled["payment_method"] == "unknown" and filled["quantity"] == 1 and filled["customer_age"] == 0
    # Insert-only: nothing new when silver already holds every id.
    assert layers.build_silver(raw, existing_silver=layers.build_silver(raw)).count() == 0


def test_annotations_never_overwrite_reviewed_rows(spark):
    raw = spark.createDataFrame([_row("T1", "C1", 5.0, "f"), _row("T2", "C1", 6.0, "f")], SCHEMA)
    silver = layers.build_silver(raw)
    first = layers.apply_annotations(silver, spark.createDataFrame([("T1", 1, "a@x")], "transaction_id string, label long, annotator string"))
    second = layers.apply_annotations(first, spark.createDataFrame([("T1", 0, "b@x"), ("T9", 1, "c@x")],
                                                                   "transaction_id string, label long, annotator string"))
    got = {r["transaction_id"]: r for r in second.collect()}
    assert got["T1"]["reviewed_label"] == 1 and got["T1"]["annotated_by"] == "a@x"
    assert got["T2"]["review_status"] == "pending"


def test_project_primitives_drops_rows_without_time_or_entity(spark):
    from pyspark.sql import functions as F
    from riskloom.operators.history import project_primitives
    df = spark.createDataFrame([("t1", "c1", dt.datetime(2025, 1, 1), 5.0), ("t2", None, dt.datetime(2025, 1, 1), 6.0),
                                ("t3", "c3", None, 7.0)], "id string, cust string, ts timestamp, amt double")
    out = project_primitives(df, {"transaction_id": "id", "customer_id": "cust", "event_timestamp": "ts",
                                  "amount_cents": F.col("amt") * 100})
    rows = out.collect()
    assert [r["transaction_id"] for r in rows] == ["t1"] and rows[0]["amount_cents"] == 500.0


def test_review_task_payloads(spark):
    import json
    raw = spark.createDataFrame([_row("T1", "C1", 5.0, "f", quantity=None, payment_method=None, is_fraudulent=1)],
                                SCHEMA)
    payload = json.loads(layers.review_task_payloads(raw).first()["task_json"])
    assert payload["quantity"] == 0 and payload["payment_method"] == "" and payload["label"] == "fraud"
    assert payload["source_commit"] == "c1" and payload["transaction_date"] == "2025-09-01 12:00:00"


def test_larger_bronze_is_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 10)
    rows = [_row(f"T{i % 50}", "C1", float(i), f"f={i // 50}") for i in range(100)]
    silver = layers.build_silver(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert silver.rdd.getNumPartitions() == 10
    assert sorted(r["transaction_amount"] for r in silver.collect()) == [float(i) for i in range(50)]


def test_daily_totals_of_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 10)
    daily = history.daily_rollup(spark.createDataFrame([_row(f"T{i}", f"C{i}", 1.0, "f") for i in range(100)], SCHEMA))
    assert daily.rdd.getNumPartitions() == 10 and daily.count() == 100


def test_rows_of_one_commit_do_not_meet_in_one_task(spark):
    rows = spark.range(100).selectExpr("id", "if(id < 90, 'c1', 'c2') as source_commit").repartition(4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept, removed = lineage.split_by_commits(rows, spark.createDataFrame([("c1",)], "commit_id string"))
        assert (kept.count(), removed.count()) == (10, 90)
        assert removed.groupBy(F.spark_partition_id()).count().count() == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

"""Streams replayed to completion equal the batch jobs, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators import events as ev
from riskloom.sources import messages as msg
from riskloom.sources.tables import load
from riskloom.streaming import jobs

TOPIC = msg.TRANSACTION_TOPIC


def _message(offset, tx, cust, amount, when, country="US", device="mobile", deleted=False, minute_shift=0):
    # Change events made up for the test.
    rec = {"transaction_id": tx, "customer_id": cust, "transaction_amount": amount,
           "transaction_date": when.strftime("%Y-%m-%d %H:%M:%S"), "payment_method": "wallet",
           "product_category": "Home", "device_used": device, "ip_address": "10.0.0.1",
           "shipping_address": f"1 Road, Town, {country}", "billing_address": "1 Road, Town, US",
           "__deleted": "true" if deleted else "false"}
    return (TOPIC, 0, offset, when + dt.timedelta(minutes=minute_shift), tx, json.dumps(rec))


def _batches():
    t0 = dt.datetime(2025, 12, 1, 10, 0, 0)
    first = [_message(i, f"T{i}", f"C{i % 3}", 10.0 + i, t0 + dt.timedelta(minutes=2 * i),
                      country="NG" if i % 4 == 0 else "US") for i in range(12)]
    second = [_message(12 + i, f"T{12 + i}", f"C{i % 3}", 5.5 * i, t0 + dt.timedelta(minutes=24 + 3 * i),
                       device="tablet" if i % 2 else "mobile") for i in range(9)]
    # An odd row: a message that is not JSON.
    second.append((TOPIC, 1, 0, t0, "x", "{not json"))
    return first, second


def _write(spark, rows, path):
    spark.createDataFrame(rows, msg.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _corrections():
    """Changes that reach back: an update in place, one that moves an event, a redelivery, a late event."""
    t0 = dt.datetime(2025, 12, 1, 10)
    late = t0 - dt.timedelta(days=3)
    return [_message(30, "T3", "C0", 99.0, t0 + dt.timedelta(minutes=6), minute_shift=90),
            _message(31, "T4", "C1", 7.0, t0 + dt.timedelta(days=2)),
            _message(32, "T5", "C9", 8.0, t0 + dt.timedelta(minutes=10), minute_shift=90),
            _batches()[0][6], _message(33, "T50", "C1", 3.0, late), _message(34, "T51", "C1", 4.0, late)]


def _by_key(df, *keys):
    found = {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}
    assert len(found) == df.count()
    return found


def _assert_same(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        for column, value in row.items():
            assert got[key][column] == (pytest.approx(value) if isinstance(value, float) else value), (key, column)


@pytest.mark.parametrize("duration", ["5 minutes", "1 hour", "24 hours"])
def test_tumbling_velocity_stream_equals_batch_after_corrections(spark, duration):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, ckpt, table = (os.path.join(base, p) for p in ("src", "ckpt", "table"))
    parts = [*_batches(), _corrections(), []]   # the last start finds nothing new
    for part in parts:
        if part:
            _write(spark, part, src)
        jobs.start_tumbling_velocity(spark, jobs.read_message_files(spark, src), duration, table, ckpt).awaitTermination()
    events = ev.enrich(msg.transaction_events(spark.createDataFrame(sum(map(list, parts), []), msg.MESSAGE_SCHEMA)))
    keys = ("customer_id", "window_start")
    _assert_same(_by_key(jobs.latest_windows(spark, table), *keys), _by_key(jobs.TUMBLING[duration][0](events), *keys))


def test_velocity_features_equal_batch_after_corrections(spark):
    base = tempfile.mkdtemp(prefix="velo-test-")
    src, feats, online, ckpt = (os.path.join(base, p) for p in ("src", "feats", "online", "ckpt"))
    parts = [*_batches(), _corrections()]
    for part in parts:
        _write(spark, part, src)
        jobs.start_velocity_features(spark, jobs.read_message_files(spark, src), feats, online, ckpt).awaitTermination()
    messages = spark.createDataFrame(sum(map(list, parts), []), msg.MESSAGE_SCHEMA)
    batch = ev.sliding_velocity(msg.transaction_events(messages))
    _assert_same(_by_key(jobs.latest_features(spark, feats), "transaction_id"), _by_key(batch, "transaction_id"))
    _assert_same(_by_key(jobs.online_rows(spark, online), "customer_id"),
                 _by_key(ev.latest_online_row(batch), "customer_id"))
    assert jobs.invalid_messages(messages).count() == 1


def test_repeated_batch_changes_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="repeat-test-"), "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int")
    jobs.append_batch(rows, table, 0)
    jobs.append_batch(rows.filter("id = 'a'").withColumn("n", F.lit(5)), table, 1)
    jobs.append_batch(rows.filter("id = 'a'").withColumn("n", F.lit(5)), table, 1)
    assert sorted(map(tuple, jobs.newest_rows(spark, table, "id").collect())) == [("a", 5), ("b", 2)]


def test_message_topic_replayed_in_parts_equals_batch(spark, root):
    topic = load(spark, root, "topic_messages").select(*msg.MESSAGE_SCHEMA.names)
    base = tempfile.mkdtemp(prefix="replay-test-")
    src, ckpt, table = (os.path.join(base, p) for p in ("src", "ckpt", "table"))
    for part in range(3):   # dealt by a hash, so that updates and late events cross the parts
        topic.filter(F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(3)) == part).coalesce(1).write.mode(
            "append").parquet(src)
    jobs.start_tumbling_velocity(spark, jobs.read_message_files(spark, src, 1), "24 hours", table, ckpt).awaitTermination()
    keys = ("customer_id", "window_start")
    _assert_same(_by_key(jobs.latest_windows(spark, table), *keys),
                 _by_key(ev.velocity_24h(ev.enrich(msg.transaction_events(topic))), *keys))


def test_cdc_upsert_stream_is_idempotent_and_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="cdc-test-")
    src, table, ckpt = (os.path.join(base, p) for p in ("src", "table", "ckpt"))
    first, second = _batches()
    t = dt.datetime(2025, 12, 1, 12)
    second = second + [_message(40, "T3", "C0", 99.0, t), _message(41, "T5", "C2", 1.0, t, deleted=True)]
    for part in (first, second, []):   # the last start finds nothing new
        if part:
            _write(spark, part, src)
        jobs.start_cdc_upsert(jobs.read_message_files(spark, src), table, ckpt).awaitTermination()
    got = jobs.current_state(spark, table)
    want = ev.cdc_current_state(spark.createDataFrame(first + second, msg.MESSAGE_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    ids = {r["transaction_id"]: r for r in got.collect()}
    assert "T5" not in ids and ids["T3"]["amount"] == 99.0


def test_bucketed_sessions_equal_session_windows(spark):
    t0 = dt.datetime(2025, 1, 3)
    rows = []
    # C1: an event every 20 days for 200 days (one session across many buckets), then a 40-day gap.
    for i in range(11):
        rows.append((f"C1", 10.0 + i, t0 + dt.timedelta(days=20 * i), "Home" if i % 2 else "Luxury", "wallet"))
    rows.append(("C1", 5.0, t0 + dt.timedelta(days=240), None, "cod"))
    # C2: ties and an exact 30-day gap (starts a new session).
    rows += [("C2", 1.0, t0, "Home", None), ("C2", 2.0, t0, "Home", "wallet"),
             ("C2", 3.0, t0 + dt.timedelta(days=30), "Digital", "wallet")]
    df = spark.createDataFrame(rows, "customer_id string, amount double, event_time timestamp, "
                                     "product_category string, payment_method string")
    got = sorted(tuple(r) for r in ev.customer_sessions(df).collect())
    # Brute force: a new session starts when the next event is at least the gap after the previous.
    gap = dt.timedelta(days=30)
    want = []
    for cust in sorted({r[0] for r in rows}):
        evs = sorted((r for r in rows if r[0] == cust), key=lambda r: r[2])
        groups, cur = [], [evs[0]]
        for r in evs[1:]:
            if r[2] - cur[-1][2] >= gap:
                groups.append(cur)
                cur = []
            cur.append(r)
        groups.append(cur)
        for g in groups:
            amounts = [r[1] for r in g]
            want.append((cust, g[0][2], g[-1][2] + gap, len(g), sum(amounts), sum(amounts) / len(g), max(amounts),
                         g[-1][2], len({r[3] for r in g if r[3] is not None}),
                         len({r[4] for r in g if r[4] is not None})))
    want.sort()
    assert len(got) == len(want) == 4
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and abs(g[4] - w[4]) < 1e-9 and abs(g[5] - w[5]) < 1e-9 and g[6:] == w[6:]


def _image_message(offset, body):
    # Image-ingest messages made up for the test.
    return ("images.ingest", 0, offset, dt.datetime(2025, 11, 1) + dt.timedelta(minutes=offset), None, body)


def test_image_ingest_stream_routes_and_survives_restart(spark):
    from riskloom.operators import images
    base = tempfile.mkdtemp(prefix="img-test-")
    src, manifest, objects, out, dl, ckpt = (
        os.path.join(base, p) for p in ("src", "manifest", "objects", "out", "dl", "ckpt"))
    spark.createDataFrame([("known-1",)], "image_id string").write.parquet(manifest)
    spark.createDataFrame([("s3://b/x/img_1.JPG",), ("minio://b/a.webp",)], "storage_path string").write.parquet(objects)
    good = {"image_id": "new-1", "storage_path": "s3://b/x/img_1.JPG", "source_type": "api_upload",
            "timestamp": "2025-11-01T10:00:00Z", "metadata": {"captured_at": "2025-11-01T09:00:00Z"}}
    first = [_image_message(0, json.dumps(good)),
             _image_message(1, json.dumps({**good, "image_id": "known-1"})),
             _image_message(2, json.dumps({**good, "source_type": "drone"})),
             _image_message(3, "{truncated"),
             _image_message(4, json.dumps({**good, "storage_path": "ftp://x/y.png", "image_id": "bad-scheme"}))]
    second = [_image_message(5, json.dumps(good)),          # a repeat of an image already ingested
              _image_message(6, json.dumps({**good, "image_id": "new-2", "storage_path": "minio://b/a.webp",
                                            "metadata": {}})),
              _image_message(7, json.dumps({**good, "image_id": "gone-1", "storage_path": "s3://b/gone.jpg"})),
              _image_message(8, json.dumps({**good, "storage_path": "s3://b/gone.jpg"}))]   # known by then
    _write(spark, first, src)
    jobs.start_image_ingest(spark, jobs.read_message_files(spark, src), manifest, objects, out, dl, ckpt).awaitTermination()
    _write(spark, second, src)
    jobs.start_image_ingest(spark, jobs.read_message_files(spark, src), manifest, objects, out, dl, ckpt).awaitTermination()
    jobs.start_image_ingest(spark, jobs.read_message_files(spark, src), manifest, objects, out, dl, ckpt).awaitTermination()
    events = {r["image_id"]: r for r in spark.read.parquet(out).collect()}
    assert set(events) == {"new-1", "new-2"}
    assert events["new-1"]["format"] == "jpg" and events["new-1"]["captured_at"] == dt.datetime(2025, 11, 1, 9)
    assert events["new-2"]["captured_at"] == dt.datetime(2025, 11, 1, 10)
    dead = sorted((r["kafka_offset"], r["error_type"]) for r in jobs.dead_letters(spark, dl).collect())
    assert dead == [(2, "ValidationError"), (3, "ValidationError"), (4, "ValidationError"), (7, "StorageError")]
    parsed = images.ingest_messages(spark.createDataFrame(first + second, msg.MESSAGE_SCHEMA))
    batch = images.dead_letters(parsed).unionByName(
        images.storage_errors(parsed, spark.read.parquet(manifest), spark.read.parquet(objects)))
    assert sorted((r["kafka_offset"], r["error_type"]) for r in batch.collect()) == dead


def test_evaluation_stream_counts_once(spark):
    from riskloom.streaming import evaluation
    base = tempfile.mkdtemp(prefix="eval-test-")
    src, out, ckpt = (os.path.join(base, p) for p in ("src", "out", "ckpt"))
    schema = ("result_id string, request_id string, transaction_id string, model_stage string, model_version string, "
              "fraud_probability double, fraud_prediction int, actual_label int, request_timestamp timestamp, "
              "status string")
    t = dt.datetime(2025, 12, 1)
    rows = [("r1", "q1", "t1", "Production", "1", 0.9, 1, 1, t, "ok"),
            ("r2", "q2", "t2", "Production", "1", 0.1, 0, 1, t, "ok"),
            ("r3", "q3", "t3", "Production", "1", None, None, None, t, "error"),
            ("r4", "q4", "t4", "Shadow", "2", 0.2, 0, None, t, "ok")]
    spark.createDataFrame(rows[:2], schema).write.parquet(src, mode="append")
    stream_schema = spark.createDataFrame(rows[:1], schema).schema
    r, a = evaluation.start_evaluation_stream(spark, src, stream_schema, out, "eval_acc", ckpt)
    r.processAllAvailable(); a.processAllAvailable()
    spark.createDataFrame(rows[2:], schema).write.parquet(src, mode="append")
    r.processAllAvailable(); a.processAllAvailable()
    r.stop(); a.stop()
    got = {x["model_stage"]: x for x in spark.sql("SELECT * FROM eval_acc").collect()}
    assert (got["Production"]["scored"], got["Production"]["labelled"], got["Production"]["correct"]) == (2, 2, 1)
    assert got["Shadow"]["accuracy"] is None
    assert spark.read.parquet(out).count() == 3


def test_feature_publisher_writes_keyed_json(spark):
    base = tempfile.mkdtemp(prefix="pub-test-")
    src, out, ckpt = (os.path.join(base, p) for p in ("src", "out", "ckpt"))
    first, _ = _batches()
    _write(spark, first, src)
    jobs.start_feature_publisher(jobs.read_message_files(spark, src), out, ckpt).awaitTermination()
    got = spark.read.json(out)
    assert got.count() == 12 and set(got.columns) == {"key", "value"}
    value = json.loads(got.first()["value"])
    assert {"transaction_id", "shipping_country", "is_night", "ip_prefix"} <= set(value)

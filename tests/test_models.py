"""Model, scoring, alerting and detector jobs on small built inputs (made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from riskloom.operators import images, monitoring, stats


def _planted(spark, n=600, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.random(), rng.random()
        y = 1 if a + 0.3 * rng.random() > 0.9 else 0
        rows.append((f"T{i:04d}", a, b, y))
    return spark.createDataFrame(rows, "transaction_id string, a double, b double, final_label long")


def test_serving_alerts_fire_only_when_held(spark):
    t0 = dt.datetime(2025, 12, 1)
    rows = []
    for m in range(0, 60):
        ts = t0 + dt.timedelta(minutes=m)
        # Errors only from minute 20 to 34: three full 5-minute intervals above 1%.
        status = "error" if 20 <= m < 35 else "ok"
        for k in range(5):
            rows.append((f"r{m}-{k}", "Production", ts, status, 50.0, 0.1 if status == "ok" else None,
                         0 if status == "ok" else None, f"C{k}"))
    log = spark.createDataFrame(rows, "result_id string, model_stage string, request_timestamp timestamp, "
                                      "status string, total_latency_ms double, fraud_probability double, "
                                      "fraud_prediction int, customer_id string")
    alerts = monitoring.serving_alerts(monitoring.serving_metrics(log), log).collect()
    errs = sorted(r["window_start"] for r in alerts if r["alert"] == "high_error_rate")
    assert errs == [t0 + dt.timedelta(minutes=m) for m in (20, 25, 30)]
    assert not [r for r in alerts if r["alert"] == "high_latency"]


def test_detector_marks_images_and_returns_unit_boxes(spark):
    px = np.zeros((10, 20, 3), dtype=np.uint8)
    px[2:5, 4:10] = 255
    pixels = spark.createDataFrame([("img", 10, 20, 3, bytearray(px.tobytes())),
                                    ("done", 10, 20, 3, bytearray(px.tobytes()))],
                                   "image_id string, height int, width int, channels int, pixels binary")
    manifest = spark.createDataFrame([("img", False), ("done", True)], "image_id string, processed boolean")
    det, marked = images.detect_objects(pixels, manifest)
    boxes = det.collect()
    assert len(boxes) == 1 and boxes[0]["image_id"] == "img"
    b = boxes[0]
    assert (b["bbox_x"], b["bbox_y"], b["bbox_width"], b["bbox_height"]) == (0.2, 0.2, 0.3, 0.3)
    assert {r["image_id"]: r["processed"] for r in marked.collect()} == {"img": True, "done": True}

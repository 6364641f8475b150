"""Pixel measures and box formatting on tiny built images."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from riskloom.operators import images
from riskloom.plans import images as plans


def _bgr(h, w, seed):
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)


def _expected(px):
    b, g, r = (px[:, :, i].astype(np.int64) for i in range(3))
    grey = ((299 * r + 587 * g + 114 * b + 500) // 1000).astype(float)
    h, w = grey.shape
    lap = np.zeros_like(grey)
    for y in range(h):
        for x in range(w):
            def at(yy, xx):
                yy = -yy if yy < 0 else (2 * (h - 1) - yy if yy >= h else yy)
                xx = -xx if xx < 0 else (2 * (w - 1) - xx if xx >= w else xx)
                return grey[yy, xx]
            lap[y, x] = at(y - 1, x) + at(y + 1, x) + at(y, x - 1) + at(y, x + 1) - 4 * grey[y, x]
    return lap.var(), grey.mean(), grey.std()


def test_image_quality_matches_direct_formula(spark):
    a, b = _bgr(5, 7, 1), _bgr(3, 3, 2)
    flat = np.full((4, 4, 3), 9, dtype=np.uint8)
    rows = [("a", 5, 7, 3, bytearray(a.tobytes())), ("b", 3, 3, 3, bytearray(b.tobytes())),
            ("flat", 4, 4, 3, bytearray(flat.tobytes())),
            # Deliberately truncated pixel buffer, made up for the test.
            ("short", 4, 4, 3, bytearray(flat.tobytes()[:-5]))]
    df = spark.createDataFrame(rows, "image_id string, height int, width int, channels int, pixels binary")
    got = {r["image_id"]: r for r in images.image_quality(df).collect()}
    for name, px in (("a", a), ("b", b), ("flat", flat)):
        s, m, c = _expected(px)
        assert got[name]["status"] == "ok"
        assert abs(got[name]["sharpness"] - s) < 1e-9 and abs(got[name]["brightness"] - m) < 1e-9
        assert abs(got[name]["contrast"] - c) < 1e-9
    assert got["short"]["status"] == "corrupt" and got["short"]["sharpness"] is None


def test_fingerprints_equal_for_equal_images(spark):
    a = _bgr(16, 18, 3)
    rows = [("a", 16, 18, 3, bytearray(a.tobytes())), ("a_copy", 16, 18, 3, bytearray(a.tobytes())),
            ("other", 16, 18, 3, bytearray(_bgr(16, 18, 4).tobytes()))]
    df = spark.createDataFrame(rows, "image_id string, height int, width int, channels int, pixels binary")
    got = {r["image_id"]: r["dhash"] for r in images.image_fingerprints(df).collect()}
    assert got["a"] == got["a_copy"] and got["a"] != got["other"] and len(got["a"]) == 32


def test_letterbox_geometry(spark):
    df = spark.createDataFrame([("w", 1920, 1080), ("t", 480, 640), ("bad", 0, 10)],
                               "image_id string, width int, height int")
    got = {r["image_id"]: r for r in images.letterbox_geometry(df).collect()}
    assert (got["w"]["new_width"], got["w"]["new_height"], got["w"]["pad_left"], got["w"]["pad_top"]) == (640, 360, 0, 140)
    assert (got["t"]["new_width"], got["t"]["new_height"], got["t"]["pad_left"], got["t"]["pad_top"]) == (480, 640, 80, 0)
    assert got["bad"]["scale"] is None


def test_letterbox_images(spark):
    wide = np.array([[[0, 10, 20], [100, 110, 120], [200, 210, 220], [40, 50, 60]]] * 2, np.uint8)
    df = spark.createDataFrame([("wide", 2, 4, 3, bytearray(wide.tobytes())), ("bad", 2, 4, 3, bytearray(b"x"))],
                               "image_id string, height int, width int, channels int, pixels binary")
    got = {r["image_id"]: r for r in images.letterbox_images(df, size=8).collect()}
    image = np.frombuffer(bytes(got["wide"]["pixels"]), np.uint8).reshape(8, 8, 3)
    assert tuple(got["wide"])[2:6] == (8, 4, 0, 2)
    assert (image[:2] == 114).all() and (image[6:] == 114).all()
    assert image[2:6, :, 0].tolist() == [[0, 0, 100, 100, 200, 200, 40, 40]] * 4
    assert got["bad"]["status"] == "corrupt" and got["bad"]["pixels"] is None and got["bad"]["pad_top"] is None


def test_letterbox_report_leaves_pixels_on_disk(spark, tmp_path):
    image = _bgr(6, 9, 5)
    spark.createDataFrame([("a", 6, 9, 3, bytearray(image.tobytes())), ("bad", 2, 4, 3, bytearray(b"x"))],
                          "image_id string, height int, width int, channels int, pixels binary").write.parquet(f"{tmp_path}/image_pixels.parquet")
    report = plans.letterbox_images(spark, str(tmp_path))
    assert report.columns == ["image_id", "status", "new_width", "new_height", "pad_left", "pad_top", "pixels_sha256"]
    scans = re.findall("ReadSchema: (.*)", report._jdf.queryExecution().toString())
    assert scans and not any("pixels:" in scan for scan in scans)
    padded = {r["image_id"]: r["pixels"] for r in plans.letterboxed(spark, str(tmp_path)).collect()}
    digests = {r["image_id"]: r["pixels_sha256"] for r in report.collect()}
    assert digests == {"a": hashlib.sha256(padded["a"]).hexdigest(), "bad": None}


def test_export_box_labels_format(spark):
    df = spark.createDataFrame([("i", 1, 0.5, 0.25, 0.1, 0.2), ("i", 0, 0.9, 0.1, 0.3, 0.3333333333)],
                               "image_id string, class_id int, cx double, cy double, width double, height double")
    text = images.export_box_labels(df).first()["label_text"]
    assert text == "0 0.900000 0.100000 0.300000 0.333333\n1 0.500000 0.250000 0.100000 0.200000"


def test_split_by_image_counts(spark):
    rows = [(f"img{i}", j) for i in range(23) for j in range(1 + i % 3)]
    boxes = spark.createDataFrame(rows, "image_id string, k int")
    out = images.split_by_image(boxes).collect()
    assert len(out) == 23
    assert sum(r["split"] == "train" for r in out) == int(0.8 * 23)
    assert {r["image_id"]: r["boxes"] for r in out}["img2"] == 3
    again = {r["image_id"]: r["split"] for r in images.split_by_image(boxes.repartition(5)).collect()}
    assert again == {r["image_id"]: r["split"] for r in out}

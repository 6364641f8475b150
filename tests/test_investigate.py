"""Customer rings and detector quality against plain versions of the same definitions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from riskloom.operators import detector, rings
from riskloom.plans import images, investigate
from riskloom.plans.catalog import stored
from riskloom.plans.features import silver
from riskloom.sources.tables import load


def plain_rings(rows):
    group = {c: c for c, *_ in rows}

    def find(c):
        while group[c] != c:
            c = group[c]
        return c

    first = {}
    for customer, *values in (r[:3] for r in rows):
        for value in enumerate(values):
            if value[1] is None or not value[1].strip(" ") or value[1] == "unknown":
                continue
            a, b = sorted((find(customer), find(first.setdefault(value, customer))))
            group[b] = a
    members, figures = defaultdict(set), defaultdict(lambda: [0, 0])
    for customer, _, _, fraud in rows:
        ring = find(customer)
        members[ring].add(customer)
        figures[ring][0] += 1
        figures[ring][1] += fraud == 1
    return sorted((c, ring, len(m), *figures[ring]) for ring, m in members.items() if len(m) > 1 for c in m)


def found_rings(df):
    return sorted(map(tuple, rings.fraud_rings(df, stored).collect()))


def test_rings_with_long_chains_and_a_common_address(spark):
    # Made up: a chain of 300 customers in random order, an address that 200 share, loners and odd values.
    order = random.Random(2).sample(range(300), 300)
    rows = [(f"c{order[i]:03d}", f"ip{j}", "street", i % 3 == 0) for i in range(300) for j in (i, i + 1)]
    rows = [(c, ip, f"{c} {s}", int(f)) for c, ip, s, f in rows]
    rows += [(f"h{i:03d}", None, "1 Common Road", i % 2) for i in range(200)]
    rows += [("x1", "unknown", "  ", 1), ("x2", "unknown", "  ", 1), ("x3", "1 Common Road", "", None), ("x4", "ip1 ", None, 0)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "customer_id string, ip_address string, shipping_address string, is_fraudulent long")
    assert found_rings(df) == plain_rings(rows)
    assert found_rings(df.limit(0)) == []


def test_rings_of_the_cleaned_table(spark, root):
    rows = silver(spark, root).select("customer_id", "ip_address", "shipping_address", "is_fraudulent").collect()
    assert sorted(map(tuple, investigate.fraud_rings(spark, root).collect())) == plain_rings(rows)


def plain_overlap(a, b):
    wide = min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0])
    high = min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1])
    if min(wide, high, a[2], a[3], b[2], b[3]) <= 0:
        return 0.0
    return wide * high / (a[2] * a[3] + b[2] * b[3] - wide * high)


def plain_quality(detections, truths):
    out = {}
    for name in {d[1] for d in detections} | {t[1] for t in truths}:
        free = {t for t in truths if t[1] == name}
        total, hits = len(free), []
        ordered = sorted((d for d in detections if d[1] == name), key=lambda d: (-d[2], d[3]))
        for d in ordered:
            best = max((t for t in free if t[0] == d[0]), key=lambda t: (plain_overlap(d[4:], t[2:]), *(-x for x in t[2:])), default=None)
            hits.append(best is not None and plain_overlap(d[4:], best[2:]) >= 0.5)
            if hits[-1]:
                free.remove(best)
        precision = [sum(hits[:i + 1]) / (i + 1) for i in range(len(hits))]
        ap = sum(max(precision[i:]) for i, hit in enumerate(hits) if hit)
        out[name] = (total, len(hits), sum(hits), sum(hits) / max(1, len(hits)), sum(hits) / total if total else 0.0, ap / total if total else 0.0)
    return out


def check_quality(df, detections, truths):
    found = {r[0]: tuple(r)[1:] for r in df.collect()}
    want = plain_quality(detections, truths)
    assert found.keys() == want.keys() and found
    assert all(found[k] == pytest.approx(want[k], abs=1e-12) for k in want)


def test_detector_quality_with_ties_and_double_claims(spark):
    # Made up: boxes on a coarse grid, so that many confidences and overlaps tie.
    rng = random.Random(7)
    def box():
        return rng.randrange(4) / 4, rng.randrange(4) / 4, rng.randrange(-1, 4) / 4, rng.randrange(0, 4) / 4
    truths = list({(f"i{rng.randrange(12)}", rng.choice("ab"), *box()) for _ in range(150)}) + [("i1", "t", 0.0, 0.0, 0.5, 0.5)]
    detections = [(f"i{rng.randrange(14)}", rng.choice("abc"), rng.randrange(6) / 5, f"d{i}", *box()) for i in range(400)]
    found = spark.createDataFrame(detections, "image_id string, class_name string, confidence double, detection_id string, "
                                              "bbox_x double, bbox_y double, bbox_width double, bbox_height double")
    boxes = spark.createDataFrame(truths, "image_id string, label string, x double, y double, width double, height double")
    tasks = boxes.selectExpr("'image_boxes' project", "named_struct('image_id', image_id) data", "array(named_struct('was_cancelled', false)) annotations")
    inside = {t[0] for t in truths}
    check_quality(detector.evaluate_detector(found, tasks, boxes.union(boxes), stored), [d for d in detections if d[0] in inside], truths)


def test_detector_quality_of_the_tables(spark, root):
    done = {t["data"]["image_id"] for t in load(spark, root, "review_tasks").filter("project = 'image_boxes'").collect()
            if any(not a["was_cancelled"] for a in t["annotations"])}
    truths = {(b["image_id"], b["label"], b["x"], b["y"], b["width"], b["height"]) for b in images.extract_boxes(spark, root).collect()}
    found = load(spark, root, "detections").select("image_id", "class_name", "confidence", "detection_id", "bbox_x", "bbox_y",
                                                   "bbox_width", "bbox_height")
    check_quality(images.evaluate_detector(spark, root), [tuple(d) for d in found.collect() if d["image_id"] in done],
                  [t for t in truths if t[0] in done and t[1] is not None])

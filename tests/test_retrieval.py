"""As-of joins against a brute-force search."""

from __future__ import annotations

import datetime as dt
import random

from riskloom.operators import history
from riskloom.operators.retrieval import point_in_time_join


def test_point_in_time_join_equals_search(spark):
    rng, start = random.Random(5), dt.datetime(2025, 3, 1)
    # One busy key over many days, a rare one, one without features, and no key at all.
    keys = ["busy"] * 8 + ["rare", None]
    when = lambda: start + dt.timedelta(hours=6 * rng.randrange(160))
    features = [(rng.choice(keys), when(), f"f{i:03}", i) for i in range(150)] + [("busy", None, "f999", 0)]
    asked = [(i, rng.choice([*keys, "new"]), when()) for i in range(200)] + [(200, "busy", None)]
    asked.append(asked[0])   # a repeated row
    got = point_in_time_join(
        spark.createDataFrame(asked, "id long, k string, at timestamp"),
        spark.createDataFrame(features, "k string, seen timestamp, name string, n int"),
        "k", "at", "seen", ["name", "n"], ttl_days=5, tie="name")

    def newest(key, at):
        fit = [f for f in features if key and at and f[0] == key and f[1] and at - dt.timedelta(days=5) <= f[1] <= at]
        return max(fit, key=lambda f: f[1:3])[1:] if fit else (None, None, None)

    assert got.columns == ["id", "k", "at", "_ft", "name", "n"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*a, *newest(*a[1:])) for a in asked), key=str)


def test_larger_feature_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 10)
    rows = spark.range(100).selectExpr("string(id) as k", "timestamp'2025-03-01' as seen", "id as n")
    found = point_in_time_join(rows.selectExpr("k", "seen as at"), rows, "k", "at", "seen", ["n"])
    assert found.filter("n = int(k)").count() == 100
    assert found.filter("k is not null").rdd.getNumPartitions() >= 10

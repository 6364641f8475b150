"""Distributed statistics against brute-force versions on small built inputs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators import stats


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 2, "c": 537}[g]
        vals = [float(rng.choice([1, 2, 2, 3, 10, -5, 0.5])) if g == "c" else rng.random() for _ in range(n)]
        rows += [(g, v) for v in vals]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {r["g"]: [r[f"p{i}"] for i in range(len(probs))]
           for r in stats.exact_percentiles(df, ["g"], "v", probs, resolution=8).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.quantile(vals, probs, method="linear")
        assert np.allclose(got[g], want), (g, got[g], want)


def test_auc_matches_pairwise(spark):
    rng = random.Random(3)
    rows = [("x", round(rng.random(), 1), rng.randint(0, 1)) for _ in range(300)]
    rows += [("one_class", 0.5, 1), ("one_class", 0.7, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r["auc"] for r in stats.auc_by_group(df, ["g"], "s", "y").collect()}
    pos = [s for g, s, y in rows if g == "x" and y == 1]
    neg = [s for g, s, y in rows if g == "x" and y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got["x"] - want) < 1e-12
    assert got["one_class"] is None


def test_ks_matches_brute_force(spark):
    rng = random.Random(5)
    a = [rng.choice([1.0, 2.0, 3.0, 4.0]) for _ in range(120)]
    b = [rng.choice([2.0, 3.0, 5.0]) for _ in range(80)]
    df = spark.createDataFrame([("f", v, 0) for v in a] + [("f", v, 1) for v in b] + [("f", None, 1)],
                               "feature string, value double, s int")
    got = stats.ks_distance(df, ["feature"], "value", "s").first()["ks_stat"]
    grid = sorted(set(a + b))
    want = max(abs(sum(x <= t for x in a) / len(a) - sum(x <= t for x in b) / len(b)) for t in grid)
    assert abs(got - want) < 1e-12


def test_rank_threshold(spark):
    rows = [("g", i * 7 % 101, 13) for i in range(101)] + [("h", 5, 0)]
    df = spark.createDataFrame(rows, "g string, v long, k long")
    got = {r["g"]: r["threshold"] for r in stats.rank_threshold(df, ["g"], "v", "k", resolution=4).collect()}
    assert got["g"] == sorted(v for g, v, _ in rows if g == "g")[12]
    assert "h" not in got


def test_kth_smallest_scalar(spark):
    rows = [(i * 37 % 1009,) for i in range(1009)]
    df = spark.createDataFrame(rows, "v long")
    for k in (1, 2, 500, 1009):
        got = spark.range(1).select(stats.kth_smallest(df, "v", F.lit(k), resolution=8).alias("t")).first()["t"]
        assert got == sorted(v for (v,) in rows)[k - 1]
    none = spark.range(1).select(stats.kth_smallest(df, "v", F.lit(0), resolution=8).alias("t")).first()["t"]
    assert none is None

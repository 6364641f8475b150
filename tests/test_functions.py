"""Column expressions on small hand-built rows, including NULLs and odd text."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import functions as F

from riskloom.functions import features as fx
from riskloom.operators.images import uuid5_url
from riskloom.operators.monitoring import md5_mod
from riskloom.sources.messages import parse_event_time


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_country_from_address(spark):
    # Addresses made up for the test.
    cases = {
        "1 Main St, Lagos, NG": "NG",
        "1 Main St, London, UK": "UK",
        "9 Road, Paris, FR 75001": "01",
        "c/o X, Karachi, PK, extra": "PK",
        "12 Rue, Lyon, fr": "fr",
        "": "",
        "a": "a",
        # ", US" occurs before ", NG": the first code in list order wins, not the first in the text.
        "x, US, NG": "NG",
    }
    for text, want in cases.items():
        assert _one(spark, fx.country_from_address(F.col("v")), text) == want, text
    assert _one(spark, fx.country_from_address(F.col("v")), None) is None


def test_tokens(spark):
    assert _one(spark, fx.last_token(F.col("v"), ",", "Unknown"), " a, b ,  c ") == "c"
    assert _one(spark, fx.last_token(F.col("v"), ",", "Unknown"), "") == "Unknown"
    assert _one(spark, fx.last_token(F.col("v"), ",", "Unknown"), None) == "Unknown"
    assert _one(spark, fx.first_token(F.col("v"), "."), "10.1.2.3") == "10"
    assert _one(spark, fx.first_token(F.col("v"), "."), "2001:db8::1") == "2001:db8::1"
    assert _one(spark, fx.first_token(F.col("v"), ".", "0"), "") == "0"


def test_night_and_weekend(spark):
    df = spark.createDataFrame([(h,) for h in (None, 0, 4, 5, 6, 21, 22, 23)], "h long")
    got = [r[0] for r in df.select(fx.night_flag("h")).collect()]
    assert got == [0, 1, 1, 1, 0, 0, 1, 1]
    got = [r[0] for r in df.select(fx.night_flag("h", end_inclusive=False)).collect()]
    assert got == [0, 1, 1, 0, 0, 0, 1, 1]
    # 2025-12-27 is a Saturday, 2025-12-29 a Monday.
    ts = spark.createDataFrame([(dt.datetime(2025, 12, 27, 12),), (dt.datetime(2025, 12, 29, 12),)], "t timestamp")
    assert [r[0] for r in ts.select(fx.is_weekend("t")).collect()] == [1, 0]
    assert [r[0] for r in ts.select(fx.day_of_week("t")).collect()] == [5, 0]


def test_velocity_score_and_risk_level(spark):
    rows = [(6, 0, 0, 1.0), (4, 0, 0, 0.9), (3, 21, 0, 0.8), (3, 11, 0, 0.6), (2, 5, 51, 0.5),
            (2, 5, 31, 0.4), (2, 5, 10, 0.2), (0, 0, 0, 0.0)]
    df = spark.createDataFrame(rows, "a long, b long, c long, want double")
    for r in df.select(fx.velocity_score("a", "b", "c").alias("s"), "want").collect():
        assert abs(r["s"] - r["want"]) < 1e-12
    lv = spark.createDataFrame([(0.8,), (0.79,), (0.5,), (0.3,), (0.29,)], "s double")
    assert [r[0] for r in lv.select(fx.risk_level("s")).collect()] == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "MINIMAL"]


def test_lenient_casts(spark):
    df = spark.createDataFrame([("3.7",), ("-3.7",), ("N/A",), (None,), ("1e3",), ("",), ("NaN",)], "v string")
    assert [r[0] for r in df.select(fx.lenient_long("v")).collect()] == [3, -3, None, None, 1000, None, None]
    assert [r[0] for r in df.select(fx.lenient_double("v")).collect()] == [3.7, -3.7, None, None, 1000.0, None, None]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([("1766083438265",), ("2025-12-22 04:26:05",), ("2025-12-22",), ("garbage",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(parse_event_time(F.col("v"))).collect()]
    assert got[0] == dt.datetime(2025, 12, 18, 18, 43, 58, 265000)
    assert got[1] == dt.datetime(2025, 12, 22, 4, 26, 5)
    assert got[2:] == [None, None, None]


def test_md5_bucket_matches_python(spark):
    ids = ["C0000000001", "c0000000001 ", "", "Ünïcode-Kunde", "x" * 300]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    got = [r[0] for r in df.select(md5_mod(F.concat(F.lit("fraud_model_v2:"), F.col("v")), 10000)).collect()]
    want = [int(hashlib.md5(("fraud_model_v2:" + i).encode()).hexdigest(), 16) % 10000 for i in ids]
    assert got == want


def test_uuid5_matches_python(spark):
    paths = ["s3://cv-raw/a/b/img_1.jpg", "minio://x/y.PNG", "lakefs://repo/main/ü.webp", ""]
    df = spark.createDataFrame([(p,) for p in paths], "v string")
    got = [r[0] for r in df.select(uuid5_url(F.col("v"))).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_URL, p)) for p in paths]


def test_normalize_timestamp(spark):
    df = spark.createDataFrame([("1766083438",), ("2025-12-22T04:26:05Z",), ("2025-12-22 04:26:05.123+00:00 junk",),
                                ("nope",), (None,)], "v string")
    got = [r[0] for r in df.select(fx.normalize_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2025, 12, 18, 18, 43, 58)
    assert got[1] == dt.datetime(2025, 12, 22, 4, 26, 5)
    assert got[2] == dt.datetime(2025, 12, 22, 4, 26, 5)
    assert got[3:] == [None, None]


def test_conform_to_schema(spark):
    from pyspark.sql import types as T
    from riskloom.sources.ingest import conform_to_schema
    df = spark.createDataFrame([("3.7", "yes", "None", "2025-01-02 03:04:05", "x"),
                                ("abc", "0", "1.5", "bad", "y"), (None, None, "nan", None, "z")],
                               "`Qty-Count` string, `Is Flag` string, amount string, `When` string, extra string")
    schema = T.StructType([T.StructField("qty_count", T.LongType()), T.StructField("is_flag", T.BooleanType()),
                           T.StructField("amount", T.DoubleType()), T.StructField("when", T.TimestampType()),
                           T.StructField("missing", T.StringType())])
    rows = conform_to_schema(df, schema).collect()
    assert [r["qty_count"] for r in rows] == [3, 0, 0]
    assert [r["is_flag"] for r in rows] == [True, False, None]
    assert [r["amount"] for r in rows] == [None, 1.5, None]
    assert rows[0]["when"] == dt.datetime(2025, 1, 2, 3, 4, 5) and rows[1]["when"] is None
    assert rows[0]["missing"] is None and "extra" not in conform_to_schema(df, schema).columns

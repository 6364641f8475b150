"""Materialised layer tables shared by the jobs of one session.

Silver and the training table feed dozens of reports. Recomputing them inside every report (and in
every branch of a report's plan) would repeat the heaviest shuffles, so the first job that needs a
layer writes it once as Parquet under the cluster's shared checkpoint folder and later jobs read it
back. When files are added to or replaced in the table folder, the layers are built anew. Reading Parquet (rather than a cached or checkpointed RDD) keeps column pruning and filter
pushdown for every consumer, and the written files survive executor loss.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import scratch_path

_LOCK = threading.RLock()
_TABLES: dict[tuple[str, str, str, str], str] = {}


def input_state(spark: SparkSession, root: str) -> str:
    """Tells whether files under ``root`` changed: their number and a hash of names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return str(tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))


def materialized(spark: SparkSession, root: str, name: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """Return layer ``name`` for the tables under ``root``, building and writing it on first use."""
    app = spark.sparkContext.applicationId
    key = (app, root, input_state(spark, root), name)
    with _LOCK:
        path = _TABLES.get(key)
        if path is None:
            tag = hashlib.sha1(root.encode()).hexdigest()[:10]
            path = scratch_path(spark, f"layer-{name}-{tag}")
            build().write.mode("errorifexists").parquet(path)
            _TABLES[key] = path
    return spark.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table of one job under the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forget(spark: SparkSession) -> None:
    """Drop this session's registry entries (the files stay with the checkpoint folder)."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for key in [k for k in _TABLES if k[0] == app]:
            del _TABLES[key]

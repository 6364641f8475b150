"""Tables that jobs append to without repeating rows when they run again."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with the columns of ``like`` before the first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return like.limit(0)


def append_missing(rows: DataFrame, path: str, *keys: str, partition_by: str | None = None) -> int:
    """Append the rows whose ``keys`` the table at ``path`` lacks; return how many. Keys must not be NULL."""
    new = rows.join(read_table(rows.sparkSession, path, rows).select(*keys), [*keys], "left_anti").select(*rows.columns).persist()
    try:
        count = new.count()
        if count:
            writer = new.write.mode("append")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        return count
    finally:
        new.unpersist()


def run_in_parts(rows: DataFrame, part: str, work: Callable[[DataFrame], DataFrame], target: str) -> int:
    """Apply ``work`` to the rows of each value of ``part`` in turn and store its results under ``target``.

    A part is recorded once its results are complete. A run that was stopped goes on with the first
    unrecorded part, and ``finished_rows`` leaves out what the stopped part had written. Returns the
    number of parts done now. ``part`` should have few values, such as months or model versions.
    """
    spark = rows.sparkSession
    values = rows.select(F.col(part).cast("string").alias("part")).distinct()
    done = read_table(spark, f"{target}/finished", values)
    waiting = values.join(done, values["part"].eqNullSafe(done["part"]), "left_anti").orderBy("part").collect()
    for (value,) in waiting:
        attempt = f"run-{os.urandom(8).hex()}"   # reads back as text, not as a number
        result = work(rows.filter(F.col(part).cast("string").eqNullSafe(F.lit(value))))
        result.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(f"{target}/rows")
        spark.createDataFrame([(value, attempt)], "part string, attempt string").coalesce(1).write.mode("append").parquet(f"{target}/finished")
    return len(waiting)


def finished_rows(spark: SparkSession, target: str) -> DataFrame:
    """The results of all finished parts."""
    rows = spark.read.parquet(f"{target}/rows")
    return rows.join(spark.read.parquet(f"{target}/finished").select("attempt"), "attempt", "left_semi").drop("attempt")

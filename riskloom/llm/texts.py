"""Shared helpers: intermediate tables and zero-copy access to UTF-8 text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import scratch_path

# Bytes of text handled at once inside a task; bounds the size of NumPy temporaries.
SLICE_BYTES = 1 << 18


class Scratch:
    """Intermediate tables of one job in the shared checkpoint folder, freed when the job needs them no more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and read it back, cutting lineage."""
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, keep: int = 0) -> None:
        """Delete the tables written so far, but for the last ``keep``."""
        done = self.paths[:len(self.paths) - keep]
        for path in done:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self.paths = self.paths[len(done):]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back, cutting lineage."""
    return Scratch(df.sparkSession).store(df, name)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs inside delete their shuffle files as soon as they end, so the next one has the disk to itself."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def utf8_slices(batch: pa.RecordBatch, column: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text.

    Yields ``(first_row, end_row, data, offsets)``: the rows' UTF-8 bytes back to back, and the
    ``rows + 1`` offsets into them. A NULL text has no bytes. A run holds one row at least.
    """
    array = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if len(array) == 0:
        return
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(array):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(array))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end

"""Incremental ingest of landed transaction files into the bronze table.

A landed file is loaded unless the audit table already records a successful load of it, so failed
or empty files are retried and a re-run after success loads nothing. The audit and the commit
ledger are derived from the same loaded rows, in one pass each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.features import normalize_timestamp

BRONZE_TABLE = "fraud_transactions"


def successful_files(audit: DataFrame, table: str = BRONZE_TABLE) -> DataFrame:
    return (audit.filter((F.col("table_name") == table) & (F.col("status") == "success"))
            .select(F.col("file_path").alias("source_file")).distinct())


def new_file_rows(raw: DataFrame, audit: DataFrame, table: str = BRONZE_TABLE) -> DataFrame:
    """Rows of landed files without a successful load (anti join on the file path)."""
    return raw.join(successful_files(audit, table), "source_file", "left_anti").select(*raw.columns)


def stamp_lineage(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add the load time and its date; source file and commit already travel with the rows."""
    ts = F.lit(as_of).cast("timestamp")
    return df.withColumn("ingested_at", ts).withColumn("ingestion_date", F.to_date(ts))


def ingest_bronze(raw: DataFrame, audit: DataFrame, as_of: dt.datetime,
                  table: str = BRONZE_TABLE) -> DataFrame:
    return stamp_lineage(new_file_rows(raw, audit, table), as_of)


def file_audit(loaded: DataFrame, table: str = BRONZE_TABLE) -> DataFrame:
    """One audit row per loaded file: its row count and status."""
    return (loaded.groupBy(F.col("source_file").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("file_path", F.lit(table).alias("table_name"), "row_count",
                    F.when(F.col("row_count") > 0, "success").otherwise("empty").alias("status")))


def commit_ledger_rows(loaded: DataFrame, table: str = BRONZE_TABLE) -> DataFrame:
    """One ledger row per storage commit of a load, with the rows it added to the table."""
    per = loaded.filter(F.col("source_commit").isNotNull()).groupBy(
        F.col("source_commit").alias("commit_id")).agg(F.count(F.lit(1)).alias("n"))
    return per.select("commit_id", F.lit("valid").alias("status"), F.array(F.struct(
        F.lit(table).alias("table_name"), F.col("n").cast("int").alias("record_count"))).alias("affected_tables"))


def run_ingest(spark: SparkSession, raw: DataFrame, audit_path: str, bronze_path: str,
               ledger_path: str, as_of: dt.datetime, table: str = BRONZE_TABLE) -> dict:
    """Load new files: append bronze, audit each file, upsert the commit ledger.

    The audit table at ``audit_path`` (Parquet) decides which files are new; the new audit rows are
    appended to it, so a second run finds nothing to load.
    """
    audit = spark.read.parquet(audit_path)
    loaded = ingest_bronze(raw, audit, as_of, table).persist()
    try:
        n = loaded.count()
        if n == 0:
            return {"rows": 0, "files": 0}
        (loaded.sortWithinPartitions("customer_id").write.mode("append")
         .partitionBy("ingestion_date").parquet(bronze_path))
        upsert_ledger(spark, commit_ledger_rows(loaded, table), ledger_path, as_of)
        audit_rows = file_audit(loaded, table).select(
            "file_path", "table_name", "status", "row_count",
            F.lit(None).cast("string").alias("error_message"),
            F.lit(as_of).cast("timestamp").alias("processed_at"))
        files = audit_rows.count()
        # The audit rows go last: they mark the files as loaded. Writing to the audit path also
        # invalidates cached plans that read it, so nothing derived from ``loaded`` follows.
        audit_rows.write.mode("append").parquet(audit_path)
        return {"rows": n, "files": files}
    finally:
        loaded.unpersist()


def upsert_ledger(spark: SparkSession, rows: DataFrame, ledger_path: str,
                  recorded_at: dt.datetime | None = None) -> None:
    """Upsert ledger rows as an append-only log; ``read_ledger`` keeps the newest row per commit.

    Appending (instead of rewriting the table in place) keeps every earlier version readable and
    never deletes files, while a commit's table list is still replaced for readers.
    """
    stamp = F.lit(recorded_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    rows.withColumn("recorded_at", stamp).write.mode("append").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The current ledger: the latest recorded row of every commit."""
    log = spark.read.parquet(ledger_path)
    cols = [c for c in log.columns if c != "recorded_at"]
    return (log.groupBy("commit_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("recorded_at")).alias("r"))
            .select("r.*"))


def snapshot_database(spark: SparkSession, url: str, table: str, partition_column: str,
                      lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Copy an operational table through JDBC, reading ``partitions`` key ranges in parallel."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def normalize_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def conform_to_schema(df: DataFrame, schema) -> DataFrame:
    """Select, rename and cast landed columns to ``schema`` (a ``StructType``).

    Names match after lower-casing and turning spaces and dashes into underscores; extra columns
    are dropped and missing ones become NULL. Text 'None' and 'nan' count as NULL. Integers: a
    direct cast, else the floor of a double, else 0 (also for NULL). Booleans: true, 1 or yes
    (any case) are true. Unparsable doubles and timestamps become NULL.
    """
    by_norm: dict[str, str] = {}
    for c in df.columns:
        by_norm.setdefault(normalize_name(c), c)
    out = []
    for f in schema.fields:
        src = by_norm.get(normalize_name(f.name))
        if src is None:
            raw = F.lit(None).cast("string")
        else:
            raw = F.col(f"`{src}`").cast("string")
        text = F.when(raw.isin("None", "nan"), F.lit(None).cast("string")).otherwise(raw)
        t = f.dataType
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            v = F.coalesce(text.try_cast("bigint"), F.floor(text.try_cast("double")).try_cast("bigint"), F.lit(0))
        elif isinstance(t, T.BooleanType):
            v = F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(F.trim(text)).isin("true", "1", "yes"))
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            v = text.try_cast("double")
        elif isinstance(t, T.TimestampType):
            v = normalize_timestamp(text)
        elif isinstance(t, T.DateType):
            v = F.to_date(normalize_timestamp(text))
        else:
            v = text
        out.append(v.cast(t).alias(f.name))
    return df.select(*out)

"""Reading the landed Parquet tables.

Every table is one Parquet dataset under a root folder, ``<root>/<name>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "transactions_raw", "topic_messages", "ingest_audit", "review_tasks", "webhook_events",
    "prediction_log", "fraud_outcomes", "image_manifest", "image_objects", "image_pixels",
    "detections", "model_runs", "llm_responses",
)

# The 16 business columns of a transaction, in table order.
TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "transaction_amount", "transaction_date", "payment_method",
    "product_category", "quantity", "customer_age", "customer_location", "device_used",
    "ip_address", "shipping_address", "billing_address", "is_fraudulent", "account_age_days",
    "transaction_hour",
)

# Lineage columns carried by the landed transaction files.
LINEAGE_COLUMNS = ("source_file", "source_commit")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``root``.

    Calendar features, UTC days and epoch-aligned windows are defined on UTC wall time, so the
    session time zone is pinned to UTC for the jobs that read these tables.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))

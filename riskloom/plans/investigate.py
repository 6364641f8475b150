"""Jobs for investigators and operations: customer rings and reconciliation with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import lineage, rings
from riskloom.plans.catalog import stored
from riskloom.plans.features import SILVER_CTE, silver
from riskloom.sources.tables import load

# Jobs of this module, in the order they are documented.
QUERIES = (
    "fraud_rings",
    "reconcile_source",
)


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked by shared IP or shipping addresses, directly or through others, with their group's fraud."""
    return rings.fraud_rings(silver(spark, root), stored)


def reconcile_source(spark: SparkSession, root: str) -> DataFrame:
    """Transactions on which the cleaned table and the operational database don't agree."""
    return lineage.reconcile(load(spark, root, "operational_transactions"), silver(spark, root))


RECONCILE_SOURCE_SQL = f"""WITH {SILVER_CTE},
j AS (
  SELECT coalesce(o.transaction_id, s.transaction_id) AS transaction_id, o.transaction_id AS o_id, s.transaction_id AS s_id,
    CAST(o.transaction_amount AS DOUBLE) AS source_amount, s.transaction_amount AS lake_amount,
    list_filter([
      CASE WHEN o.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
      CASE WHEN coalesce(abs(CAST(o.transaction_amount AS DOUBLE) - s.transaction_amount) > 0.005, true) THEN 'transaction_amount' END,
      CASE WHEN o.transaction_date IS DISTINCT FROM s.transaction_date THEN 'transaction_date' END,
      CASE WHEN o.is_fraudulent IS DISTINCT FROM s.is_fraudulent THEN 'is_fraudulent' END], lambda x: x IS NOT NULL) AS changed
  FROM operational_transactions o FULL JOIN silver s ON s.transaction_id = o.transaction_id
)
SELECT transaction_id, CASE WHEN s_id IS NULL THEN 'missing' WHEN o_id IS NULL THEN 'extra' ELSE 'changed' END AS status,
  CASE WHEN s_id IS NULL OR o_id IS NULL THEN [] ELSE changed END AS changed_columns, source_amount, lake_amount
FROM j WHERE s_id IS NULL OR o_id IS NULL OR len(changed) > 0"""

"""Groups of customers connected by shared values, however long the chain between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKING_COLUMNS = ("ip_address", "shipping_address")


def shared_values(rows: DataFrame, columns: tuple[str, ...] = LINKING_COLUMNS) -> DataFrame:
    """Distinct (customer_id, value) pairs of values that at least two customers have.

    A value is a column's number and text, so texts of different columns never match. Blank and
    unknown texts are left out.
    """
    values = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("text")) for i, c in enumerate(columns)])
    pairs = rows.select("customer_id", F.explode(values).alias("value")).filter(
        F.col("value.text").isNotNull() & (F.trim("value.text") != "") & (F.col("value.text") != "unknown")).distinct()
    several = pairs.groupBy("value").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).filter("a < b")
    return pairs.join(several.select("value"), "value", "left_semi").select("customer_id", "value")


def connect(pairs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label every customer of ``pairs`` with the least customer that values lead to: customer_id, ring_id.

    In each round every group takes over the least label that any of its members shares a value with,
    and then that label's own new label, so chains halve at least. Minima are aggregated before they
    move, so a value or group with very many customers doesn't meet in one task. ``store`` writes a
    table to shared storage and reads it back.
    """
    pairs = store(pairs)
    labels = store(pairs.select("customer_id").distinct().withColumn("ring_id", F.col("customer_id")))
    while True:
        by_value = pairs.join(labels, "customer_id").groupBy("value").agg(F.min("ring_id").alias("least"))
        by_customer = pairs.join(by_value, "value").groupBy("customer_id").agg(F.min("least").alias("least"))
        moves = store(labels.join(by_customer, "customer_id").groupBy("ring_id").agg(F.min("least").alias("least")))
        if moves.filter("least < ring_id").isEmpty():
            return labels
        further = moves.select(F.col("ring_id").alias("least"), F.col("least").alias("further"))
        jumps = moves.join(further, "least", "left").select("ring_id", F.coalesce("further", "least").alias("next"))
        labels = store(labels.join(jumps, "ring_id").select("customer_id", F.col("next").alias("ring_id")))


def fraud_rings(rows: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rings of at least two customers, with the transactions and frauds of all their members."""
    members = connect(shared_values(rows), store)
    customers = rows.groupBy("customer_id").agg(F.count("*").alias("transactions"), F.count_if(F.col("is_fraudulent") == 1).alias("frauds"))
    totals = members.join(customers, "customer_id").groupBy("ring_id").agg(
        F.count("*").alias("ring_customers"), F.sum("transactions").alias("ring_transactions"), F.sum("frauds").alias("ring_frauds"))
    return members.join(totals, "ring_id").select("customer_id", "ring_id", "ring_customers", "ring_transactions", "ring_frauds")

"""Streaming evaluation of the prediction log: per-request results and running accuracy per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def running_accuracy(log: DataFrame) -> DataFrame:
    """scored / labelled / correct counts and accuracy per stage (batch or streaming input)."""
    ok = F.col("status") == "ok"
    labelled = ok & F.col("actual_label").isNotNull()
    correct = labelled & (F.col("fraud_prediction") == F.col("actual_label"))
    g = log.groupBy("model_stage").agg(
        F.count_if(ok).alias("scored"), F.count_if(labelled).alias("labelled"),
        F.count_if(correct).alias("correct"))
    return g.withColumn("accuracy", F.when(F.col("labelled") > 0, F.col("correct") / F.col("labelled")))


def request_results(log: DataFrame) -> DataFrame:
    """One result row per scored request, with correctness (NULL without a label) and its date."""
    return log.filter(F.col("status") == "ok").select(
        "result_id", "request_id", "transaction_id", "model_stage", "model_version", "fraud_probability",
        "fraud_prediction", "actual_label",
        F.when(F.col("actual_label").isNotNull(),
               (F.col("fraud_prediction") == F.col("actual_label")).cast("int")).alias("is_correct"),
        "request_timestamp", F.to_date("request_timestamp").alias("request_date"))


def start_evaluation_stream(spark: SparkSession, log_path: str, schema, results_path: str,
                            accuracy_sink: str, checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Append per-request results to a date-partitioned table and keep running accuracy in memory.

    Both queries are checkpointed under ``checkpoint`` so a restart neither loses nor repeats rows.
    """
    stream = spark.readStream.schema(schema).parquet(log_path)
    results = (request_results(stream).writeStream.format("parquet").option("path", results_path)
               .option("checkpointLocation", f"{checkpoint}/results").partitionBy("request_date")
               .outputMode("append").start())
    accuracy = (running_accuracy(stream).writeStream.format("memory").queryName(accuracy_sink)
                .option("checkpointLocation", f"{checkpoint}/accuracy").outputMode("complete").start())
    return results, accuracy

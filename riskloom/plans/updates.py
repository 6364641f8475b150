"""Jobs that keep stored tables up to date: new files, predictions, evaluations, reviews and reports.

Each can be stopped at any point and run again: it goes on where it stopped and repeats nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import history, layers, lineage, monitoring, quality, stats
from riskloom.plans import pipeline
from riskloom.plans import models as model_plans
from riskloom.plans.features import training
from riskloom.session import scratch_path
from riskloom.sources import ingest
from riskloom.sources.messages import latest_per_key
from riskloom.sources.parts import append_missing, read_table, run_in_parts
from riskloom.sources.tables import load

# Jobs of this module, in the order they are documented.
QUERIES = (
    "incremental_load",
)

REPORT = "layer string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_after bigint"


# -- layers -----------------------------------------------------------------------------------------

def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """What loading the newly landed files adds to and changes in each layer.

    The layers of the files loaded earlier are built first, in a folder of their own, by the same steps.
    """
    target = scratch_path(spark, "layers")
    landed = load(spark, root, "transactions_raw")
    reviews = layers.extract_review_labels(load(spark, root, "review_tasks"), lineage.reverted_commits(pipeline.ledger(spark, root)))
    loaded = landed.join(ingest.successful_files(load(spark, root, "ingest_audit")), "source_file", "left_semi").select(*landed.columns)
    update_layers(spark, loaded, reviews, target, pipeline.DEFAULT_AS_OF - dt.timedelta(days=1))
    return update_layers(spark, landed, reviews, target, pipeline.DEFAULT_AS_OF)


def update_layers(spark: SparkSession, landed: DataFrame, reviews: DataFrame, target: str, as_of: dt.datetime) -> DataFrame:
    """Load the files in ``landed`` that the tables under ``target`` don't hold yet; report rows per layer.

    Bronze, silver and gold only gain rows. Late transactions change the features of their customers'
    later ones; ``stored_training`` reads the newest version of each training row. The audit rows,
    which mark the files as loaded, are written last.
    """
    like = {"bronze": landed, "silver": layers.build_silver(landed)}
    like["gold"] = layers.build_gold(like["silver"])
    like["training"] = history.training_features(like["silver"]).selectExpr("*", "0 as version", "false as replaces")

    def rows_stored() -> dict[str, int]:
        tables = {name: read_table(spark, f"{target}/{name}", columns) for name, columns in like.items()}
        return {name: (t.filter("not replaces") if name == "training" else t).count() for name, t in tables.items()}

    audit_like = spark.createDataFrame([], "file_path string, table_name string, row_count long, status string, processed_at timestamp")
    waiting = ingest.new_file_rows(landed, read_table(spark, f"{target}/audit", audit_like))
    files = waiting.select("source_file").distinct().persist()
    before, changed = rows_stored(), 0
    try:
        if not files.isEmpty():
            changed = _add_files(spark, waiting, files, like, reviews, target, as_of)
    finally:
        files.unpersist()
    after = rows_stored()
    return spark.createDataFrame([(name, before[name], after[name] - before[name], changed if name == "training" else 0, after[name])
                                  for name in like], REPORT)


def _add_files(spark: SparkSession, waiting: DataFrame, files: DataFrame, like: dict[str, DataFrame], reviews: DataFrame,
               target: str, as_of: dt.datetime) -> int:
    """Each step adds only what its table lacks, so after a stop all of them can run again."""
    def current(name: str) -> DataFrame:
        return read_table(spark, f"{target}/{name}", like[name])

    rows = waiting.join(current("bronze").select("source_file").distinct(), "source_file", "left_anti").select(*waiting.columns)
    layers.write_layer(ingest.stamp_lineage(rows, as_of), f"{target}/bronze", partition_by="ingestion_date", sort_by="customer_id")
    fresh = current("bronze").join(files, "source_file", "left_semi")
    layers.write_layer(layers.build_silver(fresh, current("silver")), f"{target}/silver", sort_by="customer_id")
    silver = current("silver")
    added = silver.join(files, "source_file", "left_semi").select(*silver.columns)
    gold = layers.build_gold(layers.apply_annotations(added, reviews), current("gold"))
    layers.write_layer(gold.select(*like["gold"].columns), f"{target}/gold", sort_by="customer_id")
    affected = silver.join(added.select("customer_id").distinct(), "customer_id", "left_semi").select(*silver.columns)
    changed = update_training(spark, history.training_features(affected), f"{target}/training")
    ingest.file_audit(fresh).withColumn("processed_at", F.lit(as_of).cast("timestamp")).write.mode("append").parquet(f"{target}/audit")
    return changed


def update_training(spark: SparkSession, rows: DataFrame, path: str, tolerance: float = 1e-6) -> int:
    """Append the training rows that are new or differ from the stored ones; return how many differ."""
    log = read_table(spark, path, rows.selectExpr("*", "cast(0 as int) as version", "false as replaces"))
    old = latest_per_key(log, "transaction_id", order=("version",))
    version = log.agg(F.coalesce(F.max("version"), F.lit(0)) + 1).first()[0]

    def differs(column: str, kind: str) -> Column:
        new, was = F.col(f"new.{column}"), F.col(f"old.{column}")
        other = ~new.eqNullSafe(was)
        return other & F.coalesce(F.abs(new - was) > tolerance, F.lit(True)) if kind == "double" else other

    any_differs = F.lit(False)
    for column, kind in rows.dtypes:
        any_differs = any_differs | differs(column, kind)
    known = F.col("old.transaction_id").isNotNull()
    delta = rows.alias("new").join(old.alias("old"), F.col("new.transaction_id") == F.col("old.transaction_id"), "left").filter(
        ~known | any_differs).select("new.*", F.lit(version).cast("int").alias("version"), known.alias("replaces"))
    layers.write_layer(delta, path, sort_by="customer_id")
    return spark.read.parquet(path).filter((F.col("version") == version) & F.col("replaces")).count()


def stored_training(spark: SparkSession, path: str) -> DataFrame:
    """The current training rows of a table that ``update_training`` keeps."""
    return latest_per_key(spark.read.parquet(path), "transaction_id", order=("version",)).drop("version", "replaces")


# -- reviews and commits ----------------------------------------------------------------------------

def record_reviews(reviewed: DataFrame, path: str) -> int:
    """Store each review state that a transaction has reached; ``with_recorded_reviews`` applies them."""
    states = reviewed.filter("review_status <> 'pending'").select("transaction_id", "review_status", "reviewed_label", "annotated_by", "annotated_at")
    return append_missing(states, path, "transaction_id", "review_status", partition_by="review_status")


def with_recorded_reviews(silver: DataFrame, path: str) -> DataFrame:
    """Silver with the furthest recorded review state of each row: reviewed before in review before pending."""
    order = F.struct((F.col("review_status") == "reviewed").alias("final"), "annotated_at")
    state = F.struct("review_status", "reviewed_label", "annotated_by", "annotated_at")
    furthest = silver.sparkSession.read.parquet(path).groupBy("transaction_id").agg(F.max_by(state, order).alias("_state"))
    joined = silver.join(furthest, "transaction_id", "left")
    known = F.col("_state").isNotNull()
    return joined.select(*[F.when(known, F.col("_state")[c]).otherwise(F.col(c)).alias(c)
                           if c in ("review_status", "reviewed_label", "annotated_by", "annotated_at") else c for c in silver.columns])


def record_commits(ledger: DataFrame, path: str, as_of: dt.datetime) -> int:
    """Store the commits that are new or have changed; ``ingest.read_ledger`` gives the current state of each."""
    spark = ledger.sparkSession
    stored = read_table(spark, path, ledger.withColumn("recorded_at", F.lit(as_of).cast("timestamp")))
    newest = latest_per_key(stored, "commit_id", order=("recorded_at",)).select(*ledger.columns)
    changed = ledger.exceptAll(newest).persist()
    try:
        count = changed.count()
        if count:
            ingest.upsert_ledger(spark, changed, path, as_of)
        return count
    finally:
        changed.unpersist()


# -- predictions, evaluations and checks ------------------------------------------------------------

def record_predictions(spark: SparkSession, root: str, target: str) -> int:
    """Score all transactions month by month, apply the live rules and store the decisions.

    ``finished_rows`` reads them. Months that are stored already are not scored again.
    """
    rows = training(spark, root).withColumn("month", F.date_format("event_timestamp", "yyyy-MM"))
    return run_in_parts(rows, "month", lambda part: model_plans.decided(spark, root, part), target)


def record_training_run(spark: SparkSession, root: str, path: str, as_of: dt.date = pipeline.DEFAULT_AS_OF.date()) -> int:
    """Store the size of the model's training split and its quality on the test split, once for each data version."""
    version = pipeline.data_version(spark, root, as_of).select("data_version").scalar()
    split = model_plans.split(spark, root)
    test = model_plans.train_fraud_model(spark, root).withColumn("fraud_prediction", (F.col("fraud_probability") >= 0.5).cast("int"))
    test = test.withColumn("part", F.lit("test"))
    metrics = monitoring.confusion_metrics(test, ["part"], "final_label").join(
        stats.auc_by_group(test, ["part"], "fraud_probability", "final_label").select("part", F.col("auc").alias("roc_auc")), "part")
    run = metrics.select(version.alias("data_version"), split.filter("split = 'train'").agg(F.count("*")).scalar().alias("train_rows"),
                         F.col("rows").alias("test_rows"), "accuracy", "precision", "recall", "f1", "roc_auc")
    return append_missing(run, path, "data_version")


def record_evaluation(log: DataFrame, target: str) -> int:
    """Evaluate the logged predictions of one model version after the other and store the metrics."""
    return run_in_parts(log, "model_version", monitoring.batch_evaluation, target)


def record_expectations(rows: DataFrame, suite: list[quality.Expectation], layer: str, day: dt.date, path: str) -> int:
    """Store the results of a layer's checks once for each day."""
    results = quality.run_expectations(rows, suite).select(F.lit(layer).alias("layer"), F.lit(day).alias("checked_on"), "*")
    return append_missing(results, path, "layer", "checked_on", "name")

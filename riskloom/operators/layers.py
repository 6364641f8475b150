"""Bronze → silver → review → gold layer jobs.

Every operator returns a new DataFrame; writing is a separate step (``write_layer``) so a job can be
re-run or dry-run. Merges are insert-only anti joins, so running a job twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.history import task_count
from riskloom.sources.tables import LINEAGE_COLUMNS, TRANSACTION_COLUMNS

# Text columns filled with 'unknown' when NULL during cleaning.
FILLED_TEXT_COLUMNS = ("payment_method", "product_category", "customer_location", "device_used",
                       "ip_address", "shipping_address", "billing_address")
REQUIRED_COLUMNS = ("transaction_id", "customer_id", "transaction_amount", "transaction_date")

SILVER_COLUMNS = TRANSACTION_COLUMNS + LINEAGE_COLUMNS + (
    "review_status", "reviewed_label", "annotations", "annotated_by", "annotated_at")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Drop rows lacking id, customer, amount or date; fill text, quantity and age defaults."""
    kept = raw.dropna(subset=list(REQUIRED_COLUMNS))
    fills = {c: "unknown" for c in FILLED_TEXT_COLUMNS}
    return kept.fillna(fills).fillna({"quantity": 1, "customer_age": 0})


def dedupe_first_arrival(df: DataFrame, key: str = "transaction_id",
                         order: tuple[str, ...] = ("source_file", "transaction_amount")) -> DataFrame:
    """Keep one row per key: the smallest ``order`` tuple (first landed file, then smallest amount).

    Rows that tie there are told apart by their remaining columns, so reruns keep the same row.

    Whole rows can only be compared by a sorting aggregate. It runs after the shuffle, in tasks of a
    bounded number of rows: before it, a task would sort all rows of its part of a file, and
    well-packed files hold millions in each. Repeats of one key are sorted in one task, which spills.
    """
    cols = df.columns
    maps = [c for c, kind in df.dtypes if "map<" in kind]   # cannot be compared
    ranked = F.struct(*order, *[c for c in cols if c not in order and c not in maps])
    first = F.min_by(F.struct(*cols), ranked) if maps else F.min(ranked)
    return (df.repartition(task_count(df), key).groupBy(key).agg(first.alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def with_review_columns(df: DataFrame, status: str = "pending") -> DataFrame:
    """Add review state columns; a NULL status becomes ``status``."""
    existing = set(df.columns)
    out = df
    defaults = {
        "review_status": F.lit(status),
        "reviewed_label": F.lit(None).cast("bigint"),
        "annotations": F.lit(None).cast("string"),
        "annotated_by": F.lit(None).cast("string"),
        "annotated_at": F.lit(None).cast("timestamp"),
    }
    for name, value in defaults.items():
        if name not in existing:
            out = out.withColumn(name, value)
    return out.withColumn("review_status", F.coalesce(F.col("review_status"), F.lit(status)))


def build_silver(bronze: DataFrame, existing_silver: DataFrame | None = None,
                 lookback_days: int | None = None, as_of: dt.datetime | None = None,
                 ingestion_date: str = "ingestion_date") -> DataFrame:
    """Insert-only merge of bronze into silver by transaction id; new rows are pending review.

    With ``existing_silver`` the result holds only the ids it lacks (the rows to append). With
    ``lookback_days`` both sides are limited to ingestion dates in the last days before ``as_of``
    (partition pruning on large tables); ``None`` considers the whole history.
    """
    cols = list(TRANSACTION_COLUMNS + LINEAGE_COLUMNS)
    if lookback_days is not None:
        since = F.date_sub(F.to_date(F.lit(as_of)), lookback_days)
        bronze = bronze.filter(F.col(ingestion_date) >= since)
        if existing_silver is not None and ingestion_date in existing_silver.columns:
            existing_silver = existing_silver.filter(F.col(ingestion_date) >= since)
    clean = dedupe_first_arrival(clean_transactions(bronze.select(*cols)))
    new_rows = with_review_columns(clean).select(*SILVER_COLUMNS)
    if existing_silver is not None:
        new_rows = new_rows.join(existing_silver.select("transaction_id"), "transaction_id",
                                 "left_anti")
    return new_rows


def label_text(label) -> F.Column:
    return F.when(F.col(label) == 1, F.lit("fraud")).otherwise(F.lit("legit"))


def review_batch(silver: DataFrame, n: int = 15000) -> DataFrame:
    """The ``n`` newest pending rows (ties by larger id): a top-k, planned as TakeOrderedAndProject."""
    return (silver.filter(F.col("review_status") == "pending")
            .orderBy(F.col("transaction_date").desc(), F.col("transaction_id").desc())
            .limit(n))


def export_review_batch(silver: DataFrame, tasks: DataFrame, n: int = 15000) -> DataFrame:
    """Pick the review batch and mark which ids still need a labelling task."""
    batch = review_batch(silver, n)
    have_task = (tasks.filter(F.col("project") == "fraud_review")
                 .select(F.col("data.transaction_id").alias("transaction_id"))
                 .filter(F.col("transaction_id").isNotNull()).distinct()
                 .withColumn("_has_task", F.lit(True)))
    return (batch.join(have_task, "transaction_id", "left")
            .select("transaction_id", "customer_id", "transaction_amount",
                    label_text("is_fraudulent").alias("label_text"), "source_commit",
                    F.col("_has_task").isNull().alias("exported"),
                    F.lit("in_review").alias("review_status")))


def mark_in_review(silver: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Silver with every batch id moved to ``in_review`` ."""
    marked = batch_ids.select("transaction_id").withColumn("_in_batch", F.lit(True))
    return (silver.join(marked, "transaction_id", "left")
            .withColumn("review_status", F.when(F.col("_in_batch"), F.lit("in_review"))
                        .otherwise(F.col("review_status")))
            .drop("_in_batch").select(*silver.columns))


def annotator_name(completed_by) -> F.Column:
    """Email, else username, else 'unknown'; a bare number is kept as its text."""
    c = F.col(completed_by) if isinstance(completed_by, str) else completed_by
    email = F.get_json_object(c, "$.email")
    user = F.get_json_object(c, "$.username")
    bare = F.when(c.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(c))
    return F.coalesce(email, user, bare, F.lit("unknown"))


def extract_review_labels(tasks: DataFrame, reverted_commits: DataFrame | None = None) -> DataFrame:
    """Finished fraud reviews: one (transaction_id, label, annotator) per id, highest task id wins."""
    t = tasks.filter(F.col("project") == "fraud_review")
    live = F.filter("annotations", lambda a: ~F.coalesce(a["was_cancelled"], F.lit(False)))
    t = t.withColumn("_ann", F.try_element_at(live, F.lit(-1))).filter(F.col("_ann").isNotNull())
    first_label = F.try_element_at(F.filter(F.col("_ann.result"),
                                            lambda r: r["from_name"] == "fraud_label"), F.lit(1))
    choices = F.transform(first_label["value"]["choices"], lambda x: F.lower(x))
    def has(*words):
        return F.exists(choices, lambda x: x.isin(list(words)))

    label = (F.when(has("fraud", "suspicious"), F.lit(1))
             .when(has("legit", "legitimate"), F.lit(0)))
    t = t.select("id", F.col("data.transaction_id").alias("transaction_id"),
                 F.col("data.source_commit").alias("source_commit"),
                 label.cast("bigint").alias("label"),
                 annotator_name(F.col("_ann.completed_by")).alias("annotator"))
    t = t.filter(F.col("label").isNotNull() & F.col("transaction_id").isNotNull())
    if reverted_commits is not None:
        rc = reverted_commits.select(F.col("commit_id").alias("source_commit"))
        t = t.join(rc, "source_commit", "left_anti")
    latest = (t.groupBy("transaction_id")
              .agg(F.max_by(F.struct("label", "annotator"), F.col("id")).alias("_w")))
    return latest.select("transaction_id", F.col("_w.label").alias("label"),
                         F.col("_w.annotator").alias("annotator"))


def apply_annotations(silver: DataFrame, labels: DataFrame,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Apply labels to matched rows that are not yet reviewed; reviewed rows are never overwritten."""
    l = labels.select("transaction_id", F.col("label").alias("_label"),
                      F.col("annotator").alias("_annotator"), F.lit(True).alias("_matched"))
    j = silver.join(l, "transaction_id", "left").withColumn(
        "_upd", F.coalesce(F.col("_matched"), F.lit(False)) & (F.col("review_status") != "reviewed"))
    upd = F.col("_upd")
    ts = F.lit(as_of).cast("timestamp") if as_of else F.col("annotated_at")
    return j.withColumns({
        "review_status": F.when(upd, F.lit("reviewed")).otherwise(F.col("review_status")),
        "reviewed_label": F.when(upd, F.col("_label")).otherwise(F.col("reviewed_label")),
        "annotated_by": F.when(upd, F.substring(F.col("_annotator"), 1, 100)).otherwise(F.col("annotated_by")),
        "annotated_at": F.when(upd, ts).otherwise(F.col("annotated_at")),
    }).select(*silver.columns)


def annotation_merge_counts(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of labels applied, skipped as already reviewed, and without a silver row."""
    j = labels.select("transaction_id").join(
        silver.select("transaction_id", "review_status"), "transaction_id", "left")
    return j.agg(
        F.count_if(F.col("review_status").isNotNull() & (F.col("review_status") != "reviewed")).alias("updated"),
        F.count_if(F.col("review_status") == "reviewed").alias("already_reviewed"),
        F.count_if(F.col("review_status").isNull()).alias("not_found"))


def auto_review(silver: DataFrame) -> DataFrame:
    """Accept the source label for in-review rows with a 0/1 label."""
    ok = (F.col("review_status") == "in_review") & F.col("is_fraudulent").isin(0, 1)
    return silver.withColumns({
        "reviewed_label": F.when(ok, F.col("is_fraudulent")).otherwise(F.col("reviewed_label")),
        "annotated_by": F.when(ok, F.lit("auto")).otherwise(F.col("annotated_by")),
        "review_status": F.when(ok, F.lit("reviewed")).otherwise(F.col("review_status")),
    })


def resolve_labels(df: DataFrame) -> DataFrame:
    """final_label = reviewed label, else source label, else 0; event time = transaction date."""
    return (df.withColumn("final_label", F.coalesce(F.col("reviewed_label"), F.col("is_fraudulent"),
                                                    F.lit(0)).cast("bigint"))
            .withColumn("event_timestamp", F.col("transaction_date")))


def resolve_training_labels(training: DataFrame, outcomes: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The best-known label of each training row: latest late outcome, else human review, else source label, else 0.

    ``reviewed`` is silver with its reviews applied. ``label_changed`` tells whether the label differs
    from the one that the row was trained with.
    """
    outcome = outcomes.groupBy("transaction_id").agg(F.max_by("outcome_label", F.struct("reported_at", "outcome_label")).alias("_outcome"))
    known = training.select("transaction_id", "final_label").join(
        reviewed.select("transaction_id", "reviewed_label", "is_fraudulent"), "transaction_id", "left").join(outcome, "transaction_id", "left")
    sources = {"outcome": "_outcome", "review": "reviewed_label", "source": "is_fraudulent"}
    label = F.coalesce(*sources.values(), F.lit(0)).cast("bigint")
    source = F.coalesce(*[F.when(F.col(c).isNotNull(), name) for name, c in sources.items()], F.lit("default"))
    return known.select("transaction_id", label.alias("label"), source.alias("label_source"),
                        (label != F.col("final_label")).alias("label_changed"))


def build_gold(silver: DataFrame, existing_gold: DataFrame | None = None,
               lookback_days: int | None = None, as_of: dt.datetime | None = None,
               ingestion_date: str = "ingestion_date") -> DataFrame:
    """Reviewed silver rows with resolved labels, only ids gold does not hold yet (optionally only
    checked against gold's last ``lookback_days`` of ingestion dates)."""
    rows = resolve_labels(silver.filter(F.col("review_status") == "reviewed"))
    if existing_gold is not None:
        if lookback_days is not None and ingestion_date in existing_gold.columns:
            since = F.date_sub(F.to_date(F.lit(as_of)), lookback_days)
            existing_gold = existing_gold.filter(F.col(ingestion_date) >= since)
        rows = rows.join(existing_gold.select("transaction_id"), "transaction_id", "left_anti")
    return rows


def review_task_payloads(batch: DataFrame) -> DataFrame:
    """The labelling-tool task of each batch row: NULL numbers become 0, NULL text empty, the
    source label is shown as 'fraud' or 'legit', and the source commit travels with the task."""
    num = {"transaction_amount": "double", "quantity": "bigint", "customer_age": "bigint",
           "account_age_days": "bigint", "transaction_hour": "bigint"}
    text = ("transaction_id", "customer_id", "payment_method", "product_category", "customer_location",
            "device_used", "ip_address", "shipping_address", "billing_address")
    data = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text],
                    *[F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in num.items()],
                    F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss").alias("transaction_date"),
                    label_text("is_fraudulent").alias("label"),
                    F.col("source_commit").alias("source_commit"))
    return batch.select("transaction_id", F.to_json(data).alias("task_json"))


def layer_summary(silver: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Volumes, labels and amount range over ``[as_of - days, as_of)`` with alert flags."""
    start = as_of - dt.timedelta(days=days)
    w = silver.filter((F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(as_of)))
    agg = w.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("customer_id").alias("customers"),
        F.count_if(F.col("is_fraudulent") == 1).alias("fraud_rows"),
        F.count_if(F.col("is_fraudulent") == 0).alias("legit_rows"),
        F.avg("transaction_amount").alias("avg_amount"),
        F.min("transaction_amount").alias("min_amount"),
        F.max("transaction_amount").alias("max_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"))
    return agg.select(
        "*",
        F.coalesce((F.col("row_count") > 0) & (F.col("fraud_rows") / F.col("row_count") > 0.5),
                   F.lit(False)).alias("high_fraud_rate"),
        F.coalesce((F.col("row_count") > 0) & (F.col("avg_amount") <= 0), F.lit(False)).alias("bad_amount"))


def review_progress(silver: DataFrame) -> DataFrame:
    return silver.groupBy("review_status").agg(F.count(F.lit(1)).alias("rows"))


def write_layer(df: DataFrame, path: str, partition_by: str | None = None,
                sort_by: str | None = None, mode: str = "append") -> None:
    """Write a layer as Parquet, partitioned by date and sorted by entity within each file.

    Sorting within partitions (not globally) keeps Parquet min/max statistics tight for entity
    lookups without a second shuffle.
    """
    out = df
    if sort_by:
        out = out.sortWithinPartitions(sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


"""Storage-commit lineage: the commit ledger, per-commit impact, retraction and audits.

Rows carry the storage commit that added them (``source_commit``). Retracting a commit is an anti
join against the (small) set of commits to remove; every layer is rewritten without those rows, so a
second run removes nothing. Commit sets are aggregates of the ledger or of a table's distinct
commits; they grow with the number of loads, not with the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("commit_message", T.StringType()),
    T.StructField("committer", T.StringType()),
    T.StructField("commit_metadata", T.StructType([T.StructField("source", T.StringType())])),
    T.StructField("source_ref", T.StringType()),
    T.StructField("diff", T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                                    T.StructField("type", T.StringType())]))),
])
IMAGE_SUFFIX = r"(?i)\.(jpg|jpeg|png|webp)$"
HEX64 = r"Revert ([0-9a-f]{64})"


def commit_ledger(events: DataFrame) -> DataFrame:
    """Commits with status valid/reverted, revert time, changed-path and image counts."""
    # One event per event_id (redeliveries collapse to the first delivery).
    ev = (events.groupBy("event_id")
          .agg(F.min_by(F.struct(*[F.col(c) for c in events.columns]), F.col("id")).alias("e"))
          .select("e.*"))
    ev = ev.withColumn("p", F.from_json("payload", PAYLOAD_SCHEMA))
    diff = F.col("p.diff")
    commits = ev.filter(F.col("event_type").isin("post-commit", "post-merge")).select(
        "commit_id", "repository", "received_at", "id",
        F.coalesce(F.size(diff), F.lit(0)).alias("changed_paths"),
        F.coalesce(F.size(F.filter(diff, lambda d: d["path"].rlike(IMAGE_SUFFIX))), F.lit(0)).alias("image_count"))
    commits = commits.withColumn("changed_paths", F.greatest("changed_paths", F.lit(0)))
    commits = commits.withColumn("image_count", F.greatest("image_count", F.lit(0)))
    first = (commits.groupBy("commit_id")
             .agg(F.min_by(F.struct("repository", "changed_paths", "image_count"),
                           F.struct("received_at", "id")).alias("c"),
                  F.min("received_at").alias("created_at"))
             .select("commit_id", "c.repository", "created_at",
                     F.col("c.changed_paths").cast("int").alias("changed_paths"),
                     F.col("c.image_count").cast("int").alias("image_count")))
    msg_target = F.nullif(F.regexp_extract(F.col("p.commit_message"), HEX64, 1), F.lit(""))
    ref = F.col("p.source_ref")
    target = F.coalesce(F.col("reverted_commit_id"), msg_target,
                        F.when(ref.isNotNull() & (ref != F.col("commit_id")), ref))
    reverts = (ev.filter(F.col("event_type") == "post-revert")
               .select(target.alias("commit_id"), "repository", "received_at", "id")
               .filter(F.col("commit_id").isNotNull())
               .groupBy("commit_id")
               .agg(F.min("received_at").alias("reverted_at"),
                    F.min_by("repository", F.struct("received_at", "id")).alias("revert_repository")))
    j = first.join(reverts, "commit_id", "full")
    return j.select(
        "commit_id",
        F.coalesce("repository", "revert_repository").alias("repository"),
        "created_at",
        F.when(F.col("reverted_at").isNotNull(), "reverted").otherwise("valid").alias("status"),
        "reverted_at",
        F.coalesce("changed_paths", F.lit(0)).cast("int").alias("changed_paths"),
        F.coalesce("image_count", F.lit(0)).cast("int").alias("image_count"))


def reverted_commits(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status") == "reverted").select("commit_id")


def _count_by_commit(df: DataFrame, commit_col, name: str) -> DataFrame:
    return df.groupBy(commit_col.alias("commit_id")).agg(F.count(F.lit(1)).alias(name))


def commit_impact(ledger: DataFrame, bronze: DataFrame, tasks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows each ledger commit contributed to bronze, review tasks and the image manifest."""
    b = _count_by_commit(bronze, F.col("source_commit"), "bronze_rows")
    t = _count_by_commit(tasks, F.col("data.source_commit"), "task_rows")
    m = _count_by_commit(manifest, F.col("source_commit"), "image_rows")
    out = ledger.select("commit_id", "status")
    for part, name in ((b, "bronze_rows"), (t, "task_rows"), (m, "image_rows")):
        out = out.join(part, "commit_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return out


def split_by_commits(df: DataFrame, commits: DataFrame, commit_col: str = "source_commit"):
    """(kept, removed) rows of ``df`` by membership of their commit in ``commits``."""
    # Broadcast: joined by a shuffle, all rows of a commit would meet in one task.
    c = F.broadcast(commits.select(F.col("commit_id").alias("_commit")).distinct())
    key = F.col(commit_col)
    kept = df.join(c, key == F.col("_commit"), "left_anti")
    removed = df.join(c, key == F.col("_commit"), "left_semi")
    return kept, removed


def retraction_report(layers: dict[str, tuple[DataFrame, str]], commits: DataFrame) -> DataFrame:
    """Rows removed per layer and commit. ``layers`` maps name → (rows, commit column expression)."""
    c = F.broadcast(commits.select(F.col("commit_id")).distinct())
    parts = []
    for name, (rows, commit_expr) in layers.items():
        r = (rows.select(F.expr(commit_expr).alias("commit_id"))
             .join(c, "commit_id", "left_semi")
             .groupBy("commit_id").agg(F.count(F.lit(1)).alias("rows_removed"))
             .select(F.lit(name).alias("table_name"), "commit_id", "rows_removed"))
        parts.append(r)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def commits_added(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Non-NULL commits present in ``current`` and absent from ``earlier``."""
    cur = current.select(F.col("source_commit").alias("commit_id")).filter(F.col("commit_id").isNotNull())
    old = earlier.select(F.col("source_commit").alias("commit_id")).filter(F.col("commit_id").isNotNull())
    return cur.distinct().join(old.distinct(), "commit_id", "left_anti")


def ingest_date_of(source_file) -> F.Column:
    """The date in the ``ingest_date=YYYY-MM-DD`` segment of a landed file path."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.to_date(F.regexp_extract(c, r"ingest_date=(\d{4}-\d{2}-\d{2})", 1))


def version_before(raw: DataFrame, day: dt.date) -> DataFrame:
    """The table as it was before files landed on ``day`` (by the file's ingest date)."""
    return raw.filter(ingest_date_of("source_file") < F.lit(day))


def audit_commit_consistency(silver: DataFrame, ledger: DataFrame) -> DataFrame:
    per = silver.groupBy(F.col("source_commit").alias("commit_id")).agg(F.count(F.lit(1)).alias("rows"))
    per = per.filter(F.col("commit_id").isNotNull())
    j = per.join(ledger.select("commit_id", "status"), "commit_id", "left")
    issue = F.when(F.col("status").isNull(), "unknown").when(F.col("status") == "reverted", "reverted")
    return j.select("commit_id", issue.alias("issue"), "rows").filter(F.col("issue").isNotNull())


def audit_restore(candidate: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reverted commits present in a candidate version, with their row counts."""
    rc = reverted_commits(ledger)
    return (candidate.select(F.col("source_commit").alias("commit_id"))
            .join(rc, "commit_id", "left_semi")
            .groupBy("commit_id").agg(F.count(F.lit(1)).alias("rows")))


def data_version(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """``dv_`` + 8 hex digits of SHA-256 over the sorted distinct commits + ``_yyyyMMdd``."""
    commits = silver.select("source_commit").filter(F.col("source_commit").isNotNull()).distinct()
    agg = commits.agg(F.array_sort(F.collect_list("source_commit")).alias("c"))
    text = F.when(F.size("c") > 0, F.array_join("c", "")).otherwise(F.lit("no_commits"))
    h = F.substring(F.sha2(text, 256), 1, 8)
    return agg.select(F.concat(F.lit("dv_"), h, F.lit("_" + as_of.strftime("%Y%m%d"))).alias("data_version"),
                      F.size("c").cast("bigint").alias("commits"))


COMPARED_COLUMNS = ("customer_id", "transaction_amount", "transaction_date", "is_fraudulent")


def reconcile(source: DataFrame, lake: DataFrame, key: str = "transaction_id", amount: str = "transaction_amount",
              columns: tuple[str, ...] = COMPARED_COLUMNS, tolerance: float = 0.005) -> DataFrame:
    """Rows of two tables that don't agree: missing in the lake, extra there, or changed.

    Both tables hold a key once. NULL equals only NULL; amounts may differ by ``tolerance``. Hashes of
    equal rows would not do, as amounts are compared by distance.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.col(c).cast("double").alias(c) if c == amount else F.col(c) for c in columns]
        return df.select(key, F.struct(*values).alias(name))

    both = side(source, "source").join(side(lake, "lake"), key, "full")

    def differs(column: str) -> Column:
        a, b = F.col("source")[column], F.col("lake")[column]
        if column == amount:
            return F.coalesce(F.abs(a - b) > tolerance, a.isNull() != b.isNull())
        return ~a.eqNullSafe(b)

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    status = (F.when(F.col("lake").isNull(), "missing").when(F.col("source").isNull(), "extra")
              .when(F.size(changed) > 0, "changed"))
    return both.withColumn("status", status).filter("status is not null").select(
        key, "status", F.when(F.col("status") == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("source")[amount].alias("source_amount"), F.col("lake")[amount].alias("lake_amount"))

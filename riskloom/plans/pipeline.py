"""Layer pipeline jobs: bronze ingest, silver, review, gold, commit lineage and quality gates."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import layers, lineage, quality
from riskloom.plans.catalog import materialized
from riskloom.plans.features import SILVER_CTE, TRAINING_CTES, silver, training
from riskloom.sources import ingest
from riskloom.sources.tables import load

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)
ROLLBACK_DATE = dt.date(2025, 12, 1)
RESTORE_DATE = dt.date(2025, 10, 1)


# -- bronze -----------------------------------------------------------------------------------

# Jobs of this module, in the order they are documented.
QUERIES = (
    "ingest_bronze",
    "file_audit",
    "bronze_commit_ledger",
    "build_silver",
    "export_review_batch",
    "merge_annotations",
    "resolve_training_labels",
    "auto_review",
    "build_gold",
    "review_progress",
    "layer_counts",
    "commit_ledger",
    "commit_impact",
    "retract_reverted_commits",
    "commits_added",
    "propagate_rollback",
    "reconcile_layers",
    "audit_commit_consistency",
    "audit_restore",
    "data_version",
    "run_expectations",
    "quality_gate",
    "quality_monitor",
    "review_task_payloads",
    "annotation_merge_report",
    "conformed_transactions",
)


def ingest_bronze(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of landed files without a successful load, stamped with load time and date."""
    return ingest.ingest_bronze(load(spark, root, "transactions_raw"),
                                load(spark, root, "ingest_audit"), as_of)


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per newly landed file: its row count and load status."""
    return ingest.file_audit(ingest.new_file_rows(load(spark, root, "transactions_raw"),
                                                  load(spark, root, "ingest_audit")))


def bronze_commit_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of a bronze load: the rows each storage commit added."""
    return ingest.commit_ledger_rows(ingest.new_file_rows(load(spark, root, "transactions_raw"),
                                                          load(spark, root, "ingest_audit")))


# -- silver, review and gold -------------------------------------------------------------------

def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned silver table: one pending-review row per transaction id."""
    return silver(spark, root)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The storage-commit ledger built from webhook events."""
    return lineage.commit_ledger(load(spark, root, "webhook_events"))


def reviewed_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver with finished reviews applied (tasks of reverted commits skipped)."""
    def build():
        labels = layers.extract_review_labels(load(spark, root, "review_tasks"),
                                              lineage.reverted_commits(ledger(spark, root)))
        return layers.apply_annotations(silver(spark, root), labels)
    return materialized(spark, root, "silver_reviewed", build)


def export_review_batch(spark: SparkSession, root: str, n: int = 15000) -> DataFrame:
    """The newest pending rows chosen for review, with which ids still need a labelling task."""
    return layers.export_review_batch(silver(spark, root), load(spark, root, "review_tasks"), n)


def merge_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Silver review state after applying finished human reviews."""
    return reviewed_silver(spark, root).select("transaction_id", "review_status", "reviewed_label",
                                               "annotated_by")


def resolve_training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The best-known label of every training row and where it comes from, for retraining."""
    return layers.resolve_training_labels(training(spark, root), load(spark, root, "fraud_outcomes"), reviewed_silver(spark, root))


def _silver_in_review(spark: SparkSession, root: str, n: int = 15000) -> DataFrame:
    s = silver(spark, root)
    return layers.mark_in_review(s, layers.review_batch(s, n).select("transaction_id"))


def auto_review(spark: SparkSession, root: str) -> DataFrame:
    """Silver review state after accepting source labels for rows in review."""
    return layers.auto_review(_silver_in_review(spark, root)).select(
        "transaction_id", "review_status", "reviewed_label", "annotated_by")


def review_progress(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per review status after batch export and annotation merge."""
    labels = layers.extract_review_labels(load(spark, root, "review_tasks"),
                                          lineage.reverted_commits(ledger(spark, root)))
    return layers.review_progress(layers.apply_annotations(_silver_in_review(spark, root), labels))


def gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold table (written once per session): reviewed rows with resolved labels."""
    return materialized(spark, root, "gold", lambda: layers.build_gold(reviewed_silver(spark, root)))


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows: reviewed silver rows with final label and event time."""
    return gold(spark, root).select("transaction_id", "customer_id", "transaction_amount",
                                    "transaction_date", "payment_method", "product_category",
                                    "source_commit", "reviewed_label", "final_label",
                                    "event_timestamp")


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the bronze, silver, gold and training layers."""
    parts = [("bronze", ingest_bronze(spark, root)), ("silver", silver(spark, root)),
             ("gold", gold(spark, root)), ("training", training(spark, root))]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


# -- lineage ----------------------------------------------------------------------------------

def commit_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Storage commits with status, revert time and changed-path counts."""
    return ledger(spark, root)


def commit_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows each commit contributed to bronze, review tasks and the image manifest."""
    return lineage.commit_impact(ledger(spark, root), load(spark, root, "transactions_raw"),
                                 load(spark, root, "review_tasks"), load(spark, root, "image_manifest"))


def _training_with_commit(spark: SparkSession, root: str) -> DataFrame:
    """Training rows tagged with the storage commit of their silver row."""
    return training(spark, root).select("transaction_id").join(
        silver(spark, root).select("transaction_id", "source_commit"), "transaction_id")


def retract_reverted_commits(spark: SparkSession, root: str) -> DataFrame:
    """Report of rows removed per layer and reverted commit (the dry run of the retraction)."""
    reverted = lineage.reverted_commits(ledger(spark, root))
    layer_rows = {
        "bronze": (load(spark, root, "transactions_raw"), "source_commit"),
        "silver": (silver(spark, root), "source_commit"),
        "gold": (gold(spark, root), "source_commit"),
        "training": (_training_with_commit(spark, root), "source_commit"),
        "review_tasks": (load(spark, root, "review_tasks"), "data.source_commit"),
        "image_manifest": (load(spark, root, "image_manifest"), "source_commit"),
    }
    return lineage.retraction_report(layer_rows, reverted)


def commits_added(spark: SparkSession, root: str, as_of_date: dt.date = ROLLBACK_DATE) -> DataFrame:
    """Commits in the current bronze table that an earlier version lacks."""
    raw = load(spark, root, "transactions_raw")
    return lineage.commits_added(raw, lineage.version_before(raw, as_of_date))


def propagate_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and kept per layer when the commits added since a date are retracted."""
    commits = commits_added(spark, root)
    layer_rows = {
        "silver": (silver(spark, root), F.col("source_commit")),
        "gold": (gold(spark, root), F.col("source_commit")),
        "training": (_training_with_commit(spark, root), F.col("source_commit")),
        "review_tasks": (load(spark, root, "review_tasks"), F.col("data.source_commit")),
    }
    # Broadcast: joined by a shuffle, all rows of a commit would meet in one task.
    c = F.broadcast(commits.select(F.col("commit_id").alias("_c")).distinct())
    out = None
    for name, (rows, key) in layer_rows.items():
        tagged = rows.select(key.alias("_k")).join(c, F.col("_k") == F.col("_c"), "left")
        r = tagged.agg(F.count_if(F.col("_c").isNotNull()).alias("rows_removed"),
                       F.count_if(F.col("_c").isNull()).alias("rows_kept")) \
            .select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept")
        out = r if out is None else out.unionByName(r)
    return out


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Remove orphans after a retraction: gold, then training, then review tasks."""
    reverted = lineage.reverted_commits(ledger(spark, root))
    kept_silver, _ = lineage.split_by_commits(reviewed_silver(spark, root), reverted)
    s = kept_silver.select("transaction_id", "review_status")
    g = gold(spark, root).select("transaction_id")
    reviewed_ids = s.filter(F.col("review_status") == "reviewed").select("transaction_id")
    kept_gold = g.join(reviewed_ids, "transaction_id", "left_semi")
    gold_orphans = g.join(reviewed_ids, "transaction_id", "left_anti")
    mismatches = gold_orphans.join(s, "transaction_id", "left_semi")
    t = training(spark, root).select("transaction_id")
    t_orphans = t.join(kept_gold, "transaction_id", "left_anti")
    tasks = load(spark, root, "review_tasks").filter(F.col("project") == "fraud_review") \
        .select(F.col("data.transaction_id").alias("transaction_id"))
    task_orphans = tasks.join(s, "transaction_id", "left_anti")

    def row(name, orphans, mism=None):
        r = orphans.agg(F.count(F.lit(1)).alias("orphans"))
        m = F.lit(0).cast("bigint") if mism is None else mism.agg(F.count(F.lit(1))).scalar()
        return r.select(F.lit(name).alias("layer"), "orphans", m.alias("status_mismatches"))
    return row("gold", gold_orphans, mismatches).unionByName(row("training", t_orphans)) \
        .unionByName(row("review_tasks", task_orphans))


def audit_commit_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Silver commits that are reverted or unknown to the ledger."""
    return lineage.audit_commit_consistency(silver(spark, root), ledger(spark, root))


def audit_restore(spark: SparkSession, root: str, before: dt.date = RESTORE_DATE) -> DataFrame:
    """Reverted commits still present in an older table version, with their row counts."""
    candidate = lineage.version_before(load(spark, root, "transactions_raw"), before)
    return lineage.audit_restore(candidate, ledger(spark, root))


def data_version(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Version tag of the training data derived from its distinct storage commits."""
    return lineage.data_version(silver(spark, root), as_of)


# -- quality ----------------------------------------------------------------------------------

def run_expectations(spark: SparkSession, root: str) -> DataFrame:
    """The bronze expectation suite over the landed transactions, one row per check."""
    return quality.run_expectations(load(spark, root, "transactions_raw"), quality.bronze_suite())


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and gold suites summarised, with an overall pass flag."""
    return quality.quality_gate({
        "bronze": quality.run_expectations(load(spark, root, "transactions_raw"), quality.bronze_suite()),
        "silver": quality.run_expectations(silver(spark, root), quality.silver_suite()),
        "gold": quality.run_expectations(gold(spark, root), quality.gold_suite()),
    })


def quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Null share, duplicate rows and negative amounts of the silver table."""
    return quality.quality_monitor(silver(spark, root))


def review_task_payloads(spark: SparkSession, root: str, n: int = 15000) -> DataFrame:
    """Labelling-tool task JSON for each review-batch row that has no task yet."""
    s = silver(spark, root)
    batch = layers.review_batch(s, n)
    exported = layers.export_review_batch(s, load(spark, root, "review_tasks"), n) \
        .filter("exported").select("transaction_id")
    return layers.review_task_payloads(batch.join(exported, "transaction_id", "left_semi"))


def annotation_merge_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of finished reviews applied to silver, skipped as already reviewed, and without a row."""
    labels = layers.extract_review_labels(load(spark, root, "review_tasks"),
                                          lineage.reverted_commits(ledger(spark, root)))
    return layers.annotation_merge_counts(silver(spark, root), labels)


def conformed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Landed transaction rows conformed to the bronze schema (names, lenient types, defaults)."""
    raw = load(spark, root, "transactions_raw")
    return ingest.conform_to_schema(raw, raw.schema)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NEW_FILES = """new_rows AS (
  SELECT * FROM transactions_raw r WHERE NOT EXISTS (
    SELECT 1 FROM ingest_audit a WHERE a.file_path = r.source_file
      AND a.table_name = 'fraud_transactions' AND a.status = 'success'))"""

INGEST_BRONZE_SQL = f"""WITH {_NEW_FILES}
SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingested_at, DATE '2026-01-01' AS ingestion_date
FROM new_rows"""

FILE_AUDIT_SQL = f"""WITH {_NEW_FILES}
SELECT source_file AS file_path, 'fraud_transactions' AS table_name, count(*) AS row_count,
  CASE WHEN count(*) > 0 THEN 'success' ELSE 'empty' END AS status
FROM new_rows GROUP BY source_file"""

BRONZE_COMMIT_LEDGER_SQL = f"""WITH {_NEW_FILES}
SELECT source_commit AS commit_id, 'valid' AS status,
  [{{'table_name': 'fraud_transactions', 'record_count': CAST(count(*) AS INTEGER)}}] AS affected_tables
FROM new_rows WHERE source_commit IS NOT NULL GROUP BY source_commit"""

BUILD_SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

LEDGER_CTE = r"""
ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY id) AS rn
                 FROM webhook_events) WHERE rn = 1
),
evp AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM ev
),
commits AS (
  SELECT commit_id, repository, received_at, id,
    coalesce(json_array_length(json_extract(pj, '$.diff')), 0) AS changed_paths,
    coalesce((SELECT count(*) FROM (SELECT unnest(json_extract_string(pj, '$.diff[*].path')) AS p)
              WHERE regexp_matches(lower(p), '\.(jpg|jpeg|png|webp)$')), 0) AS image_count
  FROM evp WHERE event_type IN ('post-commit', 'post-merge')
),
firsts AS (
  SELECT commit_id, arg_min(repository, (received_at, id)) AS repository, min(received_at) AS created_at,
    arg_min(changed_paths, (received_at, id)) AS changed_paths,
    arg_min(image_count, (received_at, id)) AS image_count
  FROM commits GROUP BY commit_id
),
rev AS (
  SELECT coalesce(reverted_commit_id,
           nullif(regexp_extract(json_extract_string(pj, '$.commit_message'), 'Revert ([0-9a-f]{64})', 1), ''),
           CASE WHEN json_extract_string(pj, '$.source_ref') <> commit_id THEN json_extract_string(pj, '$.source_ref') END) AS target,
         repository, received_at, id
  FROM evp WHERE event_type = 'post-revert'
),
revs AS (
  SELECT target AS commit_id, min(received_at) AS reverted_at, arg_min(repository, (received_at, id)) AS rrepo
  FROM rev WHERE target IS NOT NULL GROUP BY target
),
ledger AS (
  SELECT coalesce(f.commit_id, r.commit_id) AS commit_id, coalesce(f.repository, r.rrepo) AS repository,
    f.created_at, CASE WHEN r.reverted_at IS NOT NULL THEN 'reverted' ELSE 'valid' END AS status,
    r.reverted_at, CAST(coalesce(f.changed_paths, 0) AS INTEGER) AS changed_paths,
    CAST(coalesce(f.image_count, 0) AS INTEGER) AS image_count
  FROM firsts f FULL OUTER JOIN revs r ON f.commit_id = r.commit_id
)"""

COMMIT_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

REVIEW_LABELS_CTE = """
tasks_live AS (
  SELECT id, data.transaction_id AS transaction_id, data.source_commit AS source_commit,
    list_filter(annotations, lambda a: NOT coalesce(a.was_cancelled, false)) AS live
  FROM review_tasks WHERE project = 'fraud_review'
),
last_ann AS (
  SELECT id, transaction_id, source_commit, live[len(live)] AS ann FROM tasks_live WHERE len(live) > 0
),
labelled AS (
  SELECT id, transaction_id, source_commit,
    list_transform(list_filter(ann.result, lambda r: r.from_name = 'fraud_label')[1].value.choices, lambda x: lower(x)) AS ch,
    ann.completed_by AS cb
  FROM last_ann
),
labels0 AS (
  SELECT id, transaction_id, source_commit,
    CASE WHEN list_has_any(ch, ['fraud', 'suspicious']) THEN 1
         WHEN list_has_any(ch, ['legit', 'legitimate']) THEN 0 END AS label,
    coalesce(CASE WHEN json_valid(cb) THEN json_extract_string(cb, '$.email') END,
             CASE WHEN json_valid(cb) THEN json_extract_string(cb, '$.username') END,
             CASE WHEN regexp_matches(cb, '^\\s*-?[0-9]+\\s*$') THEN trim(cb) END, 'unknown') AS annotator
  FROM labelled
),
labels AS (
  SELECT transaction_id, arg_max(label, id) AS label, arg_max(annotator, id) AS annotator
  FROM labels0 l
  WHERE label IS NOT NULL AND transaction_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ledger g WHERE g.status = 'reverted' AND g.commit_id = l.source_commit)
  GROUP BY transaction_id
),
reviewed AS (
  SELECT s.*, l.label, l.annotator FROM silver s LEFT JOIN labels l USING (transaction_id)
)"""

MERGE_ANNOTATIONS_SQL = f"""WITH {SILVER_CTE}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}
SELECT transaction_id,
  CASE WHEN label IS NOT NULL THEN 'reviewed' ELSE review_status END AS review_status,
  CAST(label AS BIGINT) AS reviewed_label,
  CASE WHEN label IS NOT NULL THEN substr(annotator, 1, 100) END AS annotated_by
FROM reviewed"""

RESOLVE_TRAINING_LABELS_SQL = f"""WITH {TRAINING_CTES}, {LEDGER_CTE}, {REVIEW_LABELS_CTE},
o AS (SELECT transaction_id, outcome_label FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, outcome_label DESC) AS rn FROM fraud_outcomes)
      WHERE rn = 1),
k AS (
  SELECT t.transaction_id, t.final_label, o.outcome_label, r.label AS reviewed_label, r.is_fraudulent
  FROM training t JOIN reviewed r USING (transaction_id) LEFT JOIN o USING (transaction_id)
)
SELECT transaction_id, CAST(coalesce(outcome_label, reviewed_label, is_fraudulent, 0) AS BIGINT) AS label,
  CASE WHEN outcome_label IS NOT NULL THEN 'outcome' WHEN reviewed_label IS NOT NULL THEN 'review'
       WHEN is_fraudulent IS NOT NULL THEN 'source' ELSE 'default' END AS label_source,
  coalesce(outcome_label, reviewed_label, is_fraudulent, 0) <> final_label AS label_changed
FROM k"""

GOLD_CTE = """
gold AS (
  SELECT transaction_id, customer_id, transaction_amount, transaction_date, payment_method,
    product_category, source_commit, CAST(label AS BIGINT) AS reviewed_label,
    CAST(coalesce(label, is_fraudulent, 0) AS BIGINT) AS final_label, transaction_date AS event_timestamp
  FROM reviewed WHERE label IS NOT NULL
)"""

BUILD_GOLD_SQL = f"WITH {SILVER_CTE}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}, {GOLD_CTE} SELECT * FROM gold"

_BATCH_CTE = """
batch AS (
  SELECT transaction_id FROM silver ORDER BY transaction_date DESC, transaction_id DESC LIMIT 15000
)"""

EXPORT_REVIEW_BATCH_SQL = f"""WITH {SILVER_CTE}, {_BATCH_CTE}
SELECT s.transaction_id, s.customer_id, s.transaction_amount,
  CASE WHEN s.is_fraudulent = 1 THEN 'fraud' ELSE 'legit' END AS label_text, s.source_commit,
  NOT EXISTS (SELECT 1 FROM review_tasks t WHERE t.project = 'fraud_review'
              AND t.data.transaction_id = s.transaction_id) AS exported,
  'in_review' AS review_status
FROM silver s JOIN batch b USING (transaction_id)"""

AUTO_REVIEW_SQL = f"""WITH {SILVER_CTE}, {_BATCH_CTE},
marked AS (SELECT s.*, b.transaction_id IS NOT NULL AS in_batch FROM silver s LEFT JOIN batch b USING (transaction_id))
SELECT transaction_id,
  CASE WHEN in_batch AND is_fraudulent IN (0, 1) THEN 'reviewed' WHEN in_batch THEN 'in_review' ELSE 'pending' END AS review_status,
  CASE WHEN in_batch AND is_fraudulent IN (0, 1) THEN is_fraudulent END AS reviewed_label,
  CASE WHEN in_batch AND is_fraudulent IN (0, 1) THEN 'auto' END AS annotated_by
FROM marked"""

REVIEW_PROGRESS_SQL = f"""WITH {SILVER_CTE}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}, {_BATCH_CTE}
SELECT CASE WHEN r.label IS NOT NULL THEN 'reviewed'
            WHEN b.transaction_id IS NOT NULL THEN 'in_review' ELSE 'pending' END AS review_status,
       count(*) AS rows
FROM reviewed r LEFT JOIN batch b USING (transaction_id) GROUP BY 1"""

LAYER_COUNTS_SQL = f"""WITH {TRAINING_CTES}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}, {GOLD_CTE}, {_NEW_FILES}
SELECT 'bronze' AS layer, (SELECT count(*) FROM new_rows) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)
UNION ALL SELECT 'training', (SELECT count(*) FROM training)"""

COMMIT_IMPACT_SQL = f"""WITH {LEDGER_CTE}
SELECT l.commit_id, l.status,
  (SELECT count(*) FROM transactions_raw r WHERE r.source_commit = l.commit_id) AS bronze_rows,
  (SELECT count(*) FROM review_tasks t WHERE t.data.source_commit = l.commit_id) AS task_rows,
  (SELECT count(*) FROM image_manifest m WHERE m.source_commit = l.commit_id) AS image_rows
FROM ledger l"""

RETRACT_REVERTED_COMMITS_SQL = f"""WITH {TRAINING_CTES}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}, {GOLD_CTE},
rc AS (SELECT commit_id FROM ledger WHERE status = 'reverted'),
tagged AS (
  SELECT 'bronze' AS table_name, source_commit AS commit_id FROM transactions_raw
  UNION ALL SELECT 'silver', source_commit FROM silver
  UNION ALL SELECT 'gold', source_commit FROM gold
  UNION ALL SELECT 'training', s.source_commit FROM training t JOIN silver s USING (transaction_id)
  UNION ALL SELECT 'review_tasks', data.source_commit FROM review_tasks
  UNION ALL SELECT 'image_manifest', source_commit FROM image_manifest
)
SELECT table_name, commit_id, count(*) AS rows_removed FROM tagged
WHERE commit_id IN (SELECT commit_id FROM rc) GROUP BY table_name, commit_id"""

_ADDED_CTE = """
added AS (
  SELECT DISTINCT source_commit AS commit_id FROM transactions_raw WHERE source_commit IS NOT NULL
  EXCEPT
  SELECT DISTINCT source_commit FROM transactions_raw
  WHERE source_commit IS NOT NULL
    AND CAST(regexp_extract(source_file, 'ingest_date=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) < DATE '2025-12-01'
)"""

COMMITS_ADDED_SQL = f"WITH {_ADDED_CTE} SELECT commit_id FROM added"

PROPAGATE_ROLLBACK_SQL = f"""WITH {TRAINING_CTES}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}, {GOLD_CTE}, {_ADDED_CTE},
tagged AS (
  SELECT 'silver' AS table_name, source_commit AS c FROM silver
  UNION ALL SELECT 'gold', source_commit FROM gold
  UNION ALL SELECT 'training', s.source_commit FROM training t JOIN silver s USING (transaction_id)
  UNION ALL SELECT 'review_tasks', data.source_commit FROM review_tasks
)
SELECT table_name, count(*) FILTER (WHERE c IN (SELECT commit_id FROM added)) AS rows_removed,
  count(*) FILTER (WHERE c IS NULL OR c NOT IN (SELECT commit_id FROM added)) AS rows_kept
FROM tagged GROUP BY table_name"""

RECONCILE_LAYERS_SQL = f"""WITH {TRAINING_CTES}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}, {GOLD_CTE},
s2 AS (SELECT transaction_id, CASE WHEN label IS NOT NULL THEN 'reviewed' ELSE review_status END AS st
       FROM reviewed WHERE source_commit NOT IN (SELECT commit_id FROM ledger WHERE status = 'reverted')),
kept_gold AS (SELECT transaction_id FROM gold WHERE transaction_id IN (SELECT transaction_id FROM s2 WHERE st = 'reviewed'))
SELECT 'gold' AS layer,
  (SELECT count(*) FROM gold WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM s2 WHERE st = 'reviewed')) AS orphans,
  (SELECT count(*) FROM gold g WHERE g.transaction_id NOT IN (SELECT transaction_id FROM s2 WHERE st = 'reviewed')
     AND g.transaction_id IN (SELECT transaction_id FROM s2)) AS status_mismatches
UNION ALL SELECT 'training',
  (SELECT count(*) FROM training WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM kept_gold)), 0
UNION ALL SELECT 'review_tasks',
  (SELECT count(*) FROM review_tasks WHERE project = 'fraud_review'
     AND (data.transaction_id IS NULL OR data.transaction_id NOT IN (SELECT transaction_id FROM s2))), 0"""

AUDIT_COMMIT_CONSISTENCY_SQL = f"""WITH {SILVER_CTE}, {LEDGER_CTE}
SELECT s.source_commit AS commit_id, CASE WHEN l.commit_id IS NULL THEN 'unknown' ELSE 'reverted' END AS issue,
  count(*) AS rows
FROM silver s LEFT JOIN ledger l ON l.commit_id = s.source_commit
WHERE s.source_commit IS NOT NULL AND (l.commit_id IS NULL OR l.status = 'reverted')
GROUP BY 1, 2"""

AUDIT_RESTORE_SQL = f"""WITH {LEDGER_CTE}
SELECT source_commit AS commit_id, count(*) AS rows FROM transactions_raw
WHERE CAST(regexp_extract(source_file, 'ingest_date=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) < DATE '2025-10-01'
  AND source_commit IN (SELECT commit_id FROM ledger WHERE status = 'reverted')
GROUP BY source_commit"""

DATA_VERSION_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT DISTINCT source_commit FROM silver WHERE source_commit IS NOT NULL),
t AS (SELECT coalesce(string_agg(source_commit, '' ORDER BY source_commit), 'no_commits') AS txt, count(*) AS n FROM c)
SELECT 'dv_' || substr(sha256(txt), 1, 8) || '_20260101' AS data_version, n AS commits FROM t"""

QUALITY_MONITOR_SQL = f"""WITH {SILVER_CTE},
s AS (SELECT * FROM silver),
n AS (SELECT count(*) AS n FROM s),
nulls AS (SELECT greatest({", ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in layers.SILVER_COLUMNS)}) AS m FROM s),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM s)),
neg AS (SELECT count(*) AS k FROM s WHERE transaction_amount < 0)
SELECT 'null_share' AS "check", CASE WHEN n > 0 THEN m / n ELSE 0.0 END AS observed,
  CASE WHEN n > 0 THEN m / n ELSE 0.0 END > 0.05 AS failed FROM n, nulls
UNION ALL SELECT 'duplicate_rows', CASE WHEN n > 0 THEN (n - d) / n ELSE 0.0 END,
  CASE WHEN n > 0 THEN (n - d) / n ELSE 0.0 END > 0.01 FROM n, d
UNION ALL SELECT 'negative_amount', CAST(k AS DOUBLE), k > 0 FROM neg"""

RUN_EXPECTATIONS_SQL = """
WITH t AS (SELECT * FROM transactions_raw)
SELECT 'required_columns' AS name, true AS success, 0.0 AS observed, true AS critical
UNION ALL SELECT 'id_not_null', count(*) FILTER (WHERE transaction_id IS NULL) = 0,
  CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS DOUBLE), true FROM t
UNION ALL SELECT 'id_unique',
  count(*) - count(DISTINCT transaction_id) - CAST(count(*) FILTER (WHERE transaction_id IS NULL) > 0 AS INTEGER) = 0,
  CAST(count(*) - count(DISTINCT transaction_id) - CAST(count(*) FILTER (WHERE transaction_id IS NULL) > 0 AS INTEGER) AS DOUBLE), false FROM t
UNION ALL SELECT 'amount_between', count(*) FILTER (WHERE transaction_amount < 0 OR transaction_amount > 1000000) = 0,
  CAST(count(*) FILTER (WHERE transaction_amount < 0 OR transaction_amount > 1000000) AS DOUBLE), false FROM t
UNION ALL SELECT 'payment_in_set',
  count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN ('credit_card', 'debit_card', 'wallet', 'bank_transfer', 'cod')) = 0,
  CAST(count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN ('credit_card', 'debit_card', 'wallet', 'bank_transfer', 'cod')) AS DOUBLE), false FROM t
UNION ALL SELECT 'row_count', count(*) BETWEEN 1 AND 10000000000, CAST(count(*) AS DOUBLE), true FROM t
UNION ALL SELECT 'amount_mean', coalesce(avg(transaction_amount) BETWEEN 1 AND 10000, false), avg(transaction_amount), false FROM t"""


# ---------------------------------------------------------------------------------------------
# Write-side steps.

def retract_and_rewrite(spark: SparkSession, root: str, target: str, previous: str | None = None,
                        as_of: dt.datetime = DEFAULT_AS_OF, dry_run: bool = False, commits: DataFrame | None = None) -> DataFrame:
    """Write all layers without the rows of ``commits`` (by default the reverted ones) to ``target``, a folder not used before.

    To roll all layers back to an earlier version of bronze, pass the ``commits_added`` since then.

    Layers are read from ``previous``, the target of an earlier retraction, or else from the source
    tables. They are never changed in place: a run that was stopped is repeated with another target.
    ``target`` is complete once it holds ``ledger_cleaned``, the retracted commits with their counts,
    which is written last. Returns the report; a dry run, or one with nothing to remove, only that.
    """
    def current(name: str, source: DataFrame) -> DataFrame:
        return spark.read.parquet(f"{previous}/{name}") if previous else source

    reverted = commits if commits is not None else lineage.reverted_commits(ledger(spark, root))
    raw = current("bronze", load(spark, root, "transactions_raw"))
    s = current("silver", silver(spark, root))
    g = current("gold", gold(spark, root))
    t = current("training", training(spark, root))
    tasks = current("review_tasks", load(spark, root, "review_tasks"))
    manifest = current("image_manifest", load(spark, root, "image_manifest"))
    removed_ids = lineage.split_by_commits(s, reverted)[1].select("transaction_id")
    t_tagged = t.select("transaction_id").join(
        removed_ids.join(s.select("transaction_id", "source_commit"), "transaction_id"), "transaction_id")
    report = lineage.retraction_report({
        "bronze": (raw, "source_commit"), "silver": (s, "source_commit"), "gold": (g, "source_commit"),
        "training": (t_tagged, "source_commit"), "review_tasks": (tasks, "data.source_commit"),
        "image_manifest": (manifest, "source_commit")}, reverted)
    if dry_run:
        return report
    report = report.persist()
    if report.limit(1).count() == 0:
        return report
    kept = {
        "bronze": lineage.split_by_commits(raw, reverted)[0],
        "silver": lineage.split_by_commits(s, reverted)[0],
        "gold": lineage.split_by_commits(g, reverted)[0],
        "training": t.join(removed_ids, "transaction_id", "left_anti"),
        "review_tasks": tasks.join(reverted.select(F.col("commit_id").alias("_c")),
                                   F.col("data.source_commit") == F.col("_c"), "left_anti"),
        "image_manifest": lineage.split_by_commits(manifest, reverted)[0],
    }
    for name, rows in kept.items():
        rows.write.mode("errorifexists").parquet(f"{target}/{name}")
    cleaned = report.groupBy("commit_id").agg(
        F.collect_list(F.struct("table_name", "rows_removed")).alias("affected_tables")).select(
        "commit_id", F.lit("cleaned").alias("status"), F.lit(as_of).cast("timestamp").alias("cleaned_at"),
        "affected_tables")
    cleaned.write.mode("errorifexists").parquet(f"{target}/ledger_cleaned")
    return report


def write_silver(spark: SparkSession, root: str, silver_path: str) -> int:
    """Append to the silver table only ids it does not hold yet (partitioned by ingestion date,
    sorted by customer); a rerun appends nothing. Returns the number of rows appended."""
    try:
        existing = spark.read.parquet(silver_path)
    except AnalysisException:
        existing = None
    rows = layers.build_silver(ingest.stamp_lineage(load(spark, root, "transactions_raw"), DEFAULT_AS_OF)
                               .drop("ingested_at", "ingestion_date"), existing)
    rows = rows.withColumn("ingestion_date", lineage.ingest_date_of("source_file")).persist()
    try:
        n = rows.count()
        if n:
            layers.write_layer(rows, silver_path, partition_by="ingestion_date", sort_by="customer_id")
        return n
    finally:
        rows.unpersist()


def _suite_sql(table: str, layer: str, unique_critical: bool, gold: bool) -> str:
    payments = "('credit_card', 'debit_card', 'wallet', 'bank_transfer', 'cod')"
    checks = [
        ("true", True),
        ("count(*) FILTER (WHERE transaction_id IS NULL) = 0", True),
        ("count(*) - count(DISTINCT transaction_id) - CAST(count(*) FILTER (WHERE transaction_id IS NULL) > 0 AS INTEGER) = 0",
         unique_critical),
        ("count(*) FILTER (WHERE transaction_amount < 0 OR transaction_amount > 1000000) = 0", False),
        (f"count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN {payments}) = 0", False),
        ("count(*) BETWEEN 1 AND 10000000000", True),
        ("coalesce(avg(transaction_amount) BETWEEN 1 AND 10000, false)", False),
    ]
    if gold:
        checks += [("count(*) FILTER (WHERE final_label IS NULL OR final_label NOT IN (0, 1)) = 0", True),
                   ("count(*) >= 10", True)]
    failed = " + ".join(f"CAST(NOT ({c}) AS INTEGER)" for c, _ in checks)
    critical = " OR ".join(f"NOT ({c})" for c, crit in checks if crit)
    return (f"SELECT '{layer}' AS layer, {len(checks)} AS checks, CAST({failed} AS INTEGER) AS failed, "
            f"NOT ({critical}) AS passed FROM {table}")


QUALITY_GATE_SQL = f"""WITH {SILVER_CTE}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}, {GOLD_CTE},
layers AS (
  {_suite_sql('transactions_raw', 'bronze', False, False)}
  UNION ALL {_suite_sql('silver', 'silver', True, False)}
  UNION ALL {_suite_sql('gold', 'gold', True, True)}
)
SELECT layer, CAST(checks AS INTEGER) AS checks, failed, passed FROM layers
UNION ALL SELECT 'all', CAST(sum(checks) AS INTEGER), CAST(sum(failed) AS INTEGER), bool_and(passed) FROM layers"""

ANNOTATION_MERGE_REPORT_SQL = f"""WITH {SILVER_CTE}, {LEDGER_CTE}, {REVIEW_LABELS_CTE}
SELECT count(*) FILTER (WHERE s.review_status IS NOT NULL AND s.review_status <> 'reviewed') AS updated,
  count(*) FILTER (WHERE s.review_status = 'reviewed') AS already_reviewed,
  count(*) FILTER (WHERE s.review_status IS NULL) AS not_found
FROM labels l LEFT JOIN silver s USING (transaction_id)"""

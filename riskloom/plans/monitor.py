"""Monitoring jobs: outcomes, evaluation, rolling metrics, serving health, experiments, shadow mode,
feature retrieval and drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import drift, monitoring, quality, retrieval
from riskloom.operators.events import latest_online_row
from riskloom.plans import events
from riskloom.plans.events import VELOCITY_CTE
from riskloom.plans.features import SILVER_CTE, TRAINING_CTES, silver, training
from riskloom.sources.tables import load
from riskloom.streaming.evaluation import running_accuracy

EVAL_AS_OF = dt.datetime(2025, 12, 31)
DRIFT_AS_OF = dt.datetime(2026, 1, 1)


# Jobs of this module, in the order they are documented.
QUERIES = (
    "join_outcomes",
    "batch_evaluation",
    "evaluate_stream",
    "rolling_performance",
    "performance_degradation",
    "threshold_report",
    "latest_metrics",
    "serving_metrics",
    "serving_alerts",
    "assign_variant",
    "route_models",
    "experiment_stats",
    "compare_variants",
    "shadow_compare",
    "shadow_stats",
    "shadow_disagreements",
    "point_in_time_join",
    "materialize_online_features",
    "lookup_features",
    "customer_risk_summary",
    "feature_drift",
    "label_drift",
    "population_stability",
    "drift_report",
    "retrain_signals",
)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "prediction_log")


def join_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The latest late fraud outcome of each logged prediction within its lifetime."""
    return monitoring.join_outcomes(_log(spark, root), load(spark, root, "fraud_outcomes"))


def batch_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, classification metrics, exact AUC and latency per stage and version."""
    return monitoring.batch_evaluation(_log(spark, root))


def evaluate_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final state of the streaming evaluation: running counts and accuracy per stage."""
    return running_accuracy(_log(spark, root))


def rolling_performance(spark: SparkSession, root: str, as_of: dt.datetime = EVAL_AS_OF) -> DataFrame:
    """Metrics per stage over the last 1, 24 and 168 hours, with alerts."""
    return monitoring.rolling_performance(_log(spark, root), as_of)


def performance_degradation(spark: SparkSession, root: str, as_of: dt.datetime = EVAL_AS_OF) -> DataFrame:
    """Stages whose latest 24-hour F1 or accuracy fell more than 10% below baseline."""
    return monitoring.performance_degradation(_log(spark, root), as_of)


def labelled_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Scored requests with their best-known label and the transaction's amount (0 if it isn't known)."""
    log = _log(spark, root).filter("status = 'ok' and fraud_probability is not null")
    outcomes = monitoring.join_outcomes(log, load(spark, root, "fraud_outcomes")).select("result_id", "outcome_label")
    amounts = silver(spark, root).select("transaction_id", "transaction_amount")
    rows = log.join(outcomes, "result_id").join(amounts, "transaction_id", "left")
    return rows.select("model_stage", "fraud_probability", F.coalesce("outcome_label", "actual_label").alias("label"),
                       F.coalesce("transaction_amount", F.lit(0.0)).alias("amount")).filter("label is not null")


def threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Errors, missed fraud and blocked business for every possible fraud cut-off of each model stage."""
    return monitoring.threshold_report(labelled_predictions(spark, root))


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Newest finished run metrics per model and stage."""
    return monitoring.latest_metrics(load(spark, root, "model_runs"))


def serving_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Throughput, errors, latency percentiles and scores per five-minute interval and stage."""
    return monitoring.serving_metrics(_log(spark, root))


def variants(spark: SparkSession, root: str) -> DataFrame:
    """Experiment variant of every customer in the prediction log."""
    customers = _log(spark, root).select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return monitoring.assign_variant(customers)


def serving_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts whose condition held for its hold time on the five-minute grid."""
    log = _log(spark, root)
    return monitoring.serving_alerts(monitoring.serving_metrics(log), log, variants(spark, root))


def assign_variant(spark: SparkSession, root: str) -> DataFrame:
    """Control or treatment per customer by a stable hash of experiment and customer."""
    return variants(spark, root)


def route_models(spark: SparkSession, root: str) -> DataFrame:
    """Model stage per request by a stable hash bucket and traffic shares."""
    requests = _log(spark, root).groupBy("request_id").agg(F.max("customer_id").alias("customer_id"))
    return monitoring.route_models(requests, variants(spark, root))


def experiment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests, mean score, fraud rate and traffic share per experiment variant."""
    return monitoring.experiment_stats(monitoring.experiment_rows(_log(spark, root), variants(spark, root)))


def compare_variants(spark: SparkSession, root: str) -> DataFrame:
    """Treatment against control on fraud rate, with the rule-of-thumb significance."""
    rows = monitoring.experiment_rows(_log(spark, root), variants(spark, root))
    return monitoring.compare_variants(monitoring.experiment_stats(rows, digits=None))


def shadow_compare(spark: SparkSession, root: str) -> DataFrame:
    """Production against shadow score per request: agreement, gap and alert."""
    return monitoring.shadow_pairs(_log(spark, root)).select(*monitoring.SHADOW_COLUMNS)


def shadow_stats(spark: SparkSession, root: str) -> DataFrame:
    """Agreement rate, gaps and latencies of the shadow deployment."""
    return monitoring.shadow_stats(monitoring.shadow_pairs(_log(spark, root)))


def shadow_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most recent requests on which production and shadow disagree."""
    return monitoring.shadow_disagreements(monitoring.shadow_pairs(_log(spark, root)))


PIT_FEATURES = ("total_spend_30d", "tx_count_30d", "avg_amount_30d", "days_since_last_tx")


def point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Each request's newest customer feature row within 90 days before it."""
    entities = _log(spark, root).select("result_id", "customer_id", "request_timestamp")
    j = retrieval.point_in_time_join(
        entities, training(spark, root).withColumn("feature_transaction_id", F.col("transaction_id")),
        "customer_id", "request_timestamp", "event_timestamp",
        ["feature_transaction_id", *PIT_FEATURES], ttl_days=90, tie="transaction_id")
    return j.select("result_id", "feature_transaction_id", F.col("_ft").alias("feature_time"), *PIT_FEATURES)


def materialize_online_features(spark: SparkSession, root: str) -> DataFrame:
    """The latest feature row per customer for the online table."""
    return retrieval.materialize_online(training(spark, root))


def lookup_features(spark: SparkSession, root: str) -> DataFrame:
    """Batch and unexpired streaming features attached to each request."""
    batch = retrieval.materialize_online(training(spark, root))
    streaming = latest_online_row(events.velocity(spark, root))
    return retrieval.lookup_features(_log(spark, root), batch, streaming)


def customer_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Activity, spend, frauds, peak velocity and latest score per customer."""
    t = training(spark, root).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"),
        F.count_if(F.col("final_label") == 1).alias("frauds"),
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"))
    v = events.velocity(spark, root).groupBy("customer_id").agg(F.max("tx_count_5min").alias("max_tx_count_5min"))
    log = _log(spark, root).filter((F.col("model_stage") == "Production") & (F.col("status") == "ok")
                                   & F.col("customer_id").isNotNull())
    s = log.groupBy("customer_id").agg(F.max_by("fraud_probability", F.struct("request_timestamp", "result_id"))
                                       .alias("last_score"))
    return t.join(v, "customer_id", "left").join(s, "customer_id", "left")


def record_history(result: DataFrame, history_path: str, as_of: dt.datetime) -> None:
    """Append a monitoring result (evaluation, rolling metrics, drift report) to its history table."""
    result.withColumn("recorded_at", F.lit(as_of).cast("timestamp")).write.mode("append").parquet(history_path)


def publish_online_features(spark: SparkSession, root: str, path: str) -> None:
    """Write the latest feature row of every customer to ``path``, which must not exist yet."""
    retrieval.materialize_online(training(spark, root)).write.mode("errorifexists").parquet(path)


def feature_drift(spark: SparkSession, root: str, as_of: dt.datetime = DRIFT_AS_OF) -> DataFrame:
    """Kolmogorov–Smirnov drift test per monitored feature, baseline against current month."""
    return drift.feature_drift(training(spark, root), as_of)


def label_drift(spark: SparkSession, root: str, as_of: dt.datetime = DRIFT_AS_OF) -> DataFrame:
    """Chi-square test for a change in the fraud rate between the two windows."""
    return drift.label_drift(training(spark, root), as_of)


def population_stability(spark: SparkSession, root: str, as_of: dt.datetime = DRIFT_AS_OF) -> DataFrame:
    """Population stability index per monitored feature on baseline deciles."""
    return drift.population_stability(training(spark, root), as_of)


def drift_report(spark: SparkSession, root: str, as_of: dt.datetime = DRIFT_AS_OF) -> DataFrame:
    """Drifted features, severity and health score combining drift and data quality."""
    return drift.drift_report(drift.feature_drift(training(spark, root), as_of),
                              quality.quality_monitor(silver(spark, root)))


def retrain_signals(spark: SparkSession, root: str, as_of: dt.datetime = DRIFT_AS_OF) -> DataFrame:
    """Whether retraining is due, and why, after the cooldown."""
    report = drift_report(spark, root, as_of)
    perf = monitoring.rolling_performance(_log(spark, root), as_of)
    return drift.retrain_signals(report, perf, training(spark, root), load(spark, root, "model_runs"), as_of)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LABELLED = "SELECT * FROM prediction_log WHERE status = 'ok' AND actual_label IS NOT NULL AND fraud_probability IS NOT NULL"


def _metrics(group: str) -> str:
    return f"""count(*) AS rows, count(*) FILTER (WHERE actual_label = 1) AS positives,
  count(*) FILTER (WHERE actual_label = 0) AS negatives,
  count(*) FILTER (WHERE actual_label = 1 AND fraud_prediction = 1) AS tp,
  count(*) FILTER (WHERE actual_label = 0 AND fraud_prediction = 1) AS fp,
  count(*) FILTER (WHERE actual_label = 0 AND fraud_prediction = 0) AS tn,
  count(*) FILTER (WHERE actual_label = 1 AND fraud_prediction = 0) AS fn"""


_DERIVED = """CASE WHEN rows > 0 THEN (tp + tn) / rows ELSE 0.0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall"""

_F1 = """CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1"""


def _auc_sql(src: str, keys: str) -> str:
    """Mann–Whitney AUC by pairwise comparison (small test inputs only)."""
    return f"""SELECT {', '.join('p.' + k.strip() for k in keys.split(','))},
  (count(*) FILTER (WHERE p.fraud_probability > n.fraud_probability)
   + 0.5 * count(*) FILTER (WHERE p.fraud_probability = n.fraud_probability)) / count(*) AS auc
  FROM {src} p JOIN {src} n ON {' AND '.join(f'p.{k.strip()} = n.{k.strip()}' for k in keys.split(','))}
  WHERE p.actual_label = 1 AND n.actual_label = 0 GROUP BY ALL"""


BATCH_EVALUATION_SQL = f"""WITH lab AS ({_LABELLED}),
m AS (SELECT model_stage, model_version, {_metrics('')}, avg(total_latency_ms) AS mean_latency_ms
      FROM lab GROUP BY model_stage, model_version),
d AS (SELECT *, {_DERIVED} FROM m),
a AS ({_auc_sql('lab', 'model_stage, model_version')})
SELECT d.model_stage, d.model_version, rows, positives, negatives, tp, fp, tn, fn, accuracy, precision,
  recall, {_F1}, coalesce(a.auc, 0.0) AS roc_auc, mean_latency_ms
FROM d LEFT JOIN a USING (model_stage, model_version) WHERE rows >= 10"""

EVALUATE_STREAM_SQL = """
SELECT model_stage, count(*) FILTER (WHERE status = 'ok') AS scored,
  count(*) FILTER (WHERE status = 'ok' AND actual_label IS NOT NULL) AS labelled,
  count(*) FILTER (WHERE status = 'ok' AND actual_label IS NOT NULL AND fraud_prediction = actual_label) AS correct,
  CASE WHEN count(*) FILTER (WHERE status = 'ok' AND actual_label IS NOT NULL) > 0 THEN
    count(*) FILTER (WHERE status = 'ok' AND actual_label IS NOT NULL AND fraud_prediction = actual_label)
    / count(*) FILTER (WHERE status = 'ok' AND actual_label IS NOT NULL) END AS accuracy
FROM prediction_log GROUP BY model_stage"""


def _rolling_sql(as_of: str, windows=(1, 24, 168)) -> str:
    vals = ", ".join(f"({h})" for h in windows)
    return f"""lab AS ({_LABELLED}),
hs AS (SELECT * FROM (VALUES {vals}) AS t(window_hours)),
ex AS (SELECT lab.*, hs.window_hours FROM lab JOIN hs
       ON lab.request_timestamp > TIMESTAMPTZ '{as_of}' - hs.window_hours * INTERVAL 1 HOUR
      AND lab.request_timestamp <= TIMESTAMPTZ '{as_of}'),
m AS (SELECT model_stage, window_hours, {_metrics('')} FROM ex GROUP BY model_stage, window_hours),
d AS (SELECT *, {_DERIVED} FROM m),
d2 AS (SELECT *, {_F1} FROM d),
a AS ({_auc_sql('ex', 'model_stage, window_hours')}),
grid AS (SELECT DISTINCT model_stage, window_hours FROM lab, hs),
rp AS (
  SELECT g.model_stage, CAST(g.window_hours AS INTEGER) AS window_hours, coalesce(d2.rows, 0) AS rows,
    d2.accuracy, d2.precision, d2.recall, d2.f1, a.auc AS roc_auc,
    CASE WHEN coalesce(d2.rows, 0) < 50 THEN 'insufficient_data' ELSE 'ok' END AS status,
    CASE WHEN coalesce(d2.rows, 0) >= 50 THEN CASE WHEN d2.f1 < 0.7 THEN 'f1_low' WHEN d2.accuracy < 0.8 THEN 'accuracy_low' END END AS alert
  FROM grid g LEFT JOIN d2 USING (model_stage, window_hours) LEFT JOIN a USING (model_stage, window_hours)
)"""


ROLLING_PERFORMANCE_SQL = f"WITH {_rolling_sql('2025-12-31 00:00:00+00')} SELECT * FROM rp"

PERFORMANCE_DEGRADATION_SQL = f"""WITH {_rolling_sql('2025-12-31 00:00:00+00', (24,))},
days AS (SELECT unnest(generate_series(date_trunc('day', min(request_timestamp AT TIME ZONE 'UTC')),
                                       date_trunc('day', max(request_timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY,
                                       INTERVAL 1 DAY)) AS m FROM lab),
mid AS (SELECT timezone('UTC', m) AS m FROM days
        WHERE m >= TIMESTAMP '2025-12-01 00:00:00' AND m < TIMESTAMP '2025-12-31 00:00:00'),
hx AS (SELECT lab.*, mid.m FROM lab JOIN mid ON lab.request_timestamp > mid.m - INTERVAL 168 HOUR
       AND lab.request_timestamp <= mid.m),
hm AS (SELECT model_stage, m, {_metrics('')} FROM hx GROUP BY model_stage, m),
hd AS (SELECT *, {_DERIVED} FROM hm),
hd2 AS (SELECT *, {_F1} FROM hd),
base AS (SELECT model_stage, avg(f1) AS baseline_f1, avg(accuracy) AS baseline_accuracy FROM hd2 GROUP BY model_stage),
st AS (SELECT DISTINCT model_stage FROM lab),
j AS (SELECT st.model_stage, rp.f1 AS current_f1, base.baseline_f1, rp.accuracy AS current_accuracy,
        base.baseline_accuracy
      FROM st LEFT JOIN rp USING (model_stage) LEFT JOIN base USING (model_stage)),
k AS (SELECT *, CASE WHEN baseline_f1 IS NOT NULL AND baseline_f1 <> 0 THEN (baseline_f1 - current_f1) / baseline_f1 END AS f1_drop,
        CASE WHEN baseline_accuracy IS NOT NULL AND baseline_accuracy <> 0 THEN (baseline_accuracy - current_accuracy) / baseline_accuracy END AS accuracy_drop
      FROM j)
SELECT model_stage, current_f1, baseline_f1, f1_drop, current_accuracy, baseline_accuracy, accuracy_drop,
  coalesce(f1_drop > 0.10, false) OR coalesce(accuracy_drop > 0.10, false) AS degraded FROM k"""

JOIN_OUTCOMES_SQL = """
WITH c AS (
  SELECT p.result_id, o.outcome_label, o.reported_at,
    row_number() OVER (PARTITION BY p.result_id ORDER BY o.reported_at DESC, o.outcome_label DESC) AS rn
  FROM prediction_log p JOIN fraud_outcomes o ON o.transaction_id = p.transaction_id
   AND o.reported_at >= p.request_timestamp AND o.reported_at <= p.request_timestamp + INTERVAL 7 DAY
)
SELECT p.result_id, p.transaction_id, p.model_stage, c.outcome_label, c.reported_at AS outcome_at,
  c.outcome_label IS NOT NULL AS labelled
FROM prediction_log p LEFT JOIN c ON c.result_id = p.result_id AND c.rn = 1"""

THRESHOLD_REPORT_SQL = f"""
WITH {SILVER_CTE},
c AS (
  SELECT p.result_id, o.outcome_label,
    row_number() OVER (PARTITION BY p.result_id ORDER BY o.reported_at DESC, o.outcome_label DESC) AS rn
  FROM prediction_log p JOIN fraud_outcomes o ON o.transaction_id = p.transaction_id
   AND o.reported_at >= p.request_timestamp AND o.reported_at <= p.request_timestamp + INTERVAL 7 DAY
),
p AS (
  SELECT p.model_stage, p.fraud_probability AS score, coalesce(c.outcome_label, p.actual_label) = 1 AS fraud,
    coalesce(s.transaction_amount, 0) AS amount
  FROM prediction_log p LEFT JOIN c ON c.result_id = p.result_id AND c.rn = 1
    LEFT JOIN silver s ON s.transaction_id = p.transaction_id
  WHERE p.status = 'ok' AND p.fraud_probability IS NOT NULL AND coalesce(c.outcome_label, p.actual_label) IS NOT NULL
),
t AS (
  SELECT model_stage, k / 100.0::DOUBLE AS threshold,
    count(*) FILTER (score >= k / 100.0::DOUBLE AND fraud) AS tp, count(*) FILTER (score >= k / 100.0::DOUBLE AND NOT fraud) AS fp,
    count(*) FILTER (score < k / 100.0::DOUBLE AND fraud) AS fn, count(*) FILTER (score < k / 100.0::DOUBLE AND NOT fraud) AS tn,
    coalesce(sum(amount) FILTER (score < k / 100.0::DOUBLE AND fraud), 0) AS missed_amount,
    coalesce(sum(amount) FILTER (score >= k / 100.0::DOUBLE AND NOT fraud), 0) AS blocked_amount
  FROM p, range(101) r(k) GROUP BY ALL
)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM t"""

LATEST_METRICS_SQL = """
SELECT model_name, stage, run_id, model_version, ended_at, accuracy, f1, roc_auc, map50 FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, stage ORDER BY ended_at DESC NULLS LAST, run_id DESC) AS rn
  FROM model_runs WHERE status = 'FINISHED' AND stage IS NOT NULL) WHERE rn = 1"""

SERVING_METRICS_SQL = """
WITH b AS (SELECT *, make_timestamptz((epoch_us(request_timestamp) // 300000000) * 300000000) AS window_start
           FROM prediction_log)
SELECT window_start, model_stage, count(*) AS requests, count(*) / 300.0 AS requests_per_s,
  avg(CASE WHEN status <> 'ok' THEN 1.0 ELSE 0.0 END) AS error_share,
  quantile_cont(total_latency_ms, 0.5) AS p50_latency_ms, quantile_cont(total_latency_ms, 0.99) AS p99_latency_ms,
  avg(fraud_probability) AS mean_score,
  avg(CASE WHEN status = 'ok' THEN CASE WHEN fraud_prediction = 1 THEN 1.0 ELSE 0.0 END END) AS fraud_rate
FROM b GROUP BY window_start, model_stage"""

_VARIANT_CTE = """
cust AS (SELECT DISTINCT customer_id FROM prediction_log WHERE customer_id IS NOT NULL),
h AS (SELECT customer_id, md5('fraud_model_v2:' || customer_id) AS d FROM cust),
v AS (
  SELECT customer_id,
    CAST(((((((CAST(('0x' || substr(d, 1, 8)) AS BIGINT) % 10000) * 7296 + CAST(('0x' || substr(d, 9, 8)) AS BIGINT)) % 10000) * 7296
      + CAST(('0x' || substr(d, 17, 8)) AS BIGINT)) % 10000) * 7296 + CAST(('0x' || substr(d, 25, 8)) AS BIGINT)) % 10000 AS INTEGER) AS bucket
  FROM h
),
variants AS (SELECT customer_id, bucket, CASE WHEN bucket / 10000.0 < 0.5 THEN 'treatment' ELSE 'control' END AS variant FROM v)"""

ASSIGN_VARIANT_SQL = f"WITH {_VARIANT_CTE} SELECT * FROM variants"

ROUTE_MODELS_SQL = f"""WITH {_VARIANT_CTE},
r AS (SELECT request_id, max(customer_id) AS customer_id FROM prediction_log GROUP BY request_id),
b AS (SELECT r.*, CAST(CAST(('0x' || substr(md5(coalesce(customer_id, '')), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket FROM r)
SELECT b.request_id, b.bucket,
  CASE WHEN v.variant = 'treatment' THEN 'Staging' WHEN b.bucket < 90 THEN 'Production' ELSE 'Staging' END AS stage
FROM b LEFT JOIN variants v USING (customer_id)"""

_EXP_ROWS = f"""{_VARIANT_CTE},
rows AS (SELECT p.*, v.variant FROM prediction_log p JOIN variants v USING (customer_id)
         WHERE p.model_stage = 'Production' AND p.status = 'ok')"""

EXPERIMENT_STATS_SQL = f"""WITH {_EXP_ROWS}
SELECT variant, count(*) AS requests, round(avg(fraud_probability), 4) AS mean_score,
  round(avg(CASE WHEN fraud_probability >= 0.5 THEN 1.0 ELSE 0.0 END), 4) AS fraud_rate,
  round(count(*) / (SELECT count(*) FROM rows), 4) AS traffic_share
FROM rows GROUP BY variant"""

COMPARE_VARIANTS_SQL = f"""WITH {_EXP_ROWS},
s AS (SELECT variant, count(*) AS n, avg(CASE WHEN fraud_probability >= 0.5 THEN 1.0 ELSE 0.0 END) AS rate
      FROM rows GROUP BY variant),
c AS (SELECT (SELECT rate FROM s WHERE variant = 'control') AS cr, (SELECT rate FROM s WHERE variant = 'treatment') AS tr,
        (SELECT n FROM s WHERE variant = 'control') AS nc, (SELECT n FROM s WHERE variant = 'treatment') AS nt,
        (SELECT sum(n) FROM s) AS n)
SELECT CASE WHEN nc IS NOT NULL AND nt IS NOT NULL THEN cr END AS control_rate,
  CASE WHEN nc IS NOT NULL AND nt IS NOT NULL THEN tr END AS treatment_rate,
  CASE WHEN nc IS NOT NULL AND nt IS NOT NULL THEN tr - cr END AS abs_diff,
  CASE WHEN nc IS NOT NULL AND nt IS NOT NULL AND cr <> 0 THEN (tr - cr) / cr END AS rel_diff,
  coalesce(nc IS NOT NULL AND nt IS NOT NULL AND n >= 100, false) AS enough_data,
  coalesce(nc IS NOT NULL AND nt IS NOT NULL AND abs(tr - cr) > 0.02 AND nc >= 500 AND nt >= 500, false) AS significant
FROM c"""

_PAIRS = """pairs AS (
  SELECT p.request_id, p.fraud_probability AS production_score, s.fraud_probability AS shadow_score,
    coalesce((p.fraud_probability >= 0.5) = (s.fraud_probability >= 0.5), false) AS agree,
    abs(p.fraud_probability - s.fraud_probability) AS score_gap,
    coalesce(NOT ((p.fraud_probability >= 0.5) = (s.fraud_probability >= 0.5)) AND abs(p.fraud_probability - s.fraud_probability) > 0.2, false) AS alert,
    p.request_timestamp, p.total_latency_ms AS pl, s.total_latency_ms AS sl
  FROM prediction_log p JOIN prediction_log s ON p.request_id = s.request_id
  WHERE p.model_stage = 'Production' AND p.status = 'ok' AND s.model_stage = 'Shadow' AND s.status = 'ok'
)"""

SHADOW_COMPARE_SQL = f"WITH {_PAIRS} SELECT * EXCLUDE (pl, sl) FROM pairs"

SHADOW_STATS_SQL = f"""WITH {_PAIRS}
SELECT count(*) AS pairs, avg(CASE WHEN agree THEN 1.0 ELSE 0.0 END) AS agreement_rate, avg(score_gap) AS mean_gap,
  max(score_gap) AS max_gap, avg(pl) AS production_latency_ms, avg(sl) AS shadow_latency_ms,
  coalesce(avg(CASE WHEN agree THEN 1.0 ELSE 0.0 END) < 0.9 AND count(*) >= 50, false) AS alert
FROM pairs"""

SHADOW_DISAGREEMENTS_SQL = f"""WITH {_PAIRS}
SELECT * EXCLUDE (pl, sl) FROM pairs WHERE NOT agree ORDER BY request_timestamp DESC, request_id DESC LIMIT 100"""

POINT_IN_TIME_JOIN_SQL = f"""WITH {TRAINING_CTES},
c AS (
  SELECT p.result_id, t.transaction_id, t.event_timestamp, t.total_spend_30d, t.tx_count_30d, t.avg_amount_30d,
    t.days_since_last_tx,
    row_number() OVER (PARTITION BY p.result_id ORDER BY t.event_timestamp DESC, t.transaction_id DESC) AS rn
  FROM prediction_log p JOIN training t ON t.customer_id = p.customer_id
   AND t.event_timestamp <= p.request_timestamp AND t.event_timestamp >= p.request_timestamp - INTERVAL 90 DAY
)
SELECT p.result_id, c.transaction_id AS feature_transaction_id, c.event_timestamp AS feature_time,
  c.total_spend_30d, c.tx_count_30d, c.avg_amount_30d, c.days_since_last_tx
FROM prediction_log p LEFT JOIN c ON c.result_id = p.result_id AND c.rn = 1"""

MATERIALIZE_ONLINE_FEATURES_SQL = f"""WITH {TRAINING_CTES}
SELECT customer_id, transaction_id, event_timestamp, transactions_before, total_spend_7d, total_spend_30d,
  tx_count_7d, tx_count_30d, avg_amount_30d, max_amount_30d, num_countries_90d, days_since_last_tx
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp DESC, transaction_id DESC) AS rn
      FROM training) WHERE rn = 1"""


CUSTOMER_RISK_SUMMARY_SQL = f"""WITH {TRAINING_CTES}, {VELOCITY_CTE},
t AS (SELECT customer_id, count(*) AS transactions, sum(amount) AS total_amount,
        count(*) FILTER (WHERE final_label = 1) AS frauds, min(event_timestamp) AS first_seen,
        max(event_timestamp) AS last_seen FROM training GROUP BY customer_id),
v AS (SELECT customer_id, max(tx_count_5min) AS max_tx_count_5min FROM vel GROUP BY customer_id),
sc AS (SELECT customer_id, fraud_probability AS last_score FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY request_timestamp DESC, result_id DESC) AS rn
        FROM prediction_log WHERE model_stage = 'Production' AND status = 'ok' AND customer_id IS NOT NULL)
      WHERE rn = 1)
SELECT t.*, v.max_tx_count_5min, sc.last_score FROM t LEFT JOIN v USING (customer_id) LEFT JOIN sc USING (customer_id)"""

LOOKUP_FEATURES_SQL = f"""WITH {TRAINING_CTES}, {VELOCITY_CTE},
b AS (SELECT customer_id, tx_count_7d, avg_amount_30d FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp DESC, transaction_id DESC) AS rn
        FROM training) WHERE rn = 1),
st AS (SELECT customer_id, tx_count_5min, tx_count_1h, velocity_score, event_time + INTERVAL 3600 SECOND AS expires_at
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, transaction_id DESC) AS rn
             FROM vel) WHERE rn = 1)
SELECT p.result_id, b.tx_count_7d, b.avg_amount_30d, s.tx_count_5min, s.tx_count_1h, s.velocity_score,
  CASE WHEN b.customer_id IS NOT NULL AND s.customer_id IS NOT NULL THEN 'batch+streaming'
       WHEN b.customer_id IS NOT NULL THEN 'batch' WHEN s.customer_id IS NOT NULL THEN 'streaming' ELSE 'none' END AS sources
FROM prediction_log p LEFT JOIN b ON b.customer_id = p.customer_id
LEFT JOIN st s ON s.customer_id = p.customer_id AND s.expires_at > p.request_timestamp"""

_DRIFT_FEATURES = ("amount", "account_age_days", "tx_hour", "tx_dayofweek", "quantity",
                   "transactions_before", "avg_amount_before")
_DRIFT_LONG = f"""
w AS (SELECT *, CASE WHEN event_timestamp >= TIMESTAMPTZ '2025-11-02 00:00:00+00'
                      AND event_timestamp < TIMESTAMPTZ '2025-12-02 00:00:00+00' THEN 0
                     WHEN event_timestamp >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
                      AND event_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 1 END AS g FROM training),
cnt AS (SELECT count(*) FILTER (WHERE g = 0) AS nb, count(*) FILTER (WHERE g = 1) AS nc FROM w),
long AS (SELECT g, u.feature, u.value FROM w CROSS JOIN LATERAL
         (VALUES {", ".join(f"('{c}', CAST(w.{c} AS DOUBLE))" for c in _DRIFT_FEATURES)}) AS u(feature, value)
         WHERE g IS NOT NULL AND u.value IS NOT NULL),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _DRIFT_FEATURES)}) AS n(feature))"""

_FEATURE_DRIFT_CTE = f"""{_DRIFT_LONG},
tot AS (SELECT feature, count(*) FILTER (WHERE g = 0) AS n1, count(*) FILTER (WHERE g = 1) AS n2 FROM long GROUP BY feature),
pv AS (SELECT feature, value, count(*) FILTER (WHERE g = 0) AS a, count(*) FILTER (WHERE g = 1) AS b FROM long GROUP BY feature, value),
cum AS (SELECT feature, sum(a) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS ca,
          sum(b) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cb FROM pv),
ks AS (SELECT c.feature, max(abs(ca / n1 - cb / n2)) AS ks FROM cum c JOIN tot USING (feature) GROUP BY c.feature),
lam AS (SELECT ks.feature, ks.ks, (sqrt(n1 * n2 / (n1 + n2)) + 0.12 + 0.11 / sqrt(n1 * n2 / (n1 + n2))) * ks.ks AS lam
        FROM ks JOIN tot USING (feature)),
pv2 AS (SELECT feature, ks, CASE WHEN lam = 0 THEN 1.0 ELSE least(1.0, greatest(0.0,
          2 * (SELECT sum(pow(-1.0, k - 1) * exp(-2.0 * k * k * lam * lam)) FROM range(1, 101) AS r(k)))) END AS p
        FROM lam),
j AS (SELECT n.feature, pv2.ks, pv2.p, tot.n1, tot.n2,
        coalesce((SELECT nb FROM cnt) >= 100 AND (SELECT nc FROM cnt) >= 50 AND tot.n1 > 0 AND tot.n2 > 0, false) AS ok
      FROM names n LEFT JOIN pv2 USING (feature) LEFT JOIN tot USING (feature)),
fd AS (
  SELECT feature, CASE WHEN ok THEN ks END AS ks_stat, CASE WHEN ok THEN p END AS p_value,
    CASE WHEN ok THEN 1 - p END AS drift_score, coalesce(ok AND p < 0.05, false) AS drifted,
    CAST(row_number() OVER (ORDER BY CASE WHEN ok THEN 1 - p END DESC NULLS LAST, feature) AS INTEGER) AS rank,
    CASE WHEN ok THEN 'ok' ELSE 'insufficient_data' END AS status
  FROM j
)"""

FEATURE_DRIFT_SQL = f"WITH {TRAINING_CTES}, {_FEATURE_DRIFT_CTE} SELECT * FROM fd"

POPULATION_STABILITY_SQL = f"""WITH {TRAINING_CTES}, {_DRIFT_LONG},
e AS (SELECT feature, list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
      FROM long WHERE g = 0 GROUP BY feature),
bins AS (SELECT l.feature, l.g, len(list_filter(e.edges, lambda x: x < l.value)) AS bin FROM long l JOIN e USING (feature)),
per AS (SELECT feature, bin, count(*) FILTER (WHERE g = 0) AS b, count(*) FILTER (WHERE g = 1) AS c FROM bins GROUP BY feature, bin),
tot AS (SELECT feature, sum(b) AS nb, sum(c) AS nc FROM per GROUP BY feature),
psi AS (SELECT per.feature, nb, nc,
          sum((greatest(c / nc, 0.0001) - greatest(b / nb, 0.0001)) * ln(greatest(c / nc, 0.0001) / greatest(b / nb, 0.0001))) AS psi
        FROM per JOIN tot USING (feature) GROUP BY per.feature, nb, nc)
SELECT n.feature, CASE WHEN nb > 0 AND nc > 0 THEN psi END AS psi, coalesce(nb > 0 AND nc > 0 AND psi > 0.15, false) AS alert
FROM names n LEFT JOIN psi USING (feature)"""

# p = erfc(sqrt(chi2 / 2)) through the all-positive series
# erf(x) = 2 / sqrt(pi) * exp(-x^2) * sum_n 2^n x^(2n+1) / (2n+1)!!,  (2n+1)!! = (2n+1)! / (2^n n!).
LABEL_DRIFT_SQL = f"""WITH {TRAINING_CTES}, {_DRIFT_LONG},
c AS (SELECT count(*) FILTER (WHERE g = 0 AND final_label = 0) AS b0, count(*) FILTER (WHERE g = 0 AND final_label = 1) AS b1,
        count(*) FILTER (WHERE g = 1 AND final_label = 0) AS c0, count(*) FILTER (WHERE g = 1 AND final_label = 1) AS c1,
        avg(CASE WHEN g = 0 THEN final_label END) AS baseline_rate, avg(CASE WHEN g = 1 THEN final_label END) AS current_rate
      FROM w WHERE g IS NOT NULL),
e AS (SELECT *, CAST(b0 + b1 + c0 + c1 AS DOUBLE) AS n FROM c),
x AS (SELECT *, (b0 + b1) * (b0 + c0) / n AS e00, (b0 + b1) * (b1 + c1) / n AS e01,
        (c0 + c1) * (b0 + c0) / n AS e10, (c0 + c1) * (b1 + c1) / n AS e11 FROM e),
y AS (SELECT *, CASE WHEN coalesce(e00 = 0 OR e01 = 0 OR e10 = 0 OR e11 = 0, true) THEN 0.0
        ELSE (b0 - e00) ^ 2 / e00 + (b1 - e01) ^ 2 / e01 + (c0 - e10) ^ 2 / e10 + (c1 - e11) ^ 2 / e11 END AS chi2 FROM x),
z AS (SELECT *, sqrt(chi2 / 2) AS xx FROM y),
p AS (SELECT *, CASE WHEN chi2 = 0 THEN 1.0 ELSE 1 - 2 / sqrt(pi()) * exp(-xx * xx) *
        (SELECT sum(exp(2 * k * ln(2) + (2 * k + 1) * ln(xx) - lgamma(2 * k + 2) + lgamma(k + 1)))
         FROM range(0, 400) AS r(k)) END AS p FROM z)
SELECT baseline_rate, current_rate, chi2, p AS p_value, 1 - p AS drift_score, p < 0.05 AS drifted FROM p"""

_DRIFT_REPORT_CTE = f"""{_FEATURE_DRIFT_CTE},
qm AS (SELECT greatest({", ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in ("transaction_id", "customer_id", "transaction_amount", "transaction_date", "payment_method", "product_category", "quantity", "customer_age", "customer_location", "device_used", "ip_address", "shipping_address", "billing_address", "is_fraudulent", "account_age_days", "transaction_hour", "source_file", "source_commit", "review_status", "reviewed_label", "annotations", "annotated_by", "annotated_at"))}) / count(*) > 0.05
         OR (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM silver))) / count(*) > 0.01
         OR count(*) FILTER (WHERE transaction_amount < 0) > 0 AS failed FROM silver),
dr AS (SELECT count(*) FILTER (WHERE drifted) AS k, list(feature ORDER BY feature) FILTER (WHERE drifted) AS feats
       FROM fd WHERE status <> 'insufficient_data'),
sh AS (SELECT k, feats, k / 7.0 AS share, 100 - 50 * (k / 7.0) - CASE WHEN (SELECT failed FROM qm) THEN 25 ELSE 0 END AS health FROM dr)"""

DRIFT_REPORT_SQL = f"""WITH {TRAINING_CTES}, {_DRIFT_REPORT_CTE}
SELECT CAST(k AS INTEGER) AS drifted_count, coalesce(feats, CAST([] AS VARCHAR[])) AS drifted_features, share AS drift_share,
  CASE WHEN share > 0.5 THEN 'CRITICAL' WHEN share > 0.3 THEN 'WARNING' WHEN share > 0.15 THEN 'INFO' ELSE 'OK' END AS severity,
  share > 0.3 AS dataset_drift, CAST(health AS DOUBLE) AS health,
  CASE WHEN health >= 90 THEN 'healthy' WHEN health >= 70 THEN 'degraded' WHEN health >= 50 THEN 'warning' ELSE 'critical' END AS band
FROM sh"""

RETRAIN_SIGNALS_SQL = f"""WITH {TRAINING_CTES}, {_DRIFT_REPORT_CTE}, {_rolling_sql('2026-01-01 00:00:00+00')},
lr AS (SELECT max(started_at) AS t FROM model_runs WHERE model_name = 'fraud_detector'),
nl AS (SELECT count(*) AS k FROM training, lr
       WHERE event_timestamp > coalesce(lr.t, TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY)
         AND event_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
perf AS (SELECT coalesce(bool_or((f1 > 0 AND f1 < 0.7) OR (accuracy > 0 AND accuracy < 0.8)), false) AS hit
         FROM rp WHERE model_stage = 'Production' AND window_hours = 24),
out AS (
  SELECT lr.t IS NULL OR TIMESTAMPTZ '2026-01-01 00:00:00+00' >= lr.t + INTERVAL 24 HOUR AS cooldown_ok, nl.k AS new_labels,
    list_filter([CASE WHEN coalesce((SELECT share FROM sh) > 0.3, false) THEN 'drift' END,
                 CASE WHEN perf.hit THEN 'performance' END,
                 CASE WHEN nl.k >= 100 THEN 'new_labels' END], lambda x: x IS NOT NULL) AS reasons
  FROM lr, nl, perf
)
SELECT cooldown_ok, new_labels, reasons, cooldown_ok AND len(reasons) > 0 AS retrain FROM out"""

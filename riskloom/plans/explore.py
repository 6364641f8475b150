"""Exploration and dashboard jobs over the training table and the cleaned transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import layers, profile
from riskloom.operators.history import NUMERIC_FEATURES
from riskloom.plans.features import SILVER_CTE, TRAINING_CTES, silver, training
from riskloom.sources.tables import load

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


# Jobs of this module, in the order they are documented.
QUERIES = (
    "label_distribution",
    "daily_label_rate",
    "feature_means_by_label",
    "feature_histograms",
    "flag_crosstab",
    "profile_features",
    "label_correlations",
    "fraud_rate_by_segment",
    "amount_quantiles_approx",
    "distinct_customers_approx",
    "layer_summary",
)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows, share and covered dates of each label in the training table."""
    return profile.label_distribution(training(spark, root))


def daily_label_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per UTC day across the covered period, empty days included."""
    return profile.daily_label_rate(training(spark, root))


def feature_means_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric feature for each label."""
    return profile.feature_means_by_label(training(spark, root))


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of chosen features per label (amount cut at 5,000)."""
    return profile.feature_histograms(training(spark, root))


def flag_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Label counts for each value of each binary risk flag."""
    return profile.flag_crosstab(training(spark, root))


def profile_features(spark: SparkSession, root: str) -> DataFrame:
    """Null, infinity and distribution profile of the numeric features, with exact quartiles."""
    return profile.profile_features(training(spark, root))


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each numeric feature with the label, ranked by strength."""
    return profile.label_correlations(training(spark, root))


def fraud_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Fraud counts, rates and amounts per shipping country, payment method and category."""
    return profile.fraud_rate_by_segment(training(spark, root))


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per category and day for dashboards."""
    return profile.amount_quantiles_approx(silver(spark, root))


def distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Active customers and IP addresses per day."""
    return profile.distinct_customers_approx(load(spark, root, "transactions_raw"))


def layer_summary(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    """Volume, label and amount health of silver over the last days, with alert flags."""
    return layers.layer_summary(silver(spark, root), as_of, days)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _unpivot(features, cast="DOUBLE") -> str:
    return ", ".join(f"('{c}', CAST({c} AS {cast}))" for c in features)


LABEL_DISTRIBUTION_SQL = f"""WITH {TRAINING_CTES}
SELECT final_label, count(*) AS rows, count(*) / (SELECT count(*) FROM training) AS share,
       min(event_timestamp) AS first_date, max(event_timestamp) AS last_date
FROM training GROUP BY final_label"""

DAILY_LABEL_RATE_SQL = f"""WITH {TRAINING_CTES},
d AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, final_label FROM training),
span AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM d)
SELECT CAST(span.day AS DATE) AS day, count(d.final_label) AS rows, avg(d.final_label) AS fraud_rate
FROM span LEFT JOIN d ON d.day = CAST(span.day AS DATE) GROUP BY span.day"""

# Long form of the numeric training features: one row per training row and feature.
_LONG_CTE = f"""long AS (
  SELECT final_label, u.feature, u.value
  FROM training CROSS JOIN LATERAL (VALUES {", ".join(f"('{c}', CAST(training.{c} AS DOUBLE))" for c in NUMERIC_FEATURES)}) AS u(feature, value)
)"""

FEATURE_MEANS_BY_LABEL_SQL = f"""WITH {TRAINING_CTES}, {_LONG_CTE}
SELECT final_label, feature, avg(value) AS mean FROM long GROUP BY final_label, feature"""

FEATURE_HISTOGRAMS_SQL = f"""WITH {TRAINING_CTES},
v AS (
  SELECT 'amount' AS feature, final_label, CAST(amount AS DOUBLE) AS v FROM training WHERE amount IS NOT NULL AND amount <= 5000
  UNION ALL SELECT 'tx_hour', final_label, CAST(tx_hour AS DOUBLE) FROM training WHERE tx_hour IS NOT NULL
  UNION ALL SELECT 'account_age_days', final_label, CAST(account_age_days AS DOUBLE) FROM training WHERE account_age_days IS NOT NULL
  UNION ALL SELECT 'days_since_last_tx', final_label, days_since_last_tx FROM training WHERE days_since_last_tx IS NOT NULL
),
r AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM v GROUP BY feature),
b AS (
  SELECT v.feature, final_label, lo, hi,
    CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER), 29) END AS bin
  FROM v JOIN r USING (feature)
)
SELECT feature, final_label, bin, lo + bin * ((hi - lo) / 30) AS bin_start, count(*) AS rows
FROM b GROUP BY feature, final_label, bin, lo, hi"""

_FLAGS = profile.FLAG_FEATURES
FLAG_CROSSTAB_SQL = f"""WITH {TRAINING_CTES},
long AS (SELECT u.flag, u.value, final_label FROM training CROSS JOIN LATERAL
  (VALUES {", ".join(f"('{c}', CAST(training.{c} AS BIGINT))" for c in _FLAGS)}) AS u(flag, value))
SELECT flag, value, count(*) FILTER (WHERE final_label = 0) AS label_0,
       count(*) FILTER (WHERE final_label = 1) AS label_1
FROM long GROUP BY flag, value"""

PROFILE_FEATURES_SQL = f"""WITH {TRAINING_CTES}, {_LONG_CTE},
fin AS (SELECT feature, value, CASE WHEN value IS NOT NULL AND NOT isnan(value) AND abs(value) != 'inf'::DOUBLE THEN value END AS f FROM long)
SELECT feature, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value IS NOT NULL AND abs(value) = 'inf'::DOUBLE) AS infinities,
  count(f) AS count, avg(f) AS mean, CASE WHEN count(f) >= 2 THEN stddev_samp(f) END AS std,
  min(f) AS min, quantile_cont(f, 0.25) AS q25, quantile_cont(f, 0.5) AS q50,
  quantile_cont(f, 0.75) AS q75, max(f) AS max
FROM fin GROUP BY feature"""

LABEL_CORRELATIONS_SQL = f"""WITH {TRAINING_CTES}, {_LONG_CTE},
c AS (SELECT feature,
  CASE WHEN stddev_samp(value) > 0 AND stddev_samp(CASE WHEN value IS NOT NULL THEN CAST(final_label AS DOUBLE) END) > 0
       THEN covar_samp(value, CASE WHEN value IS NOT NULL THEN CAST(final_label AS DOUBLE) END)
            / (stddev_samp(value) * stddev_samp(CASE WHEN value IS NOT NULL THEN CAST(final_label AS DOUBLE) END)) END AS correlation
  FROM long GROUP BY feature)
SELECT feature, correlation,
  CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c"""

FRAUD_RATE_BY_SEGMENT_SQL = f"""WITH {TRAINING_CTES}
SELECT shipping_country, payment_method, category, count(*) AS rows,
  count(*) FILTER (WHERE final_label = 1) AS frauds,
  count(*) FILTER (WHERE final_label = 1) / count(*) AS fraud_rate,
  sum(amount) AS amount_sum,
  sum(CASE WHEN final_label = 1 THEN amount ELSE 0.0 END) AS fraud_amount,
  CASE WHEN (SELECT count(*) FROM training WHERE final_label = 1) > 0
       THEN count(*) FILTER (WHERE final_label = 1) / (SELECT count(*) FROM training WHERE final_label = 1) END AS fraud_share
FROM training GROUP BY shipping_country, payment_method, category"""

DISTINCT_CUSTOMERS_APPROX_SQL = """
SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(DISTINCT customer_id) AS customers, count(DISTINCT ip_address) AS ips
FROM transactions_raw WHERE transaction_date IS NOT NULL GROUP BY 1"""

LAYER_SUMMARY_SQL = f"""WITH {SILVER_CTE},
w AS (SELECT * FROM silver WHERE transaction_date >= TIMESTAMPTZ '2025-12-25 00:00:00+00'
                             AND transaction_date < TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT count(*) AS row_count, count(DISTINCT customer_id) AS customers,
  count(*) FILTER (WHERE is_fraudulent = 1) AS fraud_rows,
  count(*) FILTER (WHERE is_fraudulent = 0) AS legit_rows,
  avg(transaction_amount) AS avg_amount, min(transaction_amount) AS min_amount,
  max(transaction_amount) AS max_amount, min(transaction_date) AS first_date,
  max(transaction_date) AS last_date,
  coalesce(count(*) > 0 AND count(*) FILTER (WHERE is_fraudulent = 1) / count(*) > 0.5, false) AS high_fraud_rate,
  coalesce(count(*) > 0 AND avg(transaction_amount) <= 0, false) AS bad_amount
FROM w"""

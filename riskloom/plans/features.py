"""Transaction feature jobs: silver cleaning, scalar flags, customer history, rolling frames.

Each job takes a session and the folder holding the landed tables and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect, tables registered as
views under their names); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import history, layers
from riskloom.plans.catalog import materialized
from riskloom.sources.tables import load


# Jobs of this module, in the order they are documented.
QUERIES = (
    "training_features",
    "transaction_flags",
    "history_features",
    "rolling_features",
    "customer_daily_rollup",
    "anomalous_transactions",
)


def build_silver_table(spark: SparkSession, root: str) -> DataFrame:
    return layers.build_silver(load(spark, root, "transactions_raw"))


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, de-duplicated transactions (one row per id), all pending review.

    Written once per session and tables folder, then shared by every job that reads silver.
    """
    return materialized(spark, root, "silver", lambda: build_silver_table(spark, root))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of every customer, written once and shared by the history and frame features."""
    return materialized(spark, root, "daily", lambda: history.daily_rollup(silver(spark, root)))


def training(spark: SparkSession, root: str) -> DataFrame:
    """The training table, written once per session and tables folder and shared by reports."""
    return materialized(spark, root, "training",
                        lambda: history.training_features(silver(spark, root), daily_rollup(spark, root)))


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """The 38-feature point-in-time training table, in model order (computed, not shared)."""
    return history.training_features(silver(spark, root), daily_rollup(spark, root))


def transaction_flags(spark: SparkSession, root: str) -> DataFrame:
    """Scalar per-transaction features: calendar, night, address countries, mismatch, risk lists, IP prefix."""
    return history.transaction_flags(silver(spark, root)).select(*history.FLAG_COLUMNS)


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's customer history before it: count, spend, mean, tenure, gap since the previous one."""
    return history.history_features(silver(spark, root), daily_rollup(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7, 30 and 90-day customer aggregates per transaction and the amount-to-average ratio."""
    return history.rolling_features(silver(spark, root), daily_rollup(spark, root))


def customer_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and day: transactions, spend, largest amount, payment methods and shipping countries."""
    return daily_rollup(spark, root).select(*history.ROLLUP_COLUMNS)


def anomalous_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows far above the customer's 30-day mean, or within six hours of the previous row."""
    return history.anomalous_transactions(training(spark, root))


# ---------------------------------------------------------------------------------------------
# Reference SQL. SILVER_CTE and TRAINING_CTE are shared building blocks for every query that
# starts from the cleaned table or the training table.

SILVER_CTE = """
silver_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY source_file, transaction_amount) AS rn
  FROM transactions_raw
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND transaction_amount IS NOT NULL AND transaction_date IS NOT NULL
),
silver AS (
  SELECT transaction_id, customer_id, transaction_amount, transaction_date,
         coalesce(payment_method, 'unknown') AS payment_method,
         coalesce(product_category, 'unknown') AS product_category,
         coalesce(quantity, 1) AS quantity, coalesce(customer_age, 0) AS customer_age,
         coalesce(customer_location, 'unknown') AS customer_location,
         coalesce(device_used, 'unknown') AS device_used,
         coalesce(ip_address, 'unknown') AS ip_address,
         coalesce(shipping_address, 'unknown') AS shipping_address,
         coalesce(billing_address, 'unknown') AS billing_address,
         is_fraudulent, account_age_days, transaction_hour, source_file, source_commit,
         'pending' AS review_status, CAST(NULL AS BIGINT) AS reviewed_label,
         CAST(NULL AS VARCHAR) AS annotations, CAST(NULL AS VARCHAR) AS annotated_by,
         CAST(NULL AS TIMESTAMP) AS annotated_at
  FROM silver_ranked WHERE rn = 1
)"""


def _country_sql(col: str) -> str:
    codes = ["NG", "PK", "RU", "BR", "GB", "US", "IN"]
    whens = " ".join(f"WHEN contains({col}, ', {c}') THEN '{c}'" for c in codes)
    return f"CASE {whens} ELSE right({col}, 2) END"


FLAGS_CTE = f"""
flags AS (
  SELECT s.*, transaction_amount AS amount, customer_location AS country,
         device_used AS device_type, product_category AS category, transaction_hour AS tx_hour,
         CAST(isodow(transaction_date AT TIME ZONE 'UTC') - 1 AS BIGINT) AS tx_dayofweek,
         CAST(day(transaction_date AT TIME ZONE 'UTC') AS BIGINT) AS transaction_day,
         CAST(month(transaction_date AT TIME ZONE 'UTC') AS BIGINT) AS transaction_month,
         CAST(CASE WHEN isodow(transaction_date AT TIME ZONE 'UTC') IN (6, 7) THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
         CAST(CASE WHEN transaction_hour >= 22 OR transaction_hour <= 5 THEN 1 ELSE 0 END AS BIGINT) AS is_night,
         {_country_sql('shipping_address')} AS shipping_country,
         {_country_sql('billing_address')} AS billing_country,
         CAST(CASE WHEN account_age_days < 2 THEN 1 ELSE 0 END AS BIGINT) AS is_very_new_account,
         CAST(CASE WHEN payment_method IN ('credit_card', 'wallet') THEN 1 ELSE 0 END AS BIGINT) AS risky_payment,
         CAST(CASE WHEN product_category IN ('Electronics', 'Luxury', 'Digital') THEN 1 ELSE 0 END AS BIGINT) AS risky_category,
         split_part(ip_address, '.', 1) AS ip_prefix,
         epoch_us(transaction_date) AS us
  FROM silver s
),
flags2 AS (
  SELECT *,
         CAST(CASE WHEN shipping_country IS NOT NULL AND billing_country IS NOT NULL
                    AND shipping_country <> billing_country THEN 1 ELSE 0 END AS BIGINT) AS address_mismatch,
         CAST(CASE WHEN shipping_country IN ('NG', 'PK', 'RU', 'BR') THEN 1 ELSE 0 END AS BIGINT) AS high_risk_shipping
  FROM flags
)"""

FEATURES_CTE = """
win AS (
  SELECT f.*,
    CAST(row_number() OVER w - 1 AS BIGINT) AS transactions_before,
    CAST(coalesce(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS total_spend_before,
    CAST((us - min(us) OVER (PARTITION BY customer_id)) // 86400000000 AS BIGINT) AS customer_tenure_days,
    lag(us) OVER w AS prev_us,
    CAST(sum(amount) OVER r7 AS DOUBLE) AS total_spend_7d,
    CAST(sum(amount) OVER r30 AS DOUBLE) AS total_spend_30d,
    CAST(count(*) OVER r7 AS BIGINT) AS tx_count_7d,
    CAST(count(*) OVER r30 AS BIGINT) AS tx_count_30d,
    avg(amount) OVER r30 AS avg_amount_30d,
    max(amount) OVER r30 AS max_amount_30d,
    CAST(count(DISTINCT shipping_country) OVER r90 AS BIGINT) AS num_countries_90d,
    CAST(count(DISTINCT payment_method) OVER r30 AS BIGINT) AS num_payment_methods_30d
  FROM flags2 f
  WINDOW w AS (PARTITION BY customer_id ORDER BY us, transaction_id),
         r7 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW),
         r30 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 2592000000000 PRECEDING AND CURRENT ROW),
         r90 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 7776000000000 PRECEDING AND CURRENT ROW)
),
feat AS (
  SELECT *,
    CASE WHEN transactions_before > 0 THEN total_spend_before / transactions_before ELSE 0.0 END AS avg_amount_before,
    CASE WHEN prev_us IS NULL THEN 9999.0 ELSE ((us - prev_us) // 1000000) / 86400.0 END AS days_since_last_tx,
    CAST(CASE WHEN transactions_before = 0 THEN 1 ELSE 0 END AS BIGINT) AS is_new_customer,
    CASE WHEN avg_amount_30d > 0 THEN amount / avg_amount_30d ELSE 1.0 END AS amount_vs_avg
  FROM win
),
training AS (
  SELECT transaction_id, customer_id, amount, quantity, country, device_type, payment_method,
    category, account_age_days, tx_hour, tx_dayofweek, transaction_day, transaction_month,
    is_weekend, is_night, shipping_country, billing_country, address_mismatch, high_risk_shipping,
    transactions_before, total_spend_before, avg_amount_before, customer_tenure_days,
    days_since_last_tx, is_new_customer, is_very_new_account, total_spend_7d, total_spend_30d,
    tx_count_7d, tx_count_30d, avg_amount_30d, max_amount_30d, num_countries_90d,
    num_payment_methods_30d, amount_vs_avg,
    CAST(CASE WHEN avg_amount_30d > 0 AND amount_vs_avg > 3 THEN 1 ELSE 0 END AS BIGINT) AS is_high_amount_vs_hist,
    CAST(CASE WHEN days_since_last_tx < 0.25 THEN 1 ELSE 0 END AS BIGINT) AS high_velocity,
    risky_payment, risky_category, ip_prefix,
    CAST(coalesce(is_fraudulent, 0) AS BIGINT) AS final_label,
    transaction_date AS event_timestamp
  FROM feat
)"""

# Building blocks joined into a WITH clause.
TRAINING_CTES = ",".join([SILVER_CTE, FLAGS_CTE, FEATURES_CTE])

TRAINING_FEATURES_SQL = f"WITH {TRAINING_CTES} SELECT * FROM training"

TRANSACTION_FLAGS_SQL = f"""WITH {SILVER_CTE},{FLAGS_CTE}
SELECT transaction_id, amount, quantity, country, device_type, payment_method, category,
  account_age_days, tx_hour, tx_dayofweek, transaction_day, transaction_month, is_weekend,
  is_night, shipping_country, billing_country, address_mismatch, high_risk_shipping,
  is_very_new_account, risky_payment, risky_category, ip_prefix
FROM flags2"""

CUSTOMER_DAILY_ROLLUP_SQL = f"""WITH {SILVER_CTE},{FLAGS_CTE}
SELECT customer_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS transactions,
  sum(amount) AS total_amount, max(amount) AS max_amount,
  list_sort(list(DISTINCT payment_method)) AS payment_methods, list_sort(list(DISTINCT shipping_country)) AS shipping_countries
FROM flags2 GROUP BY ALL"""

HISTORY_FEATURES_SQL = f"""WITH {TRAINING_CTES}
SELECT transaction_id, customer_id, transactions_before, total_spend_before, avg_amount_before,
  customer_tenure_days, days_since_last_tx, is_new_customer, high_velocity
FROM training"""

ROLLING_FEATURES_SQL = f"""WITH {TRAINING_CTES}
SELECT transaction_id, customer_id, total_spend_7d, total_spend_30d, tx_count_7d, tx_count_30d,
  avg_amount_30d, max_amount_30d, num_countries_90d, num_payment_methods_30d, amount_vs_avg,
  is_high_amount_vs_hist
FROM training"""

ANOMALOUS_TRANSACTIONS_SQL = f"""WITH {TRAINING_CTES}
SELECT transaction_id, customer_id, amount, avg_amount_30d, days_since_last_tx,
  is_high_amount_vs_hist, high_velocity, final_label
FROM training WHERE is_high_amount_vs_hist = 1 OR high_velocity = 1"""

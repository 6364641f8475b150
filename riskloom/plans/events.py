"""Change-event jobs over the transaction topic, as batch jobs over the message log.

The same operators run as Structured Streaming jobs in ``riskloom.streaming``; here the message log
is read as a table, which gives the final state a stream reaches once every message is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import events as ev
from riskloom.plans.catalog import materialized
from riskloom.sources import messages as msg
from riskloom.sources.tables import load


# Jobs of this module, in the order they are documented.
QUERIES = (
    "stream_velocity_features",
    "velocity_flags",
    "enrich_stream",
    "velocity_5min",
    "velocity_1h",
    "velocity_24h",
    "customer_sessions",
    "join_window_features",
    "upsert_online_features",
    "cdc_transactions_upsert",
    "transaction_versions",
    "unknown_field_counts",
    "coerce_features",
)


def transaction_events(spark: SparkSession, root: str) -> DataFrame:
    return msg.transaction_events(load(spark, root, "topic_messages"))


def velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per-event velocity features and flags, shared by scoring and reports."""
    return materialized(spark, root, "stream_velocity",
                        lambda: ev.sliding_velocity(transaction_events(spark, root)))


def stream_velocity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-event trailing 5-minute, 1-hour and 24-hour counts, amounts and velocity score."""
    return ev.sliding_velocity(transaction_events(spark, root)).select(*ev.VELOCITY_COLUMNS)


def velocity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per-event multi-country, multi-device, high-velocity and amount-anomaly flags."""
    return ev.sliding_velocity(transaction_events(spark, root)).select(*ev.FLAG_COLUMNS)


def enrich_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stateless enrichment of each change event."""
    return ev.enrich(transaction_events(spark, root))


def velocity_5min(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling five-minute aggregates per customer."""
    return ev.velocity_5min(ev.enrich(transaction_events(spark, root)))


def velocity_1h(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling one-hour aggregates per customer."""
    return ev.velocity_1h(ev.enrich(transaction_events(spark, root)))


def velocity_24h(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling 24-hour aggregates per customer."""
    return ev.velocity_24h(ev.enrich(transaction_events(spark, root)))


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per customer, split by a 30-day gap."""
    return ev.customer_sessions(ev.enrich(transaction_events(spark, root)))


def join_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Running counts and sums inside each event's tumbling windows."""
    return ev.join_window_features(transaction_events(spark, root))


def upsert_online_features(spark: SparkSession, root: str) -> DataFrame:
    """The newest velocity row per customer with a one-hour expiry."""
    return ev.latest_online_row(velocity(spark, root))


def cdc_transactions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the transaction table after applying every change event."""
    return ev.cdc_current_state(load(spark, root, "topic_messages"))


def transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state each transaction had and the time it was valid, for audits and disputes."""
    return ev.transaction_versions(ev.cdc_changes(load(spark, root, "topic_messages")))


def unknown_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many change events carry each field outside the known mapping."""
    return ev.unknown_field_counts(load(spark, root, "topic_messages"))


def coerce_features(spark: SparkSession, root: str) -> DataFrame:
    """Loosely typed event fields cast to contract types, with defaults and warning counts."""
    return ev.coerce_features(load(spark, root, "topic_messages"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _f(name: str, src: str = "rec") -> str:
    return (f"coalesce(json_extract_string({src}, '$.{name}'), "
            f"json_extract_string({src}, '$.{name.upper()}'))")


def _time(expr: str) -> str:
    return (f"CASE WHEN TRY_CAST({expr} AS DOUBLE) IS NOT NULL "
            f"THEN epoch_ms(CAST(floor(TRY_CAST({expr} AS DOUBLE)) AS BIGINT)) "
            f"ELSE try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END")


def _dbl(expr: str) -> str:
    return (f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END")


UNWRAP_CTE = f"""
msgs AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, msg_value AS v
  FROM topic_messages
  WHERE topic = 'fraud.demo.fraud_transactions'
    AND CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END
),
unw AS (
  SELECT *,
    coalesce(json_type(v, '$.payload') = 'OBJECT', false) AS env,
    CASE WHEN coalesce(json_type(v, '$.payload') = 'OBJECT', false)
         THEN CASE WHEN json_type(v, '$.payload.after') = 'OBJECT' THEN json_extract(v, '$.payload.after') END
         ELSE v END AS rec,
    CASE WHEN json_type(v, '$.payload.before') = 'OBJECT' THEN json_extract(v, '$.payload.before') END AS before_rec,
    json_extract_string(v, '$.payload.op') AS op
  FROM msgs
),
unw2 AS (
  SELECT *, CASE WHEN env THEN op = 'd' OR rec IS NULL
                 ELSE lower(coalesce(json_extract_string(v, '$.__deleted'), 'false')) = 'true' END AS is_delete
  FROM unw
)"""

EVENTS_CTE = UNWRAP_CTE + f""",
typed AS (
  SELECT kafka_timestamp, kafka_partition, kafka_offset, is_delete,
    {_f('transaction_id')} AS transaction_id, {_f('customer_id')} AS customer_id,
    coalesce({_dbl(_f('transaction_amount'))}, 0.0) AS amount,
    {_time(_f('transaction_date'))} AS event_time_naive,
    {_f('payment_method')} AS payment_method, {_f('product_category')} AS product_category,
    {_f('device_used')} AS device_used, {_f('ip_address')} AS ip_address,
    {_f('shipping_address')} AS shipping_address, {_f('billing_address')} AS billing_address
  FROM unw2
),
valid AS (
  SELECT * FROM typed WHERE NOT is_delete AND transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND event_time_naive IS NOT NULL
),
events AS (
  SELECT * EXCLUDE (rn, event_time_naive), timezone('UTC', event_time_naive) AS event_time,
    epoch_us(timezone('UTC', event_time_naive)) AS us
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
          ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS rn FROM valid)
  WHERE rn = 1
)"""


def _last_part(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'Unknown' "
            f"ELSE trim(regexp_extract({col}, '([^,]*)$', 1)) END")


VELOCITY_TAIL = f""",
vel0 AS (
  SELECT transaction_id, customer_id, event_time, amount,
    count(*) OVER r5 AS tx_count_5min, count(*) OVER r60 AS tx_count_1h, count(*) OVER r1d AS tx_count_24h,
    sum(nano) OVER r1d AS s_nano, count(*) OVER r1d AS n1d, max(nano) OVER r1d AS m_nano,
    count(DISTINCT {_last_part('shipping_address')}) OVER r5 AS countries5,
    count(DISTINCT device_used) OVER r5 AS devices5
  FROM (SELECT *, CAST(round(amount * 1000000000) AS HUGEINT) AS nano FROM events)
  WINDOW r5 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW),
         r60 AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW),
         r1d AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW)
),
vel1 AS (
  -- Exact half-up rounding to cents of nano-unit sums (money summed as exact decimals).
  SELECT *,
    sign(s_nano) * ((2 * abs(s_nano) + 10000000) // 20000000) / 100.0 AS amount_sum_24h,
    sign(s_nano) * ((2 * abs(s_nano) + n1d * 10000000) // (2 * n1d * 10000000)) / 100.0 AS amount_avg_24h,
    sign(m_nano) * ((2 * abs(m_nano) + 10000000) // 20000000) / 100.0 AS amount_max_24h
  FROM vel0
),
vel AS (
  SELECT *,
    CAST(CASE WHEN tx_count_5min > 5 THEN 1.0 WHEN tx_count_5min > 3 THEN 0.9
         WHEN tx_count_1h > 20 THEN 0.8 WHEN tx_count_1h > 10 THEN 0.6
         WHEN tx_count_24h > 50 THEN 0.5 WHEN tx_count_24h > 30 THEN 0.4
         ELSE 0.1 * tx_count_5min END AS DOUBLE) AS velocity_score,
    countries5 > 1 AS multi_country_flag, devices5 > 1 AS multi_device_flag,
    tx_count_5min > 3 OR tx_count_1h > 15 OR countries5 > 1 AS high_velocity_flag,
    coalesce(amount > 3 * amount_avg_24h, false) AS amount_anomaly_flag
  FROM vel1
)"""
VELOCITY_CTE = EVENTS_CTE + VELOCITY_TAIL

STREAM_VELOCITY_FEATURES_SQL = f"""WITH {VELOCITY_CTE}
SELECT transaction_id, customer_id, event_time, amount, tx_count_5min, tx_count_1h, tx_count_24h,
  amount_sum_24h, amount_avg_24h, amount_max_24h, velocity_score FROM vel"""

VELOCITY_FLAGS_SQL = f"""WITH {VELOCITY_CTE}
SELECT transaction_id, multi_country_flag, multi_device_flag, high_velocity_flag, amount_anomaly_flag FROM vel"""

ENRICHED_TAIL = f""",
enriched AS (
  SELECT transaction_id, customer_id, amount, event_time,
    {_last_part('shipping_address')} AS shipping_country,
    {_last_part('billing_address')} AS billing_country,
    CAST(shipping_address IS NOT NULL AND billing_address IS NOT NULL AND shipping_address <> billing_address AS INTEGER) AS address_mismatch,
    CAST(hour(event_time AT TIME ZONE 'UTC') >= 22 OR hour(event_time AT TIME ZONE 'UTC') < 5 AS INTEGER) AS is_night,
    CAST(isodow(event_time AT TIME ZONE 'UTC') IN (6, 7) AS INTEGER) AS is_weekend,
    CAST(coalesce(payment_method IN ('credit_card', 'wallet'), false) AS INTEGER) AS risky_payment,
    CAST(coalesce(product_category IN ('Electronics', 'Luxury', 'Digital'), false) AS INTEGER) AS risky_category,
    CASE WHEN ip_address IS NULL OR ip_address = '' THEN '0' ELSE split_part(ip_address, '.', 1) END AS ip_prefix,
    payment_method, device_used, product_category, ip_address, us
  FROM events
)"""
ENRICHED_CTE = EVENTS_CTE + ENRICHED_TAIL

ENRICH_STREAM_SQL = f"WITH {ENRICHED_CTE} SELECT * EXCLUDE (us) FROM enriched"


def _tumble(width_us: int, extra: str) -> str:
    return f"""WITH {ENRICHED_CTE},
b AS (SELECT *, (us // {width_us}) * {width_us} AS ws FROM enriched)
SELECT customer_id, make_timestamptz(ws) AS window_start, make_timestamptz(ws + {width_us}) AS window_end,
  count(*) AS tx_count, sum(amount) AS amount_sum, avg(amount) AS amount_avg, max(amount) AS amount_max,
  min(amount) AS amount_min, {extra}
FROM b GROUP BY customer_id, ws"""


VELOCITY_5MIN_SQL = _tumble(300_000_000, """count(DISTINCT device_used) AS distinct_devices,
  count(DISTINCT shipping_country) AS distinct_countries, count(DISTINCT ip_prefix) AS distinct_ip_prefixes,
  count(DISTINCT payment_method) AS distinct_payment_methods, sum(address_mismatch) AS mismatch_count,
  sum(risky_payment) AS risky_payment_count, sum(risky_category) AS risky_category_count""")

VELOCITY_1H_SQL = _tumble(3_600_000_000, """count(DISTINCT device_used) AS distinct_devices,
  count(DISTINCT ip_address) AS distinct_ips, count(DISTINCT shipping_country) AS distinct_countries,
  count(DISTINCT product_category) AS distinct_categories, sum(is_night) AS night_count,
  sum(address_mismatch) AS mismatch_count""")

VELOCITY_24H_SQL = _tumble(86_400_000_000, """count(DISTINCT shipping_country) AS distinct_countries,
  count(DISTINCT payment_method) AS distinct_payment_methods, count(DISTINCT device_used) AS distinct_devices,
  count(DISTINCT ip_address) AS distinct_ips, sum(is_weekend) AS weekend_count, sum(is_night) AS night_count,
  sum(address_mismatch) AS mismatch_count""")

CUSTOMER_SESSIONS_SQL = f"""WITH {ENRICHED_CTE},
g AS (SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w >= 2592000000000 THEN 1 ELSE 0 END AS brk
      FROM enriched WINDOW w AS (PARTITION BY customer_id ORDER BY us)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_id, make_timestamptz(min(us)) AS session_start, make_timestamptz(max(us) + 2592000000000) AS session_end,
  count(*) AS tx_count, sum(amount) AS amount_sum, avg(amount) AS amount_avg, max(amount) AS amount_max,
  max(event_time) AS last_event_time, count(DISTINCT product_category) AS distinct_categories,
  count(DISTINCT payment_method) AS distinct_payment_methods
FROM s GROUP BY customer_id, sid"""

JOIN_WINDOW_FEATURES_SQL = f"""WITH {EVENTS_CTE}
SELECT transaction_id,
  count(*) OVER (PARTITION BY customer_id, us // 300000000 ORDER BY us, transaction_id ROWS UNBOUNDED PRECEDING) AS count_5min,
  sum(amount) OVER (PARTITION BY customer_id, us // 300000000 ORDER BY us, transaction_id ROWS UNBOUNDED PRECEDING) AS sum_5min,
  count(*) OVER (PARTITION BY customer_id, us // 3600000000 ORDER BY us, transaction_id ROWS UNBOUNDED PRECEDING) AS count_1h,
  sum(amount) OVER (PARTITION BY customer_id, us // 3600000000 ORDER BY us, transaction_id ROWS UNBOUNDED PRECEDING) AS sum_1h,
  count(*) OVER (PARTITION BY customer_id, us // 86400000000 ORDER BY us, transaction_id ROWS UNBOUNDED PRECEDING) AS count_24h,
  sum(amount) OVER (PARTITION BY customer_id, us // 86400000000 ORDER BY us, transaction_id ROWS UNBOUNDED PRECEDING) AS sum_24h
FROM events"""

UPSERT_ONLINE_FEATURES_SQL = f"""WITH {VELOCITY_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, transaction_id DESC) AS rn FROM vel)
SELECT customer_id, transaction_id AS last_transaction_id, amount AS last_amount, event_time AS last_event_time,
  tx_count_5min, tx_count_1h, tx_count_24h, velocity_score, high_velocity_flag,
  event_time + INTERVAL 3600 SECOND AS expires_at
FROM r WHERE rn = 1"""

_CHANGES_CTE = f"""{UNWRAP_CTE},
t AS (
  SELECT kafka_timestamp, kafka_partition, kafka_offset, is_delete,
    {_f('transaction_id', "CASE WHEN is_delete AND env THEN before_rec ELSE rec END")} AS transaction_id,
    {_f('customer_id')} AS customer_id, {_dbl(_f('transaction_amount'))} AS amount,
    timezone('UTC', {_time(_f('transaction_date'))}) AS event_time
  FROM unw2
)"""

CDC_TRANSACTIONS_UPSERT_SQL = f"""WITH {_CHANGES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE transaction_id IS NOT NULL)
SELECT transaction_id, customer_id, amount, event_time, kafka_offset AS last_offset
FROM r WHERE rn = 1 AND NOT is_delete"""

TRANSACTION_VERSIONS_SQL = f"""WITH {_CHANGES_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS place
      FROM t WHERE transaction_id IS NOT NULL),
s AS (
  SELECT a.* FROM o a LEFT JOIN o b ON b.transaction_id = a.transaction_id AND b.place = a.place - 1
  WHERE NOT a.is_delete AND (b.place IS NULL OR b.is_delete OR a.customer_id IS DISTINCT FROM b.customer_id
    OR a.amount IS DISTINCT FROM b.amount OR a.event_time IS DISTINCT FROM b.event_time)
),
ends AS (SELECT transaction_id, place, kafka_timestamp, false AS deleted FROM s
         UNION ALL SELECT transaction_id, place, kafka_timestamp, true FROM o WHERE is_delete)
SELECT s.transaction_id, CAST(row_number() OVER (PARTITION BY s.transaction_id ORDER BY s.place) AS INTEGER) AS version,
  s.customer_id, s.amount, s.event_time, s.kafka_timestamp AS valid_from, e.kafka_timestamp AS valid_to,
  coalesce(e.deleted, false) AS deleted
FROM s LEFT JOIN ends e ON e.transaction_id = s.transaction_id
  AND e.place = (SELECT min(n.place) FROM ends n WHERE n.transaction_id = s.transaction_id AND n.place > s.place)"""

_KNOWN = ", ".join(f"'{k}'" for k in (*msg.TRANSACTION_FIELDS, *[f.upper() for f in msg.TRANSACTION_FIELDS],
                                      *msg.METADATA_KEYS))

UNKNOWN_FIELD_COUNTS_SQL = f"""WITH {UNWRAP_CTE},
r AS (
  SELECT kafka_partition, kafka_offset,
    CASE WHEN env AND rec IS NOT NULL THEN rec WHEN env AND is_delete THEN before_rec ELSE v END AS r
  FROM unw2
),
k AS (SELECT DISTINCT kafka_partition, kafka_offset, unnest(json_keys(r)) AS field FROM r WHERE r IS NOT NULL)
SELECT field, count(*) AS messages FROM k WHERE field NOT IN ({_KNOWN}) GROUP BY field"""


def _long(expr: str) -> str:
    d = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN isfinite({d}) AND abs({d}) < 9.2e18 THEN CAST(trunc({d}) AS BIGINT) END"


COERCE_FEATURES_SQL = f"""WITH {UNWRAP_CTE},
c AS (
  SELECT topic, kafka_partition, kafka_offset, {_dbl(_f('transaction_amount'))} AS a,
    {_long(_f('quantity'))} AS q, {_long(_f('account_age_days'))} AS g,
    {_long(_f('transaction_hour'))} AS h, {_long(_f('customer_age'))} AS ca
  FROM unw2 WHERE rec IS NOT NULL
)
SELECT topic, kafka_partition, kafka_offset, coalesce(a, 0.0) AS amount, coalesce(q, 0) AS quantity,
  coalesce(g, 0) AS account_age_days, coalesce(h, 0) AS transaction_hour, coalesce(ca, 0) AS customer_age,
  CAST((a IS NULL)::INT + (q IS NULL)::INT + (g IS NULL)::INT + (h IS NULL)::INT + (ca IS NULL)::INT AS INTEGER) AS warnings
FROM c"""


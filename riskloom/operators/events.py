"""Per-event velocity features, enrichment, tumbling and session aggregates over change events.

All operators take a DataFrame of transaction events (see ``sources.messages``) and work on batch
DataFrames; the tumbling, session and enrichment operators also run unchanged on streams (see
``riskloom.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import features as fx
from riskloom.operators.windows import with_trailing_frames
from riskloom.sources import messages as msg

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def enrich(events: DataFrame) -> DataFrame:
    """Stateless enrichment of each event (country text, mismatch, night, weekend, risk lists, IP)."""
    ts = F.col("event_time")
    return events.select(
        "transaction_id", "customer_id", "amount", "event_time",
        fx.last_token("shipping_address", ",", "Unknown").alias("shipping_country"),
        fx.last_token("billing_address", ",", "Unknown").alias("billing_country"),
        fx.mismatch_flag("shipping_address", "billing_address", "int").alias("address_mismatch"),
        fx.night_flag(F.hour(ts), 22, 5, end_inclusive=False, dtype="int").alias("is_night"),
        fx.is_weekend(ts, dtype="int").alias("is_weekend"),
        fx.membership_flag("payment_method", fx.RISKY_PAYMENT_METHODS, "int").alias("risky_payment"),
        fx.membership_flag("product_category", fx.RISKY_CATEGORIES, "int").alias("risky_category"),
        fx.first_token("ip_address", ".", "0").alias("ip_prefix"),
        "payment_method", "device_used", "product_category", "ip_address")


def feature_message(enriched: DataFrame) -> DataFrame:
    """The published form of an enriched event: key = customer id, value = JSON of the row."""
    return enriched.select(F.col("customer_id").alias("key"),
                           F.to_json(F.struct(*[F.col(c) for c in enriched.columns])).alias("value"))


def sliding_velocity(events: DataFrame) -> DataFrame:
    """Trailing 5 min, 1 h and 24 h counts and 24 h amounts for every event, with score and flags."""
    e = events.select("transaction_id", "customer_id", "event_time", "amount", "device_used",
                      F.col("amount").cast("decimal(28,9)").alias("_amount_dec"),
                      fx.last_token("shipping_address", ",", "Unknown").alias("ship_country"),
                      fx.micros("event_time").alias("_us"))

    def cols(fr):
        return {
            "tx_count_5min": fr.count_in(5 * MINUTE_US),
            "tx_count_1h": fr.count_in(HOUR_US),
            "tx_count_24h": fr.count_in(DAY_US),
            # Money is summed as exact decimals and rounded once, so results do not depend on
            # the order in which a task adds the amounts.
            "_sum24": fr.sum_in("_amount_dec", DAY_US),
            "_max24": fr.max_in("_amount_dec", DAY_US),
            "_countries5": fr.distinct_in("ship_country", 5 * MINUTE_US),
            "_devices5": fr.distinct_in("device_used", 5 * MINUTE_US),
        }
    w = with_trailing_frames(e, "customer_id", "_us", DAY_US, DAY_US, cols,
                             distinct=(("ship_country", 5 * MINUTE_US), ("device_used", 5 * MINUTE_US)),
                             tie="transaction_id", max_columns=("_amount_dec",))
    w = w.withColumn("_avg24", F.col("_sum24") / F.col("tx_count_24h"))
    w = w.withColumns({
        "amount_sum_24h": F.round("_sum24", 2).cast("double"),
        "amount_avg_24h": F.round("_avg24", 2).cast("double"),
        "amount_max_24h": F.round("_max24", 2).cast("double"),
        "velocity_score": fx.velocity_score("tx_count_5min", "tx_count_1h", "tx_count_24h"),
        "multi_country_flag": F.col("_countries5") > 1,
        "multi_device_flag": F.col("_devices5") > 1,
    })
    w = w.withColumns({
        "high_velocity_flag": (F.col("tx_count_5min") > 3) | (F.col("tx_count_1h") > 15) | F.col("multi_country_flag"),
        "amount_anomaly_flag": F.coalesce(F.col("amount") > 3 * F.col("amount_avg_24h"), F.lit(False)),
    })
    return w.select("transaction_id", "customer_id", "event_time", "amount", "tx_count_5min",
                    "tx_count_1h", "tx_count_24h", "amount_sum_24h", "amount_avg_24h",
                    "amount_max_24h", "velocity_score", "multi_country_flag", "multi_device_flag",
                    "high_velocity_flag", "amount_anomaly_flag")


VELOCITY_COLUMNS = ("transaction_id", "customer_id", "event_time", "amount", "tx_count_5min",
                    "tx_count_1h", "tx_count_24h", "amount_sum_24h", "amount_avg_24h",
                    "amount_max_24h", "velocity_score")
FLAG_COLUMNS = ("transaction_id", "multi_country_flag", "multi_device_flag", "high_velocity_flag",
                "amount_anomaly_flag")


def distinct_count(c: str) -> Column:
    """Exact distinct count that also works in streaming aggregations (NULLs not counted)."""
    return F.size(F.collect_set(c)).cast("bigint")


def tumbling_aggregates(enriched: DataFrame, duration: str, spec: dict[str, Column]) -> DataFrame:
    """Per customer and epoch-aligned tumbling window: the common amounts plus ``spec``."""
    g = enriched.groupBy("customer_id", F.window("event_time", duration).alias("w"))
    base = {
        "tx_count": F.count(F.lit(1)),
        "amount_sum": F.sum("amount"),
        "amount_avg": F.avg("amount"),
        "amount_max": F.max("amount"),
        "amount_min": F.min("amount"),
    }
    aggs = [c.alias(n) for n, c in {**base, **spec}.items()]
    return g.agg(*aggs).select("customer_id", F.col("w.start").alias("window_start"),
                               F.col("w.end").alias("window_end"), *list(base), *list(spec))


def velocity_5min(enriched: DataFrame) -> DataFrame:
    return tumbling_aggregates(enriched, "5 minutes", {
        "distinct_devices": distinct_count("device_used"),
        "distinct_countries": distinct_count("shipping_country"),
        "distinct_ip_prefixes": distinct_count("ip_prefix"),
        "distinct_payment_methods": distinct_count("payment_method"),
        "mismatch_count": F.sum("address_mismatch").cast("bigint"),
        "risky_payment_count": F.sum("risky_payment").cast("bigint"),
        "risky_category_count": F.sum("risky_category").cast("bigint"),
    })


def velocity_1h(enriched: DataFrame) -> DataFrame:
    return tumbling_aggregates(enriched, "1 hour", {
        "distinct_devices": distinct_count("device_used"),
        "distinct_ips": distinct_count("ip_address"),
        "distinct_countries": distinct_count("shipping_country"),
        "distinct_categories": distinct_count("product_category"),
        "night_count": F.sum("is_night").cast("bigint"),
        "mismatch_count": F.sum("address_mismatch").cast("bigint"),
    })


def velocity_24h(enriched: DataFrame) -> DataFrame:
    return tumbling_aggregates(enriched, "24 hours", {
        "distinct_countries": distinct_count("shipping_country"),
        "distinct_payment_methods": distinct_count("payment_method"),
        "distinct_devices": distinct_count("device_used"),
        "distinct_ips": distinct_count("ip_address"),
        "weekend_count": F.sum("is_weekend").cast("bigint"),
        "night_count": F.sum("is_night").cast("bigint"),
        "mismatch_count": F.sum("address_mismatch").cast("bigint"),
    })


def session_windows(enriched: DataFrame, gap: str = "30 days") -> DataFrame:
    """Session windows per customer with Spark's ``session_window`` (for streams: state per key).

    Spark merges two sessions that touch exactly (next event exactly one gap after the previous);
    ``customer_sessions`` starts a new session there.
    """
    g = enriched.groupBy("customer_id", F.session_window("event_time", gap).alias("s"))
    return g.agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("amount_sum"),
        F.avg("amount").alias("amount_avg"), F.max("amount").alias("amount_max"),
        F.max("event_time").alias("last_event_time"),
        distinct_count("product_category").alias("distinct_categories"),
        distinct_count("payment_method").alias("distinct_payment_methods"),
    ).select("customer_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
             "tx_count", "amount_sum", "amount_avg", "amount_max", "last_event_time",
             "distinct_categories", "distinct_payment_methods")


def customer_sessions(enriched: DataFrame, gap_days: int = 30, bucket_days: int = 1) -> DataFrame:
    """Sessions per customer: a session continues while the next event is less than the gap after
    the previous one; it ends one gap after its last event.

    Batch form that never holds a customer's whole history in one task: rows are split by
    (customer, time bucket) and cut into local sessions there; local sessions are then stitched
    across buckets over their per-session summaries, which are few per customer.
    """
    gap = gap_days * DAY_US
    e = enriched.select("customer_id", "amount", "product_category", "payment_method",
                        fx.micros("event_time").alias("_us"))
    e = e.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_days * DAY_US)).cast("bigint"))
    e = e.repartition("customer_id", "_b")
    w = Window.partitionBy("customer_id", "_b").orderBy("_us")
    prev = F.lag("_us").over(w)
    e = e.withColumn("_new", (prev.isNull() | (F.col("_us") - prev >= gap)).cast("int"))
    e = e.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = e.groupBy("customer_id", "_b", "_local").agg(
        F.min("_us").alias("_start"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_sum"), F.max("amount").alias("_max"))
    ws = Window.partitionBy("customer_id").orderBy("_start", "_b", "_local")
    prev_last = F.max("_last").over(ws.rowsBetween(Window.unboundedPreceding, -1))
    local = local.withColumn("_gnew", (prev_last.isNull() | (F.col("_start") - prev_last >= gap)).cast("int"))
    local = local.withColumn("_session", F.sum("_gnew").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    ids = local.select("customer_id", "_b", "_local", "_session")
    sessions = local.groupBy("customer_id", "_session").agg(
        F.min("_start").alias("_start"), F.max("_last").alias("_last"), F.sum("_n").alias("tx_count"),
        F.sum("_sum").alias("amount_sum"), F.max("_max").alias("amount_max"))

    def distinct_per_session(col: str, name: str) -> DataFrame:
        pairs = e.select("customer_id", "_b", "_local", col).filter(F.col(col).isNotNull()).distinct()
        return (pairs.join(ids, ["customer_id", "_b", "_local"]).select("customer_id", "_session", col)
                .distinct().groupBy("customer_id", "_session").agg(F.count(F.lit(1)).alias(name)))

    out = (sessions.join(distinct_per_session("product_category", "distinct_categories"),
                         ["customer_id", "_session"], "left")
           .join(distinct_per_session("payment_method", "distinct_payment_methods"),
                 ["customer_id", "_session"], "left"))
    return out.select(
        "customer_id", F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"), "tx_count", "amount_sum",
        (F.col("amount_sum") / F.col("tx_count")).alias("amount_avg"), "amount_max",
        F.timestamp_micros("_last").alias("last_event_time"),
        F.coalesce("distinct_categories", F.lit(0)).cast("bigint").alias("distinct_categories"),
        F.coalesce("distinct_payment_methods", F.lit(0)).cast("bigint").alias("distinct_payment_methods"))


def join_window_features(events: DataFrame) -> DataFrame:
    """Running count and sum so far inside the event's 5 min, 1 h and 24 h tumbling windows.

    Each window size is a partition of (customer, window start), so no partition outgrows a window.
    """
    us = fx.micros("event_time")
    out = events.select("transaction_id", "customer_id", "event_time", "amount", us.alias("_us"))
    for name, width in (("5min", 5 * MINUTE_US), ("1h", HOUR_US), ("24h", DAY_US)):
        w = (Window.partitionBy("customer_id", F.floor(F.col("_us") / width))
             .orderBy("_us", "transaction_id").rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumns({f"count_{name}": F.count(F.lit(1)).over(w),
                               f"sum_{name}": F.sum("amount").over(w)})
    return out.select("transaction_id", "count_5min", "sum_5min", "count_1h", "sum_1h",
                      "count_24h", "sum_24h")


def latest_online_row(velocity: DataFrame, expiry_seconds: int = 3600) -> DataFrame:
    """The newest event per customer (ties by larger id) with its velocity features and expiry."""
    v = velocity.select("customer_id", F.struct(
        F.col("transaction_id").alias("last_transaction_id"), F.col("amount").alias("last_amount"),
        F.col("event_time").alias("last_event_time"), "tx_count_5min", "tx_count_1h", "tx_count_24h",
        "velocity_score", "high_velocity_flag").alias("r"), "event_time", "transaction_id")
    latest = v.groupBy("customer_id").agg(F.max_by("r", F.struct("event_time", "transaction_id")).alias("r"))
    return latest.select("customer_id", "r.*").withColumn(
        "expires_at", F.col("last_event_time") + F.make_dt_interval(secs=F.lit(expiry_seconds)))


def cdc_changes(messages: DataFrame) -> DataFrame:
    """One change row per message: the record's id (from ``before`` for enveloped deletes), its
    values, its position in the log and whether it deletes the id."""
    u = msg.unwrap(messages)
    rec = F.when(F.col("is_delete") & F.col("payload").isNotNull(), F.col("before")).otherwise(F.col("rec"))
    t = u.select(msg.field(rec, "transaction_id").alias("transaction_id"),
                 msg.field("rec", "customer_id").alias("customer_id"),
                 fx.lenient_double(msg.field("rec", "transaction_amount")).alias("amount"),
                 msg.parse_event_time(msg.field("rec", "transaction_date")).alias("event_time"),
                 F.col("kafka_offset").alias("last_offset"), "kafka_timestamp", "kafka_partition", "is_delete")
    return t.filter(F.col("transaction_id").isNotNull())


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of each id by its position in the log."""
    return msg.latest_per_key(changes, "transaction_id", order=("kafka_timestamp", "kafka_partition", "last_offset"))


def state_after(changes: DataFrame) -> DataFrame:
    """The table after all ``changes``: upserts, and deletes as removals."""
    return latest_changes(changes).filter(~F.col("is_delete")).select(
        "transaction_id", "customer_id", "amount", "event_time", "last_offset")


def cdc_current_state(messages: DataFrame) -> DataFrame:
    """Current copy of the table after applying every change message."""
    return state_after(cdc_changes(messages))


def transaction_versions(changes: DataFrame) -> DataFrame:
    """Every state that each transaction had, with the time it was valid, from ``cdc_changes`` rows.

    A change that repeats the state before it starts no version, and a delete ends the current one.
    """
    state = F.struct("customer_id", "amount", "event_time")
    in_order = Window.partitionBy("transaction_id").orderBy("kafka_timestamp", "kafka_partition", "last_offset")
    before = F.lag(F.struct("is_delete", state.alias("state"))).over(in_order)
    marked = changes.withColumn("_before", before).withColumn("_starts", ~F.col("is_delete") & (
        F.col("_before").isNull() | F.col("_before.is_delete") | ~F.col("_before.state").eqNullSafe(state)))
    bounds = marked.filter("_starts or is_delete").select(
        "transaction_id", "customer_id", "amount", "event_time", "_starts", F.col("kafka_timestamp").alias("valid_from"),
        F.count_if("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        F.lead(F.struct("kafka_timestamp", "is_delete")).over(in_order).alias("_end"))
    return bounds.filter("_starts").select(
        "transaction_id", "version", "customer_id", "amount", "event_time", "valid_from",
        F.col("_end.kafka_timestamp").alias("valid_to"), F.coalesce("_end.is_delete", F.lit(False)).alias("deleted"))


def unknown_field_counts(messages: DataFrame) -> DataFrame:
    """How many change messages carry each top-level field outside the known mapping."""
    u = msg.unwrap(messages)
    after = F.from_json(msg.get("payload", "after"), msg.JSON_MAP)
    rec = (F.when(F.col("payload").isNotNull() & after.isNotNull(), after)
           .when(F.col("payload").isNotNull() & F.col("is_delete"), F.col("before"))
           .otherwise(F.col("obj")))
    known = [*msg.TRANSACTION_FIELDS, *[f.upper() for f in msg.TRANSACTION_FIELDS], *msg.METADATA_KEYS]
    keys = F.array_except(F.map_keys(rec), F.array(*[F.lit(k) for k in known]))
    return (u.select(F.explode(F.array_distinct(keys)).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("messages")))


COERCED_INTEGERS = ("quantity", "account_age_days", "transaction_hour", "customer_age")


def coerce_features(messages: DataFrame) -> DataFrame:
    """Contract types for loosely typed event fields; defaults and a warning per bad value."""
    u = msg.unwrap(messages).filter(F.col("rec").isNotNull())
    amount = fx.lenient_double(msg.field("rec", "transaction_amount"))
    ints = {c: fx.lenient_long(msg.field("rec", c)) for c in COERCED_INTEGERS}
    warnings = sum([amount.isNull().cast("int")] + [v.isNull().cast("int") for v in ints.values()])
    return u.select("topic", "kafka_partition", "kafka_offset",
                    F.coalesce(amount, F.lit(0.0)).alias("amount"),
                    *[F.coalesce(v, F.lit(0)).cast("bigint").alias(c) for c, v in ints.items()],
                    warnings.cast("int").alias("warnings"))

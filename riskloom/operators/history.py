"""Per-transaction customer features: scalar flags, history before the row, trailing time frames.

A frame ``[t - d days, t]`` is made of three parts: the end of its first day, the whole days after
that, and the day of ``t`` up to ``t``. The whole days come from the daily rollup, whose rows combine;
the other two parts from the rows of just these two days. So one task needs a customer's day and the
days 7, 30 and 90 days before it, however long or busy the customer's history is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from riskloom.functions import features as fx
from riskloom.functions.features import MICROS_PER_DAY

# Feature columns of the training table, in model order.
FEATURE_COLUMNS = (
    "amount", "quantity", "country", "device_type", "payment_method", "category",
    "account_age_days", "tx_hour", "tx_dayofweek", "transaction_day", "transaction_month",
    "is_weekend", "is_night", "shipping_country", "billing_country", "address_mismatch",
    "high_risk_shipping", "transactions_before", "total_spend_before", "avg_amount_before",
    "customer_tenure_days", "days_since_last_tx", "is_new_customer", "is_very_new_account",
    "total_spend_7d", "total_spend_30d", "tx_count_7d", "tx_count_30d", "avg_amount_30d",
    "max_amount_30d", "num_countries_90d", "num_payment_methods_30d", "amount_vs_avg",
    "is_high_amount_vs_hist", "high_velocity", "risky_payment", "risky_category", "ip_prefix",
)
STRING_FEATURES = ("country", "device_type", "payment_method", "category", "shipping_country",
                   "billing_country", "ip_prefix")
NUMERIC_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in STRING_FEATURES)

FLAG_COLUMNS = (
    "transaction_id", "amount", "quantity", "country", "device_type", "payment_method", "category",
    "account_age_days", "tx_hour", "tx_dayofweek", "transaction_day", "transaction_month",
    "is_weekend", "is_night", "shipping_country", "billing_country", "address_mismatch",
    "high_risk_shipping", "is_very_new_account", "risky_payment", "risky_category", "ip_prefix",
)
HISTORY_COLUMNS = ("transaction_id", "customer_id", "transactions_before", "total_spend_before",
                   "avg_amount_before", "customer_tenure_days", "days_since_last_tx",
                   "is_new_customer", "high_velocity")
ROLLING_COLUMNS = ("transaction_id", "customer_id", "total_spend_7d", "total_spend_30d",
                   "tx_count_7d", "tx_count_30d", "avg_amount_30d", "max_amount_30d",
                   "num_countries_90d", "num_payment_methods_30d", "amount_vs_avg",
                   "is_high_amount_vs_hist")

FIRST_GAP_DAYS = 9999.0
TASK_ROWS = 25_000   # transactions that one task sorts or works out frames for, so its memory stays the same on larger tables


def task_count(transactions: DataFrame) -> int:
    return max(1, math.ceil(transactions.count() / TASK_ROWS))


def project_primitives(df: DataFrame, mapping: dict, time_col: str = "event_timestamp",
                       entity_col: str = "customer_id") -> DataFrame:
    """Rename or derive primitive features (name → column name or ``Column``) and drop rows
    without an event time or entity."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    return df.select(*cols).filter(F.col(time_col).isNotNull() & F.col(entity_col).isNotNull())


def transaction_flags(silver: DataFrame) -> DataFrame:
    """Scalar per-row features of cleaned transactions (no shuffle)."""
    ts = F.col("transaction_date")
    ship = fx.country_from_address("shipping_address")
    bill = fx.country_from_address("billing_address")
    cols = {
        "amount": F.col("transaction_amount"),
        "country": F.col("customer_location"),
        "device_type": F.col("device_used"),
        "category": F.col("product_category"),
        "tx_hour": F.col("transaction_hour"),
        **fx.calendar_features(ts),
        "is_night": fx.night_flag("transaction_hour"),
        "shipping_country": ship,
        "billing_country": bill,
    }
    out = silver.withColumns(cols)
    return out.withColumns({
        "address_mismatch": fx.mismatch_flag("shipping_country", "billing_country"),
        "high_risk_shipping": fx.membership_flag("shipping_country", fx.HIGH_RISK_COUNTRIES),
        "is_very_new_account": fx.flag(F.col("account_age_days") < 2),
        "risky_payment": fx.membership_flag("payment_method", fx.RISKY_PAYMENT_METHODS),
        "risky_category": fx.membership_flag("category", fx.RISKY_CATEGORIES),
        "ip_prefix": fx.first_token("ip_address", "."),
    })


ROLLUP_COLUMNS = ("customer_id", "day", "transactions", "total_amount", "max_amount", "payment_methods",
                  "shipping_countries")


def daily_rollup(silver: DataFrame) -> DataFrame:
    """Totals of each customer and UTC day, which combine over any run of days.

    Besides the ``ROLLUP_COLUMNS`` it holds the exact total and the first and last time (microseconds).
    """
    rows = silver.select("customer_id", F.to_date("transaction_date").alias("day"), fx.micros("transaction_date").alias("_us"),
                         F.col("transaction_amount").alias("amount"), "payment_method",
                         fx.country_from_address("shipping_address").alias("shipping_country"))
    # The sets make this a sorting aggregate, so the rows of a day are brought together first.
    return rows.repartition(task_count(silver), "customer_id", "day").groupBy("customer_id", "day").agg(
        F.count("*").alias("transactions"), F.sum(F.col("amount").cast("decimal(38,9)")).alias("exact_total"),
        F.max("amount").alias("max_amount"), F.sort_array(F.collect_set("payment_method")).alias("payment_methods"),
        F.sort_array(F.collect_set("shipping_country")).alias("shipping_countries"),
        F.min("_us").alias("first_us"), F.max("_us").alias("last_us"),
    ).withColumn("total_amount", F.col("exact_total").cast("double"))


def _before_days(daily: DataFrame, tasks: int) -> DataFrame:
    """Per customer-day: everything before it, and the whole days inside the frames that end on it."""
    numbered = daily.withColumn("_day", F.unix_date("day")).repartition(tasks, "customer_id")
    days = Window.partitionBy("customer_id").orderBy("_day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)

    def inside(width: int) -> WindowSpec:
        return days.rangeBetween(1 - width, -1)

    def values(column: str, width: int) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(column).over(inside(width))))

    zero = F.lit(0).cast("decimal(38,9)")
    return numbered.select(
        "customer_id", "_day",
        F.coalesce(F.sum("transactions").over(earlier), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("exact_total").over(earlier), zero).alias("_sum"),
        F.min("first_us").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("_first_us"),
        F.max("last_us").over(earlier).alias("_last_us"),
        *[F.coalesce(F.sum("transactions").over(inside(d)), F.lit(0)).alias(f"_n{d}") for d in (7, 30)],
        *[F.coalesce(F.sum("exact_total").over(inside(d)), zero).alias(f"_sum{d}") for d in (7, 30)],
        F.max("max_amount").over(inside(30)).alias("_max30"),
        values("payment_methods", 30).alias("_known_payment_method"),
        values("shipping_countries", 90).alias("_known_shipping_country"))


def _mark_values(rows: DataFrame, column: str, width: int) -> DataFrame:
    """Mark the rows that tell when a value of ``column`` not met on the whole days lies in the frame.

    Such a value is in the frame until its last row on the frame's first day, and again from its first
    row on the frame's last day on; if the two overlap, always.
    """
    # Ordered as the rows of each role are, so that one sort serves both windows.
    value = Window.partitionBy("customer_id", "_day", column).orderBy("_role", "_time").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    in_role = Window.partitionBy("customer_id", "_day", column, "_role").orderBy("_time")
    begin = F.min(F.when(F.col("_role") == 0, F.col("_time"))).over(value)
    end = F.max(F.when(F.col("_role") == width, F.col("_time"))).over(value)
    new = F.col(column).isNotNull() & ~F.array_contains(f"_known_{column}", F.col(column))
    first = new & (F.col("_role") == 0) & F.lag("_time").over(in_role).isNull()
    last = new & (F.col("_role") == width) & F.lead("_time").over(in_role).isNull()
    gap = begin.isNull() | end.isNull() | (begin > end)
    return rows.withColumns({f"_always_{column}": fx.flag(first & ~gap), f"_from_{column}": fx.flag(first & gap),
                             f"_until_{column}": fx.flag(last & gap)})


def customer_features(silver: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """All 38 features plus ids, label and event time (columns not yet in model order).

    ``daily`` is the stored ``daily_rollup`` of the same rows; without it, it is computed.
    """
    rows = transaction_flags(silver).withColumn("_us", fx.micros("transaction_date"))
    rows = rows.withColumn("_own_day", F.floor(F.col("_us") / MICROS_PER_DAY).cast("int"))
    rows = rows.withColumn("_time", F.col("_us") - F.col("_own_day") * F.lit(MICROS_PER_DAY))
    # Role 0 is the row itself; the others are copies for the day on which a frame that begins here ends.
    copies = rows.withColumn("_role", F.explode(F.array(*map(F.lit, (0, 7, 30, 90)))))
    role = F.col("_role")
    needed = {"amount": role < 90, "payment_method": (role == 0) | (role == 30), "shipping_country": (role == 0) | (role == 90)}
    copies = copies.select("customer_id", "_time", "_role", (F.col("_own_day") + role).alias("_day"), *[
        F.when(needed.get(c, role == 0), F.col(c)).alias(c) for c in rows.columns if c not in ("customer_id", "_time", "_own_day")])
    tasks = task_count(silver)
    before = _before_days(daily if daily is not None else daily_rollup(silver), tasks)
    # All frames below are worked out where the join has put the rows of a customer's day.
    joined = copies.repartition(tasks, "customer_id", "_day").join(
        before.repartition(tasks, "customer_id", "_day"), ["customer_id", "_day"])   # without copies for days that have no rows
    joined = _mark_values(_mark_values(joined, "payment_method", 30), "shipping_country", 90)
    joined = joined.withColumn("_exact", F.col("amount").cast("decimal(38,9)"))

    part = Window.partitionBy("customer_id", "_day")
    earlier = part.orderBy("_time", "transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    until = part.orderBy("_time").rangeBetween(Window.unboundedPreceding, 0)
    since = part.orderBy(F.desc("_time")).rangeBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("decimal(38,9)")

    def of(wanted: int, column: str) -> Column:
        return F.when(role == wanted, F.col(column))

    def count_in(days: int) -> Column:
        return F.count(of(0, "_time")).over(until) + F.col(f"_n{days}") + F.count(of(days, "_time")).over(since)

    def sum_in(days: int) -> Column:
        return (F.coalesce(F.sum(of(0, "_exact")).over(until), zero) + F.col(f"_sum{days}")
                + F.coalesce(F.sum(of(days, "_exact")).over(since), zero)).cast("double")

    def distinct_in(column: str) -> Column:
        return (F.size(f"_known_{column}") + F.sum(f"_always_{column}").over(part) + F.sum(f"_from_{column}").over(until)
                + F.sum(f"_until_{column}").over(since)).cast("bigint")

    out = joined.select(
        *[c for c in rows.columns if not c.startswith("_")], "_role", "_us", "_first_us",
        (F.col("_n") + F.count(of(0, "_time")).over(earlier)).alias("transactions_before"),
        (F.col("_sum") + F.coalesce(F.sum(of(0, "_exact")).over(earlier), zero)).cast("double").alias("total_spend_before"),
        F.coalesce(F.max(of(0, "_us")).over(earlier), F.col("_last_us")).alias("_previous_us"),
        sum_in(7).alias("total_spend_7d"), sum_in(30).alias("total_spend_30d"),
        count_in(7).alias("tx_count_7d"), count_in(30).alias("tx_count_30d"),
        F.greatest(F.max(of(0, "amount")).over(until), "_max30", F.max(of(30, "amount")).over(since)).alias("max_amount_30d"),
        distinct_in("payment_method").alias("num_payment_methods_30d"),
        distinct_in("shipping_country").alias("num_countries_90d"),
    ).filter(role == 0)
    return _ratios(out)


def _ratios(rows: DataFrame) -> DataFrame:
    """Features that follow from the counts, sums and times of a row's history and frames."""
    since_previous = F.floor((F.col("_us") - F.col("_previous_us")) / F.lit(1_000_000)) / F.lit(86400.0)
    out = rows.withColumns({
        "avg_amount_before": F.when(F.col("transactions_before") > 0, F.col("total_spend_before") / F.col("transactions_before"))
        .otherwise(F.lit(0.0)),
        "customer_tenure_days": F.floor((F.col("_us") - F.col("_first_us")) / F.lit(MICROS_PER_DAY)).cast("bigint"),
        "days_since_last_tx": F.coalesce(since_previous, F.lit(FIRST_GAP_DAYS)).cast("double"),
        "is_new_customer": fx.flag(F.col("transactions_before") == 0),
        "avg_amount_30d": F.try_divide("total_spend_30d", "tx_count_30d"),
    })
    out = out.withColumns({"high_velocity": fx.flag(F.col("days_since_last_tx") < 0.25),
                           "amount_vs_avg": fx.safe_ratio("amount", "avg_amount_30d")})
    return out.withColumn("is_high_amount_vs_hist", fx.flag((F.col("avg_amount_30d") > 0) & (F.col("amount_vs_avg") > 3))).drop(
        "_us", "_role", "_first_us", "_previous_us")


def training_features(silver: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """The point-in-time training table: ids, the 38 features in model order, label, event time."""
    return customer_features(silver, daily).select(
        "transaction_id", "customer_id", *FEATURE_COLUMNS,
        F.coalesce(F.col("is_fraudulent"), F.lit(0)).cast("bigint").alias("final_label"),
        F.col("transaction_date").alias("event_timestamp"))


def history_features(silver: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    return customer_features(silver, daily).select(*HISTORY_COLUMNS)


def rolling_features(silver: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    return customer_features(silver, daily).select(*ROLLING_COLUMNS)


def anomalous_transactions(training: DataFrame) -> DataFrame:
    """Rows far above the 30-day average or within six hours of the previous one."""
    return (training.filter((F.col("is_high_amount_vs_hist") == 1) | (F.col("high_velocity") == 1))
            .select("transaction_id", "customer_id", "amount", "avg_amount_30d",
                    "days_since_last_tx", "is_high_amount_vs_hist", "high_velocity", "final_label"))


def write_training_table(training: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the training table partitioned by event date, rows sorted by customer in each file.

    A new table path per training run keeps earlier tables readable; nothing is overwritten.
    """
    (training.withColumn("event_date", F.to_date("event_timestamp"))
     .sortWithinPartitions("customer_id", "event_timestamp")
     .write.mode(mode).partitionBy("event_date").parquet(path))

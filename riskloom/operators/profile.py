"""Exploration and dashboard aggregates over the training table and the cleaned transactions.

Wide summaries are computed as one aggregate over the table (partial aggregation on every task,
a tiny final merge) and only then reshaped into one row per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators import stats
from riskloom.operators.history import NUMERIC_FEATURES

FLAG_FEATURES = ("is_weekend", "is_night", "address_mismatch", "high_risk_shipping",
                 "is_new_customer", "is_very_new_account", "is_high_amount_vs_hist",
                 "high_velocity", "risky_payment", "risky_category")


def label_distribution(training: DataFrame, label: str = "final_label") -> DataFrame:
    per = training.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                      F.min("event_timestamp").alias("first_date"),
                                      F.max("event_timestamp").alias("last_date"))
    total = training.agg(F.count(F.lit(1))).scalar()
    return per.select(label, "rows", (F.col("rows") / total).cast("double").alias("share"),
                      "first_date", "last_date")


def daily_label_rate(training: DataFrame) -> DataFrame:
    """Fraud rate per UTC day from the first to the last day, empty days included (NULL rate)."""
    daily = training.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("final_label").alias("fraud_rate"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (days.join(daily, "day", "left")
            .select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.col("fraud_rate").cast("double")))


def feature_means_by_label(training: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    per = training.groupBy("final_label").agg(*[F.avg(c).alias(f"{c}__mean") for c in features])
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").cast("double").alias("mean"))
               for c in features]
    return per.select("final_label", F.explode(F.array(*structs)).alias("_r")).select(
        "final_label", "_r.feature", "_r.mean")


DEFAULT_HISTOGRAMS = (("amount", 5000.0), ("tx_hour", None), ("account_age_days", None),
                      ("days_since_last_tx", None))


def feature_histograms(training: DataFrame, specs=DEFAULT_HISTOGRAMS, bins: int = 30) -> DataFrame:
    """Equal-width histograms per feature and label; the maximum falls in the last bin."""
    parts = []
    for feature, cutoff in specs:
        v = training.select(F.col("final_label"), F.col(feature).cast("double").alias("v")) \
            .filter(F.col("v").isNotNull())
        if cutoff is not None:
            v = v.filter(F.col("v") <= F.lit(float(cutoff)))
        parts.append(v.withColumn("feature", F.lit(feature)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    # The range per feature is a tiny aggregate (one row per feature), safe to broadcast.
    rng = long.groupBy("feature").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    j = long.join(F.broadcast(rng), "feature")
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width).cast("int")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1)))
    j = j.withColumn("bin", b)
    out = j.groupBy("feature", "final_label", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("rows"))
    return out.select("feature", "final_label", "bin",
                      (F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / bins)).alias("bin_start"),
                      "rows")


def flag_crosstab(training: DataFrame, flags: Sequence[str] = FLAG_FEATURES) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("bigint").alias("value"))
                                for f in flags]))
    long = training.select("final_label", pairs.alias("_f")).select("_f.flag", "_f.value", "final_label")
    return long.groupBy("flag", "value").agg(
        F.count_if(F.col("final_label") == 0).alias("label_0"),
        F.count_if(F.col("final_label") == 1).alias("label_1"))


def profile_features(training: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """NULL and infinity counts, and count/mean/std/min/quartiles/max over finite values."""
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        fin = F.when(stats.finite(x), x)
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"),
                 F.count_if(x.isNotNull() & (F.abs(x) == F.lit(float("inf")))).alias(f"{c}__infinities"),
                 F.count(fin).alias(f"{c}__count"), F.avg(fin).alias(f"{c}__mean"),
                 F.stddev_samp(fin).alias(f"{c}__std"), F.min(fin).alias(f"{c}__min"),
                 F.max(fin).alias(f"{c}__max")]
    wide = training.agg(*aggs)
    base = stats.stack_row(wide, features, {"nulls": "bigint", "infinities": "bigint", "count": "bigint",
                                            "mean": "double", "std": "double", "min": "double",
                                            "max": "double"})
    long = stats.unpivot_columns(training, [], features).filter(stats.finite(F.col("value")))
    q = stats.exact_percentiles(long, ["feature"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return base.join(q, "feature", "left").select(
        "feature", "nulls", "infinities", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max")


def label_correlations(training: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation with the label over rows where the feature is non-NULL."""
    y = F.col("final_label").cast("double")
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        yy = F.when(x.isNotNull(), y)
        aggs += [F.covar_samp(x, yy).alias(f"{c}__cov"), F.stddev_samp(x).alias(f"{c}__sx"),
                 F.stddev_samp(yy).alias(f"{c}__sy")]
    wide = training.agg(*aggs)
    long = stats.stack_row(wide, features, {"cov": "double", "sx": "double", "sy": "double"})
    corr = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    out = long.select("feature", corr.alias("correlation"))
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), "feature")
    return out.select("feature", "correlation", F.row_number().over(w).cast("int").alias("rank"))


def fraud_rate_by_segment(training: DataFrame) -> DataFrame:
    seg = training.groupBy("shipping_country", "payment_method", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("final_label") == 1).alias("frauds"),
        F.sum("amount").alias("amount_sum"),
        F.sum(F.when(F.col("final_label") == 1, F.col("amount")).otherwise(F.lit(0.0))).alias("fraud_amount"))
    total = training.agg(F.count_if(F.col("final_label") == 1)).scalar()
    return seg.select("shipping_country", "payment_method", "category", "rows", "frauds",
                      (F.col("frauds") / F.col("rows")).cast("double").alias("fraud_rate"),
                      F.col("amount_sum").cast("double"), F.col("fraud_amount").cast("double"),
                      F.when(total > 0, F.col("frauds") / total).cast("double").alias("fraud_share"))


def amount_quantiles_approx(silver: DataFrame) -> DataFrame:
    """p50, p90 and p99 amount per category and UTC day, at their exact ranks.

    Rows are first counted per distinct amount, which combines before the shuffle and makes the
    result independent of how the input is partitioned.
    """
    group = ["product_category", "day"]
    counts = silver.groupBy("product_category", F.to_date("transaction_date").alias("day"), "transaction_amount").agg(
        F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("transaction_amount").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.withColumns({
        "upto": F.sum(known).over(Window.partitionBy(*group).orderBy(F.col("transaction_amount").asc_nulls_first())),
        "all": F.sum(known).over(Window.partitionBy(*group))})
    return ranked.groupBy(*group).agg(F.sum("n").alias("rows"), *[
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * share, F.col("transaction_amount"))).alias(f"p{share}")
        for share in (50, 90, 99)])


def distinct_customers_approx(raw: DataFrame) -> DataFrame:
    """Distinct customers and IPs per UTC day.

    Counts are exact, by two-level aggregation: distinct (day, value) pairs, then a count per day.
    """
    rows = raw.filter(F.col("transaction_date").isNotNull()).withColumn(
        "day", F.to_date("transaction_date"))
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    cust = (rows.filter(F.col("customer_id").isNotNull()).select("day", "customer_id").distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("customers")))
    ips = (rows.filter(F.col("ip_address").isNotNull()).select("day", "ip_address").distinct()
           .groupBy("day").agg(F.count(F.lit(1)).alias("ips")))
    return (per_day.join(cust, "day", "left").join(ips, "day", "left")
            .select("day", "rows", F.coalesce("customers", F.lit(0)).alias("customers"),
                    F.coalesce("ips", F.lit(0)).alias("ips")))

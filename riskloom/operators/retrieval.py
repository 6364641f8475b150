"""Feature retrieval: as-of (point-in-time) joins, online tables and request-time lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.history import task_count

DAY_US = 86_400_000_000


def point_in_time_join(entities: DataFrame, features: DataFrame, key: str, entity_time: str,
                       feature_time: str, feature_cols: Sequence[str], ttl_days: int = 90,
                       tie: str | None = None) -> DataFrame:
    """For each entity row, the newest feature row of its key with
    ``entity_time - ttl <= feature_time <= entity_time`` (ties by larger ``tie``), else NULLs.

    Returns the columns of ``entities``, ``_ft`` (the feature row's time) and the feature columns.
    Rows of both sides meet in partitions of (key, day), so a very active key is spread over its
    days. There a running ``last`` in time order (features before entities at equal times) finds the
    candidate of the same day; the newest one of earlier days comes from a summary with one row per
    key and day.
    """
    packed = F.struct(F.col(feature_time).alias("_ft"), *feature_cols)
    with_key = F.col(key).isNotNull() & F.col(entity_time).isNotNull()
    rows = features.filter(F.col(key).isNotNull() & F.col(feature_time).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(feature_time).alias("_t"),
        (F.col(tie) if tie else F.lit(None)).cast("string").alias("_tie"), packed.alias("_f"))
    asked = entities.filter(with_key).select(
        F.col(key).alias("_key"), F.unix_micros(entity_time).alias("_t"), F.struct(*entities.columns).alias("_e"))
    both = rows.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.floor(F.col("_t") / DAY_US))
    # Feature rows are wide and get sorted below, so each task takes a bounded number of them.
    tasks = task_count(features)
    both = both.repartition(tasks, "_key", "_day")

    newest = F.max_by("_f", F.when(F.col("_e").isNull(), F.struct("_t", "_tie")))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("_key", "_day").agg(newest.alias("_f")).repartition(tasks, "_key").select(
        "_key", "_day", F.last("_f", ignorenulls=True).over(earlier).alias("_before")).repartition(tasks, "_key", "_day")

    in_order = (Window.partitionBy("_key", "_day").orderBy("_t", F.col("_e").isNotNull(), "_tie")
                .rowsBetween(Window.unboundedPreceding, 0))
    found = (both.withColumn("_same_day", F.last("_f", ignorenulls=True).over(in_order)).filter("_e is not null")
             .join(days, ["_key", "_day"]).withColumn("_c", F.coalesce("_same_day", "_before")))
    within = F.unix_micros("_c._ft") >= F.col("_t") - ttl_days * DAY_US
    matched = found.select("_e.*", F.when(within, F.col("_c")).alias("_c")).select(*entities.columns, "_c.*")
    return matched.unionByName(entities.filter(~with_key), allowMissingColumns=True)


def latest_per_entity(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per key (grouped ``max_by``: combines map-side)."""
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("r"))
            .select(key, "r.*"))


ONLINE_COLUMNS = ("transaction_id", "event_timestamp", "transactions_before", "total_spend_7d",
                  "total_spend_30d", "tx_count_7d", "tx_count_30d", "avg_amount_30d",
                  "max_amount_30d", "num_countries_90d", "days_since_last_tx")


def materialize_online(training: DataFrame) -> DataFrame:
    return latest_per_entity(training, "customer_id", ("event_timestamp", "transaction_id"), ONLINE_COLUMNS)


def lookup_features(requests: DataFrame, batch: DataFrame, streaming: DataFrame) -> DataFrame:
    """Attach the latest batch row and the unexpired streaming row of each request's customer."""
    b = batch.select("customer_id", "tx_count_7d", "avg_amount_30d", F.lit(True).alias("_b"))
    s = streaming.select("customer_id", F.col("tx_count_5min"), F.col("tx_count_1h"),
                         F.col("velocity_score"), "expires_at")
    r = requests.select("result_id", "customer_id", "request_timestamp")
    j = r.join(b, "customer_id", "left").join(
        s, (r.customer_id == s.customer_id) & (s.expires_at > r.request_timestamp), "left")
    has_b = F.coalesce(F.col("_b"), F.lit(False))
    has_s = s.customer_id.isNotNull()
    sources = (F.when(has_b & has_s, "batch+streaming").when(has_b, "batch")
               .when(has_s, "streaming").otherwise("none"))
    return j.select("result_id", "tx_count_7d", "avg_amount_30d", "tx_count_5min", "tx_count_1h",
                    "velocity_score", sources.alias("sources"))

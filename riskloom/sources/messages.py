"""Change-event messages: parsing, unwrapping and typed field access.

Messages arrive as JSON text, either flat (with ``__deleted`` and ``event_timestamp`` metadata) or
wrapped in a change envelope (``payload.before/after/op/ts_ms``). Parsing goes to
``map<string,string>``: a value that is not a JSON object becomes NULL, nested objects stay as JSON
text, and unknown fields are kept so they can be reported. Works the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import features as fx

TRANSACTION_TOPIC = "fraud.demo.fraud_transactions"
IMAGE_TOPIC = "images.ingest"
JSON_MAP = T.MapType(T.StringType(), T.StringType())
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

# The 16 transaction fields a change event may carry (lower case; upper case is also accepted).
TRANSACTION_FIELDS = (
    "transaction_id", "customer_id", "transaction_amount", "transaction_date", "payment_method",
    "product_category", "quantity", "customer_age", "customer_location", "device_used",
    "ip_address", "shipping_address", "billing_address", "is_fraudulent", "account_age_days",
    "transaction_hour",
)
METADATA_KEYS = ("__deleted", "__op", "event_timestamp", "payload")


def get(m, key: str) -> Column:
    """Value of ``key`` in a JSON map, or NULL when absent."""
    mc = F.col(m) if isinstance(m, str) else m
    return F.try_element_at(mc, F.lit(key))


def field(m, name: str) -> Column:
    """A field by its exact name, else its upper-case name."""
    return F.coalesce(get(m, name), get(m, name.upper()))


def unwrap(messages: DataFrame, topic: str = TRANSACTION_TOPIC) -> DataFrame:
    """Parse the topic's messages and expose the change record.

    Adds: ``obj`` (the message as a map, NULL when not a JSON object), ``payload`` (envelope map or
    NULL), ``rec`` (``payload.after`` when enveloped, else the message), ``before``, ``op`` and
    ``is_delete`` (envelope op 'd', enveloped with NULL after, or flat ``__deleted`` 'true').
    """
    m = messages.filter(F.col("topic") == topic).withColumn("obj", F.from_json("msg_value", JSON_MAP))
    m = m.filter(F.col("obj").isNotNull())
    payload = F.from_json(get("obj", "payload"), JSON_MAP)
    m = m.withColumn("payload", payload)
    enveloped = F.col("payload").isNotNull()
    after = F.from_json(get("payload", "after"), JSON_MAP)
    before = F.from_json(get("payload", "before"), JSON_MAP)
    m = m.withColumns({
        "rec": F.when(enveloped, after).otherwise(F.col("obj")),
        "before": F.when(enveloped, before),
        "op": F.when(enveloped, get("payload", "op")),
    })
    deleted_flat = F.lower(F.coalesce(get("obj", "__deleted"), F.lit("false"))) == "true"
    m = m.withColumn("is_delete", F.when(enveloped, (F.col("op") == "d") | F.col("rec").isNull())
                     .otherwise(deleted_flat))
    return m


def parse_event_time(text: Column) -> Column:
    """Epoch milliseconds (a number) or ``yyyy-MM-dd HH:mm:ss`` text, in UTC; NULL otherwise."""
    as_num = text.try_cast("double")
    millis = F.when(as_num.isNotNull() & ~F.isnan(as_num) & (F.abs(as_num) < F.lit(1e16)),
                    F.timestamp_millis(F.floor(as_num).cast("bigint")))
    as_text = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(millis, as_text)


def typed_events(unwrapped: DataFrame) -> DataFrame:
    """Typed transaction columns from the change record (plus message position)."""
    r = "rec"
    return unwrapped.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "is_delete",
        field(r, "transaction_id").alias("transaction_id"),
        field(r, "customer_id").alias("customer_id"),
        fx.lenient_double(field(r, "transaction_amount")).alias("amount_raw"),
        parse_event_time(field(r, "transaction_date")).alias("event_time"),
        field(r, "payment_method").alias("payment_method"),
        field(r, "product_category").alias("product_category"),
        field(r, "device_used").alias("device_used"),
        field(r, "ip_address").alias("ip_address"),
        field(r, "shipping_address").alias("shipping_address"),
        field(r, "billing_address").alias("billing_address"),
        field(r, "customer_location").alias("customer_location"),
    )


def valid_events(messages: DataFrame) -> DataFrame:
    """Transaction events: not deleted, with both ids and a parsable time; amount 0.0 if unparsable."""
    t = typed_events(unwrap(messages))
    t = t.filter(~F.col("is_delete") & F.col("transaction_id").isNotNull() &
                 F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    return t.withColumn("amount", F.coalesce(F.col("amount_raw"), F.lit(0.0)))


def latest_per_key(df: DataFrame, *keys: str,
                   order=("kafka_timestamp", "kafka_partition", "kafka_offset")) -> DataFrame:
    """The last message per key by message position (a grouped max_by: combines before the shuffle)."""
    cols = df.columns
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_m"))
            .select(*[F.col("_m")[c].alias(c) for c in cols]))


def transaction_events(messages: DataFrame) -> DataFrame:
    """One event per transaction id: its latest valid change message."""
    return latest_per_key(valid_events(messages), "transaction_id")

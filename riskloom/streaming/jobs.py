"""Structured Streaming jobs over change events and image-ingest messages.

Sources: a message log landed as Parquet files (``read_message_files``) or Kafka
(``read_kafka``) — both yield the columns of ``sources.messages.MESSAGE_SCHEMA``.

Every micro-batch appends its rows, marked with the batch id, to plain Parquet tables. A batch that
runs again after a stop appends the same rows again; the readers here take the newest row of each
key, so repeats change nothing. A table belongs to one checkpoint, which numbers its batches.

The velocity jobs keep all events in such a table instead of in streaming state. A changed or late
event, however old, corrects the windows it touches, and no watermark drops any.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import features as fx
from riskloom.operators import events as ev
from riskloom.operators import images
from riskloom.operators.events import DAY_US, HOUR_US, MINUTE_US
from riskloom.sources import messages as msg

TUMBLING = {
    "5 minutes": (ev.velocity_5min, 5 * MINUTE_US),
    "1 hour": (ev.velocity_1h, HOUR_US),
    "24 hours": (ev.velocity_24h, DAY_US),
}


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(msg.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """The same columns from a Kafka source (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_timestamp"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"))


# -- tables that micro-batches append to ------------------------------------------------------------

def append_batch(rows: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    writer = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def newest_rows(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """The row of each key that the latest micro-batch wrote."""
    return msg.latest_per_key(spark.read.parquet(path), *keys, order=("batch_id",)).drop("batch_id")


# -- velocity ------------------------------------------------------------------------------------

def _slot(width_us: int):
    return F.floor(fx.micros("event_time") / F.lit(width_us)).cast("long")


def record_events(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's valid events; return every (customer_id, event_time) that its
    transactions have now or had in earlier versions, as those places need new results."""
    append_batch(msg.transaction_events(batch), path, batch_id)
    log = batch.sparkSession.read.parquet(path)
    changed = log.filter(F.col("batch_id") == batch_id).select("transaction_id").distinct()
    return log.join(changed, "transaction_id", "left_semi").select("customer_id", "event_time").distinct()


def events_in(log: DataFrame, slots: DataFrame, width_us: int) -> DataFrame:
    """Current events that lie in ``slots`` (customer_id, slot), slots being ``width_us`` wide."""
    log = log.withColumn("slot", _slot(width_us))
    near = log.join(slots, ["customer_id", "slot"], "left_semi").select("transaction_id").distinct()
    current = msg.latest_per_key(log.join(near, "transaction_id", "left_semi"), "transaction_id")
    return current.join(slots, ["customer_id", "slot"], "left_semi")


def start_tumbling_velocity(spark: SparkSession, messages: DataFrame, duration: str, table_root: str,
                            checkpoint: str) -> StreamingQuery:
    """Per-customer tumbling aggregates. Each micro-batch computes the windows it touches anew from
    the stored events; ``latest_windows`` reads the result."""
    aggregate, width = TUMBLING[duration]

    def update(batch: DataFrame, batch_id: int) -> None:
        places = record_events(batch, f"{table_root}/events", batch_id)
        slots = places.select("customer_id", _slot(width).alias("slot")).distinct().persist()
        try:
            current = events_in(spark.read.parquet(f"{table_root}/events"), slots, width)
            touched = slots.select("customer_id", F.timestamp_micros(F.col("slot") * width).alias("window_start"))
            # A window that lost its only event is written without values.
            windows = touched.join(aggregate(ev.enrich(current)), ["customer_id", "window_start"], "left")
            append_batch(windows, f"{table_root}/windows", batch_id)
        finally:
            slots.unpersist()

    return (messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_windows(spark: SparkSession, table_root: str) -> DataFrame:
    """The current aggregates of every window that has events."""
    return newest_rows(spark, f"{table_root}/windows", "customer_id", "window_start").filter("tx_count is not null")


def start_velocity_features(spark: SparkSession, messages: DataFrame, features_root: str, online_root: str,
                            checkpoint: str) -> StreamingQuery:
    """Trailing velocity features per event, and the newest event of each customer for online lookups.

    A new, changed or late event also corrects the events up to 24 hours after it. Read the results
    with ``latest_features`` and ``online_rows``.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        places = record_events(batch, f"{features_root}/events", batch_id)
        day = _slot(DAY_US)
        affected = places.select("customer_id", F.explode(F.array(day, day + 1)).alias("slot")).distinct().persist()
        try:
            needed = affected.unionByName(affected.withColumn("slot", F.col("slot") - 1)).distinct()
            current = events_in(spark.read.parquet(f"{features_root}/events"), needed, DAY_US)
            features = ev.sliding_velocity(current).withColumn("slot", day).join(
                affected, ["customer_id", "slot"], "left_semi").drop("slot")
            append_batch(features, f"{features_root}/features", batch_id)
            customers = affected.select("customer_id").distinct()
            known = latest_features(spark, features_root).join(customers, "customer_id", "left_semi")
            append_batch(ev.latest_online_row(known), online_root, batch_id)
        finally:
            affected.unpersist()

    return (messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_features(spark: SparkSession, features_root: str) -> DataFrame:
    """The current velocity features of every event."""
    return newest_rows(spark, f"{features_root}/features", "transaction_id")


def online_rows(spark: SparkSession, online_root: str) -> DataFrame:
    """The current online row of every customer."""
    return newest_rows(spark, online_root, "customer_id")


def start_feature_publisher(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Publish each change of an event as a JSON feature message keyed by customer (append-only files;
    the same frame goes to Kafka with ``format('kafka')`` when a broker is configured). A message that
    the source delivers twice is published twice."""
    out = ev.feature_message(ev.enrich(msg.valid_events(messages)))
    return (out.writeStream.format("json").option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


# -- current copy of the transactions ---------------------------------------------------------------

def start_cdc_upsert(messages: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Append the last change of each id in a micro-batch; ``current_state`` applies them."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(ev.latest_changes(ev.cdc_changes(batch)), table_root, batch_id)

    return (messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_state(spark: SparkSession, table_root: str) -> DataFrame:
    """The transactions after all changes, without deleted ones."""
    return ev.state_after(spark.read.parquet(table_root))


def start_transaction_versions(messages: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Append every change of a micro-batch; ``stored_versions`` puts them in order, however late they came."""
    def record(batch: DataFrame, batch_id: int) -> None:
        append_batch(ev.cdc_changes(batch), table_root, batch_id)

    return (messages.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stored_versions(spark: SparkSession, table_root: str) -> DataFrame:
    """Every version of every transaction; a change that was stored twice counts once."""
    changes = spark.read.parquet(table_root).dropDuplicates(["kafka_partition", "last_offset"])
    return ev.transaction_versions(changes)


# -- image ingest -----------------------------------------------------------------------------------

def start_image_ingest(spark: SparkSession, messages: DataFrame, manifest_path: str, objects_path: str,
                       events_root: str, dead_letter_root: str, checkpoint: str) -> StreamingQuery:
    """Validate image messages: valid new images go to a date-partitioned event table, invalid ones and
    those missing from the storage listing at ``objects_path`` to a dead-letter table (see ``dead_letters``)."""

    def route(batch: DataFrame, batch_id: int) -> None:
        parsed = images.ingest_messages(batch).persist()
        try:
            objects = spark.read.parquet(objects_path)
            known = spark.read.parquet(manifest_path).select("image_id")
            try:   # also holds what a stopped attempt at this batch has written
                known = known.unionByName(spark.read.parquet(events_root).select("image_id"))
            except AnalysisException:
                pass   # no image ingested yet
            dead = images.dead_letters(parsed).unionByName(images.storage_errors(parsed, known, objects))
            append_batch(dead, dead_letter_root, batch_id)
            new = images.new_image_events(parsed, known, objects).withColumn("ingest_date", F.to_date("captured_at"))
            append_batch(new, events_root, batch_id, partition_by="ingest_date")
        finally:
            parsed.unpersist()

    return (messages.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def dead_letters(spark: SparkSession, dead_letter_root: str) -> DataFrame:
    """Every rejected image message once."""
    return newest_rows(spark, dead_letter_root, "kafka_partition", "kafka_offset")


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Change messages the velocity job drops as invalid: not a JSON object, deletes, missing ids
    or unparsable event times (batch or stream input)."""
    u = msg.typed_events(msg.unwrap(messages))
    parsed = msg.unwrap(messages).select("kafka_partition", "kafka_offset")
    bad = u.filter(F.col("is_delete") | F.col("transaction_id").isNull() | F.col("customer_id").isNull()
                   | F.col("event_time").isNull()).select("kafka_partition", "kafka_offset")
    not_objects = messages.filter(F.col("topic") == msg.TRANSACTION_TOPIC).select("kafka_partition", "kafka_offset") \
        .join(parsed, ["kafka_partition", "kafka_offset"], "left_anti")
    return bad.unionByName(not_objects)

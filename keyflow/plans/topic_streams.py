"""Streaming jobs over the stored topic log: topic reads into tables, hourly counts, the typed view table.

A job streams the table's own folder in place. With ``slices`` > 0 it replays a
copy in that many ordered slices and restarts from its checkpoint after each
(see ``keyflow.streaming.runner.replay_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parse import json_int_field, json_object, json_string_field, utf8_text
from keyflow.functions.time import utc_day
from keyflow.operators.routing import rows_where
from keyflow.plans.topics import parsed_views, topic_hourly_counts, view_rows
from keyflow.sources.topics import TEST_TOPICS, decode_records, select_topics, to_records
from keyflow.streaming.runner import replay_table, run_dirs
from keyflow.streaming.sinks import latest_per_key, read_batches, write_batch


# How often the topic reads commit their progress to the checkpoint.
CHECKPOINT_INTERVAL = "5 seconds"
# The last millisecond of the year 9999.
LAST_ORDER_MS = 253_402_300_799_999


def _topic_replay(spark: SparkSession, base_dir: str, job: str, build, slices: int, interval: str | None = None) -> str:
    landing, ckpt, out = run_dirs(spark, job)
    replay_table(
        spark, base_dir, "topic_records", "offset", landing, ckpt, lambda s: build(s, out),
        slices=slices, interval=interval,
    )
    return out


def topic_single_read(spark: SparkSession, base_dir: str, topic: str = "test", slices: int = 0) -> DataFrame:
    """Consume one topic from its earliest offsets into an output table exactly once (file sink).

    Progress is committed to the checkpoint every 5 seconds, as
    ``keyflow.plans.live.topic_to_table`` does against a broker.
    """

    def build(stream: DataFrame, out: str):
        rows = decode_records(stream.filter(F.col("topic") == topic), keep=("partition", "offset"))
        return rows.writeStream.format("parquet").option("path", out).outputMode("append")

    out = _topic_replay(spark, base_dir, "topic_single_read", build, slices, CHECKPOINT_INTERVAL)
    return spark.read.parquet(out).select("partition", "offset", "key", "value", "timestamp", "bad_utf8")


def topic_pattern_read(spark: SparkSession, base_dir: str, pattern: str = TEST_TOPICS, slices: int = 0) -> DataFrame:
    """Consume every topic whose whole name matches the pattern, including topics that appear later."""

    def build(stream: DataFrame, out: str):
        rows = decode_records(select_topics(stream, pattern))
        return rows.writeStream.format("parquet").option("path", out).outputMode("append")

    out = _topic_replay(spark, base_dir, "topic_pattern_read", build, slices)
    return spark.read.parquet(out).select("topic", "partition", "offset", "key", "value", "timestamp", "bad_utf8")


def topic_hourly_counts_checkpointed(spark: SparkSession, base_dir: str, slices: int = 0) -> DataFrame:
    """Hourly record counts per selected topic, written per batch and resumable from the checkpoint."""

    def build(stream: DataFrame, out: str):
        counts = topic_hourly_counts(select_topics(stream))
        return counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, out, bid))

    out = _topic_replay(spark, base_dir, "topic_hourly_counts_checkpointed", build, slices, CHECKPOINT_INTERVAL)
    return latest_per_key(spark, out, ["topic", "hour_start"]).select("topic", "hour_start", "records")


def view_topic_to_table(spark: SparkSession, base_dir: str, topic: str = "testViews", slices: int = 0) -> DataFrame:
    """Page-view records to a typed table partitioned by day, invalid ones to quarantine, per batch."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def build(stream: DataFrame, out: str):
        def sink(batch: DataFrame, batch_id: int) -> None:
            rows = view_rows(parsed_views(batch.filter(F.col("topic") == topic))).persist()
            try:
                valid = rows_where(rows, "valid", ["partition", "offset", "page_type", "user_name", "event_ts"])
                valid = valid.withColumn("day", utc_day("event_ts"))
                write_batch(valid.select("partition", "offset", "page_type", "user_name", "event_ts", "day"), f"{out}/views", batch_id, ["day"])
                write_batch(rows_where(rows, "NOT valid", ["partition", "offset", "value"]), f"{out}/quarantine", batch_id)
            finally:
                rows.unpersist()

        return stream.writeStream.foreachBatch(sink)

    out = _topic_replay(spark, base_dir, "view_topic_to_table", build, slices)
    views = read_batches(spark, f"{out}/views")
    return views.select("partition", "offset", "page_type", "user_name", "event_ts", F.col("day").cast("date").alias("day"))


def order_totals_republish(spark: SparkSession, base_dir: str, source: str = "testOrders2", topic: str = "test", slices: int = 0) -> DataFrame:
    """Read order records, total them per minute and publish the totals to a topic; the last record of each minute.

    An order counts once however often it is delivered. A minute is published
    again when late orders change it. The value is JSON with the minute's start,
    its orders and their amount.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def build(stream: DataFrame, out: str):
        obj = F.col("obj")
        rows = stream.filter(F.col("topic") == source).select(json_object(utf8_text("value")).alias("obj")).select(
            json_string_field(obj, "order").alias("order_id"), json_int_field(obj, "amount_cents").alias("amount"), json_int_field(obj, "ts").alias("ts")
        )
        valid = rows_where(rows, f"order_id IS NOT NULL AND amount IS NOT NULL AND ts BETWEEN 0 AND {LAST_ORDER_MS}", ["order_id", "amount", "ts"])
        minute = (F.col("ts") - F.col("ts") % 60_000).alias("minute")
        totals = valid.dropDuplicates().groupBy(minute).agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
        value = F.format_string('{"minute":%d,"orders":%d,"amount_cents":%d}', "minute", "orders", "amount")

        def publish(batch: DataFrame, batch_id: int) -> None:
            write_batch(to_records(batch, value, topic, F.timestamp_millis(F.col("minute") + 59_999)), out, batch_id)

        return totals.writeStream.outputMode("update").foreachBatch(publish)

    out = _topic_replay(spark, base_dir, "order_totals_republish", build, slices, CHECKPOINT_INTERVAL)
    return latest_per_key(spark, out, ["timestamp"]).select("key", "value", "topic", "timestamp")


ORDER_TOTALS_REPUBLISH_SQL = """
WITH v AS (
  SELECT try(decode(value)) AS txt FROM topic_records WHERE topic = 'testOrders2'
), j AS (
  SELECT CAST(txt AS JSON) AS obj FROM v WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), o AS (
  SELECT DISTINCT obj->>'$.order' AS order_id, CAST(obj->>'$.amount_cents' AS BIGINT) AS amount, CAST(obj->>'$.ts' AS BIGINT) AS ts FROM j
  WHERE json_type(obj, '$.order') = 'VARCHAR' AND json_type(obj, '$.amount_cents') IN ('BIGINT', 'UBIGINT') AND json_type(obj, '$.ts') IN ('BIGINT', 'UBIGINT')
), m AS (
  SELECT ts - ts % 60000 AS minute, count(*) AS orders, sum(amount) AS amount FROM o WHERE ts BETWEEN 0 AND 253402300799999 GROUP BY 1
)
SELECT CAST(NULL AS BLOB) AS key, encode(format('{{"minute":{},"orders":{},"amount_cents":{}}}', minute, orders, CAST(amount AS BIGINT))) AS value,
       'test' AS topic, make_timestamp((minute + 59999) * 1000) AS timestamp
FROM m
"""

"""Topic logs: decoding records, selecting topics, and reading or writing a broker or a stored log.

A stored log has the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), so the same decoding and
selection run on either. The Kafka forms need the Spark Kafka connector on
the classpath and a reachable broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parse import bad_utf8, utf8_text

# Topics read by the pattern consumer: 'test' followed by zero or more ASCII letters or digits.
TEST_TOPICS = r"^test([A-Za-z0-9]*)$"


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (anchored at both ends, no trailing newline slack)."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return col.rlike(f"^(?:{body})\\z")


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Key and value decoded from UTF-8 with nulls kept; invalid bytes give null and ``bad_utf8``."""
    return records.select(
        *keep,
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        *[c for c in ("timestamp",) if c in records.columns and c not in keep],
        bad_utf8("key", "value").alias("bad_utf8"),
    )


def select_topics(records: DataFrame, pattern: str = TEST_TOPICS) -> DataFrame:
    return records.filter(full_match(F.col("topic"), pattern))


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str | None = None,
    topic_pattern: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Live topic stream: one topic or every topic matching a pattern (new ones are picked up as they appear)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("startingOffsets", starting_offsets)
    )
    reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", topic_pattern)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def to_records(df: DataFrame, value: Column, topic: str, timestamp: Column, key: Column | None = None) -> DataFrame:
    """Rows as topic records: key (null for keyless sends), UTF-8 value bytes, topic and record timestamp."""
    return df.select(
        (F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")).alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        timestamp.alias("timestamp"),
    )


def kafka_write(records: DataFrame, bootstrap_servers: str) -> None:
    """Append records to a live broker. The Kafka sink takes no timestamp column, so it travels as a header."""
    headers = F.array(F.struct(F.lit("event_time").alias("key"), F.col("timestamp").cast("string").cast("binary").alias("value")))
    (
        records.select("key", "value", "topic", headers.alias("headers"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )

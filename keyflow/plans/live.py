"""Jobs against a live message broker (Kafka).

These need the Spark Kafka connector on the classpath and a reachable
broker. They return the running ``StreamingQuery``; the stored-log jobs in
``keyflow.plans.topic_streams`` do the same work on a Parquet copy of a topic log.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.plans.topic_streams import CHECKPOINT_INTERVAL
from keyflow.sources.topics import TEST_TOPICS, decode_records, kafka_stream


def topic_to_table(
    spark: SparkSession, bootstrap_servers: str, topic: str, target: str, checkpoint: str
) -> StreamingQuery:
    """Consume one topic from its earliest offsets into a Parquet table, exactly once, checkpointing every 5 s."""
    rows = decode_records(kafka_stream(spark, bootstrap_servers, topic=topic), keep=("partition", "offset"))
    return (
        rows.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=CHECKPOINT_INTERVAL)
        .start()
    )


def broker_roundtrip(
    spark: SparkSession,
    bootstrap_servers: str,
    target_topic: str,
    checkpoint: str,
    pattern: str = TEST_TOPICS,
) -> StreamingQuery:
    """Read every topic matching ``pattern`` (new topics and partitions are discovered while running)
    and write the values to ``target_topic``, keeping each record's producer timestamp as a header.

    Offsets are tracked in the checkpoint; delivery to the broker is at least once.
    """
    source = kafka_stream(spark, bootstrap_servers, topic_pattern=pattern.strip("^$"))
    headers = F.array(
        F.struct(F.lit("source_timestamp").alias("key"), F.col("timestamp").cast("string").cast("binary").alias("value"))
    )
    out = source.select("key", "value", F.lit(target_topic).alias("topic"), headers.alias("headers"))
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=CHECKPOINT_INTERVAL)
        .start()
    )

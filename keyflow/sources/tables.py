"""Declared schemas and readers for the stored event tables.

Every reader passes an explicit schema: nothing is inferred from the data, and
a stream reader requires one anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "activity_log": (
        "arrival_seq BIGINT, arrival_ts TIMESTAMP, event_id STRING, event_ts TIMESTAMP, "
        "user_id BIGINT, user_name STRING, visitor_id BIGINT, action STRING, page_type STRING, "
        "item_id INT, item_name STRING, qty BIGINT, amount_cents BIGINT, device STRING, props STRING"
    ),
    "word_lines": "line_no BIGINT, arrival_ts TIMESTAMP, channel STRING, line STRING",
    "tick_lines": "line_no BIGINT, arrival_ts TIMESTAMP, line STRING",
    "topic_records": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT"
    ),
    "user_profiles": (
        "user_id BIGINT, user_name STRING, province STRING, city STRING, member_level STRING, "
        "signup_ts TIMESTAMP, updated_at TIMESTAMP, deleted BOOLEAN"
    ),
    "seen_keys": "event_id STRING, first_seen TIMESTAMP, loader STRING",
    "past_purchases": "line_id BIGINT, user_id BIGINT, item_id INT, purchased_at TIMESTAMP, qty BIGINT, amount_cents BIGINT",
    "products": (
        "product_id INT, product_name STRING, category STRING, price_cents BIGINT, "
        "listed_at TIMESTAMP, active BOOLEAN"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a stored table in place.

    A file stream source watches folders: a table stored as a folder of part
    files is watched itself; for one stored as a single file, the folder around
    it is, and only ``name.parquet`` (and slices named ``name*.parquet``) count.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)

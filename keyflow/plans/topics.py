"""Jobs over the stored topic log: decoding, topic selection, typed tables and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parse import MAX_EPOCH_MS, json_int_field, json_object, json_string_field, utf8_text
from keyflow.functions.text import normalize_action
from keyflow.functions.time import hour_start, minute_start, utc_day
from keyflow.operators.relational import salted_count
from keyflow.operators.routing import rows_where
from keyflow.plans.common import activity
from keyflow.session import new_output_path, new_run_dir
from keyflow.sources.tables import read_table
from keyflow.sources.topics import TEST_TOPICS, decode_records, select_topics, to_records


def topic_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def record_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole log as topic, partition, offset and UTF-8 text key and value, nulls kept."""
    return decode_records(topic_log(spark, base_dir)).select("topic", "partition", "offset", "key", "value", "bad_utf8")


RECORD_DECODE_SQL = """
SELECT topic, partition, "offset", try(decode(key)) AS key, try(decode(value)) AS value,
       (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL) AS bad_utf8
FROM topic_records
"""


def topic_single_read(spark: SparkSession, base_dir: str, topic: str = "test") -> DataFrame:
    """Every record of one topic, all partitions from the earliest offset, decoded."""
    rows = topic_log(spark, base_dir).filter(F.col("topic") == topic)
    return decode_records(rows, keep=("partition", "offset")).select(
        "partition", "offset", "key", "value", "timestamp", "bad_utf8"
    )


TOPIC_SINGLE_READ_SQL = """
SELECT partition, "offset", try(decode(key)) AS key, try(decode(value)) AS value, timestamp,
       (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL) AS bad_utf8
FROM topic_records WHERE topic = 'test'
"""


def topic_pattern_read(spark: SparkSession, base_dir: str, pattern: str = TEST_TOPICS) -> DataFrame:
    """Every record of every topic whose whole name matches ``pattern``, decoded."""
    rows = select_topics(topic_log(spark, base_dir), pattern)
    return decode_records(rows).select("topic", "partition", "offset", "key", "value", "timestamp", "bad_utf8")


TOPIC_PATTERN_READ_SQL = """
SELECT topic, partition, "offset", try(decode(key)) AS key, try(decode(value)) AS value, timestamp,
       (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL) AS bad_utf8
FROM topic_records WHERE regexp_full_match(topic, 'test[A-Za-z0-9]*')
"""


def topic_hourly_counts(records: DataFrame) -> DataFrame:
    """Records per topic per UTC hour of the record timestamp (batch or stream)."""
    return records.groupBy("topic", hour_start("timestamp").alias("hour_start")).agg(F.count(F.lit(1)).alias("records"))


def topic_hourly_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the hourly topic counts, for checking the checkpointed stream."""
    return topic_hourly_counts(select_topics(topic_log(spark, base_dir)))


TOPIC_HOURLY_COUNTS_SQL = """
SELECT topic, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, count(*) AS records
FROM topic_records WHERE regexp_full_match(topic, 'test[A-Za-z0-9]*') GROUP BY ALL
"""


def parsed_views(records: DataFrame) -> DataFrame:
    """Page-view records with their JSON parsed: partition, offset, raw value, obj (null when invalid)."""
    return records.select("partition", "offset", "value", json_object(utf8_text("value")).alias("obj"))


def view_rows(parsed: DataFrame, require_user: bool = True) -> DataFrame:
    """Typed rows of valid view records (type and user strings, integer ts) plus ``valid``."""
    page_type = json_string_field(F.col("obj"), "type")
    user = json_string_field(F.col("obj"), "user")
    ts = json_int_field(F.col("obj"), "ts")
    ts = F.when(ts.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), ts)
    valid = page_type.isNotNull() & ts.isNotNull()
    if require_user:
        valid = valid & user.isNotNull()
    event_ts = F.timestamp_millis(ts)
    return parsed.select(
        "partition",
        "offset",
        "value",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        page_type.alias("page_type"),
        user.alias("user_name"),
        event_ts.alias("event_ts"),
    )


def view_topic_to_table(spark: SparkSession, base_dir: str, target: str | None = None, topic: str = "testViews") -> DataFrame:
    """Typed page-view table partitioned by day, with invalid records quarantined raw.

    Writes ``target/table=views`` (partitioned by day) and
    ``target/table=quarantine`` (partition, offset, raw value) into a new
    folder; returns the views table as written.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    target = target or new_output_path(spark, "view_topic_to_table")
    rows = view_rows(parsed_views(topic_log(spark, base_dir).filter(F.col("topic") == topic)))
    rows = rows.withColumn("day", utc_day("event_ts"))
    out = rows.select(
        "partition", "offset", "page_type", "user_name", "event_ts", "day", "value",
        F.when(F.col("valid"), F.lit("views")).otherwise(F.lit("quarantine")).alias("table"),
    )
    out.write.partitionBy("table", "day").parquet(target)
    views = spark.read.parquet(f"{target}/table=views")
    return views.select("partition", "offset", "page_type", "user_name", "event_ts", F.col("day").cast("date").alias("day"))


VIEW_TOPIC_TO_TABLE_SQL = """
WITH v AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'testViews'
), j AS (
  SELECT partition, "offset", CAST(txt AS JSON) AS obj FROM v
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
)
SELECT partition, "offset", obj->>'$.type' AS page_type, obj->>'$.user' AS user_name,
       make_timestamp(CAST(obj->>'$.ts' AS BIGINT) * 1000) AS event_ts,
       CAST(make_timestamp(CAST(obj->>'$.ts' AS BIGINT) * 1000) AS DATE) AS day
FROM j WHERE json_type(obj, '$.type') = 'VARCHAR' AND json_type(obj, '$.user') = 'VARCHAR'
  AND json_type(obj, '$.ts') IN ('BIGINT', 'UBIGINT')
"""


def salted_view_type_counts(spark: SparkSession, base_dir: str, salts: int = 100, topic: str = "testViews") -> DataFrame:
    """Valid views per page type per event-time minute, counted in two salted phases.

    The dominant page type is first counted in ``salts`` sub-groups (salted by
    record position), then the salt is stripped and the partial counts added;
    the minute window stays in both phases.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = view_rows(parsed_views(topic_log(spark, base_dir).filter(F.col("topic") == topic)), require_user=False)
    rows = rows_where(rows, "valid", ["partition", "offset", "page_type", "event_ts"])
    rows = rows.select("partition", "offset", "page_type", minute_start("event_ts").alias("window_start"))
    counts = salted_count(rows, ["page_type", "window_start"], F.struct("partition", "offset"), salts, "views")
    return counts.select(
        "page_type", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), "views"
    )


SALTED_VIEW_TYPE_COUNTS_SQL = """
WITH v AS (
  SELECT try(decode(value)) AS txt FROM topic_records WHERE topic = 'testViews'
), j AS (
  SELECT CAST(txt AS JSON) AS obj FROM v WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), t AS (
  SELECT obj->>'$.type' AS page_type, time_bucket(INTERVAL 1 MINUTE, make_timestamp(CAST(obj->>'$.ts' AS BIGINT) * 1000)) AS window_start
  FROM j WHERE json_type(obj, '$.type') = 'VARCHAR' AND json_type(obj, '$.ts') IN ('BIGINT', 'UBIGINT')
)
SELECT page_type, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS views FROM t GROUP BY ALL
"""


def order_topic_daily_totals(spark: SparkSession, base_dir: str, topic: str = "testOrders2") -> DataFrame:
    """Daily order count and amount per user from valid order records; each order id once (first by position)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    recs = topic_log(spark, base_dir).filter(F.col("topic") == topic)
    obj = json_object(utf8_text("value"))
    rows = recs.select("partition", "offset", obj.alias("obj")).select(
        "partition",
        "offset",
        json_string_field(F.col("obj"), "order").alias("order_id"),
        json_string_field(F.col("obj"), "user").alias("user_name"),
        json_int_field(F.col("obj"), "amount_cents").alias("amount_cents"),
        json_int_field(F.col("obj"), "ts").alias("ts"),
    )
    valid = rows_where(
        rows,
        "order_id IS NOT NULL AND user_name IS NOT NULL AND amount_cents IS NOT NULL AND "
        f"ts BETWEEN -{MAX_EPOCH_MS} AND {MAX_EPOCH_MS}",
        ["partition", "offset", "order_id", "user_name", "amount_cents", "ts"],
    )
    firsts = valid.groupBy("order_id").agg(F.min(F.struct("partition", "offset", "user_name", "amount_cents", "ts")).alias("m"))
    orders = firsts.select("order_id", "m.user_name", "m.amount_cents", utc_day(F.timestamp_millis("m.ts")).alias("day"))
    return orders.groupBy("user_name", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_cents").cast("bigint").alias("amount_cents")
    )


ORDER_TOPIC_DAILY_TOTALS_SQL = """
WITH v AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'testOrders2'
), j AS (
  SELECT partition, "offset", CAST(txt AS JSON) AS obj FROM v WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), t AS (
  SELECT partition, "offset", obj->>'$.order' AS order_id, obj->>'$.user' AS user_name,
         CAST(obj->>'$.amount_cents' AS BIGINT) AS amount_cents, CAST(obj->>'$.ts' AS BIGINT) AS ts
  FROM j WHERE json_type(obj, '$.order') = 'VARCHAR' AND json_type(obj, '$.user') = 'VARCHAR'
    AND json_type(obj, '$.amount_cents') IN ('BIGINT', 'UBIGINT') AND json_type(obj, '$.ts') IN ('BIGINT', 'UBIGINT')
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY partition, "offset") AS k FROM t) WHERE k = 1
)
SELECT user_name, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS orders, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM f GROUP BY ALL
"""


def search_term_records(spark: SparkSession, base_dir: str, topic: str = "test") -> DataFrame:
    """Search terms as keyless UTF-8 records of ``topic``, stamped with the event time (arrival time if none)."""
    rows = activity(spark, base_dir).filter((normalize_action() == "search") & F.col("item_name").isNotNull())
    return to_records(rows, F.col("item_name"), topic, F.coalesce("event_ts", "arrival_ts"))


def search_term_publish(spark: SparkSession, base_dir: str, target: str | None = None, topic: str = "test") -> DataFrame:
    """Append search-term records to a stored topic log and return the records as written.

    The log is a Parquet folder in the columns of a topic sink; ``kafka_write``
    sends the same records to a live broker.
    """
    target = target or new_run_dir(spark, "search_term_publish")
    search_term_records(spark, base_dir, topic).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("key", "value", "topic", "timestamp")


SEARCH_TERM_PUBLISH_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(item_name) AS value, 'test' AS topic, coalesce(event_ts, arrival_ts) AS timestamp
FROM activity_log WHERE lower(trim(action)) = 'search' AND item_name IS NOT NULL
"""

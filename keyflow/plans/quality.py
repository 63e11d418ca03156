"""Data-quality reports for the inputs: how late events arrive, and how clean the topic log is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parse import bad_utf8, json_object, utf8_text
from keyflow.functions.time import hour_start, utc_day
from keyflow.plans.common import activity
from keyflow.plans.topics import topic_log

# Rank accuracy of the delay percentiles: rank error at most rows / 10,000.
PERCENTILE_ACCURACY = 10_000


def lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC arrival day: rows, and the 50th, 95th and 99th percentile of arrival delay in ms.

    The delay is arrival time minus event time (negative for device clocks
    running ahead); it is what a watermark delay has to cover. Percentiles are
    approximate with bounded memory per group and merge across tasks, so a
    dominant device does not gather its rows in one place.
    """
    rows = activity(spark, base_dir).filter(F.col("event_ts").isNotNull())
    delay_ms = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1000)).cast("bigint")
    q = F.percentile_approx(delay_ms, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = rows.groupBy("device", utc_day("arrival_ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "device", "day", "rows",
        F.col("q")[0].alias("p50_delay_ms"), F.col("q")[1].alias("p95_delay_ms"), F.col("q")[2].alias("p99_delay_ms"),
    )


def topic_quality_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and UTC hour of the record timestamp: records, tombstones, invalid UTF-8 and non-JSON values.

    ``not_json_object`` counts non-null, valid UTF-8 values that are not
    exactly one JSON object (expected for text topics, a fault for JSON ones).
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    recs = topic_log(spark, base_dir)
    text = utf8_text("value")
    not_object = F.col("value").isNotNull() & text.isNotNull() & json_object(text).isNull()
    return recs.groupBy("topic", hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(bad_utf8("key", "value")).alias("bad_utf8"),
        F.count_if(not_object).alias("not_json_object"),
    )


TOPIC_QUALITY_HOURLY_SQL = """
SELECT topic, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL)) AS bad_utf8,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL
                          AND NOT CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) = 'OBJECT'
                                       ELSE false END) AS not_json_object
FROM topic_records GROUP BY ALL
"""

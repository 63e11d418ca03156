"""Distinct visitors and first sightings: exact, sketched and mergeable counts over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.functions.time import hour_start, utc_day, week_start
from keyflow.operators.distinct import HLL_LG_K, distinct_estimate, hll_sketches
from keyflow.plans.common import ARRIVAL, activity, first_deliveries
from keyflow.session import new_output_path


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity(spark, base_dir).filter(F.col("visitor_id").isNotNull() & F.col("event_ts").isNotNull())


def exact_distinct_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct 64-bit visitor ids per UTC day and normalised action.

    Spark plans the distinct count as two aggregations ((day, action, id),
    then (day, action)), both with map-side combining, so no group is gathered
    in one task.
    """
    rows = _visits(spark, base_dir).select(utc_day("event_ts").alias("day"), normalize_action().alias("action"), "visitor_id")
    return rows.groupBy("day", "action").agg(F.countDistinct("visitor_id").alias("visitors"))


EXACT_DISTINCT_VISITORS_SQL = """
SELECT CAST(event_ts AS DATE) AS day, lower(trim(action)) AS action, count(DISTINCT visitor_id) AS visitors
FROM activity_log WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""


def new_visitors_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors seen for the first time on each UTC day (by their earliest event time)."""
    first_seen = _visits(spark, base_dir).groupBy("visitor_id").agg(F.min("event_ts").alias("first_ts"))
    return first_seen.groupBy(utc_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_visitors"))


NEW_VISITORS_PER_DAY_SQL = """
SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_visitors FROM (
  SELECT visitor_id, min(event_ts) AS first_ts FROM activity_log
  WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY visitor_id
) GROUP BY ALL
"""


def approx_distinct_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct visitors per UTC day, from about 12 KB of registers for each day."""
    rows = _visits(spark, base_dir).select(utc_day("event_ts").alias("day"), "visitor_id")
    return distinct_estimate(rows, ["day"], "visitor_id").withColumnRenamed("estimate", "approx_visitors")


def hourly_visitor_sketches(spark: SparkSession, base_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of visitor ids per UTC event-time hour (``hour_start``, ``sketch``)."""
    rows = _visits(spark, base_dir).select(hour_start("event_ts").alias("hour_start"), "visitor_id")
    return hll_sketches(rows, ["hour_start"], "visitor_id", lg_k)


def visitors_from_hourly_sketches(
    spark: SparkSession, base_dir: str, sketch_dir: str | None = None, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Per-hour estimates and an all-input estimate (``hour_start`` null) from stored hourly sketches.

    The sketches are written once to ``sketch_dir`` (a fresh folder under the
    checkpoint root by default); both outputs are then computed from the
    stored sketches alone, the total by merging them, never by rescanning rows.
    """
    target = sketch_dir or new_output_path(spark, "hourly_visitor_sketches")
    hourly_visitor_sketches(spark, base_dir, lg_k).write.parquet(target)
    stored = spark.read.parquet(target)
    per_hour = stored.select("hour_start", F.hll_sketch_estimate("sketch").cast("double").alias("approx_visitors"))
    overall = stored.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("approx_visitors"))
    return per_hour.unionByName(overall.select(F.lit(None).cast("timestamp").alias("hour_start"), "approx_visitors"))


def weekly_distinct_visitors_by_device(spark: SparkSession, base_dir: str, set_dir: str | None = None) -> DataFrame:
    """Exact distinct visitors per ISO week (Monday start) and device, merged from per-day sets.

    The per-day exact sets are the distinct (day, device, visitor) rows,
    stored partitioned by day in ``set_dir``; weeks are their union. Unlike
    bitmaps, this costs the same for sparse 64-bit ids as for dense ones.
    """
    target = set_dir or new_output_path(spark, "daily_visitor_sets")
    daily = _visits(spark, base_dir).select(utc_day("event_ts").alias("day"), "device", "visitor_id").distinct()
    daily.write.partitionBy("day").parquet(target)
    stored = spark.read.parquet(target)
    return stored.groupBy(week_start("day").alias("week_start"), "device").agg(
        F.countDistinct("visitor_id").alias("visitors")
    )


WEEKLY_DISTINCT_VISITORS_BY_DEVICE_SQL = """
SELECT CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS week_start, device,
       count(DISTINCT visitor_id) AS visitors
FROM activity_log WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""


def first_event_per_user_action_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """First event (smallest event time, then event id) per user, normalised action and UTC day."""
    rows = activity(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    firsts = rows.groupBy("user_id", normalize_action().alias("action"), utc_day("event_ts").alias("day")).agg(
        F.min(F.struct("event_ts", "event_id")).alias("m")
    )
    return firsts.select("user_id", "action", "day", F.col("m.event_id").alias("event_id"), F.col("m.event_ts").alias("event_ts"))


FIRST_EVENT_PER_USER_ACTION_DAY_SQL = """
SELECT user_id, action, day, event_id, event_ts FROM (
  SELECT user_id, lower(trim(action)) AS action, CAST(event_ts AS DATE) AS day, event_id, event_ts,
         row_number() OVER (PARTITION BY user_id, lower(trim(action)), CAST(event_ts AS DATE) ORDER BY event_ts, event_id) AS rn
  FROM activity_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
) WHERE rn = 1
"""


def dedup_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the first arrival of each event id and drop its redeliveries."""
    rows = activity(spark, base_dir).select("event_id", *ARRIVAL)
    return first_deliveries(rows).select("arrival_seq", "event_id")


DEDUP_REDELIVERIES_SQL = """
SELECT arrival_seq, event_id FROM (
  SELECT arrival_seq, event_id, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
  FROM activity_log
) WHERE rn = 1
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on each UTC day, how many are active on each later day.

    A visitor's rows are reduced to their active days before they meet, so no
    visitor brings more rows than there are days.
    """
    active = _visits(spark, base_dir).select("visitor_id", utc_day("event_ts").alias("day")).distinct()
    cohort = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("visitor_id")))
    counts = cohort.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since")).agg(F.count("*").alias("visitors"))
    first_day = F.max(F.when(F.col("days_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("visitors") / first_day)


VISITOR_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT visitor_id, CAST(event_ts AS DATE) AS day FROM activity_log WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL
), c AS (
  SELECT visitor_id, day, min(day) OVER (PARTITION BY visitor_id) AS cohort_day FROM a
), n AS (
  SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_since, count(*) AS visitors FROM c GROUP BY ALL
)
SELECT *, visitors / max(visitors) FILTER (days_since = 0) OVER (PARTITION BY cohort_day) AS share FROM n
"""

"""Visits: runs of a visitor's events with no more than half an hour between them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from keyflow.functions.parse import json_object, json_string_field
from keyflow.functions.text import normalize_action
from keyflow.operators.ordered import keyed_scan, scan
from keyflow.plans.activity_streams import new_events_run
from keyflow.plans.common import ARRIVAL, activity, first_deliveries
from keyflow.streaming.sinks import newest_groups, read_batches, write_batch

GAP_US = 30 * 60_000_000

FIRST_EVENTS_SQL = """
WITH f AS (
  SELECT *, lag(event_ts) OVER w AS prev_ts, lag(page_type) OVER w AS prev_page FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn FROM activity_log
  ) WHERE rn = 1 AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, arrival_ts, arrival_seq)
)
"""


def joined_visits(parts: DataFrame) -> DataFrame:
    """Join events and parts of visits (``visitor_id, opened, closed, events, purchases, revenue_cents``) that lie close enough."""
    parts = parts.withColumns({"start_us": F.unix_micros("opened.event_ts"), "end_us": F.unix_micros("closed.event_ts"), "seq": F.col("opened.arrival_seq")})
    order = ["start_us", "seq"]
    parts = keyed_scan(parts, ["visitor_id"], order, [scan("before_us", "max", "end_us", exclusive=True)], materialize_input=True)
    begins = F.coalesce(F.col("start_us") - F.col("before_us") > GAP_US, F.lit(True)).cast("int")
    numbered = keyed_scan(parts.withColumn("begins", begins), ["visitor_id"], order, [scan("visit", "sum", "begins")], materialize_input=True)
    return numbered.groupBy("visitor_id", "visit").agg(
        F.min("opened").alias("opened"), F.max("closed").alias("closed"), *[F.sum(c).alias(c) for c in ("events", "purchases", "revenue_cents")]
    ).drop("visit")


def visit_fact_load(spark: SparkSession, base_dir: str, slices: int = 0) -> DataFrame:
    """One row per visit with landing and exit page, traffic source, purchases and revenue, kept right as events arrive late.

    A micro-batch works out anew the visits of the visitors it has events of, from
    those events and their stored visits. A late event extends its visit, or joins
    two. Batches are appended, so one that failed can run again.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def on_new(rows: DataFrame, batch_id: int, out: str) -> None:
        bought = normalize_action() == "purchase"
        events = rows.where("visitor_id IS NOT NULL AND event_ts IS NOT NULL").select(
            "visitor_id",
            F.struct("event_ts", *ARRIVAL, "page_type", json_string_field(json_object("props"), "ref").alias("source")).alias("opened"),
            F.struct("event_ts", *ARRIVAL, "page_type").alias("closed"),
            F.lit(1).cast("bigint").alias("events"),
            F.coalesce(bought, F.lit(False)).cast("bigint").alias("purchases"),
            F.when(bought, F.coalesce("amount_cents", F.lit(0))).otherwise(0).cast("bigint").alias("revenue_cents"),
        )
        if batch_id:
            stored = newest_groups(read_batches(spark, out).where(F.col("batch_id") < batch_id), "visitor_id")
            events = events.unionByName(stored.join(events.select("visitor_id").distinct(), "visitor_id", "left_semi"))
        write_batch(joined_visits(events), out, batch_id)

    out = new_events_run(spark, base_dir, "visit_fact_load", on_new, None, None, slices)
    return newest_groups(read_batches(spark, out), "visitor_id").select(
        "visitor_id", F.col("opened.event_ts").alias("visit_start"), F.col("closed.event_ts").alias("visit_end"),
        F.col("opened.page_type").alias("landing_page"), F.col("closed.page_type").alias("exit_page"), "events", "opened.source", "purchases", "revenue_cents",
    )


VISIT_FACT_LOAD_SQL = FIRST_EVENTS_SQL + """
, v AS (
  SELECT *, sum(CASE WHEN event_ts <= prev_ts + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (
    PARTITION BY visitor_id ORDER BY event_ts, arrival_ts, arrival_seq) AS visit,
    CASE WHEN json_valid(props) THEN CASE WHEN json_type(props, '$.ref') = 'VARCHAR' THEN props->>'$.ref' END END AS source,
    (event_ts, arrival_ts, arrival_seq) AS o, lower(trim(action)) = 'purchase' AS bought
  FROM f
)
SELECT visitor_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, first(page_type ORDER BY o) AS landing_page, last(page_type ORDER BY o) AS exit_page,
       count(*) AS events, first(source ORDER BY o) AS source, count(*) FILTER (bought) AS purchases,
       CAST(coalesce(sum(amount_cents) FILTER (bought), 0) AS BIGINT) AS revenue_cents
FROM v GROUP BY visitor_id, visit
"""


@udtf(returnType="from_page string, to_page string")
class PageMoves:
    """Moves of one visitor between pages; the table argument is partitioned by visitor and in order of events.

    Only the last event is remembered, so a visitor may have any number of them.
    """

    def __init__(self):
        self.at_us, self.page = None, None

    def eval(self, event):
        if self.at_us is not None and event["at_us"] - self.at_us > GAP_US:
            yield self.page, None
            self.page = None
        yield self.page, event["page_type"]
        self.at_us, self.page = event["at_us"], event["page_type"]

    def terminate(self):
        if self.at_us is not None:
            yield self.page, None


PAGE_FLOW = """
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM page_moves(TABLE({events}) PARTITION BY visitor_id ORDER BY (at_us, arrival_ts, arrival_seq))
GROUP BY from_page, to_page
"""


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where visits enter, which page type follows which, and where they leave (null stands for outside)."""
    firsts = first_deliveries(activity(spark, base_dir).select("event_id", *ARRIVAL, "visitor_id", "event_ts", "page_type"))
    events = firsts.where("visitor_id IS NOT NULL AND event_ts IS NOT NULL")
    view = f"visit_events_{uuid.uuid4().hex[:8]}"
    events.select("visitor_id", F.unix_micros("event_ts").alias("at_us"), *ARRIVAL, "page_type").createOrReplaceTempView(view)
    spark.udtf.register("page_moves", PageMoves)
    return spark.sql(PAGE_FLOW.format(events=view))


PAGE_FLOW_SQL = FIRST_EVENTS_SQL + """
, n AS (
  SELECT *, prev_ts IS NULL OR event_ts > prev_ts + INTERVAL 30 MINUTE AS enters,
         lead(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts, arrival_ts, arrival_seq) AS next_ts FROM f
), m AS (
  SELECT CASE WHEN NOT enters THEN prev_page END AS from_page, page_type AS to_page FROM n
  UNION ALL SELECT page_type, NULL FROM n WHERE next_ts IS NULL OR next_ts > event_ts + INTERVAL 30 MINUTE
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share FROM (SELECT from_page, to_page, count(*) AS moves FROM m GROUP BY ALL)
"""

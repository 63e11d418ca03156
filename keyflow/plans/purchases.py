"""What leads to purchases, and whether buyers come back for the same item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.operators.joins import asof_join
from keyflow.operators.ordered import HOT_KEY_ROWS, keyed_scan, scan
from keyflow.plans.common import ARRIVAL, activity, first_deliveries
from keyflow.session import materialize
from keyflow.sources.tables import read_table


def item_repeat_purchase(spark: SparkSession, base_dir: str, days: int = 7, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per item, its buyers and those who buy it again within ``days`` of an earlier purchase.

    Archived and recent purchases count alike; lines of one user, item and
    instant are one purchase. Only neighbouring purchases of an item need to be
    compared, as no others can be closer.
    """
    recent = activity(spark, base_dir).where(normalize_action() == "purchase").select("user_id", "item_id", F.col("event_ts").alias("at"))
    past = read_table(spark, base_dir, "past_purchases").select("user_id", "item_id", F.col("purchased_at").alias("at"))
    bought = recent.union(past).dropna().distinct()
    steps = keyed_scan(bought, ["user_id", "item_id"], ["at"], [scan("last", "prev", "at")], hot_key_rows, materialize_input=True)
    again = F.coalesce(F.unix_micros("at") - F.unix_micros("last.at") <= days * 86_400_000_000, F.lit(False))
    buyers = steps.groupBy("item_id", "user_id").agg(F.max(again.cast("bigint")).alias("again"))
    return buyers.groupBy("item_id").agg(F.count("*").alias("buyers"), F.sum("again").alias("repeat_buyers"))


ITEM_REPEAT_PURCHASE_SQL = """
WITH p AS (
  SELECT user_id, item_id, event_ts AS t FROM activity_log WHERE lower(trim(action)) = 'purchase'
  UNION SELECT user_id, item_id, purchased_at FROM past_purchases
), s AS (
  SELECT user_id, item_id, t - lag(t) OVER (PARTITION BY user_id, item_id ORDER BY t) <= INTERVAL 168 HOUR AS again
  FROM p WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND t IS NOT NULL
)
SELECT item_id, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (again) AS repeat_buyers FROM s GROUP BY 1
"""


def search_attributed_revenue(spark: SparkSession, base_dir: str, minutes: int = 30, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Purchases and revenue credited to the buyer's latest search of the last ``minutes``; null for none.

    Each event counts once, by its first arrival. Searches are looked up as of
    the purchase's event time in one pass over both, so a busy user is split.
    """
    rows = activity(spark, base_dir).select(
        "event_id", *ARRIVAL, "user_id", "event_ts", "amount_cents", normalize_action().alias("act"),
        F.lower(F.regexp_replace("item_name", r"(?U)^\s+|\s+\z", "")).alias("term"),
    )
    events = materialize(first_deliveries(rows).where("user_id IS NOT NULL AND event_ts IS NOT NULL AND act IN ('search', 'purchase')"))
    bought = events.where("act = 'purchase'").select("user_id", "event_ts", "arrival_seq", "amount_cents")
    searches = events.where("act = 'search' AND term != ''").select("user_id", "event_ts", *ARRIVAL, "term")
    found = asof_join(bought, searches, ["user_id"], "event_ts", "event_ts", [*ARRIVAL, "term"], "arrival_seq", hot_key_rows)
    recent = F.unix_micros("event_ts") - F.unix_micros("version._t") <= minutes * 60_000_000
    return found.groupBy(F.when(recent, F.col("version.term")).alias("term")).agg(
        F.count("*").alias("purchases"), F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("revenue_cents")
    )


SEARCH_ATTRIBUTED_REVENUE_SQL = r"""
WITH f AS (
  SELECT *, lower(trim(action)) AS act, lower(regexp_replace(item_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS term FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn FROM activity_log
  ) WHERE rn = 1 AND user_id IS NOT NULL AND event_ts IS NOT NULL
), c AS (
  SELECT p.arrival_seq, any_value(p.amount_cents) AS amount_cents, arg_max(s.term, (s.event_ts, s.arrival_ts, s.arrival_seq)) AS term
  FROM f p LEFT JOIN f s ON s.user_id = p.user_id AND s.act = 'search' AND s.term != ''
    AND s.event_ts BETWEEN p.event_ts - INTERVAL 30 MINUTE AND p.event_ts
  WHERE p.act = 'purchase' GROUP BY 1
)
SELECT term, count(*) AS purchases, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS revenue_cents FROM c GROUP BY 1
"""

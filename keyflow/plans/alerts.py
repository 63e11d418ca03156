"""Alerts on each user's activity in arrival order: adjacent patterns and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.operators.ordered import HOT_KEY_ROWS, first_rows, keyed_scan, scan
from keyflow.operators.patterns import adjacent_matches
from keyflow.sources.tables import read_table

ARRIVAL = ["arrival_ts", "arrival_seq"]

# Default search term watched for repeated searches: "umbrella".
WATCHED_TERM = "雨伞"
# Alert text placed before the term: "searched twice in a row".
REPEAT_SEARCH_TEXT = "连续搜索两次"


def consecutive_search_alert(
    spark: SparkSession, base_dir: str, term: str = WATCHED_TERM, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Alert when two adjacent rows of one user both carry ``term`` as item name.

    Every row of a signed-in user takes part in arrival order, so any other
    row in between breaks the pair; matches overlap.
    """
    rows = (
        read_table(spark, base_dir, "activity_log")
        .filter(F.col("user_name").isNotNull())
        .select("user_name", "arrival_ts", "arrival_seq", "item_name", "qty")
    )
    hits = adjacent_matches(
        rows,
        ["user_name"],
        ARRIVAL,
        ["item_name", "arrival_seq"],
        first=lambda c: c("item_name") == F.lit(term),
        second=lambda c: c("item_name") == F.lit(term),
        hot_key_rows=hot_key_rows,
    )
    qty_text = F.coalesce(F.col("qty").cast("string"), F.lit("null"))
    return hits.select(
        "user_name",
        F.col("prev.arrival_seq").alias("start_seq"),
        F.col("arrival_seq").alias("end_seq"),
        "qty",
        F.concat(F.col("user_name"), F.lit(":"), qty_text, F.lit(":"), F.lit(REPEAT_SEARCH_TEXT + term)).alias("alert"),
    )


CONSECUTIVE_SEARCH_ALERT_SQL = """
SELECT user_name, start_seq, end_seq, qty,
       user_name || ':' || coalesce(CAST(qty AS VARCHAR), 'null') || ':' || '连续搜索两次雨伞' AS alert
FROM (
  SELECT user_name, arrival_seq AS end_seq, qty, item_name,
         lag(item_name) OVER w AS prev_item, lag(arrival_seq) OVER w AS start_seq
  FROM activity_log WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY arrival_ts, arrival_seq)
) t
WHERE item_name = '雨伞' AND prev_item = '雨伞'
"""


def cart_then_purchase_alert(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Flag a purchase that directly follows a cart event in the user's arrival order."""
    rows = (
        read_table(spark, base_dir, "activity_log")
        .filter(F.col("user_id").isNotNull())
        .select("user_id", "arrival_ts", "arrival_seq", "item_id", normalize_action().alias("act"))
    )
    hits = adjacent_matches(
        rows,
        ["user_id"],
        ARRIVAL,
        ["act", "arrival_seq"],
        first=lambda c: c("act") == F.lit("cart"),
        second=lambda c: c("act") == F.lit("purchase"),
        hot_key_rows=hot_key_rows,
    )
    return hits.select(
        "user_id",
        F.col("prev.arrival_seq").alias("cart_seq"),
        F.col("arrival_seq").alias("purchase_seq"),
        "item_id",
    )


CART_THEN_PURCHASE_ALERT_SQL = """
SELECT user_id, cart_seq, purchase_seq, item_id
FROM (
  SELECT user_id, arrival_seq AS purchase_seq, item_id,
         lower(trim(action)) AS act,
         lag(lower(trim(action))) OVER w AS prev_act, lag(arrival_seq) OVER w AS cart_seq
  FROM activity_log WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq)
) t
WHERE prev_act = 'cart' AND act = 'purchase'
"""


def spend_threshold_alert(
    spark: SparkSession, base_dir: str, threshold_cents: int = 100_000, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Alert once per user at the first row where cumulative spend reaches the threshold.

    Only the first arrival of each event counts. The running total is a
    sliced keyed scan, and the first crossing per user is an aggregate, so a
    user with most of the rows never lands in one task.
    """
    rows = (
        read_table(spark, base_dir, "activity_log")
        .filter(F.col("user_id").isNotNull() & F.col("amount_cents").isNotNull())
        .select("event_id", "user_id", "arrival_ts", "arrival_seq", "amount_cents")
    )
    firsts = first_rows(rows, ["event_id"], ARRIVAL)
    running = keyed_scan(
        firsts, ["user_id"], ARRIVAL, [scan("total_cents", "sum", "amount_cents")], hot_key_rows, materialize_input=True
    )
    crossed = running.filter(F.col("total_cents") >= F.lit(threshold_cents))
    first_cross = crossed.groupBy("user_id").agg(
        F.min(F.struct("arrival_ts", "arrival_seq", "total_cents")).alias("m")
    )
    return first_cross.select("user_id", F.col("m.arrival_seq").alias("alert_seq"), F.col("m.total_cents").alias("total_cents"))


SPEND_THRESHOLD_ALERT_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE user_id IS NOT NULL AND amount_cents IS NOT NULL
  ) WHERE rn = 1
), run AS (
  SELECT user_id, arrival_ts, arrival_seq,
         CAST(sum(amount_cents) OVER (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cents
  FROM firsts
)
SELECT user_id, alert_seq, total_cents FROM (
  SELECT user_id, arrival_seq AS alert_seq, total_cents,
         row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq) AS k
  FROM run WHERE total_cents >= 100000
) WHERE k = 1
"""

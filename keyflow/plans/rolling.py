"""Per-user running values over the activity log in arrival order, one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.operators.ordered import HOT_KEY_ROWS, scan
from keyflow.operators.rolling import count_pairs_with_expiry, retract_changelog, rolling, truncated_average
from keyflow.sources.tables import read_table

ARRIVAL = ["arrival_ts", "arrival_seq"]


def _priced(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_log").filter(
        F.col("user_id").isNotNull() & F.col("amount_cents").isNotNull()
    )


def rolling_max_amount(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The user's largest amount so far, carrying the device of the user's first row."""
    rows = _priced(spark, base_dir).select("user_id", "arrival_ts", "arrival_seq", "amount_cents", "device")
    out = rolling(
        rows,
        ["user_id"],
        ARRIVAL,
        [scan("running_max", "max", "amount_cents"), scan("first_device", "first", "device")],
        hot_key_rows,
    )
    return out.select("arrival_seq", "user_id", "amount_cents", "running_max", "first_device")


ROLLING_MAX_AMOUNT_SQL = """
SELECT arrival_seq, user_id, amount_cents,
       max(amount_cents) OVER w AS running_max,
       first_value(device) OVER w AS first_device
FROM activity_log WHERE user_id IS NOT NULL AND amount_cents IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rolling_sum_amount(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Running total of amounts per user; 64-bit sums fail on overflow instead of wrapping."""
    rows = _priced(spark, base_dir).select("user_id", "arrival_ts", "arrival_seq", "amount_cents")
    out = rolling(rows, ["user_id"], ARRIVAL, [scan("running_sum", "sum", "amount_cents")], hot_key_rows)
    return out.select("arrival_seq", "user_id", "running_sum")


ROLLING_SUM_AMOUNT_SQL = """
SELECT arrival_seq, user_id,
       CAST(sum(amount_cents) OVER (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum
FROM activity_log WHERE user_id IS NOT NULL AND amount_cents IS NOT NULL
"""


def rolling_min_sum_qty(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Running minimum and running sum of quantity per user."""
    rows = (
        read_table(spark, base_dir, "activity_log")
        .filter(F.col("user_id").isNotNull() & F.col("qty").isNotNull())
        .select("user_id", "arrival_ts", "arrival_seq", "qty")
    )
    out = rolling(
        rows, ["user_id"], ARRIVAL, [scan("running_min", "min", "qty"), scan("running_sum", "sum", "qty")], hot_key_rows
    )
    return out.select("arrival_seq", "user_id", "running_min", "running_sum")


ROLLING_MIN_SUM_QTY_SQL = """
SELECT arrival_seq, user_id, min(qty) OVER w AS running_min, CAST(sum(qty) OVER w AS BIGINT) AS running_sum
FROM activity_log WHERE user_id IS NOT NULL AND qty IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def purchase_count_changelog(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each user's running purchase count as retract and add rows, in arrival order."""
    rows = (
        read_table(spark, base_dir, "activity_log")
        .filter(F.col("user_id").isNotNull() & (normalize_action() == "purchase"))
        .select("user_id", "arrival_ts", "arrival_seq")
    )
    out = retract_changelog(rows, ["user_id"], ARRIVAL, "purchases", hot_key_rows)
    return out.select("user_id", "arrival_seq", "is_add", "purchases")


PURCHASE_COUNT_CHANGELOG_SQL = """
WITH n AS (
  SELECT user_id, arrival_seq,
         row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq) AS k
  FROM activity_log WHERE user_id IS NOT NULL AND lower(trim(action)) = 'purchase'
)
SELECT user_id, arrival_seq, true AS is_add, CAST(k AS BIGINT) AS purchases FROM n
UNION ALL
SELECT user_id, arrival_seq, false AS is_add, CAST(k - 1 AS BIGINT) AS purchases FROM n WHERE k > 1
"""


def pair_average_ttl(
    spark: SparkSession, base_dir: str, ttl_seconds: int = 10, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Every two consecutive quantities of a user emit their truncated average.

    A waiting value expires ``ttl_seconds`` of arrival time after it was
    stored; a value still waiting at the end emits nothing.
    """
    rows = (
        read_table(spark, base_dir, "activity_log")
        .filter(F.col("user_id").isNotNull() & F.col("qty").isNotNull())
        .select("user_id", "arrival_ts", "arrival_seq", "qty")
    )
    pairs = count_pairs_with_expiry(
        rows, ["user_id"], ARRIVAL, "arrival_ts", ["arrival_seq", "qty"], ttl_seconds * 1_000_000, hot_key_rows
    )
    return pairs.select(
        "user_id",
        F.col("prev.arrival_seq").alias("first_seq"),
        F.col("arrival_seq").alias("second_seq"),
        truncated_average(F.col("prev.qty"), F.col("qty")).alias("avg_qty"),
    )


PAIR_AVERAGE_TTL_SQL = """
WITH r AS (
  SELECT user_id, arrival_ts, arrival_seq, qty,
         row_number() OVER w AS rn,
         lag(arrival_ts) OVER w AS pts, lag(arrival_seq) OVER w AS pseq, lag(qty) OVER w AS pqty
  FROM activity_log WHERE user_id IS NOT NULL AND qty IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq)
), c AS (
  SELECT *, (pts IS NOT NULL AND arrival_ts - pts < INTERVAL 10 SECOND) AS close FROM r
), s AS (
  SELECT *, max(CASE WHEN NOT close THEN rn END) OVER (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM c
)
SELECT user_id, pseq AS first_seq, arrival_seq AS second_seq,
       CAST(CASE WHEN pqty + qty >= 0 THEN (pqty + qty) // 2 ELSE -((-(pqty + qty)) // 2) END AS BIGINT) AS avg_qty
FROM s WHERE (rn - run_start) % 2 = 1
"""

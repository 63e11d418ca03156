"""Alerts on the live activity stream that need what a user did in earlier micro-batches.

Each micro-batch first drops redelivered events. What later batches need to
know of a user (totals, the last rows, an open cart) is carried in a table with
a few rows per user, so a batch costs the same however long the stream has run
but for the store of event ids. Batches must come in order of arrival; where
they are cut does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.operators.ordered import keyed_scan, scan
from keyflow.operators.patterns import adjacent_runs, with_previous
from keyflow.operators.relational import top_k_per_group
from keyflow.plans.activity_streams import new_events_run
from keyflow.plans.common import ARRIVAL
from keyflow.streaming.carry import carried
from keyflow.streaming.sinks import read_batches, write_batch

_FIRSTS = """
WITH f AS (
  SELECT *, lower(trim(action)) AS act FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn FROM activity_log
  ) WHERE rn = 1 AND user_id IS NOT NULL
)
"""


def unusual_purchase_alert(spark: SparkSession, base_dir: str, factor: int = 3, slices: int = 0) -> DataFrame:
    """Purchases above ``factor`` times the buyer's largest earlier one, with the maximum and total before them."""

    def on_new(rows: DataFrame, batch_id: int, out: str) -> None:
        before = carried(spark, f"{out}_totals", batch_id, "user_id bigint, most bigint, total bigint")
        bought = rows.where(F.col("user_id").isNotNull() & (normalize_action() == "purchase") & (F.col("amount_cents") > 0))
        bought = bought.select("user_id", *ARRIVAL, "amount_cents")
        running = [scan("batch_most", "max", "amount_cents", exclusive=True), scan("batch_total", "sum", "amount_cents", exclusive=True)]
        steps = keyed_scan(bought, ["user_id"], ARRIVAL, running).join(before, "user_id", "left").select(
            "user_id",
            F.col("arrival_seq").alias("purchase_seq"),
            "amount_cents",
            F.greatest("batch_most", "most").alias("earlier_max_cents"),
            (F.coalesce("batch_total", F.lit(0)) + F.coalesce("total", F.lit(0))).cast("bigint").alias("earlier_total_cents"),
        )
        write_batch(steps.where(F.try_multiply("earlier_max_cents", F.lit(factor)) < F.col("amount_cents")), out, batch_id)
        known = bought.select("user_id", F.col("amount_cents").alias("most"), F.col("amount_cents").alias("total")).union(before)
        totals = known.groupBy("user_id").agg(F.max("most").alias("most"), F.sum("total").alias("total"))
        write_batch(totals, f"{out}_totals", batch_id)

    out = new_events_run(spark, base_dir, "unusual_purchase_alert", on_new, None, None, slices)
    return read_batches(spark, out).drop("batch_id")


UNUSUAL_PURCHASE_ALERT_SQL = _FIRSTS + """
SELECT user_id, arrival_seq AS purchase_seq, amount_cents, most AS earlier_max_cents, CAST(total AS BIGINT) AS earlier_total_cents FROM (
  SELECT *, max(amount_cents) OVER w AS most, sum(amount_cents) OVER w AS total FROM f WHERE act = 'purchase' AND amount_cents > 0
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE amount_cents > 3 * most
"""


def search_struggle_alert(spark: SparkSession, base_dir: str, minutes: int = 10, slices: int = 0) -> DataFrame:
    """Three different searches directly after each other within ``minutes``, with nothing clicked between them."""
    schema = "user_id bigint, arrival_ts timestamp, arrival_seq bigint, term string"

    def on_new(rows: DataFrame, batch_id: int, out: str) -> None:
        term = F.lower(F.regexp_replace("item_name", r"(?U)^\s+|\s+\z", ""))
        new = rows.where("user_id IS NOT NULL").select("user_id", *ARRIVAL, F.when((normalize_action() == "search") & (term != ""), term).alias("term"))
        before = carried(spark, f"{out}_last", batch_id, schema)
        both = new.withColumn("new", F.lit(True)).union(before.withColumn("new", F.lit(False)))
        runs = adjacent_runs(both, ["user_id"], ARRIVAL, ["arrival_ts", "arrival_seq", "term"], 3).where("new")
        a, b, c = (F.col("run")[i] for i in range(3))
        quick = F.unix_micros(c["arrival_ts"]) - F.unix_micros(a["arrival_ts"]) <= minutes * 60_000_000
        found = runs.where((a["term"] != b["term"]) & (b["term"] != c["term"]) & (a["term"] != c["term"]) & quick)
        alerts = found.select(
            "user_id", a["arrival_seq"].alias("first_seq"), c["arrival_seq"].alias("third_seq"),
            a["term"].alias("first_term"), b["term"].alias("second_term"), c["term"].alias("third_term"),
        )
        write_batch(alerts, out, batch_id)
        last = top_k_per_group(both.drop("new"), ["user_id"], [F.desc(c) for c in ARRIVAL], 2)
        write_batch(last.select(*before.columns), f"{out}_last", batch_id)

    out = new_events_run(spark, base_dir, "search_struggle_alert", on_new, None, None, slices)
    return read_batches(spark, out).drop("batch_id")


SEARCH_STRUGGLE_ALERT_SQL = _FIRSTS + r"""
, t AS (
  SELECT user_id, arrival_ts, arrival_seq,
         CASE WHEN act = 'search' THEN nullif(lower(regexp_replace(item_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') END AS term FROM f
), s AS (
  SELECT user_id, arrival_seq AS third_seq, lag(arrival_seq, 2) OVER w AS first_seq, lag(term, 2) OVER w AS first_term,
         lag(term) OVER w AS second_term, term AS third_term, arrival_ts - lag(arrival_ts, 2) OVER w AS took
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq)
)
SELECT user_id, first_seq, third_seq, first_term, second_term, third_term FROM s
WHERE first_term != second_term AND second_term != third_term AND first_term != third_term AND took <= INTERVAL 10 MINUTE
"""


def abandoned_cart_reminder(spark: SparkSession, base_dir: str, minutes: int = 60, slices: int = 0) -> DataFrame:
    """Carts that neither a purchase nor another cart event of the user follows within ``minutes``.

    A reminder is due once the stream's own time has passed the wait, whether
    or not the user does anything else.
    """
    schema = "user_id bigint, arrival_ts timestamp, arrival_seq bigint, act string, item_id int"
    wait = F.make_dt_interval(mins=F.lit(minutes))

    def on_new(rows: DataFrame, batch_id: int, out: str, newest) -> None:
        new = rows.withColumn("act", normalize_action()).where("user_id IS NOT NULL AND act IN ('cart', 'purchase')")
        both = new.select("user_id", *ARRIVAL, "act", "item_id").union(carried(spark, f"{out}_open", batch_id, schema))
        followed = with_previous(both, ["user_id"], ARRIVAL, ["arrival_ts", "arrival_seq", "act", "item_id"])
        followed = followed.where((F.col("prev.act") == "cart") & (F.col("arrival_ts") >= F.col("prev.arrival_ts") + wait)).select("user_id", "prev.*")
        last = both.groupBy("user_id").agg(F.max(F.struct(*ARRIVAL, "act", "item_id")).alias("m")).select("user_id", "m.*").where("act = 'cart'")
        passed = F.col("arrival_ts") + wait <= F.lit(newest)
        due = followed.union(last.where(passed))
        write_batch(due.select("user_id", F.col("arrival_seq").alias("cart_seq"), "item_id", (F.col("arrival_ts") + wait).alias("due_at")), out, batch_id)
        write_batch(last.where(~passed), f"{out}_open", batch_id)

    out = new_events_run(spark, base_dir, "abandoned_cart_reminder", on_new, None, None, slices, with_newest=True)
    return read_batches(spark, out).drop("batch_id")


ABANDONED_CART_REMINDER_SQL = _FIRSTS + """
SELECT user_id, arrival_seq AS cart_seq, item_id, arrival_ts + INTERVAL 60 MINUTE AS due_at FROM (
  SELECT *, lead(arrival_ts) OVER (PARTITION BY user_id ORDER BY arrival_ts, arrival_seq) AS next_ts FROM f WHERE act IN ('cart', 'purchase')
) WHERE act = 'cart' AND coalesce(next_ts, (SELECT max(arrival_ts) FROM activity_log)) >= arrival_ts + INTERVAL 60 MINUTE
"""

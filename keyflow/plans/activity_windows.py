"""Event-time windows over the activity log: per-minute and per-hour counts, sessions, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action, strip_ws
from keyflow.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND, hour_start, minute_start, utc_day
from keyflow.operators.ordered import HOT_KEY_ROWS, keyed_scan, scan
from keyflow.operators.relational import top_k_per_group
from keyflow.operators.windows import late_flag, running_watermark, sessions, window_bounds
from keyflow.plans.common import activity, first_deliveries


def views_per_type_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per page type per one-minute event-time window, every delivered row counting.

    A plain grouped count: partial aggregation on each task means a dominant
    page type is pre-counted before the shuffle.
    """
    views = activity(spark, base_dir).filter((normalize_action() == "view") & F.col("event_ts").isNotNull())
    return (
        views.groupBy("page_type", window_bounds("event_ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("views"))
        .select("page_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views")
    )


VIEWS_PER_TYPE_MINUTE_SQL = """
SELECT page_type, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS views
FROM activity_log WHERE lower(trim(action)) = 'view' AND event_ts IS NOT NULL
GROUP BY ALL
"""


def user_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per user per event-time minute.

    Exact although one user holds a large share: each task counts its own rows
    per (user, minute) before the shuffle, so the hot user's rows arrive at the
    final aggregate as one partial count per task.
    """
    rows = activity(spark, base_dir).filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return rows.groupBy("user_id", minute_start("event_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events")
    )


USER_MINUTE_COUNTS_SQL = """
SELECT user_id, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, count(*) AS events
FROM activity_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""


def user_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Sessions per user separated by more than ``gap_minutes`` of event-time inactivity.

    Each event id counts once, as its first arrival.
    A session ends ``gap_minutes`` after its last event.
    """
    events = (
        activity(spark, base_dir)
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("event_id", "arrival_ts", "arrival_seq", "user_id", "event_ts")
    )
    events = first_deliveries(events)
    numbered = sessions(
        events, ["user_id"], ["event_ts", "event_id"], gap_minutes * MICROS_PER_MINUTE, hot_key_rows, materialize_input=True
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("event_ts").alias("session_start"),
        (F.max("event_ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("session_no")


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT event_id, user_id, event_ts,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
  ) WHERE rn = 1
), g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(DISTINCT event_id) AS events
FROM s GROUP BY user_id, session_no
"""


def minute_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event-time minute: views, exact distinct visitors, purchases and revenue, each event once."""
    events = (
        activity(spark, base_dir)
        .filter(F.col("event_ts").isNotNull())
        .select("event_id", "arrival_ts", "arrival_seq", "event_ts", "visitor_id", "amount_cents", normalize_action().alias("act"))
    )
    events = first_deliveries(events)
    money = F.when(F.col("act").isin("purchase", "refund"), F.col("amount_cents"))
    return events.groupBy(minute_start("event_ts").alias("window_start")).agg(
        F.count_if(F.col("act") == "view").alias("views"),
        F.countDistinct("visitor_id").alias("visitors"),
        F.count_if(F.col("act") == "purchase").alias("purchases"),
        F.coalesce(F.sum(money), F.lit(0)).cast("bigint").alias("revenue_cents"),
    )


MINUTE_DASHBOARD_SQL = """
WITH e AS (
  SELECT event_id, event_ts, visitor_id, amount_cents, lower(trim(action)) AS act FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE event_ts IS NOT NULL
  ) WHERE rn = 1
)
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
       count(*) FILTER (WHERE act = 'view') AS views,
       count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE act = 'purchase') AS purchases,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE act IN ('purchase', 'refund')), 0) AS BIGINT) AS revenue_cents
FROM e GROUP BY ALL
"""


def trending_search_terms(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` search terms in 10-minute event-time windows sliding every 5 minutes."""
    searches = activity(spark, base_dir).filter(
        (normalize_action() == "search") & F.col("item_name").isNotNull() & F.col("event_ts").isNotNull()
    )
    counts = (
        searches.select(F.lower(strip_ws("item_name")).alias("term"), window_bounds("event_ts", "10 minutes", "5 minutes").alias("w"))
        .groupBy("w", "term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    top = top_k_per_group(counts, ["w"], [F.desc("searches"), F.asc("term")], k)
    return top.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("rank").cast("int"), "term", "searches"
    )


TRENDING_SEARCH_TERMS_SQL = """
WITH s AS (
  SELECT lower(trim(item_name)) AS term, time_bucket(INTERVAL 5 MINUTE, event_ts) AS b
  FROM activity_log
  WHERE lower(trim(action)) = 'search' AND item_name IS NOT NULL AND event_ts IS NOT NULL
), w AS (
  SELECT term, b AS window_start FROM s
  UNION ALL
  SELECT term, b - INTERVAL 5 MINUTE AS window_start FROM s
), c AS (
  SELECT window_start, term, count(*) AS searches FROM w GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(rank AS INTEGER) AS rank, term, searches
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY searches DESC, term) AS rank FROM c)
WHERE rank <= 3
"""


def top_users_per_hour(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most active users per event-time hour and their share of the hour's events."""
    events = (
        activity(spark, base_dir)
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("event_id", "arrival_ts", "arrival_seq", "user_id", "event_ts")
    )
    events = first_deliveries(events).withColumn("hour_start", hour_start("event_ts"))
    per_user = events.groupBy("hour_start", "user_id").agg(F.count(F.lit(1)).alias("events"))
    per_hour = per_user.groupBy("hour_start").agg(F.sum("events").alias("_total"))
    top = top_k_per_group(per_user, ["hour_start"], [F.desc("events"), F.asc("user_id")], k)
    # One row per hour on the right: small next to the events it summarises.
    return top.join(per_hour, "hour_start").select(
        "hour_start", F.col("rank").cast("int"), "user_id", "events", (F.col("events") / F.col("_total")).alias("share")
    )


TOP_USERS_PER_HOUR_SQL = """
WITH e AS (
  SELECT event_id, user_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
  ) WHERE rn = 1
), u AS (
  SELECT hour_start, user_id, count(*) AS events FROM e GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY events DESC, user_id) AS rank,
         events / sum(events) OVER (PARTITION BY hour_start) AS share
  FROM u
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, user_id, events, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 3
"""


def activity_late_audit(
    spark: SparkSession, base_dir: str, delay_seconds: int = 5, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Per event-time hour: rows, and rows a watermark of ``delay_seconds`` would drop for one-minute windows.

    Rows whose event time is more than a minute ahead of their arrival are
    clock errors and are left out, also from the watermark.
    """
    rows = (
        activity(spark, base_dir)
        .filter(F.col("event_ts").isNotNull())
        .filter(F.unix_micros("event_ts") <= F.unix_micros("arrival_ts") + F.lit(MICROS_PER_MINUTE))
        .select("arrival_ts", "arrival_seq", "event_ts", F.unix_micros("event_ts").alias("ev_us"))
    )
    marked = running_watermark(rows, ["arrival_ts", "arrival_seq"], "ev_us", delay_seconds * MICROS_PER_SECOND, hot_key_rows=hot_key_rows)
    late = late_flag(F.col("ev_us"), MICROS_PER_MINUTE, F.col("wm_before"))
    return marked.groupBy(hour_start("event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    )


ACTIVITY_LATE_AUDIT_SQL = """
WITH r AS (
  SELECT arrival_ts, arrival_seq, event_ts, epoch_us(event_ts) AS ev
  FROM activity_log
  WHERE event_ts IS NOT NULL AND event_ts <= arrival_ts + INTERVAL 1 MINUTE
), w AS (
  SELECT *, max(ev) OVER (ORDER BY arrival_ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm
  FROM r
)
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, count(*) AS rows,
       count(*) FILTER (WHERE (ev - (ev % 60000000) + 59999999) <= wm) AS late_rows
FROM w GROUP BY ALL
"""


def session_purchase_funnel(
    spark: SparkSession, base_dir: str, gap_minutes: int = 30, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Per UTC day of session start: sessions, and how many reached view, then cart, then purchase in order.

    Sessions are split by more than ``gap_minutes`` of event-time silence
    (each event once, its first arrival). A cart counts when a view came
    earlier in the session, a purchase when such a cart came earlier; order
    is event time, then event id. Each step is a running count on the sliced
    scan, keyed by session, so even one endless session of a hot user is
    handled by many tasks.
    """
    events = (
        activity(spark, base_dir)
        .filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("event_id", "arrival_ts", "arrival_seq", "user_id", "event_ts", normalize_action().alias("act"))
    )
    events = first_deliveries(events).drop("arrival_ts", "arrival_seq")
    order = ["event_ts", "event_id"]
    numbered = sessions(events, ["user_id"], order, gap_minutes * MICROS_PER_MINUTE, hot_key_rows, materialize_input=True)
    keys = ["user_id", "session_no"]
    flagged = numbered.withColumn("_is_view", (F.col("act") == "view").cast("int"))
    step1 = keyed_scan(flagged, keys, order, [scan("_views_before", "sum", "_is_view", exclusive=True)], hot_key_rows, True)
    step1 = step1.withColumn(
        "_cart_after_view", ((F.col("act") == "cart") & (F.coalesce(F.col("_views_before"), F.lit(0)) > 0)).cast("int")
    )
    step2 = keyed_scan(step1, keys, order, [scan("_carts_before", "sum", "_cart_after_view", exclusive=True)], hot_key_rows, True)
    step2 = step2.withColumn(
        "_purchase_after_cart", (F.col("act") == "purchase") & (F.coalesce(F.col("_carts_before"), F.lit(0)) > 0)
    )
    per_session = step2.groupBy(*keys).agg(
        F.min("event_ts").alias("start"),
        F.max(F.col("_is_view")).alias("viewed"),
        F.max(F.col("_cart_after_view")).alias("carted"),
        F.max(F.col("_purchase_after_cart").cast("int")).alias("purchased"),
    )
    return per_session.groupBy(utc_day("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("viewed").cast("bigint").alias("viewed"),
        F.sum("carted").cast("bigint").alias("carted"),
        F.sum("purchased").cast("bigint").alias("purchased"),
    )


SESSION_PURCHASE_FUNNEL_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT event_id, user_id, event_ts, lower(trim(action)) AS act,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
  ) WHERE rn = 1
), g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g
), v AS (
  SELECT *, coalesce(sum(CASE WHEN act = 'view' THEN 1 ELSE 0 END) OVER w, 0) AS views_before
  FROM s WINDOW w AS (PARTITION BY user_id, session_no ORDER BY event_ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), c AS (
  SELECT *, CASE WHEN act = 'cart' AND views_before > 0 THEN 1 ELSE 0 END AS cart_after_view FROM v
), p AS (
  SELECT *, coalesce(sum(cart_after_view) OVER w, 0) AS carts_before
  FROM c WINDOW w AS (PARTITION BY user_id, session_no ORDER BY event_ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), per_session AS (
  SELECT user_id, session_no, min(event_ts) AS start,
         max(CASE WHEN act = 'view' THEN 1 ELSE 0 END) AS viewed,
         max(cart_after_view) AS carted,
         max(CASE WHEN act = 'purchase' AND carts_before > 0 THEN 1 ELSE 0 END) AS purchased
  FROM p GROUP BY user_id, session_no
)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, CAST(sum(viewed) AS BIGINT) AS viewed,
       CAST(sum(carted) AS BIGINT) AS carted, CAST(sum(purchased) AS BIGINT) AS purchased
FROM per_session GROUP BY 1
"""


def peak_concurrent_sessions(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per UTC day, the most user sessions open at one instant, and the first instant with that many.

    Sessions end after 30 minutes without an event and are open from their first
    to their last event, both included; one across midnight counts on both days.
    Starts and ends are added up per instant and then in order of time.
    """
    rows = activity(spark, base_dir).select("user_id", "event_ts").dropna().distinct()
    numbered = sessions(rows, ["user_id"], ["event_ts"], 30 * 60 * 1_000_000, hot_key_rows, materialize_input=True)
    spans = numbered.groupBy("user_id", "session_no").agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("end"))
    days = F.sequence(F.to_date("start"), F.to_date("end"))
    daily = spans.select("start", "end", F.explode(days).alias("day"))
    opened = F.unix_micros(F.greatest("start", F.col("day").cast("timestamp")))
    closed = F.unix_micros(F.least("end", F.date_add("day", 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))) + 1
    changes = daily.select("day", F.explode(F.array(F.struct(opened.alias("at"), F.lit(1).alias("n")), F.struct(closed.alias("at"), F.lit(-1).alias("n")))).alias("c"))
    steps = changes.groupBy("day", "c.at").agg(F.sum("c.n").alias("n"))
    open_now = keyed_scan(steps, ["day"], ["at"], [scan("open", "sum", "n")], hot_key_rows, materialize_input=True)
    best = open_now.groupBy("day").agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("m"))
    return best.select("day", F.col("m.open").cast("bigint").alias("peak"), F.timestamp_micros(-F.col("m.before")).alias("peak_at"))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, event_ts AS t FROM activity_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM e
), n AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t) AS no FROM g
), s AS (
  SELECT min(t) AS a, max(t) AS b FROM n GROUP BY user_id, no
), d AS (
  SELECT a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS day FROM s
), c AS (
  SELECT day, greatest(a, day) AS t, 1 AS n FROM d
  UNION ALL SELECT day, least(b + INTERVAL 1 MICROSECOND, day + INTERVAL 1 DAY), -1 FROM d
), o AS (
  SELECT day, t, sum(sum(n)) OVER (PARTITION BY day ORDER BY t) AS open FROM c GROUP BY day, t
)
SELECT CAST(day AS DATE) AS day, CAST(open AS BIGINT) AS peak, t AS peak_at FROM o
QUALIFY row_number() OVER (PARTITION BY day ORDER BY open DESC, t) = 1
"""

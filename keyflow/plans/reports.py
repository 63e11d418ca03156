"""Reports, routing and validation over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parse import json_fields, json_object
from keyflow.functions.text import normalize_action, normalize_term
from keyflow.functions.time import utc_day
from keyflow.operators.distinct import bitmap_count, bitmap_sets
from keyflow.operators.ordered import keyed_scan, scan
from keyflow.operators.relational import distinct_except, distinct_intersect, distinct_union, top_n
from keyflow.operators.routing import first_match_route, write_routes
from keyflow.plans.common import ARRIVAL, activity, first_deliveries
from keyflow.session import materialize, new_output_path

ACTIONS = ["view", "search", "click", "cart", "purchase", "refund"]


def top_devices_by_views(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` device types with the most page views, each event once."""
    views = activity(spark, base_dir).filter(F.col("device").isNotNull() & (normalize_action() == "view"))
    views = first_deliveries(views.select("event_id", *ARRIVAL, "device"))
    counts = views.groupBy("device").agg(F.count(F.lit(1)).alias("views"))
    return top_n(counts, [F.desc("views"), F.asc("device")], n).select(F.col("rank").cast("int"), "device", "views")


TOP_DEVICES_BY_VIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, device) AS INTEGER) AS rank, device, views FROM (
  SELECT device, count(*) AS views FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE device IS NOT NULL AND lower(trim(action)) = 'view'
  ) WHERE rn = 1 GROUP BY device
) QUALIFY rank <= 5
"""


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search rows with a typed term: arrival_seq, event_id, arrival_ts, raw term and normalised term."""
    rows = activity(spark, base_dir).filter((normalize_action() == "search") & F.col("item_name").isNotNull())
    return rows.select("arrival_seq", "arrival_ts", "event_id", F.col("item_name").alias("raw"), normalize_term("item_name").alias("term"))


def search_term_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search row's raw term and its normalised form (NFKC, lower case, collapsed white space)."""
    return search_terms(spark, base_dir).select("arrival_seq", "raw", "term")


def top_search_terms(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most searched normalised terms, each event once; empty terms don't count.

    Terms are counted as typed first, so that each is normalised once.
    """
    rows = activity(spark, base_dir).filter((normalize_action() == "search") & F.col("item_name").isNotNull())
    typed = first_deliveries(rows.select("event_id", *ARRIVAL, "item_name")).groupBy("item_name").agg(F.count("*").alias("n"))
    terms = typed.select(normalize_term("item_name").alias("term"), "n").filter(F.col("term") != "")
    counts = terms.groupBy("term").agg(F.sum("n").alias("searches"))
    return top_n(counts, [F.desc("searches"), F.asc("term")], n).select(F.col("rank").cast("int"), "term", "searches")


def _user_days(spark: SparkSession, base_dir: str, action: str) -> DataFrame:
    rows = activity(spark, base_dir).filter(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & (normalize_action() == action)
    )
    return rows.select("user_id", utc_day("event_ts").alias("day"))


def search_or_purchase_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct user-days with a search or a purchase (set union)."""
    return distinct_union(_user_days(spark, base_dir, "search"), _user_days(spark, base_dir, "purchase"))


def search_and_purchase_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct user-days with both a search and a purchase (set intersection)."""
    return distinct_intersect(_user_days(spark, base_dir, "search"), _user_days(spark, base_dir, "purchase"))


def cart_without_purchase_user_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct user-days with a cart event and no purchase (set difference)."""
    return distinct_except(_user_days(spark, base_dir, "cart"), _user_days(spark, base_dir, "purchase"))


_USER_DAYS = """
  SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM activity_log
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND lower(trim(action)) = '{}'
"""
SEARCH_OR_PURCHASE_USER_DAYS_SQL = _USER_DAYS.format("search") + " UNION " + _USER_DAYS.format("purchase")
SEARCH_AND_PURCHASE_USER_DAYS_SQL = _USER_DAYS.format("search") + " INTERSECT " + _USER_DAYS.format("purchase")
CART_WITHOUT_PURCHASE_USER_DAYS_SQL = _USER_DAYS.format("cart") + " EXCEPT " + _USER_DAYS.format("purchase")


def even_item_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter then map: rows showing an even item id, mapped to (arrival_seq, item_id, item_name)."""
    rows = activity(spark, base_dir).filter(F.col("item_id").isNotNull() & (F.col("item_id") % 2 == 0))
    return rows.select("arrival_seq", "item_id", "item_name")


EVEN_ITEM_NAMES_SQL = """
SELECT arrival_seq, item_id, item_name FROM activity_log WHERE item_id IS NOT NULL AND item_id % 2 = 0
"""


def purchase_refund_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every activity row with its route: 'purchase', 'refund' or null (reaches no output)."""
    act = normalize_action()
    route = first_match_route([("purchase", act == "purchase"), ("refund", act == "refund")])
    return activity(spark, base_dir).select("arrival_seq", route.alias("route"))


def purchase_refund_routes(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """One pass sends purchases and refunds to their own outputs; other rows reach none.

    Writes ``target/routes/route=purchase`` and ``target/routes/route=refund``
    and an empty ``target/main``, and returns what the routes hold.
    """
    target = target or new_output_path(spark, "purchase_refund_routes")
    write_routes(purchase_refund_route(spark, base_dir), "route", target)
    return spark.read.parquet(f"{target}/routes").select("arrival_seq", "route")


PURCHASE_REFUND_ROUTES_SQL = """
SELECT arrival_seq, lower(trim(action)) AS route FROM activity_log WHERE lower(trim(action)) IN ('purchase', 'refund')
"""


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule of an activity row, null when the row is valid."""
    ahead = F.unix_micros("event_ts") > F.unix_micros("arrival_ts") + F.lit(60_000_000)
    bad_props = F.col("props").isNotNull() & json_object("props").isNull()
    reason = (
        F.when(F.col("event_ts").isNull(), F.lit("no_event_ts"))
        .when(ahead, F.lit("clock_ahead"))
        .when(~normalize_action().isin(*ACTIONS), F.lit("bad_action"))
        .when(bad_props, F.lit("bad_props"))
    )
    return df.withColumn("reason", reason)


def activity_validate_quarantine(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Validate rows; write clean rows (action normalised) and quarantined rows with their reason.

    One pass writes ``target/outcome=clean`` and ``target/outcome=quarantine``;
    the result lists every row with ``valid`` and ``reason``, read from what was written.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    target = target or new_output_path(spark, "activity_validate_quarantine")
    checked = validation_reason(activity(spark, base_dir))
    valid = F.col("reason").isNull()
    out = checked.withColumn("action", F.when(valid, normalize_action()).otherwise(F.col("action"))).withColumn(
        "outcome", F.when(valid, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    out.write.partitionBy("outcome").parquet(target)
    written = spark.read.parquet(target)
    return written.select("arrival_seq", F.col("reason").isNull().alias("valid"), "reason")


ACTIVITY_VALIDATE_QUARANTINE_SQL = r"""
SELECT arrival_seq, reason IS NULL AS valid, reason FROM (
  SELECT arrival_seq,
         CASE WHEN event_ts IS NULL THEN 'no_event_ts'
              WHEN event_ts > arrival_ts + INTERVAL 1 MINUTE THEN 'clock_ahead'
              WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g'))
                   NOT IN ('view', 'search', 'click', 'cart', 'purchase', 'refund') THEN 'bad_action'
              WHEN props IS NOT NULL AND NOT CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END
                   THEN 'bad_props'
         END AS reason
  FROM activity_log
)
"""


def props_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per top-level field of each row's JSON properties; none for missing or broken JSON.

    A string field gives its text, any other value its JSON text as written but
    for white space, JSON null a null. A repeated field name keeps its last
    occurrence.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = activity(spark, base_dir).where("props IS NOT NULL")
    fields = json_fields(F.when(json_object("props").isNotNull(), F.col("props")))
    return rows.select("arrival_seq", F.explode(fields).alias("prop_key", "prop_value"))


def median_purchase_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median purchase amount per user, with the number of purchases (each event once).

    Amounts are first counted per (user, amount); a sliced running count over
    those distinct amounts finds the middle one or two, so no user's values
    are ever gathered in one task.
    """
    rows = activity(spark, base_dir).filter(
        F.col("user_id").isNotNull() & F.col("amount_cents").isNotNull() & (normalize_action() == "purchase")
    )
    rows = first_deliveries(rows.select("event_id", *ARRIVAL, "user_id", "amount_cents"))
    hist = materialize(rows.groupBy("user_id", "amount_cents").agg(F.count(F.lit(1)).alias("cnt")))
    totals = hist.groupBy("user_id").agg(F.sum("cnt").alias("n"))
    cum = keyed_scan(hist, ["user_id"], ["amount_cents"], [scan("cum", "sum", "cnt")])
    cum = cum.join(totals, "user_id")
    lo_pos = F.expr("(n + 1) div 2")
    hi_pos = F.expr("n div 2 + 1")

    def covers(pos):
        return (F.col("cum") - F.col("cnt") < pos) & (pos <= F.col("cum"))

    return cum.groupBy("user_id").agg(
        F.max("n").alias("purchases"),
        ((F.max(F.when(covers(lo_pos), F.col("amount_cents"))) + F.max(F.when(covers(hi_pos), F.col("amount_cents")))) / 2.0).alias(
            "median_cents"
        ),
    )


MEDIAN_PURCHASE_PER_USER_SQL = """
SELECT user_id, count(*) AS purchases, CAST(median(amount_cents) AS DOUBLE) AS median_cents FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
  FROM activity_log WHERE user_id IS NOT NULL AND amount_cents IS NOT NULL AND lower(trim(action)) = 'purchase'
) WHERE rn = 1 GROUP BY user_id
"""


def distinct_items_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct items shown per UTC day, from mergeable bitmap sets of the dense item ids."""
    rows = activity(spark, base_dir).filter(F.col("event_ts").isNotNull() & F.col("item_id").isNotNull())
    sets = bitmap_sets(rows.select(utc_day("event_ts").alias("day"), F.col("item_id").cast("bigint").alias("item_id")), ["day"], "item_id")
    return bitmap_count(sets, ["day"]).withColumnRenamed("distinct_count", "items")


DISTINCT_ITEMS_PER_DAY_SQL = """
SELECT CAST(event_ts AS DATE) AS day, count(DISTINCT item_id) AS items FROM activity_log
WHERE event_ts IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
"""

"""Joins of the activity log to the product catalogue and the versioned user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.functions.time import utc_day
from keyflow.operators.joins import asof_join, checked_broadcast, latest_versions, preload_join
from keyflow.operators.ordered import HOT_KEY_ROWS
from keyflow.operators.relational import top_n
from keyflow.plans.common import ARRIVAL, activity, first_deliveries
from keyflow.session import new_output_path
from keyflow.sources.tables import read_table

# Tie-break order among profile versions sharing updated_at (false before true, nulls lowest).
VERSION_TIEBREAK = ["deleted", "province", "city", "member_level", "user_name"]


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products")


# Profile columns the jobs use; exact repeats need no removal, since picking a maximum ignores them.
PROFILE_COLUMNS = ["user_id", "updated_at", *VERSION_TIEBREAK]


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile versions (the columns the jobs use)."""
    return read_table(spark, base_dir, "user_profiles").select(*PROFILE_COLUMNS)


def latest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest profile version (greatest updated_at, then the tie-break order)."""
    return latest_versions(profiles(spark, base_dir), ["user_id"], ["updated_at", *VERSION_TIEBREAK])


def product_enrich_preload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every activity row with its product's name, category and price from the fully loaded catalogue."""
    facts = activity(spark, base_dir).select("arrival_seq", "item_id")
    dim = products(spark, base_dir).select("product_id", "product_name", "category", "price_cents")
    joined = preload_join(facts, dim, "item_id", "product_id")
    return joined.select("arrival_seq", "item_id", "product_name", "category", "price_cents")


PRODUCT_ENRICH_PRELOAD_SQL = """
SELECT a.arrival_seq, a.item_id, p.product_name, p.category, p.price_cents
FROM activity_log a LEFT JOIN products p ON a.item_id = p.product_id
"""


def category_refund_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, refunds and refund rate per product category, each event once.

    Counts are taken per item first, so only one row per item meets the catalogue.
    """
    act = normalize_action()
    rows = activity(spark, base_dir).filter(act.isin("purchase", "refund") & F.col("item_id").isNotNull())
    rows = first_deliveries(rows.select("event_id", *ARRIVAL, "item_id", act.alias("act")))
    per_item = rows.groupBy("item_id").agg(
        F.count_if(F.col("act") == "purchase").alias("p"), F.count_if(F.col("act") == "refund").alias("r")
    )
    dim = products(spark, base_dir).filter(F.col("category").isNotNull()).select("product_id", "category")
    joined = per_item.join(checked_broadcast(dim), F.col("item_id") == F.col("product_id"), "inner")
    out = joined.groupBy("category").agg(F.sum("p").alias("purchases"), F.sum("r").alias("refunds"))
    rate = F.when(F.col("purchases") == 0, F.lit(None).cast("double")).otherwise(F.col("refunds") / F.col("purchases"))
    return out.select("category", "purchases", "refunds", rate.alias("refund_rate"))


CATEGORY_REFUND_RATE_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT *, lower(trim(action)) AS act,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE lower(trim(action)) IN ('purchase', 'refund') AND item_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT p.category, count(*) FILTER (WHERE act = 'purchase') AS purchases, count(*) FILTER (WHERE act = 'refund') AS refunds,
       CASE WHEN count(*) FILTER (WHERE act = 'purchase') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE act = 'refund') / count(*) FILTER (WHERE act = 'purchase') END AS refund_rate
FROM e JOIN products p ON e.item_id = p.product_id WHERE p.category IS NOT NULL GROUP BY p.category
"""

# DuckDB form of latest_profiles.
LATEST_PROFILE_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, deleted DESC,
             province DESC NULLS LAST, city DESC NULLS LAST, member_level DESC NULLS LAST, user_name DESC NULLS LAST) AS vrn
    FROM (SELECT DISTINCT * FROM user_profiles)
  ) WHERE vrn = 1
"""


def top_provinces_by_orders(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` provinces with most purchase orders, by each buyer's latest profile province.

    Orders are counted per user before the join, so the hot user meets the
    profile table as a single row.
    """
    rows = activity(spark, base_dir).filter(F.col("user_id").isNotNull() & (normalize_action() == "purchase"))
    per_user = first_deliveries(rows.select("event_id", *ARRIVAL, "user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    prof = latest_profiles(spark, base_dir).filter(F.col("province").isNotNull()).select("user_id", "province")
    per_province = per_user.join(prof, "user_id").groupBy("province").agg(F.sum("orders").alias("orders"))
    return top_n(per_province, [F.desc("orders"), F.asc("province")], n).select(F.col("rank").cast("int"), "province", "orders")


TOP_PROVINCES_BY_ORDERS_SQL = f"""
WITH o AS (
  SELECT user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE user_id IS NOT NULL AND lower(trim(action)) = 'purchase'
  ) WHERE rn = 1
), p AS ({LATEST_PROFILE_SQL})
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank, province, orders FROM (
  SELECT p.province, CAST(count(*) AS BIGINT) AS orders FROM o JOIN p USING (user_id)
  WHERE p.province IS NOT NULL GROUP BY p.province
) QUALIFY rank <= 10
"""


def daily_revenue_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net revenue and purchase count per province of the buyer's latest profile.

    Money is summed per (user, day) first; buyers with no profile or no
    province form the null province.
    """
    act = normalize_action()
    rows = activity(spark, base_dir).filter(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("amount_cents").isNotNull()
        & act.isin("purchase", "refund")
    )
    rows = first_deliveries(rows.select("event_id", *ARRIVAL, "user_id", "event_ts", "amount_cents", act.alias("act")))
    per_user_day = rows.groupBy("user_id", utc_day("event_ts").alias("day")).agg(
        F.sum("amount_cents").alias("net"), F.count_if(F.col("act") == "purchase").alias("orders")
    )
    prof = latest_profiles(spark, base_dir).select("user_id", "province")
    joined = per_user_day.join(prof, "user_id", "left")
    return joined.groupBy("day", "province").agg(
        F.sum("net").cast("bigint").alias("net_cents"), F.sum("orders").cast("bigint").alias("orders")
    )


DAILY_REVENUE_BY_PROVINCE_SQL = f"""
WITH e AS (
  SELECT * FROM (
    SELECT *, lower(trim(action)) AS act,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
    FROM activity_log WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND amount_cents IS NOT NULL
      AND lower(trim(action)) IN ('purchase', 'refund')
  ) WHERE rn = 1
), p AS ({LATEST_PROFILE_SQL})
SELECT CAST(e.event_ts AS DATE) AS day, p.province, CAST(sum(e.amount_cents) AS BIGINT) AS net_cents,
       CAST(count(*) FILTER (WHERE e.act = 'purchase') AS BIGINT) AS orders
FROM e LEFT JOIN p USING (user_id) GROUP BY ALL
"""


def purchase_profile_asof(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each purchase with the buyer's profile version in effect at its arrival."""
    purchases = activity(spark, base_dir).filter(F.col("user_id").isNotNull() & (normalize_action() == "purchase"))
    purchases = purchases.select("user_id", "arrival_ts", "arrival_seq")
    return profile_at_arrival(purchases, profiles(spark, base_dir), hot_key_rows)


def profile_at_arrival(purchases: DataFrame, versions: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(arrival_seq, user_id, matched, province, city, member_level) of the version in effect at each arrival."""
    joined = asof_join(
        purchases,
        versions,
        ["user_id"],
        "arrival_ts",
        "updated_at",
        [*VERSION_TIEBREAK],
        "arrival_seq",
        hot_key_rows,
    )
    matched = F.coalesce(F.col("version").isNotNull() & ~F.col("version.deleted"), F.lit(False))
    return joined.select(
        "arrival_seq",
        "user_id",
        matched.alias("matched"),
        F.when(matched, F.col("version.province")).alias("province"),
        F.when(matched, F.col("version.city")).alias("city"),
        F.when(matched, F.col("version.member_level")).alias("member_level"),
    )


PURCHASE_PROFILE_ASOF_SQL = """
WITH pur AS (
  SELECT arrival_seq, user_id, arrival_ts FROM activity_log
  WHERE user_id IS NOT NULL AND lower(trim(action)) = 'purchase'
), v AS (
  SELECT p.arrival_seq, u.*,
         row_number() OVER (PARTITION BY p.arrival_seq ORDER BY u.updated_at DESC, u.deleted DESC,
             u.province DESC NULLS LAST, u.city DESC NULLS LAST, u.member_level DESC NULLS LAST, u.user_name DESC NULLS LAST) AS k
  FROM pur p JOIN (SELECT DISTINCT * FROM user_profiles) u ON u.user_id = p.user_id AND u.updated_at <= p.arrival_ts
)
SELECT pur.arrival_seq, pur.user_id, coalesce(NOT v.deleted, false) AS matched,
       CASE WHEN NOT v.deleted THEN v.province END AS province,
       CASE WHEN NOT v.deleted THEN v.city END AS city,
       CASE WHEN NOT v.deleted THEN v.member_level END AS member_level
FROM pur LEFT JOIN (SELECT * FROM v WHERE k = 1) v ON v.arrival_seq = pur.arrival_seq
"""


def current_profiles(versions: DataFrame) -> DataFrame:
    """Current-state users from version rows: latest version per user, minus users deleted there."""
    latest = latest_versions(versions.select(*PROFILE_COLUMNS), ["user_id"], ["updated_at", *VERSION_TIEBREAK])
    return latest.filter(~F.col("deleted")).select("user_id", "user_name", "province", "city", "member_level", "updated_at")


def upsert_profiles(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of version rows into the stored version state (latest version per user, tombstones kept).

    Keeping the deleting version as a tombstone makes the merge order-free:
    applying batches in any order, or twice, gives the same state, and an
    older version never overwrites a newer one.
    """
    rows = batch.select(*PROFILE_COLUMNS)
    rows = rows if state is None else state.select(*PROFILE_COLUMNS).unionByName(rows)
    return latest_versions(rows, ["user_id"], ["updated_at", *VERSION_TIEBREAK])


def profile_current_upsert(spark: SparkSession, base_dir: str, batches: int = 3, target: str | None = None) -> DataFrame:
    """Apply the profile rows in ``batches`` hash-split batches, newest batch first, to a stored user table.

    Each merge writes a new snapshot of the version state (keyed by user_id)
    under ``target``, a new folder; the returned table is the final snapshot
    without deleted users.
    """
    target = target or new_output_path(spark, "profile_current_upsert")
    rows = read_table(spark, base_dir, "user_profiles")
    state_path = None
    for i in reversed(range(batches)):
        batch = rows.filter(F.pmod(F.xxhash64("user_id", "updated_at"), F.lit(batches)) == i)
        state = upsert_profiles(spark.read.parquet(state_path) if state_path else None, batch)
        next_path = f"{target}/snapshot={batches - i}"
        state.repartition("user_id").write.parquet(next_path)
        state_path = next_path
    final = spark.read.parquet(state_path)
    return final.filter(~F.col("deleted")).select("user_id", "user_name", "province", "city", "member_level", "updated_at")


PROFILE_CURRENT_UPSERT_SQL = f"""
SELECT user_id, user_name, province, city, member_level, updated_at FROM ({LATEST_PROFILE_SQL}) WHERE NOT deleted
"""

"""The activity stream loaded into one clean, enriched fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.functions.time import utc_day
from keyflow.operators.joins import preload_join
from keyflow.plans.activity_streams import new_events_run
from keyflow.plans.dimensions import latest_profiles, products
from keyflow.plans.reports import ACTIONS
from keyflow.session import materialize
from keyflow.streaming.sinks import read_batches, write_batch


def activity_fact_load(spark: SparkSession, base_dir: str, slices: int = 0) -> DataFrame:
    """Each event once, with its product's category and its user's province, in the partition of its own day.

    Events without a time, more than a minute ahead of their arrival or with an
    unknown action go to a quarantine table beside the facts. Both dimensions are
    read once, when the load starts.
    """
    categories = materialize(products(spark, base_dir).groupBy("product_id").agg(F.max("category").alias("category")))
    provinces = materialize(latest_profiles(spark, base_dir).select(F.col("user_id").alias("of_user"), "province"))

    def on_new(rows: DataFrame, batch_id: int, out: str) -> None:
        ahead = F.unix_micros("event_ts") > F.unix_micros("arrival_ts") + 60_000_000
        fit = F.coalesce(~ahead & normalize_action().isin(*ACTIONS), F.lit(False))
        write_batch(rows.where(~fit), f"{out}/quarantine", batch_id)
        facts = rows.where(fit).select(
            "event_id", utc_day("event_ts").alias("day"), "user_id", normalize_action().alias("action"), "item_id", "amount_cents"
        )
        facts = preload_join(preload_join(facts, categories, "item_id", "product_id"), provinces, "user_id", "of_user")
        write_batch(facts.select("event_id", "day", "user_id", "action", "category", "province", "amount_cents"), f"{out}/facts", batch_id, ["day"])

    out = new_events_run(spark, base_dir, "activity_fact_load", on_new, None, None, slices)
    facts = read_batches(spark, f"{out}/facts")
    return facts.select("event_id", F.col("day").cast("date").alias("day"), "user_id", "action", "category", "province", "amount_cents")


ACTIVITY_FACT_LOAD_SQL = """
WITH f AS (
  SELECT *, lower(trim(action)) AS act FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn FROM activity_log
  ) WHERE rn = 1
), u AS (
  SELECT user_id, province FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, deleted DESC NULLS LAST, province DESC NULLS LAST) = 1
), p AS (
  SELECT product_id, max(category) AS category FROM products GROUP BY 1
)
SELECT event_id, CAST(event_ts AS DATE) AS day, f.user_id, act AS action, category, province, amount_cents
FROM f LEFT JOIN u ON f.user_id = u.user_id LEFT JOIN p ON item_id = product_id
WHERE event_ts <= arrival_ts + INTERVAL 1 MINUTE AND act IN ('view', 'search', 'click', 'cart', 'purchase', 'refund')
"""

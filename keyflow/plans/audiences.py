"""Reports from small stored summaries that later rows can be added to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.functions.time import utc_day
from keyflow.operators.joins import preload_join
from keyflow.plans.common import ARRIVAL, activity, first_deliveries
from keyflow.plans.dimensions import products
from keyflow.session import new_run_dir
from keyflow.streaming.sinks import read_batches, write_batch

#: Size of a quantile sketch; ranks are then off by less than half a percent.
SKETCH_SIZE = 1000


def _categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return products(spark, base_dir).groupBy("product_id").agg(F.max("category").alias("category"))


def amount_summaries(purchases: DataFrame) -> DataFrame:
    """One quantile sketch of the amounts for every category and day."""
    return purchases.groupBy("category", "day").agg(F.count("*").alias("purchases"), F.kll_sketch_agg_bigint("amount_cents", SKETCH_SIZE).alias("sketch"))


def purchase_amount_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and extreme purchase amounts of each category, per day and (day null) for all days.

    The summaries of the days are stored; all days together are merged from them,
    so old purchases are never read again.
    """
    firsts = first_deliveries(activity(spark, base_dir).select("event_id", *ARRIVAL, "event_ts", "action", "item_id", "amount_cents"))
    bought = firsts.where((normalize_action() == "purchase") & F.col("event_ts").isNotNull() & F.col("amount_cents").isNotNull())
    bought = preload_join(bought.select(utc_day("event_ts").alias("day"), "item_id", "amount_cents"), _categories(spark, base_dir), "item_id", "product_id")
    store = new_run_dir(spark, "purchase_amounts")
    write_batch(amount_summaries(bought), store, 0)
    days = read_batches(spark, store).select("category", "day", "purchases", "sketch")
    total = days.groupBy("category").agg(F.sum("purchases").alias("purchases"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    rows = days.unionByName(total.withColumn("day", F.lit(None).cast("date")))
    at = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(f"p{round(q * 100)}_cents") for q in (0.5, 0.9, 0.99)]
    return rows.select("category", "day", "purchases", *at)


def add_visitors(spark: SparkSession, store: str, rows: DataFrame, portion: int) -> None:
    """Add the visitors of ``rows (category, visitor_id)`` to the stored sets; a portion that is added again replaces itself."""
    new = rows.distinct()
    if portion:
        new = new.join(read_batches(spark, store).where(F.col("batch_id") < portion), ["category", "visitor_id"], "left_anti")
    write_batch(new.repartition("category", "visitor_id").sortWithinPartitions("category", "visitor_id"), store, portion)


def category_audience_overlap(spark: SparkSession, base_dir: str, portions: int = 1) -> DataFrame:
    """How many visitors each two product categories share, exactly, from stored sets of visitors.

    The sets are sorted ids, each stored once. Visitors with the same categories are
    counted together before pairs are made, so pairs follow the combinations of
    categories that occur, not the visitors.
    """
    seen = activity(spark, base_dir).where("visitor_id IS NOT NULL").select("visitor_id", "item_id")
    seen = preload_join(seen, _categories(spark, base_dir), "item_id", "product_id").where("category IS NOT NULL").select("category", "visitor_id")
    store = new_run_dir(spark, "category_audiences")
    for portion in range(portions):
        add_visitors(spark, store, seen.where(F.pmod(F.xxhash64("visitor_id", "category"), F.lit(portions)) == portion), portion)
    sets = read_batches(spark, store)
    combinations = sets.groupBy("visitor_id").agg(F.array_sort(F.collect_set("category")).alias("all")).groupBy("all").agg(F.count("*").alias("n"))
    first = combinations.select("all", "n", F.explode("all").alias("category_a"))
    pairs = first.select("category_a", "n", F.explode("all").alias("category_b")).where("category_a < category_b")
    shared = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("shared"))
    sizes = sets.groupBy("category").agg(F.count("*").alias("size"))
    for side in "ab":
        shared = shared.join(sizes.withColumnsRenamed({"category": f"category_{side}", "size": f"visitors_{side}"}), f"category_{side}")
    return shared.select("category_a", "category_b", "visitors_a", "visitors_b", "shared")


CATEGORY_AUDIENCE_OVERLAP_SQL = """
WITH s AS (
  SELECT DISTINCT category, visitor_id FROM activity_log JOIN products ON item_id = product_id WHERE visitor_id IS NOT NULL AND category IS NOT NULL
), n AS (
  SELECT category, count(*) AS size FROM s GROUP BY 1
)
SELECT a.category AS category_a, b.category AS category_b, any_value(na.size) AS visitors_a, any_value(nb.size) AS visitors_b, count(*) AS shared
FROM s a JOIN s b ON a.visitor_id = b.visitor_id AND a.category < b.category JOIN n na ON na.category = a.category JOIN n nb ON nb.category = b.category
GROUP BY 1, 2
"""

"""A live board of the items bought most, published as a changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import normalize_action
from keyflow.functions.time import hour_start
from keyflow.operators.relational import top_k_per_group
from keyflow.plans.activity_streams import new_events_run
from keyflow.streaming.carry import carried
from keyflow.streaming.keyed import BoardChanges, state_on_disk
from keyflow.streaming.runner import run_until_caught_up
from keyflow.streaming.sinks import write_batch

COUNTS = "hour timestamp, item bigint, n bigint"
CHANGED = "at timestamp, item bigint, score bigint"
#: Batch number under which the hours still open at the end of the input are written.
LAST_BATCH = 1 << 30


def changed_items(counts: DataFrame, size: int) -> DataFrame:
    """For each hour the ``size`` best of the items bought in it, by all purchases so far.

    ``counts`` has purchases per item and hour; those of earlier hours that were
    already reported have no hour. An item that wasn't bought in an hour keeps its
    place on the board or loses it to these.
    """
    so_far = Window.partitionBy("item").orderBy(F.col("hour").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select(F.col("hour").alias("at"), "item", F.sum("n").over(so_far).alias("score")).where("at IS NOT NULL")
    return top_k_per_group(running, ["at"], [F.desc("score"), F.asc("item")], size).select("at", "item", "score")


def bestseller_changelog(spark: SparkSession, base_dir: str, size: int = 10, slices: int = 0) -> DataFrame:
    """After each hour of arrival, the entries that the board of the ``size`` bestsellers loses and gains.

    Purchases are counted per hour; an hour is reported once the stream has passed
    it. The changes come from a second stream, whose state is the board as last
    sent, and are appended to a table that is never rewritten.
    """

    def on_new(rows: DataFrame, batch_id: int, out: str, newest) -> None:
        bought = rows.where(F.col("item_id").isNotNull() & (normalize_action() == "purchase"))
        new = bought.select(hour_start("arrival_ts").alias("hour"), F.col("item_id").cast("bigint").alias("item"), F.lit(1).cast("bigint").alias("n"))
        counts = new.union(carried(spark, f"{out}_counts", batch_id, COUNTS)).groupBy("hour", "item").agg(F.sum("n").alias("n")).persist()
        try:
            still_open = F.coalesce(F.col("hour") >= hour_start(F.lit(newest)), F.lit(False))
            write_batch(changed_items(counts.where(~still_open), size), out, batch_id)
            reported = counts.where(~still_open).groupBy("item").agg(F.sum("n").alias("n")).select(F.lit(None).cast("timestamp").alias("hour"), "item", "n")
            write_batch(reported.union(counts.where(still_open)), f"{out}_counts", batch_id)
        finally:
            counts.unpersist()

    out = new_events_run(spark, base_dir, "bestseller_changelog", on_new, None, None, slices, with_newest=True)

    def publish() -> None:
        changed = spark.readStream.schema(CHANGED).parquet(out).select("at", "item", "score", F.lit("board").alias("board")).groupBy("board")
        changes = changed.transformWithStateInPandas(BoardChanges(size), "at timestamp, is_add boolean, rank int, item int, score bigint", "append", "none")
        run_until_caught_up(changes.writeStream.format("parquet").option("path", f"{out}_changes").option("checkpointLocation", f"{out}_published"))

    with state_on_disk(spark):
        publish()
        write_batch(changed_items(carried(spark, f"{out}_counts", LAST_BATCH, COUNTS), size), out, LAST_BATCH)
        publish()
    changes = spark.read.schema("at timestamp, is_add boolean, rank int, item int, score bigint").parquet(f"{out}_changes")
    return changes.select(F.col("at").alias("hour_start"), "is_add", "rank", F.col("item").alias("item_id"), F.col("score").alias("purchases"))


BESTSELLER_CHANGELOG_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL 1 HOUR, arrival_ts) AS h, item_id FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn FROM activity_log
  ) WHERE rn = 1 AND item_id IS NOT NULL AND lower(trim(action)) = 'purchase'
), hours AS (
  SELECT h, lead(h) OVER (ORDER BY h) AS next_h FROM (SELECT DISTINCT h FROM f)
), b AS (
  SELECT hours.h, next_h, item_id, count(*) AS purchases FROM hours JOIN f ON f.h <= hours.h GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY purchases DESC, item_id) AS INT) AS rank FROM b QUALIFY rank <= 10
), e AS (
  SELECT h, true AS is_add, rank, item_id, purchases FROM r
  UNION ALL SELECT next_h, false, rank, item_id, purchases FROM r WHERE next_h IS NOT NULL
)
SELECT h AS hour_start, bool_and(is_add) AS is_add, rank, item_id, purchases FROM e GROUP BY h, rank, item_id, purchases HAVING count(*) = 1
"""

"""The history of users, kept up from the change rows of the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.session import new_run_dir
from keyflow.sources.tables import read_table
from keyflow.streaming.sinks import newest_groups, read_batches, write_batch

STATE = ["deleted", "province", "city", "member_level"]


def user_states(versions: DataFrame) -> DataFrame:
    """Runs of equal versions of each user, deleted ones included; of versions with one time the greatest counts."""
    by_time = Window.partitionBy("user_id").orderBy("updated_at")
    one = versions.groupBy("user_id", "updated_at").agg(F.max(F.struct(*STATE)).alias("state"))
    before = F.lag("state").over(by_time)
    starts = one.withColumn("same", F.lag("updated_at").over(by_time).isNotNull() & F.col("state").eqNullSafe(before)).where("NOT same")
    return starts.select("user_id", "state.*", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to"))


def add_changes(spark: SparkSession, store: str, changes: DataFrame, batch_id: int) -> None:
    """Bring the stored history up to date with some changes, in whatever order they arrive.

    Only users with changes are worked out anew, from all their versions, as a late
    change may split a stored state. A batch that runs again replaces itself.
    """
    write_batch(changes, f"{store}/versions", batch_id)
    users = changes.select("user_id").distinct()
    versions = read_batches(spark, f"{store}/versions").where(F.col("batch_id") <= batch_id)
    write_batch(user_states(versions.join(users, "user_id", "left_semi")), f"{store}/states", batch_id)


def profile_history(spark: SparkSession, base_dir: str, portions: int = 1) -> DataFrame:
    """Every state that a user was in, with the time it began and ended (null: it holds); no rows while deleted."""
    changes = read_table(spark, base_dir, "user_profiles").select("user_id", "updated_at", *STATE)
    store = new_run_dir(spark, "profile_history")
    for portion in range(portions):
        add_changes(spark, store, changes.where(F.pmod(F.xxhash64("updated_at", "city"), F.lit(portions)) == portion), portion)
    states = newest_groups(read_batches(spark, f"{store}/states"), "user_id")
    return states.where("NOT deleted").select("user_id", "province", "city", "member_level", "valid_from", "valid_to")


PROFILE_HISTORY_SQL = """
WITH v AS (
  SELECT user_id, updated_at, deleted, province, city, member_level FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY user_id, updated_at
    ORDER BY deleted DESC, province DESC NULLS LAST, city DESC NULLS LAST, member_level DESC NULLS LAST) = 1
), s AS (
  SELECT *, lag(updated_at) OVER w IS NULL OR lag(deleted) OVER w IS DISTINCT FROM deleted OR lag(province) OVER w IS DISTINCT FROM province
    OR lag(city) OVER w IS DISTINCT FROM city OR lag(member_level) OVER w IS DISTINCT FROM member_level AS starts
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)
), h AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to FROM s WHERE starts
)
SELECT user_id, province, city, member_level, updated_at AS valid_from, valid_to FROM h WHERE NOT deleted
"""

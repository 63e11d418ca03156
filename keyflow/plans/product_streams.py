"""Streaming job over the product catalogue: a parity split joined back on name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import stream_inner_join
from keyflow.operators.routing import labels, select_branch
from keyflow.streaming.runner import replay_table, run_dirs


def even_odd_name_join(
    spark: SparkSession, base_dir: str, slices: int = 0, delay: str | None = None, within_seconds: int | None = None
) -> DataFrame:
    """Split the product stream by id parity and inner-join the branches on name (add-only changelog).

    Every row carries its branch labels; each branch is selected by label and
    the two are joined as streams, so each pair appears once whichever side
    arrives first. ``delay`` and ``within_seconds`` bound the join state by
    listing time for long-running use; by default it is unbounded.
    """
    landing, ckpt, out = run_dirs(spark, "even_odd_name_join")

    def build(stream: DataFrame):
        parity = F.pmod("product_id", F.lit(2))
        labelled = stream.withColumn("branch", labels([("even", parity == 0), ("odd", parity == 1)]))
        even = select_branch(labelled, "branch", "even").select(
            F.col("product_id").alias("even_id"), F.col("product_name").alias("even_name"), F.col("listed_at").alias("even_listed")
        )
        odd = select_branch(labelled, "branch", "odd").select(
            F.col("product_id").alias("odd_id"), F.col("product_name").alias("odd_name"), F.col("listed_at").alias("odd_listed")
        )
        pairs = stream_inner_join(even, odd, "even_name", "odd_name", "even_listed", "odd_listed", delay, within_seconds)
        pairs = pairs.select("even_id", "even_name", "odd_id", "odd_name", F.lit(True).alias("is_add"))
        return pairs.writeStream.format("parquet").option("path", out).outputMode("append")

    replay_table(spark, base_dir, "products", "product_id", landing, ckpt, build, slices=slices)
    return spark.read.parquet(out).select("even_id", "even_name", "odd_id", "odd_name", "is_add")


EVEN_ODD_NAME_JOIN_SQL = """
SELECT e.product_id AS even_id, e.product_name AS even_name, o.product_id AS odd_id, o.product_name AS odd_name, true AS is_add
FROM products e JOIN products o ON e.product_name = o.product_name
WHERE e.product_id % 2 = 0 AND o.product_id % 2 = 1
"""

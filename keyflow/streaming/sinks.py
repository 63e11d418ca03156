"""Per-batch sinks that are safe to replay: each micro-batch owns a folder named by its batch id.

If a batch is run again after a failure, it overwrites its own folder, so
the output holds every batch exactly once. Readers take the union of the
batch folders (or, for updated aggregates, the newest value per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch folders under ``root`` as one table (with a ``batch_id`` column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", root).parquet(f"{root}/batch_id=*")


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Current result of an update-mode aggregate: each key's row from the newest batch that emitted it."""
    rows = read_batches(spark, root)
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in rows.columns if c not in keys and c != "batch_id"]))
    latest = rows.groupBy(*keys).agg(newest.alias("_kf_n"))
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return latest.select(*keys, *[F.col("_kf_n")[c].alias(c) for c in cols])



def newest_groups(rows: DataFrame, key: str) -> DataFrame:
    """For jobs that write a key's rows anew whenever one changes: those of the last batch that wrote the key."""
    last = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [key, "batch_id"]).drop("batch_id")

"""Exactly-once loading against a store of keys already loaded, as a foreachBatch step.

Each micro-batch keeps the first arrival of every key in the batch, drops keys
the store already holds, hands the new rows to ``on_new`` and adds their keys to
the store. Batches must follow the order of arrival for the first arrival to win.

The store keeps keys in hash buckets, and a batch reads only the buckets that its
own keys fall into. Keys lie in one segment for each batch; every ``FAN``
segments are merged into one of the next level, so a batch reads a number of
segments that grows with the logarithm of the batches before it. Segments are
named by the run (one per checkpoint) and the batches they cover: a batch run
again after a failure replaces its own keys and sees the same store, and a later
run sees everything loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordered import first_rows

#: Hash buckets of a new store. A bucket's keys should fit a few files.
BUCKETS = 32
#: Segments merged into one of the next level.
FAN = 16


def _names(spark: SparkSession, path: str) -> list[str]:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(where)] if files.exists(where) else []


def cover(batches: int) -> list[tuple[int, int]]:
    """The fewest whole segments ``(level, number)`` that hold the first ``batches`` batches."""
    out, done, level = [], 0, 0
    while FAN ** (level + 1) <= batches:
        level += 1
    for level in range(level, -1, -1):
        size = FAN**level
        while done + size <= batches:
            out.append((level, done // size))
            done += size
    return out


class KeyStore:
    """Keys in hash buckets under ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: str = "event_id"):
        self.spark, self.root, self.key = spark, root, key
        made = [int(n.split("=")[1]) for n in _names(spark, root) if n.startswith("buckets=")]
        self.buckets = made[0] if made else BUCKETS
        self.path = f"{root}/buckets={self.buckets}"

    def bucketed(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def segment(self, run_id: str, level: int, number: int) -> str:
        return f"{self.path}/run_id={run_id}/level={level}/segment={number}"

    def write(self, keys: DataFrame, run_id: str, level: int, number: int) -> None:
        rows = self.bucketed(keys.select(self.key)).repartition("bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(self.segment(run_id, level, number))

    def read(self, segments: list[str], buckets: list[int] | None = None) -> DataFrame:
        """The keys of some segments; only the files of ``buckets`` are read."""
        schema, out = f"{self.key} string, bucket int", None
        for segment in segments:
            rows = self.spark.read.schema(schema).parquet(segment)
            out = rows if out is None else out.union(rows)
        out = self.spark.createDataFrame([], schema) if out is None else out
        return out if buckets is None else out.where(F.col("bucket").isin(buckets))

    def before(self, run_id: str, batch_id: int) -> list[str]:
        """Segments with all keys of other runs, and of this run before ``batch_id``."""
        out = []
        for name in _names(self.spark, self.path):
            run = name.split("=", 1)[1]
            batches = batch_id if run == run_id else len(_names(self.spark, f"{self.path}/{name}/level=0"))
            out += [self.segment(run, *s) for s in cover(batches)]
        return out

    def add(self, keys: DataFrame, run_id: str, batch_id: int) -> None:
        """Store a batch's keys, and merge the segments that it completes."""
        self.write(keys, run_id, 0, batch_id)
        level = 1
        while (batch_id + 1) % FAN**level == 0:
            number = (batch_id + 1) // FAN**level - 1
            parts = [self.segment(run_id, level - 1, number * FAN + i) for i in range(FAN)]
            self.write(self.read(parts), run_id, level, number)
            level += 1


def init_store(spark: SparkSession, store_root: str, key: str = "event_id", base: DataFrame | None = None) -> None:
    """Create the store if it is new, with the keys of ``base`` already in it."""
    store = KeyStore(spark, store_root, key)
    if "_SUCCESS" not in _names(spark, store.segment("base", 0, 0)):
        store.write(spark.createDataFrame([], f"{key} string") if base is None else base, "base", 0, 0)


def key_store_sink(
    spark: SparkSession,
    store_root: str,
    order: list[str],
    on_new: Callable[[DataFrame, int], None],
    run_id: str,
    key: str = "event_id",
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function loading only keys the store does not hold yet.

    ``run_id`` names the streaming query (it must stay the same across
    restarts from one checkpoint).
    """
    store = KeyStore(spark, store_root, key)

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = store.bucketed(first_rows(batch, [key], order)).persist()
        touched = firsts.agg(F.collect_set("bucket")).first()[0]
        known = store.read(store.before(run_id, batch_id), touched)
        new = firsts.join(known, ["bucket", key], "left_anti").drop("bucket").persist()
        try:
            on_new(new, batch_id)
            store.add(new, run_id, batch_id)
        finally:
            new.unpersist()
            firsts.unpersist()

    return sink

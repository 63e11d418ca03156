"""Exact event-time watermarks on a stream, with windows emitted once the watermark closes them.

Spark's built-in watermark advances between micro-batches, so whether a row
is late depends on where the batches are cut. This sink applies the per-row
rule instead: the watermark before a row is max(0, largest earlier event
time) minus the delay, where "earlier" runs across batches (the largest time
so far is carried in the state) and within a batch in arrival order (a
running maximum). Accepted rows are merged into the open windows; windows
whose last instant is at or below the watermark after the batch are written
out and dropped from the state. A closed window can never receive another
accepted row, because the watermark never goes down, so every emitted window
is final. ``flush`` writes the windows still open when the input ends.

State lives in ``state_root/batch_id=N`` (largest time so far and the open
windows), one version per batch, so a replayed batch rebuilds its own version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parse import MAX_EPOCH_MS
from keyflow.operators.ordered import keyed_scan, scan
from keyflow.streaming.sinks import write_batch


def _versions(spark: SparkSession, root: str) -> list[int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in _versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def has_window(ts_ms: Column, window_ms: int) -> Column:
    """Whether the window around an epoch in milliseconds lies in the range of timestamps."""
    return ts_ms.between(window_ms - MAX_EPOCH_MS, MAX_EPOCH_MS - window_ms)


def window_sink(
    spark: SparkSession,
    state_root: str,
    out_root: str,
    order: list[str],
    window_ms: int,
    delay_ms: int,
    aggregate: str,
    prepare: Callable[[DataFrame], DataFrame],
    reject_root: str,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for per-key event-time windows of ``ts_ms``.

    ``prepare`` turns a raw micro-batch into rows with ``key``, ``ts_ms``, the
    ``order`` columns and ``rejected``, the raw text of a row that can't be
    placed in a window, which goes to ``reject_root``. A rejected row with a
    ``ts_ms`` still moves the watermark. ``aggregate`` is ``"earliest"`` (the
    row with the smallest time, ties to earliest arrival) or ``"count"``.
    """
    open_schema = (
        "key string, w0 bigint, best struct<ts_ms: bigint, arrival_ts: timestamp, line_no: bigint>, n bigint"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = prepare(batch).select("key", "ts_ms", *order, "rejected").persist()
        try:
            write_batch(parsed.where("rejected IS NOT NULL").select(*order, F.col("rejected").alias("line")), reject_root, batch_id)
            rows = parsed.where("ts_ms IS NOT NULL").drop("rejected")
            prev = latest_version(spark, state_root, batch_id)
            prev_max, prev_open = None, spark.createDataFrame([], open_schema)
            if prev is not None:
                base = f"{state_root}/batch_id={prev}"
                got = spark.read.parquet(f"{base}/max").collect()
                prev_max = got[0]["max_ts"] if got else None
                prev_open = spark.read.schema(open_schema).parquet(f"{base}/open")
            stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max("ts_ms").alias("m")).collect()[0]
            batch_max = stats["m"]
            traced = keyed_scan(rows, [], order, [scan("_mb", "max", "ts_ms", exclusive=True)], known_rows=stats["n"])
            before = F.greatest(F.col("_mb"), F.lit(prev_max).cast("bigint"))
            wm_before = F.greatest(F.coalesce(before, F.lit(0)), F.lit(0)) - F.lit(delay_ms)
            ts = F.col("ts_ms")
            start = F.try_subtract(ts, F.pmod(ts, F.lit(window_ms)))
            late = F.coalesce(start <= wm_before - F.lit(window_ms - 1), F.lit(True))
            accepted = traced.filter(~late & has_window(ts, window_ms)).select(
                "key",
                start.alias("w0"),
                F.struct("ts_ms", "arrival_ts", "line_no").alias("best"),
                F.lit(1).cast("bigint").alias("n"),
            )
            merged = accepted.unionByName(prev_open).groupBy("key", "w0").agg(
                F.min("best").alias("best"), F.sum("n").alias("n")
            ).persist()
            known = [v for v in (prev_max, batch_max) if v is not None]
            new_max = max(known) if known else None
            wm_after = max(0, new_max if new_max is not None else 0) - delay_ms
            closed = F.col("w0") <= F.lit(wm_after - (window_ms - 1))
            write_batch(_finish(merged.filter(closed), window_ms, aggregate), out_root, batch_id)
            base = f"{state_root}/batch_id={batch_id}"
            merged.filter(~closed).write.mode("overwrite").parquet(f"{base}/open")
            spark.createDataFrame([(new_max,)], "max_ts bigint").write.mode("overwrite").parquet(f"{base}/max")
            merged.unpersist()
        finally:
            parsed.unpersist()

    return sink


def _finish(windows: DataFrame, window_ms: int, aggregate: str) -> DataFrame:
    bounds = [
        F.timestamp_millis(F.col("w0")).alias("window_start"),
        F.timestamp_millis(F.col("w0") + F.lit(window_ms)).alias("window_end"),
    ]
    if aggregate == "earliest":
        return windows.select("key", *bounds, F.col("best.ts_ms").alias("ts_ms"), F.col("best.line_no").alias("line_no"))
    return windows.select("key", *bounds, F.col("n").alias("ticks"))


def flush(spark: SparkSession, state_root: str, out_root: str, window_ms: int, aggregate: str, final_id: int = 1 << 30) -> None:
    """At the end of input, write the windows still open (into a final batch folder)."""
    last = latest_version(spark, state_root)
    if last is None:
        return
    open_windows = spark.read.parquet(f"{state_root}/batch_id={last}/open")
    write_batch(_finish(open_windows, window_ms, aggregate), out_root, final_id)

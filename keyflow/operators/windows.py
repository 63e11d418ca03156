"""Event-time windows: tumbling and sliding buckets, sessions, and watermark lateness.

The watermark rules here are the exact per-row definition: the watermark
before a row is the largest event time among earlier rows in arrival order
minus a delay, and a row is late when its window's last instant is at or
below that watermark. On a stream Spark applies the same idea per
micro-batch; this batch form is the reproducible one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import HOT_KEY_ROWS, keyed_scan, scan


def window_bounds(ts: Column | str, size: str, slide: str | None = None) -> Column:
    """``window`` struct (start, end) aligned to the UTC epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def running_watermark(
    df: DataFrame,
    order: list[str],
    event_micros: str,
    delay_micros: int,
    floor_at_zero: bool = False,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``wm_before`` and ``wm_after`` (microseconds): largest event time so far minus the delay.

    One scan over all rows in arrival order; it is split into slices like a
    hot key, so it runs on many tasks. ``wm_before`` is null for the first row
    unless ``floor_at_zero``, which also raises both values to at least
    ``-delay`` (the watermark starts at zero event time).
    """
    out = keyed_scan(
        df,
        [],
        order,
        [scan("_kf_mb", "max", event_micros, exclusive=True), scan("_kf_ma", "max", event_micros)],
        hot_key_rows,
    )
    before, after = F.col("_kf_mb"), F.col("_kf_ma")
    if floor_at_zero:
        before = F.greatest(F.coalesce(before, F.lit(0)), F.lit(0))
        after = F.greatest(after, F.lit(0))
    return out.withColumn("wm_before", before - F.lit(delay_micros)).withColumn(
        "wm_after", after - F.lit(delay_micros)
    ).drop("_kf_mb", "_kf_ma")


def late_flag(event_micros: Column, window_micros: int, wm_before: Column) -> Column:
    """True when the last instant of the row's tumbling window is at or below the watermark before it."""
    window_last = event_micros - F.pmod(event_micros, F.lit(window_micros)) + F.lit(window_micros - 1)
    return F.coalesce(window_last <= wm_before, F.lit(False))


def sessions(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    gap_micros: int,
    hot_key_rows: int = HOT_KEY_ROWS,
    materialize_input: bool = False,
) -> DataFrame:
    """Number each key's rows into sessions: a new one starts after more than ``gap_micros`` of silence.

    Adds ``session_no`` (1-based per key). A gap of exactly ``gap_micros``
    stays in the session. Two sliced scans (previous time, then a running
    count of session starts) replace a per-key sort in one task.
    """
    ts = order[0]
    step = keyed_scan(df, keys, order, [scan("_kf_prev", "prev", ts)], hot_key_rows, materialize_input)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_kf_prev")[ts])
    step = step.withColumn("_kf_new", F.when(F.col("_kf_prev").isNull() | (gap > F.lit(gap_micros)), 1).otherwise(0))
    step = step.drop("_kf_prev")
    out = keyed_scan(step, keys, order, [scan("session_no", "sum", "_kf_new")], hot_key_rows, materialize_input=True)
    return out.drop("_kf_new")

"""Rolling (per-row) aggregates, count windows with expiry, and retract changelogs.

All of them are built on ``keyed_scan``, so a key with most of the rows is
still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import HOT_KEY_ROWS, Scan, keyed_scan, scan


def rolling(
    df: DataFrame, keys: list[str], order: list[str], scans: list[Scan], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """One output row per input row with the key's running values so far."""
    return keyed_scan(df, keys, order, scans, hot_key_rows)


def retract_changelog(
    df: DataFrame, keys: list[str], order: list[str], value_name: str = "count", hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Changelog of a running count per key: each row retracts the old count and adds the new one.

    The n-th row of a key emits ``(is_add=false, n-1)`` when n > 1, then
    ``(is_add=true, n)``. Applying the rows in order leaves one row per key
    holding its total.
    """
    counted = keyed_scan(df, keys, order, [scan("_kf_n", "count")], hot_key_rows)
    n = F.col("_kf_n")
    add = F.struct(F.lit(True).alias("is_add"), n.alias(value_name))
    retract = F.struct(F.lit(False).alias("is_add"), (n - 1).alias(value_name))
    changes = F.when(n > 1, F.array(retract, add)).otherwise(F.array(add))
    rest = [c for c in df.columns]
    return counted.select(*rest, F.inline(changes))


def count_pairs_with_expiry(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    carry: list[str],
    ttl_micros: int,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Pair consecutive rows of a key, with a waiting row that expires after ``ttl_micros``.

    Walking a key's rows in order with at most one waiting row: a row pairs
    with the waiting row when that one is less than the TTL older; otherwise
    it becomes the waiting row. The waiting row is always the previous row, so
    row i pairs exactly when it is close to row i-1 and row i-1 did not pair.
    Within a run of close rows that starts at a row that is not close, rows
    pair alternately: a row pairs when its distance from the run start is odd.
    That is two ordered scans (previous row and row number, then the running
    start of the run) instead of a sequential loop per key.

    Returns the second row of every pair with struct ``prev`` holding ``carry``
    of the first row.
    """
    cols = list(dict.fromkeys([time_col, *carry]))
    step1 = keyed_scan(df, keys, order, [scan("prev", "prev", *cols), scan("_kf_rn", "count")], hot_key_rows)
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("prev")[time_col])
    close = F.coalesce(gap < F.lit(ttl_micros), F.lit(False))
    step1 = step1.withColumn("_kf_start", F.when(~close, F.col("_kf_rn")))
    step2 = keyed_scan(step1, keys, order, [scan("_kf_run", "max", "_kf_start")], hot_key_rows, materialize_input=True)
    paired = F.pmod(F.col("_kf_rn") - F.col("_kf_run"), F.lit(2)) == 1
    return step2.filter(paired).drop("_kf_rn", "_kf_start", "_kf_run")


def truncated_average(a: Column, b: Column) -> Column:
    """(a + b) / 2 truncated toward zero, in 64-bit integers."""
    total = (a + b).cast("bigint")
    # An arithmetic shift floors; adding 1 to negative totals first makes it truncate.
    return F.shiftright(total + F.when(total < 0, F.lit(1)).otherwise(F.lit(0)), 1)


def count_window_average(
    df: DataFrame, keys: list[str], order: list[str], value: str, size: int = 2, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """For every ``size`` consecutive rows of a key, their integer average (truncated toward zero), then reset.

    Rows are numbered per key with a sliced running count; row n belongs to
    window (n - 1) div size. Leftover rows that never fill a window emit
    nothing. Returns keys, ``window_no``, ``last_row`` (the order values of the
    window's last row) and ``average``.
    """
    numbered = keyed_scan(df, keys, order, [scan("_kf_n", "count")], hot_key_rows)
    numbered = numbered.withColumn("window_no", F.floor((F.col("_kf_n") - 1) / F.lit(size)).cast("bigint"))
    last = F.max(F.struct(*[F.col(c) for c in order])).alias("last_row")
    windows = numbered.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("_kf_c"), F.sum(F.col(value)).alias("_kf_s"), last
    )
    # SQL's integral division truncates toward zero, in exact 64-bit arithmetic.
    avg = F.expr(f"_kf_s div {int(size)}")
    return windows.filter(F.col("_kf_c") == size).select(*keys, "window_no", "last_row", avg.alias("average"))

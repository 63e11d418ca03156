"""Order-dependent keyed scans that stay parallel when one key holds most rows.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a third of a 100 TB table would run in one task. Here keys
with more than ``hot_key_rows`` rows are cut into slices of consecutive rows
(equal spans of the first order column; a slice that still holds too many
rows is cut again by its own span, and a piece whose rows all share one
first order value by the second order column), the window runs per slice, and what
earlier slices contribute (their sums, minima, maxima, counts, first and last
rows) is carried in from a small table of slice summaries. That table has at
most a few rows per ``hot_key_rows`` input rows, so broadcasting it has a
proven bound; the tables of hot keys and oversized slices are bounded the
same way.

The scans supported are the associative ones the jobs need: running sum, min,
max and count (inclusive or exclusive of the current row), the key's first
value, and the previous row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from keyflow.session import materialize

# Keys with more rows than this are split into slices of about this many rows.
HOT_KEY_ROWS = 1_000_000
# Summary tables up to this many rows are brought to the driver and broadcast from there;
# larger ones are stored as Parquet and broadcast from storage.
SMALL_TABLE_ROWS = 100_000

_SLICE = "_kf_slice"
_SUB = "_kf_sub"
_TIE = "_kf_tie"
_HOT = "_kf_hot"
_ALL = "_kf_all"


@dataclass(frozen=True)
class Scan:
    """One running value. ``kind`` is sum, min, max, count, first or prev.

    ``cols`` names the input column (a list for ``prev``, whose output is a
    struct of those columns from the previous row, null on a key's first row).
    ``exclusive`` scans cover only rows before the current one.
    """

    out: str
    kind: str
    cols: tuple[str, ...] = field(default_factory=tuple)
    exclusive: bool = False


def scan(out: str, kind: str, *cols: str, exclusive: bool = False) -> Scan:
    return Scan(out, kind, tuple(cols), exclusive)


def _sliceable(df: DataFrame, name: str) -> bool:
    """Whether a column can be cut into ranges (numbers, dates and timestamps)."""
    return isinstance(df.schema[name].dataType, (NumericType, DateType, TimestampType, TimestampNTZType))


def _order_as_long(df: DataFrame, name: str) -> Column:
    """The first order column as a number for slicing (microseconds for timestamps, days for dates)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(dtype, TimestampNTZType):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("bigint")
    return F.col(name).cast("bigint")


def _computed_once(table: DataFrame) -> DataFrame | None:
    """Compute a small summary table once: None when empty, in driver memory when tiny, else stored as Parquet."""
    rows = table.limit(SMALL_TABLE_ROWS + 1).collect()
    if not rows:
        return None
    if len(rows) <= SMALL_TABLE_ROWS:
        return table.sparkSession.createDataFrame(rows, table.schema)
    return materialize(table)


def hot_keys(df: DataFrame, keys: list[str], order_col: str, hot_key_rows: int) -> DataFrame | None:
    """Keys with more than ``hot_key_rows`` rows, with the start and width of their time slices (None if none).

    Computed once (it has at most rows / ``hot_key_rows`` entries), so later
    passes reuse it instead of recounting the keys.
    """
    t = _order_as_long(df, order_col)
    span = (F.col("_kf_t1") - F.col("_kf_t0") + F.lit(1)).cast("double")
    hot = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_kf_n"), F.min(t).alias("_kf_t0"), F.max(t).alias("_kf_t1"))
        .filter(F.col("_kf_n") > F.lit(hot_key_rows))
        .select(
            *keys,
            "_kf_t0",
            F.greatest(F.lit(1), F.ceil(span * F.lit(hot_key_rows) / F.col("_kf_n"))).cast("bigint").alias("_kf_w"),
        )
    )
    return _computed_once(hot)


def slice_hot_keys(df: DataFrame, keys: list[str], order_col: str, hot: DataFrame) -> DataFrame:
    """Add ``_kf_hot`` and ``_kf_slice``: slice 0 for ordinary keys, an even time slice for hot ones."""
    t = _order_as_long(df, order_col)
    # At most (rows / hot_key_rows) keys can be hot, so this side is small by construction.
    out = df.join(F.broadcast(hot), on=keys, how="left")
    is_hot = F.col("_kf_w").isNotNull()
    return (
        out.withColumn("_kf_t", t)
        .withColumn(_HOT, is_hot)
        .withColumn(
            _SLICE,
            F.when(is_hot, F.floor((F.col("_kf_t") - F.col("_kf_t0")) / F.col("_kf_w"))).otherwise(F.lit(0)).cast("bigint"),
        )
        .drop("_kf_t", "_kf_t0", "_kf_w")
    )


def split_big_slices(sliced: DataFrame, keys: list[str], order: list[str], hot_key_rows: int) -> DataFrame:
    """Add ``_kf_sub`` and ``_kf_tie``: oversized slices of hot keys are cut again.

    Time slices are even only if a key's rows are spread over time; a burst
    puts many more rows into one slice. Each slice with more than
    ``hot_key_rows`` rows gets its own width from its own count and span
    (``_kf_sub``). A piece that is still too big because all its rows share
    one exact first order value is ordered by the second order column alone,
    so it is cut by that column's range (``_kf_tie``) when that column is a
    number, date or timestamp. The tables of oversized
    slices and pieces have at most rows / ``hot_key_rows`` entries each, so
    they are broadcast with a bound.
    """
    t = _order_as_long(sliced, order[0])
    span = (F.col("_kf_a1") - F.col("_kf_a0") + F.lit(1)).cast("double")
    big = (
        sliced.filter(F.col(_HOT))
        .groupBy(*keys, _SLICE)
        .agg(F.count(F.lit(1)).alias("_kf_n2"), F.min(t).alias("_kf_a0"), F.max(t).alias("_kf_a1"))
        .filter(F.col("_kf_n2") > F.lit(hot_key_rows))
        .select(
            *keys,
            _SLICE,
            "_kf_a0",
            F.greatest(F.lit(1), F.ceil(span * F.lit(hot_key_rows) / F.col("_kf_n2"))).cast("bigint").alias("_kf_w2"),
        )
    )
    big = _computed_once(big)
    if big is None:
        return sliced.withColumn(_SUB, F.lit(0).cast("bigint")).withColumn(_TIE, F.lit(0).cast("bigint"))
    out = sliced.join(F.broadcast(big), on=[*keys, _SLICE], how="left")
    in_big = F.col("_kf_w2").isNotNull()
    sub = F.when(in_big, F.floor((t - F.col("_kf_a0")) / F.col("_kf_w2"))).otherwise(F.lit(0))
    out = out.withColumn(_SUB, sub.cast("bigint")).withColumn("_kf_in_big", in_big).drop("_kf_a0", "_kf_w2")
    if len(order) < 2 or not _sliceable(out, order[1]):
        return out.withColumn(_TIE, F.lit(0).cast("bigint")).drop("_kf_in_big")
    second = _order_as_long(out, order[1])
    tie_span = (F.col("_kf_b1") - F.col("_kf_b0") + F.lit(1)).cast("double")
    ties = (
        out.filter(F.col("_kf_in_big"))
        .groupBy(*keys, _SLICE, _SUB)
        .agg(
            F.count(F.lit(1)).alias("_kf_n3"), F.min(t).alias("_kf_c0"), F.max(t).alias("_kf_c1"),
            F.min(second).alias("_kf_b0"), F.max(second).alias("_kf_b1"),
        )
        .filter((F.col("_kf_n3") > F.lit(hot_key_rows)) & (F.col("_kf_c0") == F.col("_kf_c1")))
        .select(
            *keys,
            _SLICE,
            _SUB,
            "_kf_b0",
            F.greatest(F.lit(1), F.ceil(tie_span * F.lit(hot_key_rows) / F.col("_kf_n3"))).cast("bigint").alias("_kf_w3"),
        )
    )
    ties = _computed_once(ties)
    if ties is None:
        return out.withColumn(_TIE, F.lit(0).cast("bigint")).drop("_kf_in_big")
    out = out.join(F.broadcast(ties), on=[*keys, _SLICE, _SUB], how="left")
    tie = F.when(F.col("_kf_w3").isNotNull(), F.floor((second - F.col("_kf_b0")) / F.col("_kf_w3"))).otherwise(F.lit(0))
    return out.withColumn(_TIE, tie.cast("bigint")).drop("_kf_b0", "_kf_w3", "_kf_in_big")


def _local_value(s: Scan, w_incl, w_excl, w_ord) -> Column:
    w = w_excl if s.exclusive else w_incl
    if s.kind in ("sum", "min", "max"):
        fn = {"sum": F.sum, "min": F.min, "max": F.max}[s.kind]
        return fn(F.col(s.cols[0])).over(w)
    if s.kind == "count":
        return F.count(F.lit(1)).over(w)
    if s.kind == "first":
        return F.first(F.col(s.cols[0])).over(w_incl)
    if s.kind == "prev":
        return F.lag(F.struct(*[F.col(c) for c in s.cols])).over(w_ord)
    raise ValueError(f"unknown scan kind {s.kind!r}")


def keyed_scan(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    order: list[str] | tuple[str, ...],
    scans: list[Scan],
    hot_key_rows: int = HOT_KEY_ROWS,
    materialize_input: bool = False,
    known_rows: int | None = None,
) -> DataFrame:
    """Add running values per key in ``order`` (ascending, unique within a key).

    ``keys`` may be empty for one scan over all rows; that single key is then
    sliced like any other hot key. Key sizes are counted first (one pass,
    stored as a small table). With no hot key the scan is one window per key;
    otherwise the input is read again for the slice windows and the slice
    totals. Pass ``materialize_input`` when the input is expensive to compute,
    so it is stored once instead of recomputed by each pass. ``known_rows``
    (the input's row count, if the caller has it) skips the key-size pass
    when it shows that no key can be hot.
    """
    if materialize_input:
        df = materialize(df)
    keys = list(keys)
    order = list(order)
    drop_all = False
    if not keys:
        df = df.withColumn(_ALL, F.lit(0))
        keys = [_ALL]
        drop_all = True
    small = known_rows is not None and known_rows <= hot_key_rows
    hot = None if small else hot_keys(df, keys, order[0], hot_key_rows)
    if hot is None:
        # No key is hot: one window per key is the whole job.
        w_ord = Window.partitionBy(*keys).orderBy(*order)
        w_incl = w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        w_excl = w_ord.rowsBetween(Window.unboundedPreceding, -1)
        result = df.select(*[F.col(c) for c in df.columns], *[_local_value(s, w_incl, w_excl, w_ord).alias(s.out) for s in scans])
        return result.drop(_ALL) if drop_all else result
    sliced = split_big_slices(slice_hot_keys(df, keys, order[0], hot), keys, order, hot_key_rows)
    part = keys + [_SLICE, _SUB, _TIE]
    w_ord = Window.partitionBy(*part).orderBy(*order)
    w_incl = w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w_ord.rowsBetween(Window.unboundedPreceding, -1)

    local = sliced
    for s in scans:
        local = local.withColumn(f"_kf_l_{s.out}", _local_value(s, w_incl, w_excl, w_ord))

    # Per-slice totals of hot keys, then what all earlier slices of the key add up to.
    order_struct = F.struct(*[F.col(c) for c in order])
    tot_aggs = []
    for s in scans:
        name = f"_kf_t_{s.out}"
        if s.kind in ("sum", "min", "max"):
            fn = {"sum": F.sum, "min": F.min, "max": F.max}[s.kind]
            tot_aggs.append(fn(F.col(s.cols[0])).alias(name))
        elif s.kind == "count":
            tot_aggs.append(F.count(F.lit(1)).alias(name))
        elif s.kind == "first":
            tot_aggs.append(F.min(F.struct(order_struct.alias("o"), F.col(s.cols[0]).alias("v")))["v"].alias(name))
        elif s.kind == "prev":
            last = F.struct(*[F.col(c) for c in s.cols])
            tot_aggs.append(F.max(F.struct(order_struct.alias("o"), last.alias("v")))["v"].alias(name))
    totals = sliced.filter(F.col(_HOT)).groupBy(*part).agg(*tot_aggs)
    w_slices = Window.partitionBy(*keys).orderBy(_SLICE, _SUB, _TIE)
    w_before = w_slices.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [(F.count(F.lit(1)).over(w_before) > 0).alias("_kf_has_before")]
    for s in scans:
        t = F.col(f"_kf_t_{s.out}")
        name = f"_kf_c_{s.out}"
        if s.kind == "sum" or s.kind == "count":
            carry_cols.append(F.sum(t).over(w_before).alias(name))
        elif s.kind == "min":
            carry_cols.append(F.min(t).over(w_before).alias(name))
        elif s.kind == "max":
            carry_cols.append(F.max(t).over(w_before).alias(name))
        elif s.kind == "first":
            carry_cols.append(F.first(t).over(w_before).alias(name))
        elif s.kind == "prev":
            carry_cols.append(F.lag(t).over(w_slices).alias(name))
    carry = totals.select(*part, *carry_cols)
    # Slice summaries: at most about 2 rows per hot_key_rows input rows.
    joined = local.join(F.broadcast(carry), on=part, how="left")

    has_before = F.coalesce(F.col("_kf_has_before"), F.lit(False))
    outs = []
    for s in scans:
        lo = F.col(f"_kf_l_{s.out}")
        c = F.col(f"_kf_c_{s.out}")
        if s.kind == "sum":
            v = F.when(c.isNull(), lo).when(lo.isNull(), c).otherwise(lo + c)
        elif s.kind == "count":
            v = lo + F.coalesce(c, F.lit(0))
        elif s.kind == "min":
            v = F.least(lo, c)
        elif s.kind == "max":
            v = F.greatest(lo, c)
        elif s.kind == "first":
            v = F.when(has_before, c).otherwise(lo)
        else:
            v = F.coalesce(lo, c)
        outs.append(v.alias(s.out))
    result = joined.select(*[F.col(c) for c in df.columns], *outs)
    if drop_all:
        result = result.drop(_ALL)
    return result


def first_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that comes first in ``order`` (unique within a key).

    One aggregate of ``min(struct(order..., other columns...))``: map-side
    partial aggregation keeps only each task's earliest copy, so a key with
    an enormous number of copies never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + others])).alias("_kf_m")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("_kf_m")[c].alias(c) for c in order + others])

"""Dimension joins: a fully loaded (size-checked) catalogue, latest versions, and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import HOT_KEY_ROWS, keyed_scan, scan

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is a small job over the dimension alone; beyond the bound the
    join falls back to a shuffle join (with adaptive skew splitting).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def preload_join(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Left join every fact to the fully loaded dimension; unmatched facts keep null dimension columns.

    One pass over the facts. Beyond ``max_rows`` the dimension is shuffled, and
    adaptive execution splits the partition that facts without a key share.
    """
    return facts.join(checked_broadcast(dim, max_rows), F.col(fact_key) == F.col(dim_key), "left")


def latest_versions(versions: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the version greatest by ``order_cols`` (an aggregate with map-side combining).

    The columns are compared left to right as a struct: Spark orders nulls
    lowest and false before true, and compares strings by code point, which
    is the tie-break rule for versions sharing a timestamp. Exact repeats of a
    row cannot change a maximum, so they need no removal first.
    """
    payload = [c for c in versions.columns if c not in keys and c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in order_cols + payload])).alias("_kf_v")
    return versions.groupBy(*keys).agg(best).select(*keys, *[F.col("_kf_v")[c].alias(c) for c in order_cols + payload])


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: list[str],
    fact_time: str,
    version_time: str,
    version_cols: list[str],
    fact_seq: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """For each fact, the key's version in effect at ``fact_time``: greatest ``version_time`` not after it.

    Facts and versions are merged into one time-ordered sequence per key
    (a version sorts before a fact at the same instant), and a running maximum
    of the version struct carries the version in effect forward. Ties at one
    ``version_time`` resolve by ``version_cols`` order. The scan is sliced, so
    a key with most of the facts is handled by many tasks. Adds struct column
    ``version`` (null when none is in effect).
    """
    vstruct = F.struct(F.col(version_time).alias("_t"), *[F.col(c) for c in version_cols])
    vtype = versions.select(vstruct.alias("v")).schema["v"].dataType
    fact_cols = facts.columns
    v_rows = versions.select(
        *keys,
        F.col(version_time).alias("_kf_time"),
        F.lit(0).alias("_kf_kind"),
        F.lit(None).cast("bigint").alias("_kf_seq"),
        vstruct.alias("_kf_ver"),
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols if c not in keys],
    )
    f_rows = facts.select(
        *keys,
        F.col(fact_time).alias("_kf_time"),
        F.lit(1).alias("_kf_kind"),
        F.col(fact_seq).cast("bigint").alias("_kf_seq"),
        F.lit(None).cast(vtype).alias("_kf_ver"),
        *[F.col(c) for c in fact_cols if c not in keys],
    )
    merged = v_rows.unionByName(f_rows)
    scanned = keyed_scan(merged, keys, ["_kf_time", "_kf_kind", "_kf_seq"], [scan("version", "max", "_kf_ver")], hot_key_rows)
    return scanned.filter(F.col("_kf_kind") == 1).select(*fact_cols, "version")


def stream_inner_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str | None = None,
    right_time: str | None = None,
    delay: str | None = None,
    within_seconds: int | None = None,
) -> DataFrame:
    """Inner equi-join of two streams; each matching pair is emitted once, whichever side arrives first.

    By default both sides are kept in state forever, as an unbounded join
    needs. For long-running jobs give event-time columns, a watermark
    ``delay`` and ``within_seconds``: pairs must then lie within that many
    seconds of each other, and Spark drops state the watermark has passed.
    """
    cond = F.col(left_key) == F.col(right_key)
    if delay and left_time and right_time and within_seconds is not None:
        left = left.withWatermark(left_time, delay)
        right = right.withWatermark(right_time, delay)
        bound = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
        cond = cond & F.col(left_time).between(F.col(right_time) - bound, F.col(right_time) + bound)
    return left.join(right, cond, "inner")

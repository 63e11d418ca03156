"""Distinct counting and deduplication: exact bitmaps, HyperLogLog sketches, first arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stored sketches: 2^15 one-byte registers, 32 KB, for a standard error of about 0.6%.
HLL_LG_K = 15
# Counts in bounded memory: this error takes 2^14 six-bit registers, about 12 KB per group.
SMALL_STATE_ERROR = 0.0087


def bitmap_parts(id_col: Column | str) -> tuple[Column, Column]:
    """(bucket, bit position) of a 64-bit id; together they identify the id over the whole signed range."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.bitmap_bucket_number(c), F.bitmap_bit_position(c)


def bitmap_sets(df: DataFrame, group_cols: list[str], id_col: str) -> DataFrame:
    """Exact, mergeable id sets: one row per (group, bucket) holding a 4 KB bitmap of 32,768 ids.

    Sets of the same group merge with ``bitmap_or_agg``. Best for dense ids;
    sparse 64-bit ids cost a whole bitmap each, so map them to dense ids first
    or count distinct rows instead.
    """
    bucket, pos = bitmap_parts(id_col)
    return (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(F.bitmap_construct_agg(pos).alias("bitmap"))
    )


def bitmap_count(sets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact distinct count per group from bitmap sets (merging sets of the same bucket first)."""
    merged = sets.groupBy(*group_cols, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    return merged.groupBy(*group_cols).agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("distinct_count"))


def distinct_estimate(df: DataFrame, group_cols: list[str], id_col: str, error: float = SMALL_STATE_ERROR) -> DataFrame:
    """Estimated distinct count per group; each task's state is merged, so groups of any size keep to their registers."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(id_col, error).cast("double").alias("estimate"))


def hll_sketches(df: DataFrame, group_cols: list[str], id_col: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch per group (``sketch`` binary column)."""
    return df.groupBy(*group_cols).agg(F.hll_sketch_agg(F.col(id_col), lg_k).alias("sketch"))


def hll_estimate(sketches: DataFrame, group_cols: list[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct count per group, merging any number of stored sketches per group."""
    merged = sketches.groupBy(*group_cols).agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select(*group_cols, F.hll_sketch_estimate("sketch").cast("double").alias("estimate"))


def dedup_within_watermark(stream: DataFrame, keys: list[str], time_col: str, delay: str) -> DataFrame:
    """Streaming deduplication with bounded state: a key is dropped while an earlier copy is within ``delay``.

    Keys are remembered until the watermark on ``time_col`` passes their time
    plus ``delay``, so state stays bounded; copies further apart than that
    pass again. Use the key-store load in ``keyflow.streaming.dedup`` when
    duplicates must be dropped whatever their distance.
    """
    return stream.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(keys)

"""Relational building blocks: top-k, salted two-phase counts, set operations, record counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order), with their rank.

    ``row_number() <= k`` lets Spark put a partial group limit on the map side
    of the shuffle (``WindowGroupLimit``), so a group with millions of
    candidates reaches its final task as at most ``k`` rows per map task.
    Without groups, a global top-k is taken per partition and merged.
    """
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
    else:
        # Only reached on the output of a limit (k rows), so one partition is fine.
        df = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def top_n(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Global top ``n`` rows in ``order`` with rank 1..n (per-partition top-n, then one small merge)."""
    return top_k_per_group(df, [], order, n, rank_name)


def salted_count(df: DataFrame, keys: list[str], salt_of: Column, salts: int = 100, name: str = "count") -> DataFrame:
    """Count per key in two phases: per (key, salt), then per key with the salt stripped.

    The salt is a stable hash of ``salt_of``, so a retried task puts each row
    in the same sub-group. A dominant key's rows are first counted by
    ``salts`` separate groups; the window (or any other key part) stays in
    both phases.
    """
    salted = df.select(*keys, F.pmod(F.xxhash64(salt_of), F.lit(salts)).alias("_kf_salt"))
    partial = salted.groupBy(*keys, "_kf_salt").agg(F.count(F.lit(1)).alias("_kf_c"))
    return partial.groupBy(*keys).agg(F.sum("_kf_c").alias(name))


def distinct_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in either input, each once."""
    return a.unionByName(b).distinct()


def distinct_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in both inputs, each once."""
    return a.intersect(b)


def distinct_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of the first input that are not in the second, each once."""
    return a.subtract(b)


def count_records(df: DataFrame, name: str = "records") -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting them across all tasks.

    Returns the same rows and an ``Observation``; its value is available once
    an action on the returned DataFrame has finished.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs

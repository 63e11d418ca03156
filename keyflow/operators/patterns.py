"""Sequence patterns over each key's rows in order.

``adjacent_matches`` finds a row that satisfies ``second`` directly after a row
of the same key that satisfies ``first``. Nothing is filtered before the
previous row is taken, because any row in between breaks adjacency. Matches
overlap: three matching rows in a row give two matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import HOT_KEY_ROWS, keyed_scan, scan


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    name: str = "prev",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the key's previous row (null on its first row)."""
    return keyed_scan(df, keys, order, [scan(name, "prev", *cols)], hot_key_rows=hot_key_rows)


def adjacent_matches(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    first: Callable[[Callable[[str], Column]], Column],
    second: Callable[[Callable[[str], Column]], Column],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Rows matching ``second`` whose previous row (same key) matches ``first``.

    The predicates receive a column getter: ``first`` reads the previous row,
    ``second`` the current one. The output keeps the current row's columns and
    a struct ``prev`` of the ``carry`` columns of the previous row.
    """
    with_prev = with_previous(df, keys, order, carry, "prev", hot_key_rows)
    def prev_col(c: str) -> Column:
        return F.col("prev")[c]

    cur_col = F.col
    cond = F.col("prev").isNotNull() & first(prev_col) & second(cur_col)
    return with_prev.filter(F.coalesce(cond, F.lit(False)))


def adjacent_runs(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str], length: int, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add array ``run``: the ``carry`` columns of the key's last ``length`` rows, this one included, oldest first.

    It is null where a key has fewer rows so far. Any condition on the run then
    states a pattern of ``length`` steps.
    """
    rows = df.withColumn("run", F.array(F.struct(*carry)))
    for _ in range(length - 1):
        rows = with_previous(rows, keys, order, ["run"], "_kf_before", hot_key_rows)
        # The row before, with what came before it, then this row.
        rows = rows.withColumn("run", F.concat(F.col("_kf_before.run"), F.array(F.struct(*carry)))).drop("_kf_before")
    return rows

"""Routing rows to named outputs in one pass: labels, first-match routes, and split writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match_route(routes: list[tuple[str, Column]]) -> Column:
    """Name of the first route whose condition holds, else null (the row reaches no output)."""
    out = None
    for name, cond in routes:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def labels(routes: list[tuple[str, Column]]) -> Column:
    """Array of every label whose condition holds (a row may carry several)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in routes]))


def select_branch(df: DataFrame, label_col: str, name: str) -> DataFrame:
    """Rows carrying ``name`` in their label array."""
    return df.filter(F.array_contains(F.col(label_col), name))


def write_routes(df: DataFrame, route_col: str, target: str, fmt: str = "parquet") -> None:
    """Write each route to its own folder ``target/routes/<route_col>=<name>`` in one pass (``target`` must be new).

    Unrouted rows reach no output, and the main output ``target/main`` is
    written empty (with the input's columns), as a process function that only
    emits to side outputs leaves it.
    """
    routed = df.filter(F.col(route_col).isNotNull())
    routed.write.partitionBy(route_col).format(fmt).save(f"{target}/routes")
    df.drop(route_col).limit(0).write.format(fmt).save(f"{target}/main")


def rows_where(df: DataFrame, cond: Column | str, cols: list[str]) -> DataFrame:
    """Rows where ``cond`` holds, projected to ``cols``, with each column expression evaluated once.

    A plain ``filter`` over columns computed by an expensive expression (a
    JSON parse, a line parse) is pushed below their projection by
    substituting the expression, so every row computes it twice. Selecting
    the wanted rows through a generator (``inline`` of a one-element array)
    keeps the projection, and its single evaluation, in place.
    """
    cond = F.expr(cond) if isinstance(cond, str) else cond
    picked = F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(F.inline(picked))

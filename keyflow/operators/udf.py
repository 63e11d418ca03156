"""Running user code on Spark: per-batch maps, flat maps, user aggregates and keyed processes.

All of them move rows to Python in Arrow batches, never one row at a time.
Built-in expressions stay faster; these are for logic Spark has no
expression for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, make: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Apply a per-row function to Arrow batches; ``make`` runs once per task (one-time setup)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make()
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Emit zero or more rows per input row: ``fn(row_as_dict)`` yields output tuples in ``schema`` order."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [t for row in pdf.to_dict("records") for t in fn(row)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def aggregate_with_partials(
    df: DataFrame,
    keys: list[str],
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: str,
    schema: str,
) -> DataFrame:
    """A user aggregate in two phases, like Spark's partial and final aggregation.

    ``partial`` reduces one Arrow batch's rows of one key to a few summary
    rows; ``merge`` combines a key's summaries into the result. A key with
    most of the input reaches ``merge`` as one summary per batch, never as its
    raw rows, and no task holds more than one batch at a time.
    """

    def run_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, group in pdf.groupby(keys, dropna=False, sort=False):
                yield partial(group)

    partials = df.mapInPandas(run_partials, partial_schema)
    return partials.groupBy(*keys).applyInPandas(merge, schema)


def keyed_process(df: DataFrame, keys: list[str], order: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` over each key's rows sorted by ``order`` (batch form of a keyed process function).

    A key's rows are handled in one pandas frame, so this suits keys of
    bounded size; the built-in ordered operators use sliced scans instead.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="stable"))

    return df.groupBy(*keys).applyInPandas(run, schema)

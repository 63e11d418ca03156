"""Readers and small helpers shared by the text operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but the space and these.
OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spaced(text: Column) -> Column:
    """A text with every ASCII white-space character turned into a space, empty for null."""
    return reduce(lambda c, x: F.replace(c, F.lit(x), F.lit(" ")), OTHER_WHITE_SPACE, F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """The words of a text in order, none for a null text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

"""Micro-batches of a stored table in order of arrival, whatever order its files were written in.

A file stream takes files by their age. Jobs that need rows in order of arrival
therefore stream a list of batches instead: each entry is a span of arrival
times, and its rows are read from the files that reach into that span. Spans
hold about equal numbers of rows. The table is read in place; nothing is copied.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from keyflow.sources.tables import SCHEMAS, read_table, table_path

SPAN = "low bigint, high bigint, load int"


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def stored_bytes(spark: SparkSession, base_dir: str, name: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def as_number(table: DataFrame, order_col: str) -> Column:
    is_time = isinstance(table.schema[order_col].dataType, TimestampType)
    return F.unix_micros(order_col) if is_time else F.col(order_col).cast("bigint")


def within(table: DataFrame, order_col: str, low: int | None, high: int | None) -> DataFrame:
    """Rows after ``low`` up to ``high``; rows without an arrival belong to the first span."""
    is_time = isinstance(table.schema[order_col].dataType, TimestampType)
    edge = (lambda n: F.timestamp_micros(F.lit(n))) if is_time else F.lit
    if high is not None:
        upto = F.col(order_col) <= edge(high)
        table = table.where(upto | F.col(order_col).isNull() if low is None else upto)
    return table if low is None else table.where(F.col(order_col) > edge(low))


class ArrivalBatches:
    """The list of batches of one table, kept in ``folder``; one entry for each micro-batch of the stream over it."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str, order_col: str, folder: str):
        self.spark, self.base_dir, self.name, self.order_col, self.folder = spark, base_dir, name, order_col, folder

    def plan(self, batches: int) -> list[tuple]:
        """Spans for the files that no earlier load has listed; ``batches`` of them at most."""
        loads = 0
        known: set[str] = set()
        while _exists(self.spark, f"{self.folder}/files/load={loads}/_SUCCESS"):
            known |= {r[0] for r in self.spark.read.parquet(f"{self.folder}/files/load={loads}").select("path").collect()}
            loads += 1
        table = read_table(self.spark, self.base_dir, self.name)
        new = [p for p in map(unquote, table.inputFiles()) if p not in known]
        if not new:
            return []
        at, cuts = as_number(table, self.order_col), []
        files = self.spark.createDataFrame([(p, None, None) for p in new], "path string, low bigint, high bigint")
        if batches > 1:
            rows = self.spark.read.schema(SCHEMAS[self.name]).parquet(*new)
            files = rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min(at).alias("low"), F.max(at).alias("high"))
            shares = [i / batches for i in range(1, batches)]
            cuts = sorted(set(rows.agg(F.percentile_approx(at, shares, 100 * batches)).first()[0] or []))
        files.write.mode("overwrite").parquet(f"{self.folder}/files/load={loads}")
        return [(low, high, loads) for low, high in zip([None, *cuts], [*cuts, None])]

    def add(self, number: int, span: tuple) -> None:
        self.spark.createDataFrame([span], SPAN).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/spans/number={number}")

    def count(self) -> int:
        number = 0
        while _exists(self.spark, f"{self.folder}/spans/number={number}/_SUCCESS"):
            number += 1
        return number

    def rows(self, number: int) -> DataFrame:
        """The rows of one entry, read from the files that reach into its span."""
        low, high, load = self.spark.read.schema(SPAN).parquet(f"{self.folder}/spans/number={number}").first()
        files = self.spark.read.parquet(f"{self.folder}/files/load={load}")
        if low is not None:
            files = files.where(F.col("high").isNull() | (F.col("high") > low))
        if high is not None:
            files = files.where(F.col("low").isNull() | (F.col("low") <= high))
        paths = [unquote(r["path"]) for r in files.select("path").collect()]
        schema = SCHEMAS[self.name]
        table = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return within(table, self.order_col, low, high)

    def stream(self, sink: Callable[[DataFrame, int], None]):
        """A writer that hands the rows of each entry to ``sink(rows, batch_id)``, one entry in each micro-batch."""
        spans = self.spark.readStream.schema(SPAN).option("maxFilesPerTrigger", 1).parquet(f"{self.folder}/spans")
        # Batches are numbered like the entries, so it doesn't matter which entry's file a batch has taken.
        return spans.writeStream.foreachBatch(lambda _, batch_id: sink(self.rows(batch_id), batch_id))


def batches_for(spark: SparkSession, base_dir: str, name: str, batch_bytes: int) -> int:
    return max(1, math.ceil(stored_bytes(spark, base_dir, name) / batch_bytes))

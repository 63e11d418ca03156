"""Rows that a micro-batch leaves for the next one: one version for each batch, so that a replayed batch finds what it found before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.streaming.sinks import batch_path
from keyflow.streaming.watermark import latest_version


def carried(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` wrote to ``root`` with ``write_batch``; no rows for the first batch."""
    last = latest_version(spark, root, batch_id)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(batch_path(root, last))

"""Newline-delimited text arriving as files: one row per line, stamped with its arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder`` or below it.

    Gives ``line``, ``arrival_ts`` (the file's modification time) and ``file``
    (its path). Only a line feed ends a line.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrival_ts"), F.col("_metadata.file_path").alias("file"))

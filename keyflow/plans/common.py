"""Inputs shared by the activity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.ordered import first_rows
from keyflow.sources.tables import read_table

ARRIVAL = ["arrival_ts", "arrival_seq"]


def activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_log")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Each event id once: its first arrival. ``rows`` must carry event_id, arrival_ts and arrival_seq."""
    return first_rows(rows, ["event_id"], ARRIVAL)

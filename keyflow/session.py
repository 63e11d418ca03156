"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "keyflow") -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    ``master`` and ``shuffle_partitions`` are left to the cluster's settings
    when not given (as under ``spark-submit``).
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be a folder every executor can
    reach). In local mode an unset value is filled with a fresh folder of this
    process, which is what tests and single-machine runs want.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="keyflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A path, not yet existing, for the table one run of a job writes."""
    return f"{new_run_dir(spark, job)}/out"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job (outputs, stream checkpoints, staged inputs)."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """``name`` has ``value`` inside, and what it had before afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize_and_free(df):
    """As ``materialize``, and remove the shuffle files of ``df`` at once.

    Spark otherwise keeps them until the driver happens to collect garbage. For
    jobs of several large steps, so that only one step's files are on disk.
    """
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return materialize(df)


def materialize(df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from the written table.

    Used before multi-pass operators whose input is itself expensive (an
    aggregate or an earlier scan): every later pass reads the stored result
    (columnar, compressed, pruned to the columns it needs) instead of
    recomputing it, and a lost executor does not replay the whole chain.
    """
    spark = df.sparkSession
    path = new_output_path(spark, "stored")
    df.write.parquet(path)
    return spark.read.parquet(path)

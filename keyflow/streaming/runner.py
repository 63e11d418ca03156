"""Run streaming queries until caught up, over stored tables in place or as replays that stop and resume.

A replay lands a stored table in a folder slice by slice, in arrival order,
the way files land for a file stream source. After each slice the query is
started again from the same checkpoint with ``availableNow``, processes what
arrived and stops: every slice is a stop and a resume from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyflow.session import new_run_dir
from keyflow.sources.tables import read_table, stream_table
from keyflow.streaming.arrival import ArrivalBatches, as_number, batches_for, within

#: Most input, in bytes, that one micro-batch takes.
BATCH_BYTES = 100 << 30


def run_dirs(spark: SparkSession, job: str) -> tuple[str, str, str]:
    """Landing, checkpoint and output folders of a new run of a streaming job."""
    run = new_run_dir(spark, job)
    return f"{run}/landing", f"{run}/checkpoint", f"{run}/out"


def run_until_caught_up(writer: DataStreamWriter, timeout_s: int | None = None, interval: str | None = None) -> None:
    """Run until all input present now is processed, then stop.

    By default the query uses ``availableNow`` (as many micro-batches as the
    limits need, then it ends). With ``interval`` (such as "5 seconds") it
    runs on a processing-time trigger, committing progress to the checkpoint
    at that cadence, and is stopped once everything available is processed.
    A run may take as long as its input needs unless ``timeout_s`` is given.
    """
    if interval is not None:
        query = writer.trigger(processingTime=interval).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError(f"stream did not catch up within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def replay(
    spark: SparkSession,
    table: DataFrame,
    order_col: str,
    landing: str,
    checkpoint: str,
    build: Callable[[DataFrame], DataStreamWriter],
    slices: int = 3,
    batch_bytes: int | None = None,
    before_slice: Callable[[int], None] | None = None,
    interval: str | None = None,
) -> None:
    """Replay ``table`` as a stream in ``slices`` arrival-ordered slices, resuming from ``checkpoint`` each time.

    ``build`` turns the streaming DataFrame into a configured writer (sink,
    output mode); the checkpoint location is set here. ``before_slice(i)``
    runs before slice ``i`` lands (for example to change a dimension).
    ``interval`` runs each resume on a processing-time trigger instead of
    ``availableNow`` (see ``run_until_caught_up``).
    """
    at = as_number(table, order_col)
    low, high = table.agg(F.min(at), F.max(at)).first()
    ends = [] if low is None else [low + (high - low) * i // slices for i in range(1, slices)]
    for i, (after, upto) in enumerate(zip([None, *ends], [*ends, None])):
        if before_slice is not None:
            before_slice(i)
        _land(spark, within(table, order_col, after, upto), landing, checkpoint, build, batch_bytes, interval)


def _land(spark, rows: DataFrame, landing: str, checkpoint: str, build, batch_bytes: int | None, interval: str | None) -> None:
    """Add rows to the folder that a stream watches, and run the stream until it has taken them."""
    rows.write.mode("append").parquet(landing)
    stream = spark.readStream.schema(rows.schema).option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES).parquet(landing)
    run_until_caught_up(build(stream).option("checkpointLocation", checkpoint), interval=interval)


def replay_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    order_col: str,
    landing: str,
    checkpoint: str,
    build: Callable[[DataFrame], DataStreamWriter],
    slices: int = 0,
    batch_bytes: int | None = None,
    before_slice: Callable[[int], None] | None = None,
    interval: str | None = None,
    in_order: bool = False,
) -> None:
    """Stream the stored table ``name`` of ``base_dir`` through ``build``.

    The table's own folder is the stream source: nothing is copied, files are
    taken oldest first, up to ``batch_bytes`` at a time, and the query runs until
    caught up; run it again later to pick up new files. With ``slices`` > 0 the
    table is copied to ``landing`` in arrival-ordered slices instead (see
    ``replay``) and the run stops and resumes after each.

    ``in_order`` is for state that needs rows in order of arrival: a table larger
    than one batch is then copied to ``landing`` batch by batch in that order.
    Jobs that take whole micro-batches use ``replay_in_order``, which copies nothing.
    """
    if slices > 0:
        replay(spark, read_table(spark, base_dir, name), order_col, landing, checkpoint, build, slices, batch_bytes, before_slice, interval)
        return
    needed = batches_for(spark, base_dir, name, batch_bytes or BATCH_BYTES) if in_order else 1
    if needed == 1:
        stream = stream_table(spark, base_dir, name, max_bytes_per_trigger=batch_bytes or BATCH_BYTES)
        run_until_caught_up(build(stream).option("checkpointLocation", checkpoint), interval=interval)
        return
    batches = ArrivalBatches(spark, base_dir, name, order_col, f"{landing}_list")
    for number, span in enumerate(batches.plan(needed)):
        batches.add(number, span)
        _land(spark, batches.rows(number), landing, checkpoint, build, 1 << 62, interval)


def replay_in_order(
    spark: SparkSession,
    base_dir: str,
    name: str,
    order_col: str,
    folder: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    slices: int = 0,
    batch_bytes: int | None = None,
    before_slice: Callable[[int], None] | None = None,
) -> None:
    """Hand a stored table to ``sink(rows, batch_id)`` in micro-batches that follow the order of arrival.

    The rows of a batch all arrived after those of the batch before, however the
    table's files are named, dated or filled (see ``keyflow.streaming.arrival``). A
    batch has about ``batch_bytes`` of input. Run it again with the same ``folder``
    and ``checkpoint`` to go on after a failure and to pick up new files. With
    ``slices`` > 0 there are so many batches, and the run stops and resumes after each.
    """
    batches = ArrivalBatches(spark, base_dir, name, order_col, folder)
    first = batches.count()

    def run() -> None:
        run_until_caught_up(batches.stream(sink).option("checkpointLocation", checkpoint))

    spans = batches.plan(slices or batches_for(spark, base_dir, name, batch_bytes or BATCH_BYTES))
    for i, span in enumerate(spans):
        if before_slice is not None:
            before_slice(i)
        batches.add(first + i, span)
        if slices:
            run()
    if not slices and (first or spans):
        run()

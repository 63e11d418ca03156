"""Jobs over 'key,epoch_ms' tick lines: parsing, the event-time watermark and late rows.

The watermark is the exact per-row rule in arrival order (arrival_ts, then
line_no): before a row it is max(0, largest earlier parsed ts_ms) - 5000 ms,
and a row is late when the last millisecond of its window is at or below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parse import parse_key_epoch
from keyflow.operators.ordered import HOT_KEY_ROWS
from keyflow.operators.routing import rows_where
from keyflow.operators.windows import running_watermark
from keyflow.session import new_output_path
from keyflow.sources.tables import read_table
from keyflow.streaming.watermark import has_window

TICK_ORDER = ["arrival_ts", "line_no"]
DELAY_MS = 5000


def parsed_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tick line with its parse: line_no, arrival_ts, line, ok, key, ts_ms, event_ts."""
    lines = read_table(spark, base_dir, "tick_lines")
    return lines.select("line_no", "arrival_ts", "line", parse_key_epoch("line").alias("p")).select(
        "line_no", "arrival_ts", "line", "p.ok", "p.key", "p.ts_ms", "p.event_ts"
    )


def parse_tick_lines(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Parse every line; lines that don't parse go, raw, to the reject output.

    One pass writes ``target/ok=true`` (typed events) and ``target/ok=false``
    (raw rejected lines); the result is read back from both.
    """
    target = target or new_output_path(spark, "parse_tick_lines")
    parsed = parsed_ticks(spark, base_dir)
    out = parsed.select(
        "line_no", "key", "ts_ms", "event_ts", F.when(~F.col("ok"), F.col("line")).alias("raw_line"), "ok"
    )
    out.write.partitionBy("ok").parquet(target)
    return spark.read.parquet(target).select("line_no", F.col("ok").cast("boolean").alias("ok"), "key", "ts_ms", "event_ts")


PARSE_TICK_LINES_SQL = r"""
WITH s AS (
  SELECT line_no, string_split(line, ',') AS parts FROM tick_lines
), p AS (
  SELECT line_no, parts,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS n
  FROM s
)
SELECT line_no, n IS NOT NULL AS ok, CASE WHEN n IS NOT NULL THEN parts[1] END AS key, n AS ts_ms,
       CASE WHEN n IS NOT NULL THEN make_timestamp(n * 1000) END AS event_ts
FROM p
"""


def traced_ticks(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Parsed ticks with ``wm_before`` and ``wm_after`` in milliseconds (arrival order)."""
    ok = rows_where(parsed_ticks(spark, base_dir), "ok", [*TICK_ORDER, "key", "ts_ms"])
    return running_watermark(ok, TICK_ORDER, "ts_ms", DELAY_MS, floor_at_zero=True, hot_key_rows=hot_key_rows)


def tick_watermark_trace(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """For each parsed line, the watermark before and after it."""
    return traced_ticks(spark, base_dir, hot_key_rows).select(
        "line_no", "ts_ms", F.col("wm_before").alias("watermark_before_ms"), F.col("wm_after").alias("watermark_after_ms")
    )


_TRACE_SQL = r"""
WITH s AS (
  SELECT line_no, arrival_ts, string_split(line, ',') AS parts FROM tick_lines
), p AS (
  SELECT line_no, arrival_ts, parts[1] AS key,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ts_ms
  FROM s
), t AS (
  SELECT *, greatest(coalesce(max(ts_ms) OVER (ORDER BY arrival_ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 5000 AS wm_before,
            greatest(max(ts_ms) OVER (ORDER BY arrival_ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 5000 AS wm_after
  FROM p WHERE ts_ms IS NOT NULL
)
"""

TICK_WATERMARK_TRACE_SQL = _TRACE_SQL + "SELECT line_no, ts_ms, wm_before AS watermark_before_ms, wm_after AS watermark_after_ms FROM t"


def _late(window_ms: int) -> F.Column:
    ts = F.col("ts_ms")
    start = F.try_subtract(ts, F.pmod(ts, F.lit(window_ms)))
    # Equivalent to start + window - 1 <= watermark, without overflowing near the 64-bit limits.
    return F.coalesce(start <= F.col("wm_before") - F.lit(window_ms - 1), F.lit(True))


def tick_late_rows(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Parsed rows a 5-second watermark drops as too late for their 5-second window."""
    t = traced_ticks(spark, base_dir, hot_key_rows)
    return t.filter(_late(5000)).select("line_no", "key", "ts_ms", F.col("wm_before").alias("watermark_ms"))


TICK_LATE_ROWS_SQL = _TRACE_SQL + """
SELECT line_no, key, ts_ms, wm_before AS watermark_ms FROM t WHERE (ts_ms - (ts_ms % 5000 + 5000) % 5000) + 4999 <= wm_before
"""


def _window_ts(ms: F.Column) -> F.Column:
    return F.timestamp_millis(ms)


def accepted_ticks(spark: SparkSession, base_dir: str, window_ms: int, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Parsed rows not dropped as late for windows of ``window_ms``, with their window start in ms.

    Times whose window no timestamp can hold move the watermark but have no window.
    """
    t = traced_ticks(spark, base_dir, hot_key_rows).filter(~_late(window_ms) & has_window(F.col("ts_ms"), window_ms))
    return t.withColumn("w0", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms)))


def tick_window_min_by(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per key and 5-second window, the accepted row with the earliest time (ties: earliest arrival)."""
    t = accepted_ticks(spark, base_dir, 5000, hot_key_rows)
    best = t.groupBy("key", "w0").agg(F.min(F.struct("ts_ms", *TICK_ORDER)).alias("m"))
    return best.select(
        "key",
        _window_ts(F.col("w0")).alias("window_start"),
        _window_ts(F.col("w0") + F.lit(5000)).alias("window_end"),
        F.col("m.ts_ms").alias("ts_ms"),
        F.col("m.line_no").alias("line_no"),
    )


TICK_WINDOW_MIN_BY_SQL = _TRACE_SQL + """
, a AS (
  SELECT *, ts_ms - (ts_ms % 5000 + 5000) % 5000 AS w0 FROM t WHERE NOT ((ts_ms - (ts_ms % 5000 + 5000) % 5000) + 4999 <= wm_before)
)
SELECT key, make_timestamp(w0 * 1000) AS window_start, make_timestamp((w0 + 5000) * 1000) AS window_end, ts_ms, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY key, w0 ORDER BY ts_ms, arrival_ts, line_no) AS k FROM a
) WHERE k = 1
"""


def tick_minute_counts(spark: SparkSession, base_dir: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Accepted ticks per key per one-minute window (rows late for their minute are dropped)."""
    t = accepted_ticks(spark, base_dir, 60000, hot_key_rows)
    return t.groupBy("key", "w0").agg(F.count(F.lit(1)).alias("ticks")).select(
        "key", _window_ts(F.col("w0")).alias("window_start"), _window_ts(F.col("w0") + F.lit(60000)).alias("window_end"), "ticks"
    )


TICK_MINUTE_COUNTS_SQL = _TRACE_SQL + """
SELECT key, make_timestamp(w0 * 1000) AS window_start, make_timestamp((w0 + 60000) * 1000) AS window_end, count(*) AS ticks FROM (
  SELECT *, ts_ms - (ts_ms % 60000 + 60000) % 60000 AS w0 FROM t
  WHERE NOT ((ts_ms - (ts_ms % 60000 + 60000) % 60000) + 59999 <= wm_before)
) GROUP BY ALL
"""

"""Live monitoring of the gates that send tick lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.functions.parse import parse_key_epoch
from keyflow.streaming.keyed import SILENCE_ALERTS, SILENCE_STATE, silence_alerts, state_on_disk
from keyflow.streaming.runner import replay_table, run_dirs
from keyflow.streaming.sinks import read_batches, write_batch


def gate_silence_alert(spark: SparkSession, base_dir: str, minutes: int = 60, slices: int = 0) -> DataFrame:
    """Alert when a gate has sent nothing for ``minutes``, and again when it is back.

    Time is that of arrival. A silence is reported once the stream as a whole has
    passed its end, also if the gate never sends again. The two kinds of alert go
    to tables of their own.
    """
    landing, ckpt, out = run_dirs(spark, "gate_silence_alert")

    def sink(alerts: DataFrame, batch_id: int) -> None:
        alerts = alerts.persist()
        try:
            for kind in ("silent", "back"):
                write_batch(alerts.where(F.col("kind") == kind), f"{out}/{kind}", batch_id)
        finally:
            alerts.unpersist()

    def build(stream: DataFrame):
        line = parse_key_epoch("line")
        timed = stream.select("arrival_ts", F.when(line["ok"], line["key"]).alias("key"), F.unix_millis("arrival_ts").alias("seen_ms"))
        keyed = timed.withWatermark("arrival_ts", "0 seconds").groupBy("key")
        alerts = keyed.applyInPandasWithState(silence_alerts(minutes * 60_000), SILENCE_ALERTS, SILENCE_STATE, "append", GroupStateTimeout.EventTimeTimeout)
        return alerts.writeStream.foreachBatch(sink)

    with state_on_disk(spark):
        replay_table(spark, base_dir, "tick_lines", "arrival_ts", landing, ckpt, build, slices=slices, in_order=True)
    schema = f"{SILENCE_ALERTS}, batch_id int"
    alerts = read_batches(spark, f"{out}/silent", schema).union(read_batches(spark, f"{out}/back", schema))
    return alerts.select(F.col("key").alias("gate"), "kind", F.timestamp_millis("at_ms").alias("alert_at"))


GATE_SILENCE_ALERT_SQL = r"""
WITH t AS (
  SELECT arrival_ts, line_no, split_part(line, ',', 1) AS gate FROM tick_lines
  WHERE regexp_full_match(line, '[^,]*,[+-]?[0-9]+(,(.|\n)*)?') AND TRY_CAST(split_part(line, ',', 2) AS BIGINT) IS NOT NULL
), s AS (
  SELECT gate, arrival_ts, lead(arrival_ts) OVER (PARTITION BY gate ORDER BY arrival_ts, line_no) AS next_ts FROM t
), q AS (
  SELECT * FROM s WHERE coalesce(next_ts, (SELECT max(arrival_ts) FROM tick_lines)) >= arrival_ts + INTERVAL 60 MINUTE
)
SELECT gate, 'silent' AS kind, arrival_ts + INTERVAL 60 MINUTE AS alert_at FROM q
UNION ALL SELECT gate, 'back', next_ts FROM q WHERE next_ts IS NOT NULL
"""

"""Keyed state across micro-batches: the same alerts and changes however the stream is cut."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.plans import bestsellers, gate_streams
from keyflow.session import new_run_dir
from keyflow.sources.tables import SCHEMAS
from keyflow.streaming.keyed import PAIR_STATE, PAIRS, pair_averages, state_on_disk
from tests.oracle import assert_same

PAIR_INPUT = "user_id long, arrival_ts timestamp, arrival_seq long, qty long, visitor_id long"


@pytest.mark.parametrize("slices", [0, 1, 5])
def test_silent_gates(spark, sf_dir, slices):
    assert assert_same(gate_streams.gate_silence_alert(spark, sf_dir, slices=slices), sf_dir, gate_streams.GATE_SILENCE_ALERT_SQL) > 0


def test_silent_gates_on_odd_rows(spark, odd_dir):
    assert_same(gate_streams.gate_silence_alert(spark, odd_dir, slices=2), odd_dir, gate_streams.GATE_SILENCE_ALERT_SQL)


@pytest.mark.parametrize("slices", [0, 4])
def test_bestseller_changes(spark, odd_dir, slices):
    assert assert_same(bestsellers.bestseller_changelog(spark, odd_dir, slices=slices), odd_dir, bestsellers.BESTSELLER_CHANGELOG_SQL) > 0


def test_a_silence_ends_exactly_when_the_stream_gets_there(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(1, start, "a,1"), (2, start + dt.timedelta(minutes=30), "b,1"), (3, start + dt.timedelta(minutes=60), "not a tick")]
    base = new_run_dir(spark, "test_silence")
    spark.createDataFrame(rows, SCHEMAS["tick_lines"]).write.parquet(f"{base}/tick_lines.parquet")
    got = gate_streams.gate_silence_alert(spark, base).collect()
    assert [(r["gate"], r["kind"]) for r in got] == [("a", "silent")]


def test_expired_values_leave_the_state(spark):
    """Users with one waiting value each; an hour later a single new row is all that is left."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    folder = new_run_dir(spark, "test_expiry")
    kept = []
    with state_on_disk(spark):
        for users, minute in (((1, 2, 3, 4, 5, 6), 0), ((7,), 60)):
            rows = [(u, start + dt.timedelta(minutes=minute), u, 3, u) for u in users]
            spark.createDataFrame(rows, PAIR_INPUT).write.mode("append").parquet(f"{folder}/in")
            stream = spark.readStream.schema(PAIR_INPUT).parquet(f"{folder}/in").withWatermark("arrival_ts", "0 seconds")
            pairs = stream.withColumn("clock_us", F.unix_micros("arrival_ts")).groupBy("user_id").applyInPandasWithState(
                pair_averages(10_000_000), PAIRS, PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout
            )
            query = pairs.writeStream.format("noop").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
            query.awaitTermination()
            values = spark.read.format("statestore").load(f"{folder}/checkpoint")
            kept.append(sorted(r[0] for r in values.select("key.user_id").collect()))
    assert kept == [[1, 2, 3, 4, 5, 6], [7]]


def test_pairs_of_several_users_in_one_state():
    class State:
        exists = hasTimedOut = False
        setTimeoutTimestamp = lambda self, at: None
        getCurrentWatermarkMs = lambda self: 0

        def update(self, value):
            self.exists, self.get = True, value

        def remove(self):
            self.exists = False

    rng, state, got, want, waiting, seq = np.random.default_rng(2), State(), [], [], {}, 0
    for batch in range(5):
        n = 200
        rows = pd.DataFrame({"user_id": rng.integers(0, 9, n), "arrival_seq": np.arange(seq, seq + n), "qty": rng.integers(-9, 9, n)})
        rows["clock_us"] = seq * 2 + np.cumsum(rng.integers(0, 3, n))
        rows["arrival_ts"] = pd.to_datetime(rows["clock_us"], unit="us")
        seq += n
        for row in rows.itertuples():
            old = waiting.pop(row.user_id, None)
            if old is None or row.clock_us - old.clock_us >= 10:
                waiting[row.user_id] = row
            else:
                want.append((row.user_id, old.arrival_seq, row.arrival_seq, int((old.qty + row.qty) / 2)))
        for frame in pair_averages(10)((0,), iter([rows[:120].sample(frac=1, random_state=1), rows[120:]]), state):
            got += list(frame.itertuples(index=False, name=None))
    assert sorted(got) == sorted(want)

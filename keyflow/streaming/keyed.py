"""Keyed state that outlives micro-batches: alerts on silence, pairs that expire, boards that change."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState

from keyflow.session import setting

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, off the executors' heap."""
    return setting(spark, PROVIDER, ROCKSDB)


SILENCE_STATE = "seen_ms long, silent boolean"
SILENCE_ALERTS = "key string, kind string, at_ms long"


def silence_alerts(wait_ms: int):
    """Keyed state function: 'silent' once a key has sent nothing for ``wait_ms``, 'back' at its next row.

    A key's state is the time of its last row (``seen_ms``) and whether its silence
    was reported. A timeout reports it though no further row arrives. Rows with a
    null key only move the watermark.
    """

    def run(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times = np.sort(np.concatenate([np.empty(0, np.int64), *(part["seen_ms"].to_numpy(np.int64) for part in rows)]))
        seen, silent = state.get if state.exists else (None, False)
        out = []
        if state.hasTimedOut:
            out.append((key[0], "silent", seen + wait_ms))
            state.update((seen, True))
        elif key[0] is not None:
            if silent:
                out.append((key[0], "back", int(times[0])))
            elif seen is not None:
                times = np.append(seen, times)
            for i in np.flatnonzero(np.diff(times) >= wait_ms):
                out += [(key[0], "silent", int(times[i]) + wait_ms), (key[0], "back", int(times[i + 1]))]
            state.update((int(times[-1]), False))
            state.setTimeoutTimestamp(int(times[-1]) + wait_ms - 1)  # fires once the watermark is later than this
        yield pd.DataFrame(out, columns=["key", "kind", "at_ms"])

    return run


PAIR_STATE = "user_id array<long>, seq array<long>, qty array<long>, clock_us array<long>"
PAIRS = "user_id long, first_seq long, second_seq long, avg_qty long"


def pair_averages(ttl_us: int):
    """Keyed state function: every two consecutive values of a user give their average, unless the first has waited for ``ttl_us`` by then.

    A key may stand for one user or, as each call has its cost, for a bucket of many.
    The state is their waiting values alone. They leave the store once the watermark,
    which must be that of the clock in ``clock_us``, shows that they have expired.
    """

    def run(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user, seq, qty, clock = np.array(state.get if state.exists else [[]] * 4, np.int64)
        parts = [[part[name].to_numpy().astype(np.int64) for name in ("user_id", "arrival_seq", "qty", "clock_us", "arrival_ts")] for part in rows if len(part)]
        if parts:
            before = np.full(len(user), np.iinfo(np.int64).min)
            user, seq, qty, clock, arrival = map(np.concatenate, zip((user, seq, qty, clock, before), *parts))
            order = np.lexsort((seq, arrival, user))
            user, seq, qty, clock = user[order], seq[order], qty[order], clock[order]
            first = first_of_pairs(user, clock, ttl_us)
            a, b = qty[first], qty[first + 1]
            half = (a >> 1) + (b >> 1) + (a & b & 1)  # rounded down, without overflow
            if len(first):
                average = half + ((half < 0) & ((a ^ b) & 1))
                yield pd.DataFrame({"user_id": user[first], "first_seq": seq[first], "second_seq": seq[first + 1], "avg_qty": average})
            waits = np.append(user[1:] != user[:-1], True)  # the last value of each user, if it is in no pair
            waits[first + 1] = False
            user, seq, qty, clock = user[waits], seq[waits], qty[waits], clock[waits]
        expiry = -(-(clock + ttl_us) // 1000)
        kept = expiry >= state.getCurrentWatermarkMs()
        if kept.any():
            state.update(tuple(column[kept].tolist() for column in (user, seq, qty, clock)))
            state.setTimeoutTimestamp(int(expiry[kept].min()))
        else:
            state.remove()

    return run


def first_of_pairs(user: np.ndarray, clock: np.ndarray, ttl_us: int) -> np.ndarray:
    """Where each pair begins when every value meets its user's next one, unless it has expired by then.

    Pairs can't reach over an expiry, so within each run of close values every second one begins a pair.
    """
    at = np.arange(len(clock))
    starts = np.append(True, (np.diff(clock) >= ttl_us) | (np.diff(user) != 0))
    place = at - np.maximum.accumulate(np.where(starts, at, 0))
    return np.flatnonzero((place[:-1] % 2 == 0) & ~starts[1:])


class BoardChanges(StatefulProcessor):
    """Changes of a ranked board as retractions and additions: ``at, is_add, rank, item, score``.

    The state is the board as last sent. Input rows ``(at, item, score)`` are the best
    items that changed at each time; scores only grow. Rows must be later than
    those of earlier micro-batches.
    """

    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sent = handle.getValueState("sent", "items array<long>, scores array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        board = [*zip(*self.sent.get())] if self.sent.exists() else []
        out = []
        for at, changed in pd.concat(rows).groupby("at", sort=True):
            scores = dict(board) | dict(zip(changed["item"].tolist(), changed["score"].tolist()))
            new = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[: self.size]
            old_rows, new_rows = ([(rank, *entry) for rank, entry in enumerate(b, 1)] for b in (board, new))
            out += [(at, False, *row) for row in old_rows if row not in new_rows] + [(at, True, *row) for row in new_rows if row not in old_rows]
            board = new
        self.sent.update(([int(item) for item, _ in board], [int(score) for _, score in board]))
        yield pd.DataFrame(out, columns=["at", "is_add", "rank", "item", "score"])

    def close(self) -> None:
        pass

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.operators.ordered import scan
from keyflow.operators.rolling import count_pairs_with_expiry, retract_changelog, rolling, truncated_average
from keyflow.plans import rolling as plans
from keyflow.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (plans.rolling_max_amount, plans.ROLLING_MAX_AMOUNT_SQL),
    (plans.rolling_sum_amount, plans.ROLLING_SUM_AMOUNT_SQL),
    (plans.rolling_min_sum_qty, plans.ROLLING_MIN_SUM_QTY_SQL),
    (plans.purchase_count_changelog, plans.PURCHASE_COUNT_CHANGELOG_SQL),
    (plans.pair_average_ttl, plans.PAIR_AVERAGE_TTL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rolling_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
    # Small slices force the hot-key path for many users.
    assert_same(job(spark, odd_dir, hot_key_rows=25), odd_dir, sql)


def test_running_max_sum_and_first_value(spark):
    rows = [(1, "n", "x", 12), (2, "s", "y", -4), (3, "n", "z", 30), (4, "n", "x", 7), (5, "s", "x", -9)]
    df = spark.createDataFrame(rows, "seq bigint, k string, tag string, v int")
    for split in (1_000_000, 2):
        out = rolling(df, ["k"], ["seq"], [scan("top", "max", "v"), scan("tag0", "first", "tag"), scan("total", "sum", "v")], split)
        got = sorted((r.seq, r.tag0, r.top, r.total) for r in out.collect())
        assert got == [(1, "x", 12, 12), (2, "y", -4, -4), (3, "x", 30, 42), (4, "x", 30, 49), (5, "y", -4, -13)]


def _walk_pairs(rows, ttl):
    """Direct simulation of the waiting-row state machine, one key."""
    out, waiting = [], None
    for seq, ts, v in rows:
        if waiting is not None and ts - waiting[1] < ttl:
            out.append((waiting[0], seq, int((waiting[2] + v) / 2)))
            waiting = None
        else:
            waiting = (seq, ts, v)
    return out


def test_pairs_with_expiry_equal_state_machine(spark):
    # One value expires alone; then come pairs, one of them negative, and a tie in time.
    base = dt.datetime(2026, 3, 2)
    rows = [(1, 0, 40), (2, 25, 9), (3, 27, 16), (4, 33, -6), (5, 36, -1), (6, 70, 11), (7, 71, 2), (8, 71, 5)]
    df = spark.createDataFrame(
        [(1, seq, base + dt.timedelta(seconds=s), v) for seq, s, v in rows], "k int, seq bigint, ts timestamp, v bigint"
    )
    want = _walk_pairs([(seq, s, v) for seq, s, v in rows], 10)
    assert want == [(2, 3, 12), (4, 5, -3), (6, 7, 6)]
    for split in (1_000_000, 2):
        got = count_pairs_with_expiry(df, ["k"], ["ts", "seq"], "ts", ["seq", "v"], 10_000_000, split)
        got = got.select(F.col("prev.seq"), "seq", truncated_average(F.col("prev.v"), F.col("v"))).collect()
        assert sorted(tuple(r) for r in got) == want


def test_pair_average_matches_brute_force_on_odd_rows(spark, odd_dir):
    al = read_table(spark, odd_dir, "activity_log").filter("user_id is not null and qty is not null")
    by_user = {}
    for r in al.select("user_id", "arrival_ts", "arrival_seq", "qty").orderBy("arrival_ts", "arrival_seq").collect():
        by_user.setdefault(r.user_id, []).append((r.arrival_seq, r.arrival_ts.timestamp(), r.qty))
    want = sorted((u, a, b, c) for u, rs in by_user.items() for a, b, c in _walk_pairs(rs, 10))
    got = sorted(tuple(r) for r in plans.pair_average_ttl(spark, odd_dir, hot_key_rows=20).collect())
    assert got == want


def test_changelog_replays_to_totals(spark):
    df = spark.createDataFrame([("fig", 1), ("fig", 2), ("plum", 3)], "word string, seq bigint")
    rows = sorted(retract_changelog(df, ["word"], ["seq"], "frequency").collect(), key=lambda r: (r.seq, r.is_add))
    assert [(r.word, r.is_add, r.frequency) for r in rows] == [
        ("fig", True, 1), ("fig", False, 1), ("fig", True, 2), ("plum", True, 1),
    ]


def test_truncated_average_rounds_toward_zero(spark):
    df = spark.createDataFrame([(-3, -4), (3, 4), (-7, 0), (7, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(truncated_average(F.col("a"), F.col("b"))).collect()] == [-3, 3, -3, 3]

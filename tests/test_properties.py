"""Properties checked on generated inputs: sliced scans equal a direct fold, whatever the slicing."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators.distinct import bitmap_count, bitmap_sets
from keyflow.operators.ordered import hot_keys, keyed_scan, scan, slice_hot_keys, split_big_slices
from keyflow.operators.relational import salted_count

BASE = dt.datetime(2026, 3, 2)

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 3),  # key
        st.integers(0, 500),  # seconds after BASE (ties allowed)
        st.one_of(st.none(), st.integers(-1000, 1000)),  # value, sometimes null
    ),
    min_size=1,
    max_size=60,
)


def _fold(rows):
    by_key = defaultdict(list)
    for seq, (k, t, v) in enumerate(rows):
        by_key[k].append((t, seq, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        total, low, high, count, prev, first = None, None, None, 0, None, items[0][2]
        for t, seq, v in items:
            count += 1
            if v is not None:
                total = v if total is None else total + v
                low = v if low is None else min(low, v)
                high = v if high is None else max(high, v)
            out[seq] = (total, low, high, count, prev, first)
            prev = v
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, hot=st.integers(1, 20))
def test_sliced_scan_equals_direct_fold(spark, rows, hot):
    df = spark.createDataFrame(
        [(seq, k, BASE + dt.timedelta(seconds=t), v) for seq, (k, t, v) in enumerate(rows)],
        "seq bigint, k int, ts timestamp, v bigint",
    )
    out = keyed_scan(
        df,
        ["k"],
        ["ts", "seq"],
        [
            scan("s", "sum", "v"), scan("lo", "min", "v"), scan("hi", "max", "v"), scan("n", "count"),
            scan("p", "prev", "v"), scan("f", "first", "v"),
        ],
        hot_key_rows=hot,
    )
    got = {r.seq: (r.s, r.lo, r.hi, r.n, None if r.p is None else r.p.v, r.f) for r in out.collect()}
    assert got == _fold(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.one_of(st.integers(-(2**63), 2**63 - 1), st.integers(-70000, 70000)), max_size=80))
def test_bitmap_count_equals_count_distinct(spark, ids):
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(ids)] or [(0, None)], "g int, id bigint")
    got = {r.g: r.distinct_count for r in bitmap_count(bitmap_sets(df, ["g"], "id"), ["g"]).collect()}
    want = {r.g: r.c for r in df.groupBy("g").agg(F.countDistinct("id").alias("c")).collect() if r.c}
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.sampled_from(["home", "list", "cart", None]), min_size=1, max_size=200), salts=st.integers(1, 7))
def test_salted_count_equals_plain_count(spark, keys, salts):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id bigint, k string")
    got = {r.k: r["count"] for r in salted_count(df, ["k"], F.col("id"), salts).collect()}
    want = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert got == want


def test_sliced_scan_with_a_burst_in_one_slice(spark):
    # One key: a few rows spread over an hour and a dense burst of 400 rows inside one second.
    rows = [(0, t * 600, (t * 7) % 11) for t in range(6)] + [(0, 1800, i % 5 - 2) for i in range(400)] + [(1, 5, 1)]
    df = spark.createDataFrame(
        [(seq, k, BASE + dt.timedelta(seconds=t, microseconds=seq), v) for seq, (k, t, v) in enumerate(rows)],
        "seq bigint, k int, ts timestamp, v bigint",
    )
    out = keyed_scan(df, ["k"], ["ts", "seq"], [scan("s", "sum", "v"), scan("n", "count"), scan("p", "prev", "v")], hot_key_rows=20)
    got = {r.seq: (r.s, r.n, None if r.p is None else r.p.v) for r in out.collect()}
    want = {}
    for k in (0, 1):
        items = sorted((rows[i][1] * 1_000_000 + i, i, rows[i][2]) for i in range(len(rows)) if rows[i][0] == k)
        total, prev = 0, None
        for n, (_, seq, v) in enumerate(items, 1):
            total += v
            want[seq] = (total, n, prev)
            prev = v
    assert got == want
    # The burst really was cut again: its rows span many sub-slices.
    sliced = split_big_slices(slice_hot_keys(df, ["k"], "ts", hot_keys(df, ["k"], "ts", 20)), ["k"], ["ts", "seq"], 20)
    assert sliced.filter("k = 0").select("_kf_slice", "_kf_sub").distinct().count() > 10


def _walk_pairs(items, ttl):
    out, waiting = [], None
    for t, seq, v in items:
        if waiting is not None and t - waiting[0] < ttl:
            total = waiting[2] + v
            out.append((waiting[1], seq, abs(total) // 2 * (1 if total >= 0 else -1)))
            waiting = None
        else:
            waiting = (t, seq, v)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(-9, 9)), min_size=1, max_size=50),
    hot=st.integers(1, 30),
)
def test_expiring_pairs_equal_state_machine(spark, rows, hot):
    from keyflow.operators.rolling import count_pairs_with_expiry, truncated_average

    df = spark.createDataFrame(
        [(seq, k, BASE + dt.timedelta(seconds=t), v) for seq, (k, t, v) in enumerate(rows)], "seq bigint, k int, ts timestamp, v bigint"
    )
    pairs = count_pairs_with_expiry(df, ["k"], ["ts", "seq"], "ts", ["seq", "v"], 10_000_000, hot)
    got = sorted(tuple(r) for r in pairs.select(F.col("prev.seq"), "seq", truncated_average(F.col("prev.v"), F.col("v"))).collect())
    want = []
    for k in {r[0] for r in rows}:
        items = sorted((t, seq, v) for seq, (kk, t, v) in enumerate(rows) if kk == k)
        want += _walk_pairs(items, 10)
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(-20000, 90000), min_size=1, max_size=60), hot=st.integers(1, 30))
def test_watermark_late_flags_equal_direct_loop(spark, times, hot):
    from keyflow.operators.windows import late_flag, running_watermark

    df = spark.createDataFrame(list(enumerate(times)), "seq bigint, ts_ms bigint")
    traced = running_watermark(df, ["seq"], "ts_ms", 5000, floor_at_zero=True, hot_key_rows=hot)
    got = {r.seq: (r.wm_before, r.late) for r in traced.withColumn("late", late_flag(F.col("ts_ms"), 5000, F.col("wm_before"))).collect()}
    want, high = {}, None
    for seq, t in enumerate(times):
        wm = max(0, high if high is not None else 0) - 5000
        window_last = (t // 5000) * 5000 + 4999
        want[seq] = (wm, window_last <= wm)
        high = t if high is None else max(high, t)
    assert got == want


def test_sliced_scan_with_many_rows_at_one_instant(spark):
    # A bulk load: 300 rows of one key share one timestamp; a few more come before and after.
    rows = [(0, 0, 1)] + [(0, 100, i % 7 - 3) for i in range(300)] + [(0, 200, 5), (1, 50, 2)]
    df = spark.createDataFrame(
        [(seq, k, BASE + dt.timedelta(seconds=t), v) for seq, (k, t, v) in enumerate(rows)], "seq bigint, k int, ts timestamp, v bigint"
    )
    out = keyed_scan(df, ["k"], ["ts", "seq"], [scan("s", "sum", "v"), scan("p", "prev", "seq")], hot_key_rows=20)
    got = {r.seq: (r.s, None if r.p is None else r.p.seq) for r in out.collect()}
    want, total, prev = {}, 0, None
    for seq, (k, t, v) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[1][1], x[0])):
        if k == 1:
            continue
        total += v
        want[seq] = (total, prev)
        prev = seq
    want[len(rows) - 1] = (2, None)
    assert got == want
    sliced = split_big_slices(slice_hot_keys(df, ["k"], "ts", hot_keys(df, ["k"], "ts", 20)), ["k"], ["ts", "seq"], 20)
    assert sliced.filter("k = 0").select("_kf_slice", "_kf_sub", "_kf_tie").distinct().count() > 10


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    versions=st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 20), st.booleans(), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
        max_size=25,
    ),
    facts=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 25)), min_size=1, max_size=25),
    hot=st.integers(1, 10),
)
def test_asof_join_equals_brute_force(spark, versions, facts, hot):
    from keyflow.operators.joins import asof_join

    vdf = spark.createDataFrame(
        [(k, BASE + dt.timedelta(seconds=t), d, p) for k, t, d, p in versions] or [(9, BASE, False, None)],
        "k int, updated_at timestamp, deleted boolean, province string",
    )
    fdf = spark.createDataFrame(
        [(k, BASE + dt.timedelta(seconds=t), seq) for seq, (k, t) in enumerate(facts)], "k int, ts timestamp, seq bigint"
    )
    out = asof_join(fdf, vdf, ["k"], "ts", "updated_at", ["deleted", "province"], "seq", hot)
    got = {r.seq: None if r.version is None else (r.version.deleted, r.version.province) for r in out.collect()}

    def rank(v):
        # Greatest time wins; then deleted (true above false), then province (null lowest).
        return (v[1], v[2], (v[3] is not None, v[3] or ""))

    want = {}
    for seq, (k, t) in enumerate(facts):
        candidates = [v for v in versions if v[0] == k and v[1] <= t]
        best = max(candidates, key=rank) if candidates else None
        want[seq] = None if best is None else (best[2], best[3])
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["e1", "e2", "e3"]), st.integers(0, 9), st.integers(0, 3)), min_size=1, max_size=60))
def test_first_rows_and_top_k_equal_brute_force(spark, rows):
    from keyflow.operators.ordered import first_rows
    from keyflow.operators.relational import top_k_per_group

    df = spark.createDataFrame([(e, t, seq, g) for seq, (e, t, g) in enumerate(rows)], "e string, t int, seq bigint, g int").repartition(4)
    got = {r.e: r.seq for r in first_rows(df, ["e"], ["t", "seq"]).collect()}
    want = {}
    for seq, (e, t, g) in enumerate(rows):
        if e not in want or (t, seq) < want[e]:
            want[e] = (t, seq)
    assert got == {e: s for e, (t, s) in want.items()}

    top = top_k_per_group(df, ["g"], [F.desc("t"), F.asc("seq")], 2)
    got_top = sorted((r.g, r["rank"], r.seq) for r in top.collect())
    want_top = []
    for g in {r[2] for r in rows}:
        ranked = sorted(((t, seq) for seq, (e, t, gg) in enumerate(rows) if gg == g), key=lambda x: (-x[0], x[1]))[:2]
        want_top += [(g, i + 1, seq) for i, (t, seq) in enumerate(ranked)]
    assert got_top == sorted(want_top)

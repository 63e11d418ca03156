"""Small hand-worked inputs with known answers, one test per input style."""

import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.parse import parse_key_epoch
from keyflow.operators.ordered import scan
from keyflow.operators.patterns import adjacent_matches
from keyflow.operators.relational import count_records
from keyflow.operators.rolling import count_pairs_with_expiry, rolling, truncated_average
from keyflow.operators.routing import first_match_route, labels, select_branch
from keyflow.operators.windows import late_flag, running_watermark
from keyflow.plans.text import sliding_counts, word_counts, word_frequency_sql
from keyflow.sources.topics import TEST_TOPICS, decode_records, select_topics


def test_text_lines_word_count(spark):
    lines = spark.createDataFrame([("Rain; rain & RAIN!",), ("",), ("snow_2 then sun",), ("xİy sun",)], "line string")
    assert sorted(tuple(r) for r in word_counts(lines).collect()) == [("rain", 3), ("snow_2", 1), ("sun", 2), ("then", 1), ("x", 1), ("y", 1)]


def test_word_frequencies_sql(spark):
    rows = spark.createDataFrame([("oak", 7), ("Elm", 2), ("oak", 5)], "word string, frequency bigint")
    assert sorted(tuple(r) for r in word_frequency_sql(spark, rows).collect()) == [("Elm", 2), ("oak", 12)]


def test_meter_readings_running_values_and_routes(spark):
    df = spark.createDataFrame([(10, "gas", 40), (20, "water", 15), (30, "gas", -8), (40, "heat", 3), (50, "water", 6)], "seq bigint, meter string, v int")
    out = rolling(df.filter("meter != 'heat'"), ["meter"], ["seq"], [scan("s", "sum", "v")])
    assert [r.s for r in out.orderBy("seq").collect()] == [40, 15, 32, 21]
    routed = df.select("seq", first_match_route([("fuel", F.col("meter") == "gas"), ("wet", F.col("meter") == "water")]).alias("route"))
    assert [r.route for r in routed.orderBy("seq").collect()] == ["fuel", "wet", "fuel", None, "wet"]


def test_keyed_values_pair_average(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(1, "p", 10, start), (2, "q", -9, start), (3, "p", 21, start), (4, "q", -2, start), (5, "p", 100, start)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint, ts timestamp")
    pairs = count_pairs_with_expiry(df, ["k"], ["seq"], "ts", ["v"], 10**12)
    assert sorted(r[0] for r in pairs.select(truncated_average(F.col("prev.v"), F.col("v"))).collect()) == [-5, 15]


def test_search_events_adjacent_pattern(spark):
    # Visitors and terms made up for the test.
    rows = [(1, "v7", "tent"), (2, "v9", "tent"), (3, "v7", "tent"), (4, "v9", "rope"), (5, "v9", "tent"), (6, "v7", "tent"), (7, "v7", None), (8, "v7", "tent")]
    df = spark.createDataFrame(rows, "seq bigint, visitor string, term string")
    tent = lambda c: c("term") == "tent"
    assert sorted(r.seq for r in adjacent_matches(df, ["visitor"], ["seq"], ["term"], tent, tent).collect()) == [3, 6]


def test_items_split_and_join(spark):
    items = spark.createDataFrame([("name0", 0), ("name1", 1), ("name2", 2), ("name2", 2), ("name3", 3)], "name string, id int")
    labelled = items.withColumn("labels", labels([("even", F.col("id") % 2 == 0), ("odd", F.col("id") % 2 == 1)]))
    even, odd = select_branch(labelled, "labels", "even"), select_branch(labelled, "labels", "odd")
    assert sorted(r.id for r in even.collect()) == [0, 2, 2] and sorted(r.id for r in odd.collect()) == [1, 3]

    def join(e, o):
        return e.select(F.col("id").alias("a_id"), F.col("name").alias("a_name")).join(
            o.select(F.col("id").alias("b_id"), F.col("name").alias("b_name")), F.col("a_name") == F.col("b_name")
        )

    assert join(even, odd).count() == 0
    odd2 = odd.unionByName(spark.createDataFrame([("name2", 5)], "name string, id int").withColumn("labels", F.array(F.lit("odd"))))
    assert sorted(tuple(r) for r in join(even, odd2).collect()) == [(2, "name2", 5, "name2")] * 2


def test_timestamped_lines_watermark_and_windows(spark):
    lines = ["a,3000", "a,1000", "a,7000", "a,10000", "a,500", "a,200", "a,6000", "a,15000", "a,60000"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string").select("seq", parse_key_epoch("line").alias("p"))
    df = df.select("seq", "p.key", "p.ts_ms")
    traced = running_watermark(df, ["seq"], "ts_ms", 5000, floor_at_zero=True)
    rows = traced.withColumn("late", late_flag(F.col("ts_ms"), 5000, F.col("wm_before"))).orderBy("seq").collect()
    assert [r.wm_after for r in rows] == [-2000, -2000, 2000, 5000, 5000, 5000, 5000, 10000, 55000]
    assert [r.seq for r in rows if r.late] == [4, 5]
    kept = traced.filter(~late_flag(F.col("ts_ms"), 5000, F.col("wm_before")))
    best = kept.groupBy("key", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(5000))).alias("w0")).agg(F.min("ts_ms").alias("m"))
    assert sorted(r.m for r in best.collect()) == [1000, 6000, 10000, 15000, 60000]


def test_lines_with_arrival_time_sliding_counts_and_counter(spark):
    df = spark.createDataFrame(
        [("a b a", dt.datetime(1970, 1, 1, 0, 0, 10)), ("a", dt.datetime(1970, 1, 1, 0, 0, 12, 500000))],
        "line string, arrival_ts timestamp",
    )
    counted, obs = count_records(df)
    got = {(r.word, r.window_start.second): r["count"] for r in sliding_counts(counted).collect()}
    assert obs.get["records"] == 2
    want = {("a", s): 2 for s in (6, 7)} | {("a", s): 3 for s in (8, 9, 10)} | {("a", s): 1 for s in (11, 12)}
    want |= {("b", s): 1 for s in (6, 7, 8, 9, 10)}
    assert got == want and len(got) == 12


def test_topic_records_decode_and_select(spark):
    title = "Größe – 42 €"
    rows = [
        ("test", 0, 0, None, title.encode()), ("test", 1, 0, b"k1", None), ("testA1", 0, 0, b"k2", b"x"),
        ("test_a", 0, 0, b"k3", b"y"), ("mytest", 0, 0, b"k4", b"z"), ("test", 0, 1, b"k5", b"\xff\xfe"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary")
    decoded = {(r.topic, r.partition, r.offset): (r.key, r.value, r.bad_utf8) for r in decode_records(df).collect()}
    assert decoded[("test", 0, 0)] == (None, title, False)
    assert decoded[("test", 1, 0)] == ("k1", None, False)
    assert decoded[("test", 0, 1)] == ("k5", None, True)
    assert sorted(r.topic for r in df.filter(F.col("topic") == "test").collect()) == ["test"] * 3
    assert sorted({r.topic for r in select_topics(df, TEST_TOPICS).collect()}) == ["test", "testA1"]


def test_count_window_average_general_size(spark):
    from keyflow.operators.rolling import count_window_average

    df = spark.createDataFrame([(1, "a", 8), (2, "a", -1), (3, "b", 50), (4, "a", 4), (5, "a", -11), (6, "a", 90)], "seq bigint, k string, v bigint")
    assert sorted(r.average for r in count_window_average(df, ["k"], ["seq"], "v", 2).collect()) == [-3, 3]
    assert [r.average for r in count_window_average(df, ["k"], ["seq"], "v", 3, hot_key_rows=2).collect()] == [3]


def test_utc_buckets_on_both_sides_of_the_epoch(spark):
    from keyflow.functions.time import hour_start, minute_start, utc_day, week_start

    stamps = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
        dt.datetime(1970, 1, 1, 0, 0, 0),
        dt.datetime(2026, 3, 8, 23, 30, 0, 1),
        dt.datetime(2026, 3, 9, 0, 0, 0),
    ]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = df.select(utc_day("ts").alias("d"), hour_start("ts").alias("h"), minute_start("ts").alias("m")).collect()
    assert [r.d for r in got] == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2026, 3, 8), dt.date(2026, 3, 9)]
    assert got[0].h == dt.datetime(1969, 12, 31, 23, 0) and got[0].m == dt.datetime(1969, 12, 31, 23, 59)
    assert got[2].h == dt.datetime(2026, 3, 8, 23, 0) and got[2].m == dt.datetime(2026, 3, 8, 23, 30)
    days = spark.createDataFrame([(dt.date(2026, 3, d),) for d in range(2, 10)], "d date")
    weeks = [r.w for r in days.select(week_start("d").alias("w")).collect()]
    assert weeks == [dt.date(2026, 3, 2)] * 7 + [dt.date(2026, 3, 9)]

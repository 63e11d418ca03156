import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import activity_streams, product_streams, text, topic_streams
from keyflow.session import new_run_dir
from tests.oracle import assert_same, rows_of


def test_stream_jobs_on_odd_rows(spark, odd_dir):
    assert_same(activity_streams.deduped_hourly_views(spark, odd_dir, slices=4), odd_dir, activity_streams.DEDUPED_HOURLY_VIEWS_SQL)
    assert_same(activity_streams.store_dedup_load(spark, odd_dir, slices=2), odd_dir, activity_streams.STORE_DEDUP_LOAD_SQL)


def test_store_dedup_rerun_loads_nothing(spark, sf_dir):
    store = new_run_dir(spark, "test_store")
    first = activity_streams.store_dedup_load(spark, sf_dir, store_root=store)
    n_first = first.count()
    assert n_first > 0
    second = activity_streams.store_dedup_load(spark, sf_dir, store_root=store, slices=2)
    assert second.count() == 0


def test_profile_lookup_enriches_every_signed_in_row(spark, sf_dir):
    out = activity_streams.profile_lookup_live_refresh(spark, sf_dir)
    got = out.count()
    want = spark.read.parquet(f"{sf_dir}/activity_log.parquet").filter("user_id is not null").count()
    assert got == want
    assert out.filter(~F.col("matched") & F.col("province").isNotNull()).count() == 0


def test_bloom_screen_keeps_guarantees(spark, sf_dir):
    from keyflow.plans.visitors import DEDUP_REDELIVERIES_SQL
    from tests.oracle import duck

    exact = {(r[0], r[1]) for r in duck(sf_dir, DEDUP_REDELIVERIES_SQL)}
    got = rows_of(activity_streams.bloom_screen_dedup(spark, sf_dir))
    ids = [r[1] for r in got]
    assert len(ids) == len(set(ids))
    assert set(got) <= exact
    assert len(exact) - len(got) <= 0.01 * len(exact)


def test_bloom_filter_has_no_false_negatives(spark):
    from keyflow.operators.bloom import BloomSpec, bloom_blocks, not_seen

    spec = BloomSpec.for_items(5000, 0.01)
    keys = spark.range(0, 20_000).select(F.col("id"), F.col("id").cast("string").alias("block"))
    filters = bloom_blocks(keys.where("id < 5000"), "block", spec).union(bloom_blocks(keys.where("id BETWEEN 5000 AND 9999"), "block", spec))
    unseen = [r["id"] for r in not_seen(keys, "block", filters, spec).collect()]
    assert min(unseen) >= 10_000 and len(unseen) >= 0.98 * 10_000


def test_key_store_reads_few_segments_and_only_touched_buckets(spark, monkeypatch):
    from keyflow.streaming import dedup

    monkeypatch.setattr(dedup, "FAN", 3)
    assert dedup.cover(0) == [] and dedup.cover(14) == [(2, 0), (1, 3), (0, 12), (0, 13)]
    root = new_run_dir(spark, "test_buckets")
    dedup.init_store(spark, root, base=spark.createDataFrame([("old",)], "event_id string"))
    loaded = []
    sink = dedup.key_store_sink(spark, root, ["n"], lambda rows, bid: loaded.append(sorted(r["event_id"] for r in rows.collect())), "run")
    for batch in range(10):
        sink(spark.createDataFrame([(f"k{batch}", 1), (f"k{batch // 2}", 2), ("old", 3), (f"k{batch}", 4)], "event_id string, n int"), batch)
    assert loaded == [[f"k{i}"] for i in range(10)]
    store = dedup.KeyStore(spark, root)
    assert len(store.before("run", 10)) == 3
    read = store.read(store.before("run", 10), [5])
    assert all("/bucket=5/" in p for (p,) in read.select(F.input_file_name()).collect()) and "PartitionFilters: [isnotnull(bucket" in read._jdf.queryExecution().toString()


def test_asof_stream_picks_up_new_versions_without_restart(spark, sf_dir):
    from keyflow.plans.dimensions import PURCHASE_PROFILE_ASOF_SQL
    from keyflow.sources.tables import read_table

    # The store starts with the versions older than the second slice and gains the rest before it lands.
    store = new_run_dir(spark, "test_profile_store")
    versions = read_table(spark, sf_dir, "user_profiles")
    arrivals = read_table(spark, sf_dir, "activity_log").agg(F.min("arrival_ts"), F.max("arrival_ts")).collect()[0]
    cut = arrivals[0] + (arrivals[1] - arrivals[0]) / 2
    versions.filter(F.col("updated_at") <= F.lit(cut)).write.mode("overwrite").parquet(store)

    def before_slice(i):
        if i == 1:
            versions.filter(F.col("updated_at") > F.lit(cut)).write.mode("append").parquet(store)

    out = activity_streams.purchase_profile_asof_stream(spark, sf_dir, profile_store=store, slices=2, before_slice=before_slice)
    assert_same(out, sf_dir, PURCHASE_PROFILE_ASOF_SQL)


@pytest.mark.parametrize("slices", [1, 3])
def test_keyed_state_pairs_on_arrival_clock_equal_batch_rule(spark, sf_dir, slices):
    from keyflow.plans.rolling import PAIR_AVERAGE_TTL_SQL

    out = activity_streams.pair_average_processing_ttl(spark, sf_dir, slices=slices, event_time=True)
    assert_same(out, sf_dir, PAIR_AVERAGE_TTL_SQL)


def test_key_store_sink_survives_a_failed_batch(spark, sf_dir):
    from keyflow.sources.tables import read_table
    from keyflow.streaming.dedup import init_store, key_store_sink
    from keyflow.streaming.runner import replay, run_dirs, run_until_caught_up
    from keyflow.streaming.sinks import read_batches, write_batch

    landing, ckpt, out = run_dirs(spark, "test_failed_batch")
    store = f"{out}_keys"
    init_store(spark, store)
    failures = {"left": 1}

    def on_new(rows, batch_id):
        write_batch(rows.select("arrival_seq", "event_id"), out, batch_id)
        if batch_id == 1 and failures["left"]:
            failures["left"] -= 1
            raise RuntimeError("simulated crash after the rows were written, before the keys were stored")

    sink = key_store_sink(spark, store, ["arrival_ts", "arrival_seq"], on_new, "run-under-test")

    def build(stream):
        return stream.writeStream.foreachBatch(sink)

    table = read_table(spark, sf_dir, "activity_log")
    with pytest.raises(Exception):
        replay(spark, table, "arrival_ts", landing, ckpt, build, slices=3)
    # Restart from the same checkpoint: the failed batch runs again over what had landed.
    run_until_caught_up(build(spark.readStream.schema(table.schema).parquet(landing)).option("checkpointLocation", ckpt))
    got = rows_of(read_batches(spark, out, "arrival_seq bigint, event_id string, batch_id int").select("arrival_seq", "event_id"))
    firsts = spark.read.parquet(landing).groupBy("event_id").agg(F.min(F.struct("arrival_ts", "arrival_seq")).alias("m"))
    want = {(r.seq, r.event_id) for r in firsts.select(F.col("m.arrival_seq").alias("seq"), "event_id").collect()}
    assert len(got) == len(set(got)) and set(got) == want


def test_profile_lookup_matches_sql(spark, odd_dir):
    assert_same(activity_streams.profile_lookup_live_refresh(spark, odd_dir, slices=2), odd_dir, activity_streams.PROFILE_LOOKUP_LIVE_REFRESH_SQL)


def test_bounded_stream_join_keeps_pairs_within_the_bound(spark, sf_dir):
    out = product_streams.even_odd_name_join(spark, sf_dir, delay="36500 days", within_seconds=30 * 86400)
    sql = product_streams.EVEN_ODD_NAME_JOIN_SQL.replace(
        "WHERE e.product_id % 2 = 0", "WHERE abs(epoch(e.listed_at) - epoch(o.listed_at)) <= 30 * 86400 AND e.product_id % 2 = 0"
    )
    assert_same(out, sf_dir, sql)


def test_dedup_within_watermark_on_a_stream(spark, sf_dir):
    from keyflow.operators.distinct import dedup_within_watermark
    from keyflow.sources.tables import read_table
    from keyflow.streaming.runner import replay, run_dirs

    landing, ckpt, out = run_dirs(spark, "test_dedup_within_watermark")

    def build(stream):
        kept = dedup_within_watermark(stream.select("event_id", "arrival_ts"), ["event_id"], "arrival_ts", "7 days")
        return kept.writeStream.format("parquet").option("path", out).outputMode("append")

    table = read_table(spark, sf_dir, "activity_log")
    replay(spark, table, "arrival_ts", landing, ckpt, build, slices=3)
    ids = [r.event_id for r in spark.read.parquet(out).collect()]
    assert len(ids) == len(set(ids)) == table.select("event_id").distinct().count()


def test_pattern_read_picks_up_a_topic_that_appears_later(spark):
    import datetime as dt

    from keyflow.sources.tables import SCHEMAS

    # Made-up log: 'testLate' only has records at high offsets, so it lands in the last replayed slice.
    ts = dt.datetime(2026, 3, 2)
    rows = [(None, f"v{i}".encode(), "testViews", 0, i, ts, 0) for i in range(30)]
    rows += [(b"k", b"late", "testLate", 0, 25 + i, ts, 0) for i in range(5)]
    rows += [(None, b"x", "test_audit", 0, i, ts, 0) for i in range(30)]
    base = new_run_dir(spark, "test_topic_discovery")
    spark.createDataFrame(rows, SCHEMAS["topic_records"]).write.parquet(f"{base}/topic_records.parquet")
    got = topic_streams.topic_pattern_read(spark, base, slices=3)
    counts = {r.topic: r["count"] for r in got.groupBy("topic").count().collect()}
    assert counts == {"testViews": 30, "testLate": 5}


def test_views_per_minute_stream_ends_with_batch_counts(spark, odd_dir):
    from keyflow.plans.activity_windows import VIEWS_PER_TYPE_MINUTE_SQL

    assert_same(activity_streams.views_per_type_minute_stream(spark, odd_dir, slices=4), odd_dir, VIEWS_PER_TYPE_MINUTE_SQL)

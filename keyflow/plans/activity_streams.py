"""Streaming jobs over the activity log: replay, continuous SQL, exactly-once and Bloom dedup, live lookups, keyed state.

A job streams the table's own folder in place, as it would a folder files land
in. With ``slices`` > 0 it replays a copy in arrival-ordered slices and restarts
from its checkpoint after each (see ``keyflow.streaming.runner.replay_table``).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.functions.text import normalize_action
from keyflow.functions.time import hour_start
from keyflow.operators.bloom import BloomSpec, bloom_blocks, not_seen
from keyflow.operators.joins import latest_versions
from keyflow.operators.ordered import first_rows
from keyflow.plans.dimensions import LATEST_PROFILE_SQL, PROFILE_COLUMNS, VERSION_TIEBREAK, profile_at_arrival
from keyflow.sources.tables import SCHEMAS, read_table
from keyflow.streaming.arrival import stored_bytes
from keyflow.streaming.dedup import init_store, key_store_sink
from keyflow.streaming.keyed import PAIR_STATE, PAIRS, pair_averages, state_on_disk
from keyflow.streaming.runner import replay_in_order, replay_table, run_dirs
from keyflow.streaming.sinks import latest_per_key, read_batches, write_batch


ARRIVAL = ["arrival_ts", "arrival_seq"]
#: Groups of users that share one state of waiting values.
PAIR_BUCKETS = 2_048


def activity_replay_to_table(spark: SparkSession, base_dir: str, slices: int = 0) -> DataFrame:
    """Replay the activity log in arrival order into a table, unchanged, stopping when caught up."""
    landing, ckpt, out = run_dirs(spark, "activity_replay_to_table")
    replay_table(
        spark, base_dir, "activity_log", "arrival_ts", landing, ckpt,
        lambda s: s.writeStream.format("parquet").option("path", out).outputMode("append"),
        slices=slices,
    )
    written = spark.read.schema(SCHEMAS["activity_log"]).parquet(out)
    return written.select("arrival_seq", "arrival_ts", "event_id", "event_ts", "user_id", "action", "amount_cents")


ACTIVITY_REPLAY_TO_TABLE_SQL = """
SELECT arrival_seq, arrival_ts, event_id, event_ts, user_id, action, amount_cents FROM activity_log
"""


CONTINUOUS_ACTION_TOTALS = r"""
SELECT lower(regexp_replace(action, '^\\s+|\\s+$', '')) AS action,
       count(*) AS events,
       sum(amount_cents) AS amount_cents
FROM {view}
GROUP BY lower(regexp_replace(action, '^\\s+|\\s+$', ''))
"""


def continuous_action_totals_sql(spark: SparkSession, base_dir: str, slices: int = 0) -> DataFrame:
    """A SQL aggregate over the activity stream, published after every micro-batch (update mode)."""
    landing, ckpt, out = run_dirs(spark, "continuous_action_totals_sql")
    view = f"activity_stream_{uuid.uuid4().hex[:8]}"

    def build(stream: DataFrame):
        stream.createOrReplaceTempView(view)
        totals = spark.sql(CONTINUOUS_ACTION_TOTALS.format(view=view))
        return totals.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, out, bid))

    replay_table(spark, base_dir, "activity_log", "arrival_ts", landing, ckpt, build, slices=slices)
    return latest_per_key(spark, out, ["action"]).select("action", "events", "amount_cents")


CONTINUOUS_ACTION_TOTALS_SQL = """
SELECT lower(trim(action)) AS action, count(*) AS events, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM activity_log GROUP BY 1
"""


def new_events_run(
    spark: SparkSession, base_dir: str, job: str, on_new, store_root: str | None, base: DataFrame | None, slices: int,
    with_newest: bool = False,
) -> str:
    """Stream the activity log and hand each event's first arrival to ``on_new(rows, batch_id, out)``; returns ``out``.

    ``with_newest`` also hands on the latest arrival time of the micro-batch, redelivered rows included.
    """
    landing, ckpt, out = run_dirs(spark, job)
    store = store_root or f"{out}_keys"
    init_store(spark, store, base=base)
    run_id = uuid.uuid5(uuid.NAMESPACE_URL, ckpt).hex

    def sink(batch: DataFrame, batch_id: int) -> None:
        more = (batch.agg(F.max("arrival_ts")).first()[0],) if with_newest else ()
        key_store_sink(spark, store, ARRIVAL, lambda df, bid: on_new(df, bid, out, *more), run_id)(batch, batch_id)

    replay_in_order(spark, base_dir, "activity_log", "arrival_ts", landing, ckpt, sink, slices=slices)
    return out


def store_dedup_load(spark: SparkSession, base_dir: str, store_root: str | None = None, slices: int = 0) -> DataFrame:
    """Load events not yet in the key store, once each, recording their keys in the store.

    The store is ``seen_keys`` plus the keys this job appends under
    ``store_root``; a second run against the same store loads nothing.
    """
    seen = read_table(spark, base_dir, "seen_keys").select("event_id")

    def on_new(rows: DataFrame, batch_id: int, out: str) -> None:
        write_batch(rows.select("arrival_seq", "event_id"), out, batch_id)

    out = new_events_run(spark, base_dir, "store_dedup_load", on_new, store_root, seen, slices)
    return read_batches(spark, out, "arrival_seq bigint, event_id string, batch_id int").select("arrival_seq", "event_id")


STORE_DEDUP_LOAD_SQL = """
SELECT arrival_seq, event_id FROM (
  SELECT arrival_seq, event_id, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn
  FROM activity_log
) WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM seen_keys)
"""


def deduped_hourly_views(spark: SparkSession, base_dir: str, slices: int = 0) -> DataFrame:
    """Exactly-once page views per page type per event-time hour, first arrivals only, across restarts."""

    def on_new(rows: DataFrame, batch_id: int, out: str) -> None:
        views = rows.filter((normalize_action() == "view") & F.col("event_ts").isNotNull())
        counts = views.groupBy("page_type", hour_start("event_ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("views"))
        write_batch(counts, out, batch_id)

    out = new_events_run(spark, base_dir, "deduped_hourly_views", on_new, None, None, slices)
    return (
        read_batches(spark, out, "page_type string, hour_start timestamp, views bigint, batch_id int")
        .groupBy("page_type", "hour_start")
        .agg(F.sum("views").cast("bigint").alias("views"))
    )


DEDUPED_HOURLY_VIEWS_SQL = """
SELECT page_type, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, count(*) AS views FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn FROM activity_log
) WHERE rn = 1 AND lower(trim(action)) = 'view' AND event_ts IS NOT NULL GROUP BY ALL
"""


def bloom_screen_dedup(
    spark: SparkSession, base_dir: str, false_positive_rate: float = 0.001, periods: int = 4, keep: int | None = None
) -> DataFrame:
    """Drop redeliveries by screening ids against Bloom filters of the ids seen in earlier periods.

    The log is read in ``periods`` micro-batches in order of arrival. Within one the
    first arrival of each id is kept exactly. Earlier ones are known only by
    a compact filter each, so a first delivery is lost when a filter gives a false
    positive. ``keep`` limits the filters looked at to the latest ones, for streams
    without end whose redeliveries come soon; by default all are.
    """
    landing, ckpt, out = run_dirs(spark, "bloom_screen_dedup")
    spec = BloomSpec.for_items(read_table(spark, base_dir, "activity_log").count() // periods, false_positive_rate)
    filters = f"{out}_filters"

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = first_rows(batch.select("event_id", *ARRIVAL), ["event_id"], ARRIVAL).persist()
        try:
            kept = firsts
            if batch_id:
                earlier = read_batches(spark, filters).where(F.col("batch_id").between(batch_id - (keep or batch_id), batch_id - 1))
                kept = not_seen(firsts, "event_id", earlier, spec)
            write_batch(kept.select("arrival_seq", "event_id"), out, batch_id)
            write_batch(bloom_blocks(firsts, "event_id", spec), filters, batch_id)
        finally:
            firsts.unpersist()

    replay_in_order(spark, base_dir, "activity_log", "arrival_ts", landing, ckpt, sink, batch_bytes=-(-stored_bytes(spark, base_dir, "activity_log") // periods))
    return read_batches(spark, out, "arrival_seq bigint, event_id string, batch_id int").select("arrival_seq", "event_id")


def profile_lookup_live_refresh(
    spark: SparkSession, base_dir: str, refresh_seconds: float = 0.0, slices: int = 0
) -> DataFrame:
    """Enrich the live activity stream from the profile store, re-read when the cached copy is stale.

    The dimension is re-read at most every ``refresh_seconds`` (0: every
    micro-batch) and reduced to each user's latest version, so a change in the
    store reaches the stream without a restart.
    """
    landing, ckpt, out = run_dirs(spark, "profile_lookup_live_refresh")
    cache: dict[str, object] = {}

    def current_profiles() -> DataFrame:
        now = time.monotonic()
        if "df" not in cache or now - cache["at"] >= refresh_seconds:
            if "df" in cache:
                cache["df"].unpersist()
            versions = read_table(spark, base_dir, "user_profiles").select(*PROFILE_COLUMNS)
            prof = latest_versions(versions, ["user_id"], ["updated_at", *VERSION_TIEBREAK])
            cache["df"] = prof.persist()
            cache["at"] = now
        return cache["df"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        prof = current_profiles()
        rows = batch.filter(F.col("user_id").isNotNull()).select("arrival_seq", "user_id")
        joined = rows.join(prof, "user_id", "left")
        matched = F.coalesce(~F.col("deleted"), F.lit(False))
        write_batch(
            joined.select(
                "arrival_seq", "user_id", matched.alias("matched"),
                F.when(matched, F.col("province")).alias("province"),
                F.when(matched, F.col("city")).alias("city"),
                F.when(matched, F.col("member_level")).alias("member_level"),
            ),
            out, batch_id,
        )

    replay_in_order(spark, base_dir, "activity_log", "arrival_ts", landing, ckpt, sink, slices=slices)
    if "df" in cache:
        cache["df"].unpersist()
    return read_batches(spark, out).drop("batch_id")


PROFILE_LOOKUP_LIVE_REFRESH_SQL = f"""
WITH p AS ({LATEST_PROFILE_SQL})
SELECT a.arrival_seq, a.user_id, coalesce(NOT p.deleted, false) AS matched,
       CASE WHEN NOT p.deleted THEN p.province END AS province,
       CASE WHEN NOT p.deleted THEN p.city END AS city,
       CASE WHEN NOT p.deleted THEN p.member_level END AS member_level
FROM activity_log a LEFT JOIN p USING (user_id) WHERE a.user_id IS NOT NULL
"""


def purchase_profile_asof_stream(
    spark: SparkSession,
    base_dir: str,
    profile_store: str | None = None,
    slices: int = 0,
    before_slice=None,
) -> DataFrame:
    """Each purchase with the buyer's profile version in effect at its arrival, on the activity stream.

    Every micro-batch re-reads the profile store (``profile_store``, the
    stored ``user_profiles`` table by default), limited to the batch's buyers,
    so versions added while the stream runs are used without a restart.
    """
    landing, ckpt, out = run_dirs(spark, "purchase_profile_asof")
    store = profile_store or f"{base_dir.rstrip('/')}/user_profiles.parquet"

    def sink(batch: DataFrame, batch_id: int) -> None:
        purchases = batch.filter(F.col("user_id").isNotNull() & (normalize_action() == "purchase")).select(
            "user_id", "arrival_ts", "arrival_seq"
        )
        versions = spark.read.schema(SCHEMAS["user_profiles"]).parquet(store).select(*PROFILE_COLUMNS)
        versions = versions.join(purchases.select("user_id").distinct(), "user_id", "left_semi")
        write_batch(profile_at_arrival(purchases, versions), out, batch_id)

    replay_in_order(spark, base_dir, "activity_log", "arrival_ts", landing, ckpt, sink, slices=slices, before_slice=before_slice)
    return read_batches(spark, out).drop("batch_id")


def pair_average_processing_ttl(
    spark: SparkSession, base_dir: str, ttl_seconds: int = 10, slices: int = 0, event_time: bool = False
) -> DataFrame:
    """Pair averages per user where a waiting value expires ``ttl_seconds`` of wall-clock processing time after its write.

    The clock is the micro-batch's processing time, or that of arrival with
    ``event_time`` (the result then equals the batch job ``pair_average_ttl``).
    Expired values leave the state, so it holds users with a waiting value only.
    """
    landing, ckpt, out = run_dirs(spark, "pair_average_processing_ttl")

    def build(stream: DataFrame):
        clock = F.col("arrival_ts") if event_time else F.current_timestamp()
        rows = stream.withColumn("clock", clock).withWatermark("clock", "0 seconds").where("user_id IS NOT NULL AND qty IS NOT NULL")
        rows = rows.select("user_id", "arrival_ts", "arrival_seq", "qty", "clock", F.unix_micros("clock").alias("clock_us"), F.pmod(F.xxhash64("user_id"), F.lit(PAIR_BUCKETS)).alias("bucket"))
        pairs = rows.groupBy("bucket").applyInPandasWithState(
            pair_averages(ttl_seconds * 1_000_000), PAIRS, PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
        return pairs.writeStream.format("parquet").option("path", out).outputMode("append")

    with state_on_disk(spark):
        replay_table(spark, base_dir, "activity_log", "arrival_ts", landing, ckpt, build, slices=slices, in_order=True)
    return spark.read.schema(PAIRS).parquet(out)


def views_per_type_minute_stream(spark: SparkSession, base_dir: str, slices: int = 0) -> DataFrame:
    """Page views per page type per event-time minute, kept current over the activity stream.

    No watermark: a late row still counts in its own minute however late it
    arrives, so the final counts equal one batch count over the table (the
    state holds every minute seen). Update mode publishes the changed minutes
    after each micro-batch.
    """
    landing, ckpt, out = run_dirs(spark, "views_per_type_minute")

    def build(stream: DataFrame):
        views = stream.filter((normalize_action() == "view") & F.col("event_ts").isNotNull())
        counts = views.groupBy("page_type", F.window("event_ts", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("views"))
        counts = counts.select("page_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views")
        return counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, out, bid))

    replay_table(spark, base_dir, "activity_log", "arrival_ts", landing, ckpt, build, slices=slices)
    return latest_per_key(spark, out, ["page_type", "window_start"]).select("page_type", "window_start", "window_end", "views")

import pytest

from keyflow.operators.distinct import bitmap_count, bitmap_sets
from keyflow.plans import visitors as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.exact_distinct_visitors, plans.EXACT_DISTINCT_VISITORS_SQL),
    (plans.new_visitors_per_day, plans.NEW_VISITORS_PER_DAY_SQL),
    (plans.weekly_distinct_visitors_by_device, plans.WEEKLY_DISTINCT_VISITORS_BY_DEVICE_SQL),
    (plans.first_event_per_user_action_day, plans.FIRST_EVENT_PER_USER_ACTION_DAY_SQL),
    (plans.dedup_redeliveries, plans.DEDUP_REDELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_visitor_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_bitmap_count_over_whole_signed_range(spark):
    ids = [0, 1, -1, 1, 32768, 32769, -32768, -32767, 2**63 - 1, -(2**63), 2**40, 2**40]
    df = spark.createDataFrame([(1, i) for i in ids] + [(1, None)], "g int, id bigint")
    sets = bitmap_sets(df, ["g"], "id")
    assert bitmap_count(sets, ["g"]).collect()[0]["distinct_count"] == 10
    # Two halves stored separately merge to the same count.
    halves = bitmap_sets(df.limit(6), ["g"], "id").unionByName(bitmap_sets(df.subtract(df.limit(6)), ["g"], "id"))
    assert bitmap_count(halves, ["g"]).collect()[0]["distinct_count"] == 10


def _exact(base, sql):
    return {r[0]: r[1] for r in duck(base, sql)}


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_approx_distinct_within_three_percent(spark, which):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    exact = _exact(base, "SELECT CAST(event_ts AS DATE), count(DISTINCT visitor_id) FROM activity_log "
                          "WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1")
    got = {r.day: r.approx_visitors for r in plans.approx_distinct_visitors(spark, base).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.03 * n, (d, got[d], n)


def test_hourly_sketches_merge_to_total(spark, sf_dir):
    exact = _exact(sf_dir, "SELECT time_bucket(INTERVAL 1 HOUR, event_ts), count(DISTINCT visitor_id) FROM activity_log "
                           "WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1")
    total = duck(sf_dir, "SELECT count(DISTINCT visitor_id) FROM activity_log WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL")[0][0]
    rows = plans.visitors_from_hourly_sketches(spark, sf_dir).collect()
    per_hour = {r.hour_start: r.approx_visitors for r in rows if r.hour_start is not None}
    merged = [r.approx_visitors for r in rows if r.hour_start is None]
    assert len(per_hour) == len(exact) and len(merged) == 1
    assert abs(merged[0] - total) <= 0.03 * total
    for h, n in exact.items():
        key = h.replace(tzinfo=None) if h.tzinfo else h
        assert abs(per_hour[key] - n) <= 0.03 * n

import math

from keyflow.plans import quality
from keyflow.sources.tables import read_table
from tests.oracle import assert_same


def test_topic_quality_matches_sql(spark, sf_dir, odd_dir):
    assert_same(quality.topic_quality_hourly(spark, sf_dir), sf_dir, quality.TOPIC_QUALITY_HOURLY_SQL)
    assert_same(quality.topic_quality_hourly(spark, odd_dir), odd_dir, quality.TOPIC_QUALITY_HOURLY_SQL)


def test_lateness_percentiles_within_rank_error(spark, sf_dir):
    groups = {}
    for r in read_table(spark, sf_dir, "activity_log").filter("event_ts is not null").collect():
        delay = math.floor((r.arrival_ts - r.event_ts).total_seconds() * 1000 + 1e-6)
        groups.setdefault((r.device, r.arrival_ts.date()), []).append(delay)
    got = {(r.device, r.day): r for r in quality.lateness_profile(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.rows == n
        for p, v in ((0.5, row.p50_delay_ms), (0.95, row.p95_delay_ms), (0.99, row.p99_delay_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            slack = n / quality.PERCENTILE_ACCURACY + 1
            assert lo - slack <= target <= hi + slack, (key, p, v)

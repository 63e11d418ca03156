"""Repeat purchases, revenue by search, retention and concurrent sessions against SQL."""

import pytest

from keyflow.plans import activity_windows, purchases, visitors
from tests.oracle import assert_same

CASES = [
    (purchases.item_repeat_purchase, purchases.ITEM_REPEAT_PURCHASE_SQL),
    (purchases.search_attributed_revenue, purchases.SEARCH_ATTRIBUTED_REVENUE_SQL),
    (activity_windows.peak_concurrent_sessions, activity_windows.PEAK_CONCURRENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_with_and_without_split_keys(spark, sf_dir, odd_dir, job, sql):
    assert assert_same(job(spark, sf_dir), sf_dir, sql) > 0
    assert_same(job(spark, odd_dir, hot_key_rows=40), odd_dir, sql)


def test_visitor_retention(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert assert_same(visitors.visitor_retention(spark, folder), folder, visitors.VISITOR_RETENTION_SQL) > 0

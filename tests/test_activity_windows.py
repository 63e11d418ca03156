import pytest

from keyflow.plans import activity_windows as plans
from tests.oracle import assert_same

CASES = [
    (plans.views_per_type_minute, plans.VIEWS_PER_TYPE_MINUTE_SQL),
    (plans.user_minute_counts, plans.USER_MINUTE_COUNTS_SQL),
    (plans.user_sessions, plans.USER_SESSIONS_SQL),
    (plans.minute_dashboard, plans.MINUTE_DASHBOARD_SQL),
    (plans.trending_search_terms, plans.TRENDING_SEARCH_TERMS_SQL),
    (plans.top_users_per_hour, plans.TOP_USERS_PER_HOUR_SQL),
    (plans.activity_late_audit, plans.ACTIVITY_LATE_AUDIT_SQL),
    (plans.session_purchase_funnel, plans.SESSION_PURCHASE_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_window_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_sliced_sessions_and_lateness(spark, odd_dir):
    assert_same(plans.user_sessions(spark, odd_dir, hot_key_rows=30), odd_dir, plans.USER_SESSIONS_SQL)
    assert_same(plans.activity_late_audit(spark, odd_dir, hot_key_rows=500), odd_dir, plans.ACTIVITY_LATE_AUDIT_SQL)


def test_funnel_with_sliced_sessions(spark, odd_dir):
    assert_same(plans.session_purchase_funnel(spark, odd_dir, hot_key_rows=15), odd_dir, plans.SESSION_PURCHASE_FUNNEL_SQL)

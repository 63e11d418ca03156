"""Alerts, totals and loads on live streams: the same whatever the micro-batches, and equal to SQL over all rows."""

import pytest

from keyflow.plans import alert_streams, fact_load, topic_streams
from tests.oracle import assert_same

CASES = [
    (alert_streams.unusual_purchase_alert, alert_streams.UNUSUAL_PURCHASE_ALERT_SQL),
    (alert_streams.search_struggle_alert, alert_streams.SEARCH_STRUGGLE_ALERT_SQL),
    (alert_streams.abandoned_cart_reminder, alert_streams.ABANDONED_CART_REMINDER_SQL),
    (fact_load.activity_fact_load, fact_load.ACTIVITY_FACT_LOAD_SQL),
    (topic_streams.order_totals_republish, topic_streams.ORDER_TOTALS_REPUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_sql_for_one_and_many_batches(spark, odd_dir, job, sql):
    for slices in (0, 3):
        assert assert_same(job(spark, odd_dir, slices=slices), odd_dir, sql) > 0

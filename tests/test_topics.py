import pytest

from keyflow.plans import topics as plans
from keyflow.sources.topics import full_match
from tests.oracle import assert_same

CASES = [
    (plans.record_decode, plans.RECORD_DECODE_SQL),
    (plans.topic_single_read, plans.TOPIC_SINGLE_READ_SQL),
    (plans.topic_pattern_read, plans.TOPIC_PATTERN_READ_SQL),
    (plans.topic_hourly_counts_batch, plans.TOPIC_HOURLY_COUNTS_SQL),
    (plans.view_topic_to_table, plans.VIEW_TOPIC_TO_TABLE_SQL),
    (plans.salted_view_type_counts, plans.SALTED_VIEW_TYPE_COUNTS_SQL),
    (plans.order_topic_daily_totals, plans.ORDER_TOPIC_DAILY_TOTALS_SQL),
    (plans.search_term_publish, plans.SEARCH_TERM_PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_topic_pattern_selects_whole_names(spark):
    names = ["test", "testA1", "testViews", "test_a", "mytest", "Testlegacy", "testViews-dlq", "test\n"]
    df = spark.createDataFrame([(n,) for n in names], "topic string")
    got = [r.topic for r in df.filter(full_match(df.topic, "^test([A-Za-z0-9]*)$")).collect()]
    assert got == ["test", "testA1", "testViews"]

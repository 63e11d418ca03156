import pytest

from keyflow.functions.text import whitespace_tokens
from keyflow.plans import text, ticks
from tests.oracle import assert_same

CASES = [
    (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    (text.sql_word_frequency, text.SQL_WORD_FREQUENCY_SQL),
    (text.top_words_per_channel, text.TOP_WORDS_PER_CHANNEL_SQL),
    (text.sliding_word_count_batch, text.SLIDING_WORD_COUNT_SQL),
    (ticks.parse_tick_lines, ticks.PARSE_TICK_LINES_SQL),
    (ticks.tick_watermark_trace, ticks.TICK_WATERMARK_TRACE_SQL),
    (ticks.tick_late_rows, ticks.TICK_LATE_ROWS_SQL),
    (ticks.tick_window_min_by, ticks.TICK_WINDOW_MIN_BY_SQL),
    (ticks.tick_minute_counts, ticks.TICK_MINUTE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_line_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_watermark_with_sliced_arrival_order(spark, sf_dir):
    assert_same(ticks.tick_late_rows(spark, sf_dir, hot_key_rows=300), sf_dir, ticks.TICK_LATE_ROWS_SQL)
    assert_same(ticks.tick_window_min_by(spark, sf_dir, hot_key_rows=300), sf_dir, ticks.TICK_WINDOW_MIN_BY_SQL)


def test_whitespace_tokeniser_edges(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("x\ty\n",)], "line string")
    got = [r[0] for r in df.select(whitespace_tokens("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x", "y"]]

"""Streams give the same rows for one and for many batches, with part files written in any order."""

import pytest
from pyspark.sql import functions as F

from keyflow.plans import  rolling, text
from keyflow.plans.activity_streams import pair_average_processing_ttl
from keyflow.session import new_run_dir
from keyflow.sources.tables import read_table
from keyflow.streaming import runner
from tests.oracle import assert_same, rows_of


@pytest.fixture(scope="module")
def reversed_dir(spark, sf_dir):
    """The tables as folders of part files, the latest arrivals written first and one file reaching over all times."""
    base = new_run_dir(spark, "test_reversed")
    for name, order in (("activity_log", "arrival_seq"), ("tick_lines", "line_no"), ("word_lines", "line_no")):
        table = read_table(spark, sf_dir, name)
        middle = table.agg(F.expr(f"percentile_approx({order}, 0.5)")).first()[0]
        spread = F.col(order) % 50 == 0
        for part in (table.where(~spread & (F.col(order) > middle)), table.where(~spread & (F.col(order) <= middle)), table.where(spread)):
            part.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
    read_table(spark, sf_dir, "seen_keys").write.parquet(f"{base}/seen_keys.parquet")
    return base


def test_keyed_state_meets_rows_in_order(spark, sf_dir, reversed_dir, monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES", runner.batches_for(spark, reversed_dir, "activity_log", 1) // 2)
    assert_same(pair_average_processing_ttl(spark, reversed_dir, event_time=True), sf_dir, rolling.PAIR_AVERAGE_TTL_SQL)


def test_a_later_run_takes_only_new_files(spark, sf_dir):
    base = new_run_dir(spark, "test_new_files")
    lines = read_table(spark, sf_dir, "tick_lines").select("line_no", "arrival_ts", "line")
    landing, ckpt, _ = runner.run_dirs(spark, "test_new_files")
    seen = []

    def sink(rows, batch_id):
        seen.append((batch_id, sorted(r[0] for r in rows_of(rows.select("line_no")))))

    for part in (0, 1):
        lines.where(F.col("line_no") % 2 == part).write.mode("append").parquet(f"{base}/tick_lines.parquet")
        for _ in range(2):
            runner.replay_in_order(spark, base, "tick_lines", "arrival_ts", landing, ckpt, sink, batch_bytes=1 << 40)
    assert [b for b, _ in seen] == [0, 1]
    assert [{n % 2 for n in rows} for _, rows in seen] == [{0}, {1}] and sum(len(rows) for _, rows in seen) == lines.count()

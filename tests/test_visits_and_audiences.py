"""Visits and page moves, and reports from stored summaries."""

import math

import pytest

from keyflow.plans import audiences, profile_states, visits
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("slices", [0, 3])
def test_visits_do_not_depend_on_batches(spark, odd_dir, slices):
    assert assert_same(visits.visit_fact_load(spark, odd_dir, slices=slices), odd_dir, visits.VISIT_FACT_LOAD_SQL) > 0


def test_page_flow(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        assert_same(visits.page_flow(spark, base), base, visits.PAGE_FLOW_SQL)


def test_shared_audiences(spark, sf_dir, odd_dir):
    assert_same(audiences.category_audience_overlap(spark, sf_dir), sf_dir, audiences.CATEGORY_AUDIENCE_OVERLAP_SQL)
    assert_same(audiences.category_audience_overlap(spark, odd_dir, portions=3), odd_dir, audiences.CATEGORY_AUDIENCE_OVERLAP_SQL)


@pytest.mark.parametrize("portions", [1, 3])
def test_profile_history_from_changes_in_any_order(spark, sf_dir, odd_dir, portions):
    for base in (sf_dir, odd_dir):
        assert_same(profile_states.profile_history(spark, base, portions), base, profile_states.PROFILE_HISTORY_SQL)


PURCHASES = """
SELECT category, CAST(event_ts AS DATE) AS day, amount_cents FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, arrival_seq) AS rn FROM activity_log
) LEFT JOIN products ON item_id = product_id
WHERE rn = 1 AND lower(trim(action)) = 'purchase' AND event_ts IS NOT NULL AND amount_cents IS NOT NULL
"""


def test_percentiles_are_within_one_percent_of_their_rank(spark, sf_dir):
    amounts = {}
    for category, day, cents in duck(sf_dir, PURCHASES):
        for group in ((category, day), (category, None)):
            amounts.setdefault(group, []).append(cents)
    got = audiences.purchase_amount_percentiles(spark, sf_dir).collect()
    assert len(got) == len(amounts)
    for category, day, n, *found in got:
        own = sorted(amounts[category, day])
        assert n == len(own) and found == sorted(found)
        for q, value in zip((0.5, 0.9, 0.99), found):
            low, high = (own[min(n, max(1, math.ceil((q + e) * n))) - 1] for e in (-0.01, 0.01))
            assert low <= value <= high

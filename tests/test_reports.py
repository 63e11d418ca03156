import json
import unicodedata
from collections import Counter

import pytest

from keyflow.plans import reports as plans
from keyflow.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (plans.top_devices_by_views, plans.TOP_DEVICES_BY_VIEWS_SQL),
    (plans.search_or_purchase_user_days, plans.SEARCH_OR_PURCHASE_USER_DAYS_SQL),
    (plans.search_and_purchase_user_days, plans.SEARCH_AND_PURCHASE_USER_DAYS_SQL),
    (plans.cart_without_purchase_user_days, plans.CART_WITHOUT_PURCHASE_USER_DAYS_SQL),
    (plans.even_item_names, plans.EVEN_ITEM_NAMES_SQL),
    (plans.purchase_refund_routes, plans.PURCHASE_REFUND_ROUTES_SQL),
    (plans.median_purchase_per_user, plans.MEDIAN_PURCHASE_PER_USER_SQL),
    (plans.distinct_items_per_day, plans.DISTINCT_ITEMS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _norm(v):
    return " ".join(unicodedata.normalize("NFKC", v).lower().split())


def _activity_rows(spark, base):
    return read_table(spark, base, "activity_log").collect()


def test_search_terms_normalised_and_ranked(spark, odd_dir):
    rows = _activity_rows(spark, odd_dir)
    searches = [r for r in rows if r.action.strip().lower() == "search" and r.item_name is not None]
    got = {r.arrival_seq: (r.raw, r.term) for r in plans.search_term_normalize(spark, odd_dir).collect()}
    assert got == {r.arrival_seq: (r.item_name, _norm(r.item_name)) for r in searches}
    assert all(_norm(t) == t for _, t in got.values())
    first = {}
    for r in sorted(searches, key=lambda r: (r.arrival_ts, r.arrival_seq)):
        first.setdefault(r.event_id, r)
    counts = Counter(_norm(r.item_name) for r in first.values())
    counts.pop("", None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got_top = [(r.term, r.searches) for r in sorted(plans.top_search_terms(spark, odd_dir).collect(), key=lambda r: r.rank)]
    assert got_top == want


def _json_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_props_explode_matches_python_json(spark, odd_dir):
    want = Counter()
    for r in _activity_rows(spark, odd_dir):
        obj = _json_object(r.props)
        for k, v in (obj or {}).items():
            text = v if isinstance(v, str) else None if v is None else json.dumps(v, separators=(",", ":"))
            want[(r.arrival_seq, k, text)] += 1
    got = Counter(tuple(r) for r in plans.props_explode(spark, odd_dir).collect())
    assert got == want


def test_validation_reasons_match_rules(spark, odd_dir):
    want = {}
    for r in _activity_rows(spark, odd_dir):
        if r.event_ts is None:
            reason = "no_event_ts"
        elif (r.event_ts - r.arrival_ts).total_seconds() > 60:
            reason = "clock_ahead"
        elif r.action.strip().lower() not in plans.ACTIONS:
            reason = "bad_action"
        elif r.props is not None and _json_object(r.props) is None:
            reason = "bad_props"
        else:
            reason = None
        want[r.arrival_seq] = (reason is None, reason)
    got = {r.arrival_seq: (r.valid, r.reason) for r in plans.activity_validate_quarantine(spark, odd_dir).collect()}
    assert got == want


def test_validation_matches_sql(spark, sf_dir, odd_dir):
    assert_same(plans.activity_validate_quarantine(spark, sf_dir), sf_dir, plans.ACTIVITY_VALIDATE_QUARANTINE_SQL)
    assert_same(plans.activity_validate_quarantine(spark, odd_dir), odd_dir, plans.ACTIVITY_VALIDATE_QUARANTINE_SQL)


def test_json_object_is_strict(spark):
    from keyflow.functions.parse import json_object

    # Made-up property texts, valid and broken.
    cases = {
        '{"a":1}': True, ' {"a": [1, 2]}\n': True, '{"a":"]"}': True, '{"a":1,"a":2}': True, "{}": True,
        '{"a":1} x': False, '{}],[{}': False, '{"a":1}]': False, '{"a":1}}': False, "[1]": False, '"s"': False,
        '{"a":': False, "": False, '{"a":1},{"b":2}': False, '{"a":[1]]}': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", json_object("t").isNotNull().alias("ok")).collect()}
    assert got == cases

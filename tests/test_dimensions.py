import pytest
from pyspark.sql import functions as F

from keyflow.plans import dimensions as plans
from keyflow.sources.tables import read_table
from tests.oracle import assert_same, rows_of

CASES = [
    (plans.product_enrich_preload, plans.PRODUCT_ENRICH_PRELOAD_SQL),
    (plans.category_refund_rate, plans.CATEGORY_REFUND_RATE_SQL),
    (plans.top_provinces_by_orders, plans.TOP_PROVINCES_BY_ORDERS_SQL),
    (plans.daily_revenue_by_province, plans.DAILY_REVENUE_BY_PROVINCE_SQL),
    (plans.purchase_profile_asof, plans.PURCHASE_PROFILE_ASOF_SQL),
    (plans.profile_current_upsert, plans.PROFILE_CURRENT_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dimension_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_asof_with_sliced_users(spark, odd_dir):
    assert_same(plans.purchase_profile_asof(spark, odd_dir, hot_key_rows=5), odd_dir, plans.PURCHASE_PROFILE_ASOF_SQL)


def test_upsert_is_order_free_and_idempotent(spark, odd_dir):
    rows = read_table(spark, odd_dir, "user_profiles")
    a = rows.filter(F.pmod(F.col("user_id"), F.lit(2)) == 0)
    b = rows.filter(F.pmod(F.col("user_id"), F.lit(2)) == 1).unionByName(rows.filter(F.col("updated_at") < "2026-03-01"))
    one = plans.upsert_profiles(plans.upsert_profiles(None, a), b)
    two = plans.upsert_profiles(plans.upsert_profiles(plans.upsert_profiles(None, b), a), a)
    assert sorted(rows_of(one)) == sorted(rows_of(two))
    assert sorted(rows_of(plans.current_profiles(rows))) == sorted(
        rows_of(one.filter(~F.col("deleted")).select("user_id", "user_name", "province", "city", "member_level", "updated_at"))
    )


def test_preload_join_falls_back_to_a_shuffle_join_beyond_the_bound(spark, sf_dir):
    from keyflow.operators.joins import preload_join

    facts = read_table(spark, sf_dir, "activity_log").select("arrival_seq", "item_id")
    dim = read_table(spark, sf_dir, "products").select("product_id", "product_name", "category", "price_cents")
    # Beyond the bound no broadcast is forced; Spark picks the join by its own size estimates.
    joined = preload_join(facts, dim, "item_id", "product_id", max_rows=10)
    out = joined.select("arrival_seq", "item_id", "product_name", "category", "price_cents")
    assert_same(out, sf_dir, plans.PRODUCT_ENRICH_PRELOAD_SQL)

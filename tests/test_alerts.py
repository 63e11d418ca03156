
from keyflow.plans import alerts
from tests.oracle import assert_same


def test_consecutive_search_alert_matches_sql(spark, sf_dir):
    n = assert_same(alerts.consecutive_search_alert(spark, sf_dir), sf_dir, alerts.CONSECUTIVE_SEARCH_ALERT_SQL)
    assert n > 0


def test_consecutive_search_alert_with_split_hot_keys(spark, sf_dir):
    # Splitting every key with more than 50 rows must not change a single match.
    df = alerts.consecutive_search_alert(spark, sf_dir, hot_key_rows=50)
    assert_same(df, sf_dir, alerts.CONSECUTIVE_SEARCH_ALERT_SQL)


def test_cart_then_purchase_alert(spark, sf_dir, odd_dir):
    assert_same(alerts.cart_then_purchase_alert(spark, sf_dir), sf_dir, alerts.CART_THEN_PURCHASE_ALERT_SQL)
    assert_same(alerts.cart_then_purchase_alert(spark, odd_dir, hot_key_rows=40), odd_dir, alerts.CART_THEN_PURCHASE_ALERT_SQL)


def test_spend_threshold_alert(spark, sf_dir):
    assert_same(alerts.spend_threshold_alert(spark, sf_dir), sf_dir, alerts.SPEND_THRESHOLD_ALERT_SQL)
    assert_same(alerts.spend_threshold_alert(spark, sf_dir, hot_key_rows=30), sf_dir, alerts.SPEND_THRESHOLD_ALERT_SQL)

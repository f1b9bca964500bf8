"""Calendar analyses do not depend on the session time zone."""

from __future__ import annotations

import pytest

from cartwheel import Shop
from cartwheel.plans import customers, orders, payments, products
from cartwheel.sources import synthetic
from tests.conftest import data_dir, normalise
from tests.test_synthetic import PLACES

ANALYSES = [orders.monthly_revenue, orders.week_over_week_revenue, orders.orders_by_hour,
            orders.running_revenue, orders.order_frequency, customers.user_recency,
            customers.recently_active_users, customers.signup_cohorts,
            payments.slowest_payments, products.category_revenue_by_month]


@pytest.mark.parametrize("analysis", ANALYSES, ids=[a.__name__ for a in ANALYSES])
def test_same_result_in_every_session_zone(spark, analysis):
    shop = Shop.read(spark, data_dir("odd"))
    results = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata", "Australia/Lord_Howe"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(normalise(analysis(shop).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r == results[0] for r in results[1:])


def test_generation_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = synthetic.gen_users(spark, PLACES, 200).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        b = synthetic.gen_users(spark, PLACES, 200).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b

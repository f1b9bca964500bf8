"""Each analysis equals its DuckDB statement, on the test tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.plans import baskets, cube, customers, orders, payments, products, settlement
from tests.conftest import data_dir, normalise, spark_rows, sql_rows

CASES = [
    (jobs.order_totals, orders.ORDER_TOTALS_SQL),
    (jobs.orders_by_status, orders.ORDERS_BY_STATUS_SQL),
    (jobs.status_funnel, orders.STATUS_FUNNEL_SQL),
    (jobs.monthly_revenue, orders.MONTHLY_REVENUE_SQL),
    (jobs.monthly_revenue_aov, orders.MONTHLY_REVENUE_AOV_SQL),
    (jobs.aov_by_payment_method, orders.AOV_BY_PAYMENT_METHOD_SQL),
    (jobs.first_order_per_user, orders.FIRST_ORDER_PER_USER_SQL),
    (jobs.running_revenue, orders.RUNNING_REVENUE_SQL),
    (jobs.rolling_revenue, orders.ROLLING_REVENUE_SQL),
    (jobs.week_over_week_revenue, orders.WEEK_OVER_WEEK_REVENUE_SQL),
    (jobs.top_shipping_cities, orders.TOP_SHIPPING_CITIES_SQL),
    (jobs.above_average_orders, orders.ABOVE_AVERAGE_ORDERS_SQL),
    (jobs.median_order_value, orders.MEDIAN_ORDER_VALUE_SQL),
    (jobs.time_to_second_order, orders.TIME_TO_SECOND_ORDER_SQL),
    (jobs.orders_by_hour, orders.ORDERS_BY_HOUR_SQL),
    (jobs.repeat_purchase_rate, orders.REPEAT_PURCHASE_RATE_SQL),
    (jobs.order_frequency, orders.ORDER_FREQUENCY_SQL),
    (jobs.total_users, customers.TOTAL_USERS_SQL),
    (jobs.revenue_by_country, customers.REVENUE_BY_COUNTRY_SQL),
    (jobs.country_revenue_aov, customers.COUNTRY_REVENUE_AOV_SQL),
    (jobs.top_users, customers.TOP_USERS_SQL),
    (jobs.top_users_with_orders, customers.TOP_USERS_WITH_ORDERS_SQL),
    (jobs.signup_cohorts, customers.SIGNUP_COHORTS_SQL),
    (jobs.cohort_orders, customers.COHORT_ORDERS_SQL),
    (jobs.opt_in_by_country, customers.OPT_IN_BY_COUNTRY_SQL),
    (jobs.user_recency, customers.USER_RECENCY_SQL),
    (jobs.spend_rank_in_country, customers.SPEND_RANK_IN_COUNTRY_SQL),
    (jobs.frequent_buyers, customers.FREQUENT_BUYERS_SQL),
    (jobs.lifetime_value, customers.LIFETIME_VALUE_SQL),
    (jobs.users_without_orders, customers.USERS_WITHOUT_ORDERS_SQL),
    (jobs.recently_active_users, customers.RECENTLY_ACTIVE_USERS_SQL),
    (jobs.above_country_average, customers.ABOVE_COUNTRY_AVERAGE_SQL),
    (jobs.spend_segments, customers.SPEND_SEGMENTS_SQL),
    (jobs.top_spend_segments, customers.TOP_SPEND_SEGMENTS_SQL),
    (jobs.arpu_by_country, customers.ARPU_BY_COUNTRY_SQL),
    (jobs.top_spend_decile, customers.TOP_SPEND_DECILE_SQL),
    (jobs.country_payment_revenue, customers.COUNTRY_PAYMENT_REVENUE_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.top_products_delivered, products.TOP_PRODUCTS_DELIVERED_SQL),
    (jobs.category_share_delivered, products.CATEGORY_SHARE_DELIVERED_SQL),
    (jobs.discount_by_category, products.DISCOUNT_BY_CATEGORY_SQL),
    (jobs.large_orders, products.LARGE_ORDERS_SQL),
    (jobs.order_size_distribution, products.ORDER_SIZE_DISTRIBUTION_SQL),
    (jobs.category_revenue_by_month, products.CATEGORY_REVENUE_BY_MONTH_SQL),
    (jobs.category_share_by_month, products.CATEGORY_SHARE_BY_MONTH_SQL),
    (jobs.active_product_revenue, products.ACTIVE_PRODUCT_REVENUE_SQL),
    (jobs.multi_category_users, products.MULTI_CATEGORY_USERS_SQL),
    (jobs.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    (jobs.discount_by_user, products.DISCOUNT_BY_USER_SQL),
    (jobs.total_mismatches, products.TOTAL_MISMATCHES_SQL),
    (jobs.top_categories_by_country, products.TOP_CATEGORIES_BY_COUNTRY_SQL),
    (jobs.slowest_payments, payments.SLOWEST_PAYMENTS_SQL),
    (jobs.refund_rate_by_method, payments.REFUND_RATE_BY_METHOD_SQL),
    (jobs.failed_payments, payments.FAILED_PAYMENTS_SQL),
    (jobs.reconcile_orders, settlement.RECONCILE_ORDERS_SQL),
    (jobs.payment_attempts_per_order, settlement.PAYMENT_ATTEMPTS_PER_ORDER_SQL),
    (jobs.category_revenue_yoy, products.CATEGORY_REVENUE_YOY_SQL),
    (jobs.basket_size_by_segment, customers.BASKET_SIZE_BY_SEGMENT_SQL),
    (jobs.sales_cube, cube.SALES_CUBE_SQL),
    (jobs.bought_together, baskets.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    got = normalise(spark_rows(job(spark, folder)))
    want = normalise(sql_rows(folder, sql))
    assert len(got) == len(want)
    assert got == want

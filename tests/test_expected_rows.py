"""Analyses against rows worked out by hand, in their order."""

from __future__ import annotations

from decimal import Decimal as D

from cartwheel import schema as S
from cartwheel.plans import customers, lines, orders, payments, products
from tests import shop_rows as R


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_unsold_products_oldest_first_then_by_id(spark):
    more = R.PRODUCTS + [
        (8, "rope", "Sports", "Field", D("5.00"), R.ts("2022-06-01 00:00:00"), True),
        (7, "rope", "Sports", "Field", D("5.00"), R.ts("2022-06-01 00:00:00"), True),
        (6, "belt", "Clothing", "Winter", None, None, None),
    ]
    shop = R.shop(spark, shop_products=more)
    found = products.unsold_products(shop)
    assert found.columns == S.SCHEMAS[S.PRODUCTS].fieldNames()
    assert [r["product_id"] for r in found.collect()] == [7, 8, 5, 6]
    assert [r["product_id"] for r in products.unsold_products(shop, n=2).collect()] == [7, 8]


def test_line_amounts_round_half_up_and_keep_nulls(spark):
    items = spark.createDataFrame(
        [(1, 1, 1, 1, D("2.675") * 2, D("50"), None),    # 5.35 at half price is 2.675
         (2, 1, 1, 3, D("9.99"), D("0"), None),
         (3, 1, 1, 1, D("9.99"), None, None)], S.SCHEMAS[S.ORDER_ITEMS])
    assert sorted(_rows(lines.price_order_lines(items))) == [(1, D("2.68")), (2, D("29.97")), (3, None)]


def test_order_totals_sum_every_stored_line(spark):
    items = R.ITEMS + [R.ITEMS[8], (10, 7, 1, 1, None, None, None)]
    found = lines.roll_up_order_totals(R.shop(spark, shop_order_items=items).items)
    assert sorted(_rows(found)) == [
        (1, D("200.00")), (2, D("299.99")), (3, D("49.98")), (5, D("100.00")), (6, D("199.98")), (7, None)]


def test_failed_payments_latest_order_first(spark):
    more = R.PAYMENTS + [(8, 6, None, "failed", None), (7, 6, None, "failed", None),
                         (9, 3, None, "FAILED", None), (10, 1, None, "failed", None)]
    assert _rows(payments.failed_payments(R.shop(spark, shop_payments=more))) == [
        (6, 4, D("99.99"), "failed"), (6, 4, D("99.99"), "failed"), (4, 2, D("50.00"), "failed"),
        (1, 1, D("200.00"), "failed")]


def test_second_order_counts_calendar_days(spark):
    assert _rows(orders.time_to_second_order(R.shop(spark))) == [
        (2, R.ts("2024-02-04 12:00:00"), R.ts("2024-02-04 12:00:00"), 0),
        (1, R.ts("2024-01-31 23:59:00"), R.ts("2024-02-01 00:01:00"), 1)]


def test_top_delivered_products_by_line_revenue(spark):
    assert _rows(products.top_products_delivered(R.shop(spark))) == [
        (3, "coat", "Clothing", 100.0), (4, "lamp", "Home", 99.99),
        (2, "ball", "Sports", 99.98), (1, "lamp", "Home", 50.0)]


def test_customer_summary_has_every_account(spark):
    assert sorted(_rows(customers.customer_summary(R.shop(spark)))) == [
        (1, 2, 500.0, R.ts("2024-01-31 23:59:00"), R.ts("2024-02-01 00:01:00"), "High value"),
        (2, 2, 100.0, R.ts("2024-02-04 12:00:00"), R.ts("2024-02-04 12:00:00"), "Medium value"),
        (3, 1, 100.0, R.ts("2024-02-05 00:00:00"), R.ts("2024-02-05 00:00:00"), "Medium value"),
        (4, 1, 99.99, R.ts("2024-03-20 10:59:00"), R.ts("2024-03-20 10:59:00"), "Low value"),
        (5, 0, None, None, None, "No spend")]


def test_enriched_lines_repeat_with_their_orders_and_leave_out_strays(spark):
    shop = R.shop(spark, shop_orders=R.ORDERS + [R.ORDERS[4]], shop_order_items=R.ITEMS[7:] + [
        (10, 99, 1, 1, None, None, D("1.00")), (11, 6, 99, 1, None, None, D("1.00")), (12, 6, None, 1, None, None, None)])
    coat = (8, 5, 3, 1, D("100.00"), 3, R.ts("2024-02-05 00:00:00"), "shipped", "Clothing", "Winter")
    lamp = (9, 6, 4, 1, D("99.99"), 4, R.ts("2024-03-20 10:59:00"), "delivered", "Home", "Light")
    assert sorted(_rows(products.enriched_lines(shop))) == [coat, coat, lamp]

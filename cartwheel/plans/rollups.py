"""Intermediate tables that several analyses share.

Aggregating before a join is the main lever at scale: a buyer with a huge
order history, or a catalogue item on a tenth of all lines, collapses to one
row in a two-phase (map-side combined) aggregate, and the join that follows
moves one row per key instead of every order or line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import month_start
from cartwheel.sources.tables import Shop

BUYERS = "orders_per_user"
ORDER_LINES = "line_sums_per_order"
ITEM_SALES = "revenue_per_item"


def orders_per_user(orders: DataFrame) -> DataFrame:
    """One row per non-null user_id of the orders: num_orders (rows), spend
    (exact sum of total_amount, null if none), priced (rows with a total),
    first_order and last_order (earliest and latest order_date)."""
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("num_orders"),
                 F.sum("total_amount").alias("spend"),
                 F.count("total_amount").alias("priced"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


def line_sums_per_order(items: DataFrame) -> DataFrame:
    """One row per order_id of the lines: line_sum (exact sum of line_amount),
    num_lines, discount_sum and discounted (sum and count of discount_pct)."""
    return (items.groupBy("order_id")
            .agg(F.sum("line_amount").alias("line_sum"),
                 F.count("*").alias("num_lines"),
                 F.sum("discount_pct").alias("discount_sum"),
                 F.count("discount_pct").alias("discounted")))


def revenue_per_item(shop: Shop) -> DataFrame:
    """month (of the order), status, product_id and revenue: line_amount summed
    over every pairing of a line with an order row."""
    orders = shop.orders.select("order_id", "status", month_start("order_date").alias("month"))
    return (shop.items.select("order_id", "product_id", "line_amount").join(orders, "order_id")
            .groupBy("month", "status", "product_id").agg(F.sum("line_amount").alias("revenue")))


def buyer_rollup(shop: Shop) -> DataFrame:
    """:func:`orders_per_user` of the shop's orders, stored copy if attached."""
    return shop.rollup(BUYERS, lambda s: orders_per_user(s.orders))


def order_line_rollup(shop: Shop) -> DataFrame:
    """:func:`line_sums_per_order` of the shop's lines, stored copy if attached."""
    return shop.rollup(ORDER_LINES, lambda s: line_sums_per_order(s.items))


def item_sales_rollup(shop: Shop) -> DataFrame:
    """:func:`revenue_per_item` of the shop, stored copy if attached."""
    return shop.rollup(ITEM_SALES, revenue_per_item)

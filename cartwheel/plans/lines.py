"""Order-line pricing and order totals derived from lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import Shop


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price",
                discount_pct: str | Column = "discount_pct") -> Column:
    """quantity x unit_price x (100 - discount_pct) / 100, exact in decimal and
    rounded half up to cents; null when any input is null (a missing discount
    is not taken as zero)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount_pct) if isinstance(discount_pct, str) else discount_pct
    exact = q.cast("decimal(10,0)") * p * (F.lit(100).cast("decimal(3,0)") - d) \
        / F.lit(100).cast("decimal(3,0)")
    return F.round(exact, 2).cast("decimal(12,2)")


def price_order_lines(items: DataFrame) -> DataFrame:
    """Every line with its amount recomputed from quantity, price and discount.
    A projection: no shuffle."""
    return items.select("order_item_id", line_amount().alias("line_amount"))


def price_shop_lines(shop: Shop) -> DataFrame:
    return price_order_lines(shop.items)


PRICE_ORDER_LINES_SQL = """
SELECT order_item_id,
       round(quantity::DECIMAL(10,0) * unit_price * (100 - discount_pct) * 0.01, 2)
         ::DECIMAL(12,2) AS line_amount
FROM shop_order_items
"""


def roll_up_order_totals(items: DataFrame) -> DataFrame:
    """One row per order_id of the lines with the exact sum of its stored line
    amounts (every stored row counted)."""
    return items.groupBy("order_id").agg(F.sum("line_amount").alias("total_amount"))


def roll_up_shop_totals(shop: Shop) -> DataFrame:
    return roll_up_order_totals(shop.items)


ROLL_UP_ORDER_TOTALS_SQL = """
SELECT order_id, sum(line_amount)::DECIMAL(22,2) AS total_amount
FROM shop_order_items GROUP BY order_id
"""

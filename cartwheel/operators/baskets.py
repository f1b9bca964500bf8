"""Baskets and co-occurring item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_lines(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with both present: repeats of an item
    in one order, and re-sent lines, count once."""
    return (items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def pair_counts(baskets: DataFrame) -> DataFrame:
    """For every item pair a < b that shares an order: the number of distinct
    orders holding both (``orders_together``).

    A self-join on order_id with the residual a < b: the pairs of one order
    are produced where that order's lines meet, and the count per pair is a
    two-phase aggregate. Work per order grows with the square of its distinct
    items; AQE splits an oversized order's partition across tasks.
    """
    a = baskets.select("order_id", F.col("product_id").alias("a"))
    b = baskets.select("order_id", F.col("product_id").alias("b"))
    return (a.join(b, "order_id").where(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.count("*").alias("orders_together")))

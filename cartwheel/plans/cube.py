"""One cube of sales that answers every total of month, country and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import month_start
from cartwheel.operators.sizing import sized
from cartwheel.operators.versions import last_stored
from cartwheel.session import checkpointed

DIMENSIONS = ("month", "country", "category")


def sales_cube(shop: Shop) -> DataFrame:
    """Orders, buyers, units and revenue for each subset of month, buyer country
    and category, down to the grand total; by_month, by_country and by_category
    tell which of them a row has.

    Every line is one sale, re-sent ones included once; of an order or account that
    repeats, the last stored row counts. A sale whose order, buyer or item is
    missing has null there. An order has one month and one buyer, and a buyer one
    country. So the lines are first added up per buyer, month and category, with
    marks that count each order and buyer once in any subset; the cube then only
    adds numbers and needs no distinct counts."""
    items = checkpointed(last_stored(shop.products, "product_id").select("product_id", "category"))
    orders = last_stored(shop.orders, "order_id").select("order_id", "user_id", month_start("order_date").alias("month"))
    buyers = last_stored(shop.users, "user_id").select("user_id", "country")
    known = lambda c: F.col(c).isNotNull().cast("long")
    sold = (last_stored(shop.items, "order_item_id").join(sized(items), "product_id", "left")
            .groupBy("order_id", "category").agg(F.sum("quantity").alias("units"), F.sum("line_amount").alias("revenue"))
            .withColumn("_order", (F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1).cast("long") * known("order_id"))
            .join(orders, "order_id", "left")
            .groupBy("user_id", "month", "category").agg(
                F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                F.sum("_order").alias("_orders"), F.count("order_id").alias("_orders_of_category")))
    # Which rows are the first of their buyer, of the buyer's month and of the buyer's category.
    rank = lambda *by: F.row_number().over(Window.partitionBy("user_id", *by).orderBy("month", "category"))
    marks = {"_buyer": rank(), "_buyer_month": rank("month"), "_buyer_category": rank("category")}
    sold = (sold.withColumns({name: (r == 1).cast("long") * known("user_id") for name, r in marks.items()})
            .withColumn("_buyer_both", known("user_id")).join(buyers, "user_id", "left"))
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    by = {d: F.col(f"by_{d}") for d in DIMENSIONS}
    num_buyers = (F.when(by["month"] & by["category"], F.col("_buyer_both")).when(by["month"], F.col("_buyer_month"))
                  .when(by["category"], F.col("_buyer_category")).otherwise(F.col("_buyer")))
    counts = ("_orders", "_orders_of_category", *marks, "_buyer_both")
    return (sold.cube(*DIMENSIONS).agg(
                *[(F.grouping(d) == 0).alias(f"by_{d}") for d in DIMENSIONS],
                *[total(c, "long") for c in counts], total("units", "long"), total("revenue", "decimal(22,2)"))
            .select(*by.values(), *DIMENSIONS,
                    F.when(by["category"], F.col("_orders_of_category")).otherwise(F.col("_orders")).alias("num_orders"),
                    num_buyers.alias("num_buyers"), "units", "revenue"))


SALES_CUBE_SQL = """
WITH o AS (SELECT order_id, arg_max_null(user_id, pos) AS user_id, arg_max_null(order_date, pos) AS order_date
           FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders) GROUP BY order_id),
u AS (SELECT user_id, arg_max_null(country, pos) AS country
      FROM (SELECT *, row_number() OVER () AS pos FROM shop_users) GROUP BY user_id),
p AS (SELECT DISTINCT product_id, category FROM shop_products),
s AS (SELECT i.order_id, o.user_id, date_trunc('month', o.order_date)::TIMESTAMP AS month, u.country, p.category,
             i.quantity, i.line_amount
      FROM (SELECT DISTINCT * FROM shop_order_items) i LEFT JOIN o ON o.order_id = i.order_id
      LEFT JOIN u ON u.user_id = o.user_id LEFT JOIN p ON p.product_id = i.product_id)
SELECT grouping(month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
       month, country, category, count(DISTINCT order_id) AS num_orders, count(DISTINCT user_id) AS num_buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue
FROM s GROUP BY CUBE (month, country, category)
"""

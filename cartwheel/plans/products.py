"""Analyses of order lines, catalogue items and categories.

Order lines are the largest table and one catalogue item can sit on a large
share of them, so a join on product_id would send that item's lines to one
task. The analyses therefore join lines to orders on order_id (not skewed by
item), reduce to one row per item (or per item and month, country, buyer) in a
two-phase aggregate, and only then join the catalogue, whose size AQE measures
before choosing a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import as_double, ratio
from cartwheel.operators.ranking import top_k
from cartwheel.plans.rollups import item_sales_rollup, order_line_rollup

asc = F.asc_nulls_last
desc = F.desc_nulls_last


def _item_revenue_on_status(shop: Shop, status: str) -> DataFrame:
    """product_id and revenue: line_amount summed over every pairing of a line
    with an order row of ``status`` (repeated order rows repeat the line)."""
    return (item_sales_rollup(shop).where(F.col("status") == status)
            .groupBy("product_id").agg(F.sum("revenue").alias("revenue")))


def top_products_delivered(shop: Shop, status: str = "delivered", n: int = 10) -> DataFrame:
    """The ``n`` catalogue items with the most line revenue on orders whose
    status is exactly ``status``."""
    g = (shop.products.join(_item_revenue_on_status(shop, status), "product_id")
         .groupBy("product_id", "product_name", "category")
         .agg(as_double(F.sum("revenue")).alias("product_revenue")))
    return top_k(g, n, desc("product_revenue"), asc("product_id"), asc("product_name"),
                 asc("category"))


TOP_PRODUCTS_DELIVERED_SQL = """
SELECT p.product_id, p.product_name, p.category, sum(i.line_amount)::DOUBLE AS product_revenue
FROM shop_order_items i
JOIN shop_products p ON p.product_id = i.product_id
JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.status = 'delivered'
GROUP BY 1, 2, 3
ORDER BY product_revenue DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST,
         category NULLS LAST
LIMIT 10
"""


def category_share_delivered(shop: Shop, status: str = "delivered") -> DataFrame:
    """Each category's line revenue on ``status`` orders and its percent share.
    The share's window runs over one row per category."""
    g = (shop.products.join(_item_revenue_on_status(shop, status), "product_id")
         .groupBy("category").agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return (g.select("category", as_double("revenue").alias("revenue"),
                     (ratio("revenue", total) * 100).alias("revenue_share_pct"))
            .orderBy(desc("revenue")))


CATEGORY_SHARE_DELIVERED_SQL = """
SELECT category, revenue::DOUBLE AS revenue,
       revenue::DOUBLE / nullif((sum(revenue) OVER ())::DOUBLE, 0) * 100 AS revenue_share_pct
FROM (SELECT p.category, sum(i.line_amount) AS revenue
      FROM shop_order_items i
      JOIN shop_products p ON p.product_id = i.product_id
      JOIN shop_orders o ON o.order_id = i.order_id
      WHERE o.status = 'delivered'
      GROUP BY 1)
ORDER BY revenue DESC NULLS LAST
"""


def discount_by_category(shop: Shop) -> DataFrame:
    """Plain mean of the line discount percent per category (unweighted)."""
    per_item = (shop.items.groupBy("product_id")
                .agg(F.sum("discount_pct").alias("s"), F.count("discount_pct").alias("c")))
    return (shop.products.join(per_item, "product_id")
            .groupBy("category")
            .agg(ratio(F.sum("s"), F.sum("c")).alias("avg_discount_pct"))
            .orderBy(desc("avg_discount_pct")))


DISCOUNT_BY_CATEGORY_SQL = """
SELECT p.category,
       sum(i.discount_pct)::DOUBLE / nullif(count(i.discount_pct), 0) AS avg_discount_pct
FROM shop_order_items i JOIN shop_products p ON p.product_id = i.product_id
GROUP BY p.category ORDER BY avg_discount_pct DESC NULLS LAST
"""


def large_orders(shop: Shop, more_than: int = 3) -> DataFrame:
    """Orders with more than ``more_than`` lines and their line total."""
    return (order_line_rollup(shop)
            .where(F.col("num_lines") > more_than)
            .select("order_id", F.col("num_lines").alias("num_items"),
                    as_double("line_sum").alias("order_value"))
            .orderBy(desc("order_value")))


LARGE_ORDERS_SQL = """
SELECT order_id, count(*) AS num_items, sum(line_amount)::DOUBLE AS order_value
FROM shop_order_items GROUP BY order_id HAVING count(*) > 3
ORDER BY order_value DESC NULLS LAST
"""


def order_size_distribution(shop: Shop) -> DataFrame:
    """How many orders have each number of lines."""
    return (shop.items.groupBy("order_id").agg(F.count("*").alias("num_items"))
            .groupBy("num_items").agg(F.count("*").alias("num_orders"))
            .orderBy("num_items"))


ORDER_SIZE_DISTRIBUTION_SQL = """
SELECT num_items, count(*) AS num_orders
FROM (SELECT order_id, count(*) AS num_items FROM shop_order_items GROUP BY order_id)
GROUP BY num_items ORDER BY num_items
"""


def _category_month_revenue(shop: Shop) -> DataFrame:
    per_item_month = item_sales_rollup(shop).groupBy("month", "product_id").agg(F.sum("revenue").alias("revenue"))
    return (per_item_month.join(shop.products.select("product_id", "category"), "product_id")
            .groupBy("month", "category").agg(F.sum("revenue").alias("revenue")))


def category_revenue_by_month(shop: Shop) -> DataFrame:
    """Line revenue per order month and category, every status."""
    return (_category_month_revenue(shop)
            .select("month", "category", as_double("revenue").alias("revenue"))
            .orderBy(asc("month"), desc("revenue")))


CATEGORY_REVENUE_BY_MONTH_SQL = """
SELECT date_trunc('month', o.order_date)::TIMESTAMP AS month, p.category,
       sum(i.line_amount)::DOUBLE AS revenue
FROM shop_orders o
JOIN shop_order_items i ON i.order_id = o.order_id
JOIN shop_products p ON p.product_id = i.product_id
GROUP BY 1, 2 ORDER BY month NULLS LAST, revenue DESC NULLS LAST
"""


def category_share_by_month(shop: Shop) -> DataFrame:
    """Category revenue per month with each category's percent of its month."""
    g = _category_month_revenue(shop)
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return (g.select("month", "category", as_double("revenue").alias("revenue"),
                     ratio(F.col("revenue") * 100, month_total).alias("cat_share_in_month_pct"))
            .orderBy(asc("month"), desc("revenue")))


CATEGORY_SHARE_BY_MONTH_SQL = """
SELECT month, category, revenue::DOUBLE AS revenue,
       (revenue * 100)::DOUBLE / nullif((sum(revenue) OVER (PARTITION BY month))::DOUBLE, 0)
         AS cat_share_in_month_pct
FROM (SELECT date_trunc('month', o.order_date)::TIMESTAMP AS month, p.category,
             sum(i.line_amount) AS revenue
      FROM shop_orders o
      JOIN shop_order_items i ON i.order_id = o.order_id
      JOIN shop_products p ON p.product_id = i.product_id
      GROUP BY 1, 2)
ORDER BY month NULLS LAST, revenue DESC NULLS LAST
"""


def category_revenue_yoy(shop: Shop) -> DataFrame:
    """Category revenue per month against the same month a year earlier. A month
    without sales has no row and no other month stands in for it."""
    year, month = F.year("month"), F.month("month")
    before = Window.partitionBy("category", month).orderBy(year)
    follows = F.lag(year).over(before) == year - 1
    prev = F.when(F.col("month").isNotNull() & follows, F.lag("revenue").over(before))
    change = F.col("revenue") - F.col("prev")
    return (_category_month_revenue(shop).withColumn("prev", prev)
            .select("month", "category", as_double("revenue").alias("revenue"),
                    as_double("prev").alias("prev_year_revenue"), as_double(change).alias("yoy_change"),
                    ratio(change * 100, "prev").alias("yoy_pct_change"))
            .orderBy(asc("month"), asc("category")))


CATEGORY_REVENUE_YOY_SQL = """
WITH m AS (SELECT date_trunc('month', o.order_date)::TIMESTAMP AS month, p.category, sum(i.line_amount) AS revenue
           FROM shop_orders o
           JOIN shop_order_items i ON i.order_id = o.order_id
           JOIN shop_products p ON p.product_id = i.product_id
           GROUP BY 1, 2)
SELECT a.month, a.category, a.revenue::DOUBLE AS revenue, b.revenue::DOUBLE AS prev_year_revenue,
       (a.revenue - b.revenue)::DOUBLE AS yoy_change,
       ((a.revenue - b.revenue) * 100)::DOUBLE / nullif(b.revenue::DOUBLE, 0) AS yoy_pct_change
FROM m a LEFT JOIN m b ON b.category IS NOT DISTINCT FROM a.category AND b.month = a.month - INTERVAL 1 YEAR
ORDER BY a.month NULLS LAST, a.category NULLS LAST
"""


def active_product_revenue(shop: Shop) -> DataFrame:
    """Catalogue items and their line revenue per active flag, unsold items
    included (their revenue is null)."""
    per_item = shop.items.groupBy("product_id").agg(F.sum("line_amount").alias("sold"))
    per_group = (shop.products.select("product_id", "is_active")
                 .join(per_item, "product_id", "left")
                 .groupBy("product_id", "is_active").agg(F.sum("sold").alias("revenue")))
    return (per_group.groupBy("is_active")
            .agg(F.count("*").alias("num_products"),
                 as_double(F.sum("revenue")).alias("total_revenue")))


ACTIVE_PRODUCT_REVENUE_SQL = """
SELECT is_active, count(*) AS num_products, sum(revenue)::DOUBLE AS total_revenue
FROM (SELECT p.product_id, p.is_active, sum(i.line_amount) AS revenue
      FROM shop_products p LEFT JOIN shop_order_items i ON i.product_id = p.product_id
      GROUP BY 1, 2)
GROUP BY is_active
"""


def multi_category_users(shop: Shop, at_least: int = 3) -> DataFrame:
    """Accounts that bought from at least ``at_least`` distinct categories.

    Lines are reduced to distinct (buyer, item) and then (buyer, category)
    pairs before counting, so neither a hot buyer nor a hot item moves more
    than one row per pair."""
    bought = (shop.items.select("order_id", "product_id")
              .join(shop.orders.where(F.col("user_id").isNotNull())
                    .select("order_id", "user_id"), "order_id")
              .select("user_id", "product_id").distinct())
    cats = shop.products.where(F.col("category").isNotNull()) \
        .select("product_id", "category").distinct()
    per_user = (bought.join(cats, "product_id").select("user_id", "category").distinct()
                .groupBy("user_id").agg(F.count("*").alias("distinct_categories"))
                .where(F.col("distinct_categories") >= at_least))
    return (shop.users.join(per_user, "user_id")
            .select("user_id", "first_name", "last_name", "distinct_categories")
            .orderBy(desc("distinct_categories")))


MULTI_CATEGORY_USERS_SQL = """
SELECT u.user_id, u.first_name, u.last_name, c.distinct_categories
FROM (SELECT o.user_id, count(DISTINCT p.category) AS distinct_categories
      FROM shop_orders o
      JOIN shop_order_items i ON i.order_id = o.order_id
      JOIN shop_products p ON p.product_id = i.product_id
      GROUP BY o.user_id) c
JOIN shop_users u ON u.user_id = c.user_id
WHERE c.distinct_categories >= 3
ORDER BY distinct_categories DESC
"""


def unsold_products(shop: Shop, n: int = 100) -> DataFrame:
    """The ``n`` oldest catalogue items that appear on no order line. Sold
    items are reduced to distinct ids first: an item on a large share of the
    lines adds one row to the anti-join."""
    sold = shop.items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    unsold = shop.products.join(sold, "product_id", "left_anti")
    return top_k(unsold, n, asc("created_at"), asc("product_id"))


UNSOLD_PRODUCTS_SQL = """
SELECT p.* FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = p.product_id)
ORDER BY created_at NULLS LAST, product_id
LIMIT 100
"""


def discount_by_user(shop: Shop, n: int = 50) -> DataFrame:
    """The ``n`` accounts with the highest plain mean line discount."""
    per_order = order_line_rollup(shop).select("order_id", "discount_sum", "discounted")
    per_user = (shop.orders.where(F.col("user_id").isNotNull())
                .select("order_id", "user_id")
                .join(per_order, "order_id")
                .groupBy("user_id")
                .agg(ratio(F.sum("discount_sum"), F.sum("discounted")).alias("avg_discount_pct")))
    rows = shop.users.join(per_user, "user_id").select(
        "user_id", "first_name", "last_name", "avg_discount_pct")
    return top_k(rows, n, desc("avg_discount_pct"), asc("user_id"), asc("first_name"),
                 asc("last_name"))


DISCOUNT_BY_USER_SQL = """
SELECT u.user_id, u.first_name, u.last_name, d.avg_discount_pct
FROM (SELECT o.user_id,
             sum(i.discount_pct)::DOUBLE / nullif(count(i.discount_pct), 0) AS avg_discount_pct
      FROM shop_orders o JOIN shop_order_items i ON i.order_id = o.order_id
      GROUP BY o.user_id) d
JOIN shop_users u ON u.user_id = d.user_id
ORDER BY avg_discount_pct DESC NULLS LAST, user_id NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST
LIMIT 50
"""


def total_mismatches(shop: Shop, tolerance: str = "0.01", n: int = 100) -> DataFrame:
    """The ``n`` orders whose stated total differs most from the sum of their
    line amounts, by more than ``tolerance`` (compared exactly in decimal)."""
    sums = order_line_rollup(shop).select("order_id", "line_sum")
    diff = F.col("total_amount") - F.col("line_sum")
    rows = (shop.orders.select("order_id", "total_amount").join(sums, "order_id")
            .withColumn("diff", diff)
            .where(F.abs("diff") > F.lit(tolerance).cast("decimal(12,2)")))
    top = top_k(rows, n, F.abs("diff").desc(), asc("order_id"))
    return top.select("order_id", as_double("total_amount").alias("total_amount"),
                      as_double("line_sum").alias("line_sum"), as_double("diff").alias("diff"))


TOTAL_MISMATCHES_SQL = """
SELECT o.order_id, o.total_amount::DOUBLE AS total_amount, s.line_sum::DOUBLE AS line_sum,
       (o.total_amount - s.line_sum)::DOUBLE AS diff
FROM shop_orders o
JOIN (SELECT order_id, sum(line_amount) AS line_sum FROM shop_order_items GROUP BY order_id) s
  ON s.order_id = o.order_id
WHERE abs(o.total_amount - s.line_sum) > 0.01
ORDER BY abs(o.total_amount - s.line_sum) DESC, o.order_id
LIMIT 100
"""


def top_categories_by_country(shop: Shop, k: int = 5) -> DataFrame:
    """Categories within the top ``k`` dense revenue ranks of each buyer
    country. The rank window runs over one row per (country, category)."""
    buyer_item = (shop.items.select("order_id", "product_id", "line_amount")
                  .join(shop.orders.where(F.col("user_id").isNotNull())
                        .select("order_id", "user_id"), "order_id")
                  .groupBy("user_id", "product_id").agg(F.sum("line_amount").alias("revenue")))
    country_item = (buyer_item.join(shop.users.select("user_id", "country"), "user_id")
                    .groupBy("country", "product_id").agg(F.sum("revenue").alias("revenue")))
    g = (country_item.join(shop.products.select("product_id", "category"), "product_id")
         .groupBy("country", "category").agg(F.sum("revenue").alias("revenue"))
         .withColumn("revenue", as_double("revenue")))
    w = Window.partitionBy("country").orderBy(desc("revenue"))
    return (g.withColumn("category_rank", F.dense_rank().over(w).cast("bigint"))
            .where(F.col("category_rank") <= k)
            .select("country", "category", "revenue", "category_rank")
            .orderBy(asc("country"), "category_rank"))


TOP_CATEGORIES_BY_COUNTRY_SQL = """
SELECT country, category, revenue, category_rank FROM (
  SELECT country, category, revenue,
         dense_rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST)::BIGINT
           AS category_rank
  FROM (SELECT u.country, p.category, sum(i.line_amount)::DOUBLE AS revenue
        FROM shop_orders o
        JOIN shop_users u ON u.user_id = o.user_id
        JOIN shop_order_items i ON i.order_id = o.order_id
        JOIN shop_products p ON p.product_id = i.product_id
        GROUP BY 1, 2))
WHERE category_rank <= 5
ORDER BY country NULLS LAST, category_rank
"""


def enriched_lines(shop: Shop) -> DataFrame:
    """Every line joined to each order row and catalogue row of its keys:
    the wide sales table behind category and buyer reports."""
    o = shop.orders.select("order_id", "user_id", "order_date", "status")
    p = shop.products.select("product_id", "category", "subcategory")
    return (shop.items.select("order_item_id", "order_id", "product_id", "quantity",
                              "line_amount")
            .join(o, "order_id").join(p, "product_id")
            .select("order_item_id", "order_id", "product_id", "quantity", "line_amount",
                    "user_id", "order_date", "status", "category", "subcategory"))


ENRICHED_ORDER_LINES_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.line_amount,
       o.user_id, o.order_date, o.status, p.category, p.subcategory
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_products p ON p.product_id = i.product_id
"""

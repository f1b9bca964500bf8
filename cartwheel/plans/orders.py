"""Analyses of the order table alone: totals, time series, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import (
    as_double, day_of, days_between, hour_of, mean, month_start, months_between,
    ratio, week_start,
)
from cartwheel.operators.quantiles import grouped_median
from cartwheel.operators.ranking import top_k

asc = F.asc_nulls_last
desc = F.desc_nulls_last


def _revenue(col: str = "total_amount") -> F.Column:
    return F.sum(col)


def order_totals(shop: Shop) -> DataFrame:
    """Order count and gross revenue (every status counts); (0, null) when empty."""
    return shop.orders.agg(
        F.count("*").alias("total_orders"),
        as_double(_revenue()).alias("total_revenue"))


ORDER_TOTALS_SQL = """
SELECT count(*) AS total_orders, sum(total_amount)::DOUBLE AS total_revenue
FROM shop_orders
"""


def orders_by_status(shop: Shop) -> DataFrame:
    """Order count and revenue per status value as stored."""
    return (shop.orders.groupBy("status")
            .agg(F.count("*").alias("num_orders"),
                 as_double(_revenue()).alias("total_revenue"))
            .orderBy(desc("num_orders")))


ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS num_orders, sum(total_amount)::DOUBLE AS total_revenue
FROM shop_orders GROUP BY status ORDER BY num_orders DESC
"""


def status_funnel(shop: Shop) -> DataFrame:
    """The order funnel: orders and revenue at each stored status."""
    return orders_by_status(shop)


STATUS_FUNNEL_SQL = ORDERS_BY_STATUS_SQL


def _monthly(shop: Shop) -> DataFrame:
    return (shop.orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.count("*").alias("num_orders"),
                 _revenue().alias("revenue"),
                 F.count("total_amount").alias("priced")))


def monthly_revenue(shop: Shop) -> DataFrame:
    """Orders and revenue per calendar month of the order date."""
    return (_monthly(shop)
            .select("month", "num_orders", as_double("revenue").alias("total_revenue"))
            .orderBy(asc("month")))


MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, count(*) AS num_orders,
       sum(total_amount)::DOUBLE AS total_revenue
FROM shop_orders GROUP BY 1 ORDER BY month NULLS LAST
"""


def monthly_revenue_aov(shop: Shop) -> DataFrame:
    """Orders, revenue and average order value per calendar month."""
    return (_monthly(shop)
            .select("month", "num_orders", as_double("revenue").alias("total_revenue"),
                    ratio("revenue", "priced").alias("avg_order_value"))
            .orderBy(asc("month")))


MONTHLY_REVENUE_AOV_SQL = """
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, count(*) AS num_orders,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value
FROM shop_orders GROUP BY 1 ORDER BY month NULLS LAST
"""


def aov_by_payment_method(shop: Shop) -> DataFrame:
    """Orders, revenue and mean order value per payment method."""
    return (shop.orders.groupBy("payment_method")
            .agg(F.count("*").alias("num_orders"),
                 as_double(_revenue()).alias("total_revenue"),
                 mean("total_amount").alias("avg_order_value"))
            .orderBy(desc("avg_order_value")))


AOV_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, count(*) AS num_orders, sum(total_amount)::DOUBLE AS total_revenue,
       sum(total_amount)::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value
FROM shop_orders GROUP BY payment_method ORDER BY avg_order_value DESC NULLS LAST
"""


def first_order_per_user(shop: Shop) -> DataFrame:
    """Each buyer's earliest order (guest orders form one group).

    A minimum over (date missing, date, order id) per buyer: a two-phase
    aggregate, so a buyer with a huge order history is reduced on the map
    side instead of landing whole in one task.
    """
    first = F.min(F.struct(F.col("order_date").isNull().alias("undated"),
                           F.col("order_date").alias("order_date"),
                           F.col("order_id").alias("order_id")))
    return (shop.orders.groupBy("user_id").agg(first.alias("f"))
            .select("user_id", "f.order_id", "f.order_date"))


FIRST_ORDER_PER_USER_SQL = """
SELECT user_id, order_id, order_date FROM (
  SELECT user_id, order_id, order_date,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY order_date ASC NULLS LAST, order_id) AS rn
  FROM shop_orders)
WHERE rn = 1
"""


def _daily(shop: Shop) -> DataFrame:
    return (shop.orders.groupBy(day_of("order_date").alias("day"))
            .agg(_revenue().alias("revenue")))


def running_revenue(shop: Shop) -> DataFrame:
    """Daily revenue and its running total. The window runs over one row per
    day, after aggregation, so its single partition stays small."""
    w = Window.orderBy(asc("day")).rowsBetween(Window.unboundedPreceding, 0)
    return (_daily(shop)
            .select(F.col("day").alias("order_day"), as_double("revenue").alias("revenue"),
                    as_double(F.sum("revenue").over(w)).alias("running_revenue"))
            .orderBy(asc("order_day")))


RUNNING_REVENUE_SQL = """
SELECT order_day, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER (ORDER BY order_day ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
         AS running_revenue
FROM (SELECT order_date::DATE AS order_day, sum(total_amount) AS revenue
      FROM shop_orders GROUP BY 1)
ORDER BY order_day NULLS LAST
"""


def rolling_revenue(shop: Shop, rows: int = 7) -> DataFrame:
    """Daily revenue summed over the day and the ``rows - 1`` preceding days
    that have orders (rows, not calendar days)."""
    w = Window.orderBy(asc("day")).rowsBetween(-(rows - 1), 0)
    return (_daily(shop)
            .select("day", as_double("revenue").alias("revenue"),
                    as_double(F.sum("revenue").over(w)).alias("rolling_7d_revenue"))
            .orderBy(asc("day")))


ROLLING_REVENUE_SQL = """
SELECT day, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER (ORDER BY day ASC NULLS LAST
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::DOUBLE
         AS rolling_7d_revenue
FROM (SELECT order_date::DATE AS day, sum(total_amount) AS revenue
      FROM shop_orders GROUP BY 1)
ORDER BY day NULLS LAST
"""


def week_over_week_revenue(shop: Shop) -> DataFrame:
    """Weekly revenue (weeks start Monday) against the previous week that has
    orders, with the change and percent change."""
    w = Window.orderBy(asc("week_start"))
    weekly = (shop.orders.groupBy(week_start("order_date").alias("week_start"))
              .agg(_revenue().alias("revenue"))
              .withColumn("prev", F.lag("revenue").over(w))
              .withColumn("change", F.col("revenue") - F.col("prev")))
    return (weekly.select(
                "week_start", as_double("revenue").alias("revenue"),
                as_double("prev").alias("prev_week_revenue"),
                as_double("change").alias("wow_change"),
                (ratio("change", "prev") * 100).alias("wow_pct_change"))
            .orderBy(asc("week_start")))


WEEK_OVER_WEEK_REVENUE_SQL = """
SELECT week_start, revenue::DOUBLE AS revenue, prev::DOUBLE AS prev_week_revenue,
       (revenue - prev)::DOUBLE AS wow_change,
       (revenue - prev)::DOUBLE / nullif(prev::DOUBLE, 0) * 100 AS wow_pct_change
FROM (SELECT week_start, revenue,
             lag(revenue) OVER (ORDER BY week_start ASC NULLS LAST) AS prev
      FROM (SELECT date_trunc('week', order_date)::TIMESTAMP AS week_start,
                   sum(total_amount) AS revenue
            FROM shop_orders GROUP BY 1))
ORDER BY week_start NULLS LAST
"""


def top_shipping_cities(shop: Shop, n: int = 20) -> DataFrame:
    """The ``n`` shipping destinations with the most revenue."""
    g = (shop.orders.groupBy("shipping_country", "shipping_city")
         .agg(as_double(_revenue()).alias("total_revenue"),
              F.count("*").alias("num_orders")))
    return top_k(g, n, desc("total_revenue"), asc("shipping_country"), asc("shipping_city"))


TOP_SHIPPING_CITIES_SQL = """
SELECT shipping_country, shipping_city, sum(total_amount)::DOUBLE AS total_revenue,
       count(*) AS num_orders
FROM shop_orders GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS LAST, shipping_country NULLS LAST, shipping_city NULLS LAST
LIMIT 20
"""


def above_average_orders(shop: Shop, n: int = 100) -> DataFrame:
    """The ``n`` largest orders whose total is above the mean order total.

    The mean is an uncorrelated scalar subquery: one small aggregate job whose
    value is folded into the filter of the scan.
    """
    o = shop.orders
    avg_total = o.agg(mean("total_amount")).scalar()
    return top_k(o.where(as_double("total_amount") > avg_total), n,
                 desc("total_amount"), asc("order_id"))


ABOVE_AVERAGE_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE total_amount::DOUBLE > (SELECT sum(total_amount)::DOUBLE / count(total_amount)
                              FROM shop_orders)
ORDER BY total_amount DESC, order_id
LIMIT 100
"""


def median_order_value(shop: Shop) -> DataFrame:
    """Exact continuous median of the order total per payment method."""
    m = grouped_median(shop.orders, "payment_method", "total_amount")
    return (m.select("payment_method", as_double("median").alias("median_order_value"))
            .orderBy(desc("median_order_value")))


MEDIAN_ORDER_VALUE_SQL = """
WITH ranked AS (
  SELECT payment_method, total_amount,
         row_number() OVER (PARTITION BY payment_method ORDER BY total_amount) - 1 AS pos,
         count(*) OVER (PARTITION BY payment_method) AS n
  FROM shop_orders WHERE total_amount IS NOT NULL),
mid AS (
  SELECT payment_method,
         (max(total_amount) FILTER (WHERE pos = (n - 1) // 2)
          + max(total_amount) FILTER (WHERE pos = n // 2)) / 2 AS median
  FROM ranked GROUP BY payment_method)
SELECT m.payment_method, mid.median::DOUBLE AS median_order_value
FROM (SELECT DISTINCT payment_method FROM shop_orders) m
LEFT JOIN mid ON m.payment_method IS NOT DISTINCT FROM mid.payment_method
ORDER BY median_order_value DESC NULLS LAST
"""


def time_to_second_order(shop: Shop) -> DataFrame:
    """Calendar days between each buyer's first and second order.

    ``row_number() <= 2`` is planned as a group limit that already trims each
    buyer to two rows per task before the shuffle, so a buyer with a huge
    history does not move whole.
    """
    w = Window.partitionBy("user_id").orderBy(asc("order_date"), asc("order_id"))
    two = (shop.orders.select("user_id", "order_id", "order_date")
           .withColumn("rn", F.row_number().over(w)).where("rn <= 2"))
    pairs = (two.groupBy("user_id")
             .agg(F.count("*").alias("k"),
                  F.max(F.when(F.col("rn") == 1, F.col("order_date"))).alias("first_order_date"),
                  F.max(F.when(F.col("rn") == 2, F.col("order_date"))).alias("second_order_date"))
             .where("k = 2"))
    return (pairs.select("user_id", "first_order_date", "second_order_date",
                         days_between("first_order_date", "second_order_date")
                         .alias("days_between"))
            .orderBy(asc("days_between")))


TIME_TO_SECOND_ORDER_SQL = """
SELECT user_id, first_order_date, second_order_date,
       date_diff('day', first_order_date::DATE, second_order_date::DATE) AS days_between
FROM (SELECT user_id, count(*) AS k,
             max(order_date) FILTER (WHERE rn = 1) AS first_order_date,
             max(order_date) FILTER (WHERE rn = 2) AS second_order_date
      FROM (SELECT user_id, order_date,
                   row_number() OVER (PARTITION BY user_id
                                      ORDER BY order_date ASC NULLS LAST, order_id) AS rn
            FROM shop_orders)
      WHERE rn <= 2 GROUP BY user_id)
WHERE k = 2
ORDER BY days_between NULLS LAST
"""


def orders_by_hour(shop: Shop) -> DataFrame:
    """Orders and revenue per hour of day."""
    return (shop.orders.groupBy(hour_of("order_date").alias("order_hour"))
            .agg(F.count("*").alias("num_orders"), as_double(_revenue()).alias("revenue"))
            .orderBy(asc("order_hour")))


ORDERS_BY_HOUR_SQL = """
SELECT hour(order_date)::BIGINT AS order_hour, count(*) AS num_orders,
       sum(total_amount)::DOUBLE AS revenue
FROM shop_orders GROUP BY 1 ORDER BY order_hour NULLS LAST
"""


def repeat_purchase_rate(shop: Shop, at_least: int = 2) -> DataFrame:
    """Percent of buyers (guest orders as one buyer) with ``at_least`` orders."""
    per_user = shop.orders.groupBy("user_id").agg(F.count("*").alias("n"))
    return per_user.agg(
        ratio(F.count_if(F.col("n") >= at_least) * 100, F.count("*"))
        .alias("repeat_purchase_rate_pct"))


REPEAT_PURCHASE_RATE_SQL = """
SELECT (count(*) FILTER (WHERE n >= 2) * 100)::DOUBLE / nullif(count(*), 0)
         AS repeat_purchase_rate_pct
FROM (SELECT user_id, count(*) AS n FROM shop_orders GROUP BY user_id)
"""


def order_frequency(shop: Shop, n: int = 50) -> DataFrame:
    """The ``n`` buyers with the most orders per calendar month between their
    first and last order (idle months included)."""
    g = (shop.orders.groupBy("user_id")
         .agg(F.count("*").alias("num_orders"),
              F.min("order_date").alias("first"), F.max("order_date").alias("last"))
         .withColumn("active_months", months_between("first", "last") + 1))
    out = g.select("user_id", "num_orders", "active_months",
                   ratio("num_orders", "active_months").alias("orders_per_month"))
    return top_k(out, n, desc("orders_per_month"), asc("user_id"))


ORDER_FREQUENCY_SQL = """
SELECT user_id, num_orders, active_months,
       num_orders::DOUBLE / nullif(active_months, 0)::DOUBLE AS orders_per_month
FROM (SELECT user_id, count(*) AS num_orders,
             ((year(max(order_date)) - year(min(order_date))) * 12
              + month(max(order_date)) - month(min(order_date)) + 1)::BIGINT AS active_months
      FROM shop_orders GROUP BY user_id)
ORDER BY orders_per_month DESC NULLS LAST, user_id NULLS LAST
LIMIT 50
"""


def approx_median_order_value(shop: Shop, rank_error: float = 0.001) -> DataFrame:
    """Approximate median order total per payment method, for when exact
    medians cost too much: a mergeable quantile sketch per group whose
    returned value is one of the group's totals, its rank within
    ``rank_error`` x count of the middle. num_orders is exact."""
    accuracy = int(round(1 / rank_error))
    return (shop.orders.groupBy("payment_method")
            .agg(F.count("total_amount").alias("num_orders"),
                 as_double(F.percentile_approx("total_amount", 0.5, accuracy))
                 .alias("approx_median")))


def approx_distinct_buyers_by_month(shop: Shop, rsd: float = 0.01) -> DataFrame:
    """Orders (exact) and an estimate of distinct buyers per calendar month.
    A HyperLogLog++ sketch per month with relative standard deviation
    ``rsd``; guest orders count as orders but not as buyers."""
    return (shop.orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.count("*").alias("num_orders"),
                 F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_buyers"))
            .orderBy(asc("month")))

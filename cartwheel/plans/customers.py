"""Analyses of accounts and what they spend.

Orders are first reduced to one row per buyer (``orders_per_user``) and only
then joined to the accounts, which gives the same sums as pairing every order
with every account row but never moves a hot buyer's orders through a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import (
    as_double, days_between, mean, month_start, months_between, ntz_literal, ratio,
    spend_segment,
)
from cartwheel.operators.ranking import first_rows, top_k
from cartwheel.plans.rollups import buyer_rollup, orders_per_user

asc = F.asc_nulls_last
desc = F.desc_nulls_last

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
NAME = ("user_id", "first_name", "last_name")


def _buyers(shop: Shop) -> DataFrame:
    """Account rows joined to their buyer rollup (accounts with orders only)."""
    return shop.users.join(buyer_rollup(shop), "user_id")


def _accounts(shop: Shop) -> DataFrame:
    """Every account row with its buyer rollup, or nulls."""
    return shop.users.join(buyer_rollup(shop), "user_id", "left")


def total_users(shop: Shop) -> DataFrame:
    """Number of account rows."""
    return shop.users.agg(F.count("*").alias("total_users"))


TOTAL_USERS_SQL = "SELECT count(*) AS total_users FROM shop_users"


def _by_country(shop: Shop) -> DataFrame:
    return (_buyers(shop).groupBy("country")
            .agg(F.sum("num_orders").alias("num_orders"),
                 F.sum("spend").alias("revenue"),
                 F.sum("priced").alias("priced")))


def revenue_by_country(shop: Shop) -> DataFrame:
    """Orders and revenue per buyer's home country."""
    return (_by_country(shop)
            .select("country", "num_orders", as_double("revenue").alias("total_revenue"))
            .orderBy(desc("total_revenue")))


REVENUE_BY_COUNTRY_SQL = """
SELECT u.country, count(*) AS num_orders, sum(o.total_amount)::DOUBLE AS total_revenue
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY u.country ORDER BY total_revenue DESC NULLS LAST
"""


def country_revenue_aov(shop: Shop) -> DataFrame:
    """Orders, revenue and average order value per buyer's home country."""
    return (_by_country(shop)
            .select("country", "num_orders", as_double("revenue").alias("total_revenue"),
                    ratio("revenue", "priced").alias("avg_order_value"))
            .orderBy(desc("total_revenue")))


COUNTRY_REVENUE_AOV_SQL = """
SELECT u.country, count(*) AS num_orders, sum(o.total_amount)::DOUBLE AS total_revenue,
       sum(o.total_amount)::DOUBLE / nullif(count(o.total_amount), 0) AS avg_order_value
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY u.country ORDER BY total_revenue DESC NULLS LAST
"""


def _spend_by_name(shop: Shop) -> DataFrame:
    return (_buyers(shop).groupBy(*NAME)
            .agg(F.sum("spend").alias("spend"), F.sum("num_orders").alias("num_orders")))


def top_users(shop: Shop, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending buyers with their names."""
    g = _spend_by_name(shop).select(*NAME, as_double("spend").alias("total_spent"))
    return top_k(g, n, desc("total_spent"), *[asc(c) for c in NAME])


TOP_USERS_SQL = """
SELECT u.user_id, u.first_name, u.last_name, sum(o.total_amount)::DOUBLE AS total_spent
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY 1, 2, 3
ORDER BY total_spent DESC NULLS LAST, user_id NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST
LIMIT 10
"""


def top_users_with_orders(shop: Shop, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending buyers with their order counts."""
    g = _spend_by_name(shop).select(*NAME, as_double("spend").alias("total_spent"),
                                    "num_orders")
    return top_k(g, n, desc("total_spent"), *[asc(c) for c in NAME])


TOP_USERS_WITH_ORDERS_SQL = """
SELECT u.user_id, u.first_name, u.last_name, sum(o.total_amount)::DOUBLE AS total_spent,
       count(*) AS num_orders
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY 1, 2, 3
ORDER BY total_spent DESC NULLS LAST, user_id NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST
LIMIT 10
"""


def _cohorts(shop: Shop, orders_col: str) -> DataFrame:
    return (_accounts(shop)
            .groupBy(month_start("signup_date").alias("signup_month"))
            .agg(F.count_distinct("user_id").alias("users_in_cohort"),
                 F.coalesce(F.sum("num_orders"), F.lit(0)).cast("bigint").alias(orders_col))
            .orderBy(asc("signup_month")))


def signup_cohorts(shop: Shop) -> DataFrame:
    """Per signup month: distinct accounts and every order they ever placed."""
    return _cohorts(shop, "orders_from_cohort")


SIGNUP_COHORTS_SQL = """
SELECT date_trunc('month', u.signup_date)::TIMESTAMP AS signup_month,
       count(DISTINCT u.user_id) AS users_in_cohort, count(o.order_id) AS orders_from_cohort
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
GROUP BY 1 ORDER BY signup_month NULLS LAST
"""


def cohort_orders(shop: Shop) -> DataFrame:
    """The signup cohorts as a cohort report (orders_in_cohort)."""
    return _cohorts(shop, "orders_in_cohort")


COHORT_ORDERS_SQL = """
SELECT date_trunc('month', u.signup_date)::TIMESTAMP AS signup_month,
       count(DISTINCT u.user_id) AS users_in_cohort, count(o.user_id) AS orders_in_cohort
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
GROUP BY 1 ORDER BY signup_month NULLS LAST
"""


def opt_in_by_country(shop: Shop) -> DataFrame:
    """Percent of account rows opted in to marketing, per home country; a
    missing flag counts as not opted in."""
    return (shop.users.groupBy("country")
            .agg(ratio(F.count_if(F.col("marketing_opt_in")) * 100, F.count("*"))
                 .alias("marketing_opt_in_pct"))
            .orderBy(desc("marketing_opt_in_pct")))


OPT_IN_BY_COUNTRY_SQL = """
SELECT country,
       (count(*) FILTER (WHERE marketing_opt_in) * 100)::DOUBLE / count(*)
         AS marketing_opt_in_pct
FROM shop_users GROUP BY country ORDER BY marketing_opt_in_pct DESC NULLS LAST
"""


def user_recency(shop: Shop, as_of: dt.datetime = DEFAULT_AS_OF, n: int = 50) -> DataFrame:
    """The ``n`` accounts idle longest, in calendar days since their last
    order; accounts that never ordered keep null and sort last."""
    last = (shop.orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max("order_date").alias("last_order_date")))
    rows = (shop.users.join(last, "user_id", "left")
            .select(*NAME, "last_order_date",
                    days_between("last_order_date", ntz_literal(as_of))
                    .alias("days_since_last_order")))
    return top_k(rows, n, desc("days_since_last_order"), *[asc(c) for c in NAME])


USER_RECENCY_SQL = """
SELECT u.user_id, u.first_name, u.last_name, l.last_order_date,
       date_diff('day', l.last_order_date::DATE, DATE '2025-01-01') AS days_since_last_order
FROM shop_users u
LEFT JOIN (SELECT user_id, max(order_date) AS last_order_date
           FROM shop_orders GROUP BY user_id) l ON l.user_id = u.user_id
ORDER BY days_since_last_order DESC NULLS LAST, user_id NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST
LIMIT 50
"""


def spend_rank_in_country(shop: Shop, n: int = 100) -> DataFrame:
    """Buyers ranked by spend within their home country (gaps after ties);
    the first ``n`` rows overall, countries in code-point order.

    No row ranked below ``n`` can be among the first ``n`` rows, so the rank
    filter comes first; Spark plans it as a group limit that trims every task
    to ``n`` rows per country before the shuffle, which keeps a country
    holding most buyers from loading one task.
    """
    g = (_buyers(shop).groupBy("country", *NAME).agg(F.sum("spend").alias("spend"))
         .withColumn("total_spent", as_double("spend")))
    w = Window.partitionBy("country").orderBy(desc("total_spent"))
    ranked = (g.withColumn("spend_rank_in_country", F.rank().over(w).cast("bigint"))
              .where(F.col("spend_rank_in_country") <= n)
              .select("country", *NAME, "total_spent", "spend_rank_in_country"))
    return top_k(ranked, n, asc("country"), asc("spend_rank_in_country"),
                 *[asc(c) for c in NAME])


SPEND_RANK_IN_COUNTRY_SQL = """
SELECT country, user_id, first_name, last_name, total_spent,
       rank() OVER (PARTITION BY country ORDER BY total_spent DESC NULLS LAST)::BIGINT
         AS spend_rank_in_country
FROM (SELECT u.country, u.user_id, u.first_name, u.last_name,
             sum(o.total_amount)::DOUBLE AS total_spent
      FROM shop_users u JOIN shop_orders o ON o.user_id = u.user_id
      GROUP BY 1, 2, 3, 4)
ORDER BY country NULLS LAST, spend_rank_in_country, user_id NULLS LAST,
         first_name NULLS LAST, last_name NULLS LAST
LIMIT 100
"""


def frequent_buyers(shop: Shop, more_than: int = 5) -> DataFrame:
    """Accounts with more than ``more_than`` orders."""
    return (_buyers(shop).groupBy(*NAME).agg(F.sum("num_orders").alias("num_orders"))
            .where(F.col("num_orders") > more_than)
            .orderBy(desc("num_orders")))


FREQUENT_BUYERS_SQL = """
SELECT u.user_id, u.first_name, u.last_name, count(*) AS num_orders
FROM shop_users u JOIN shop_orders o ON o.user_id = u.user_id
GROUP BY 1, 2, 3 HAVING count(*) > 5 ORDER BY num_orders DESC
"""


def lifetime_value(shop: Shop, n: int = 50) -> DataFrame:
    """The ``n`` buyers with the highest lifetime spend, with order count and
    calendar days from first to last order."""
    rows = _buyers(shop).select(
        *NAME, as_double("spend").alias("total_spent"), "num_orders",
        days_between("first_order", "last_order").alias("active_days"))
    return top_k(rows, n, desc("total_spent"), *[asc(c) for c in NAME])


LIFETIME_VALUE_SQL = """
SELECT u.user_id, u.first_name, u.last_name, s.total_spent, s.num_orders, s.active_days
FROM (SELECT user_id, sum(total_amount)::DOUBLE AS total_spent, count(*) AS num_orders,
             date_diff('day', min(order_date)::DATE, max(order_date)::DATE) AS active_days
      FROM shop_orders GROUP BY user_id) s
JOIN shop_users u ON u.user_id = s.user_id
ORDER BY total_spent DESC NULLS LAST, user_id NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST
LIMIT 50
"""


def users_without_orders(shop: Shop, n: int = 100) -> DataFrame:
    """The ``n`` earliest-registered accounts that never placed an order.
    Buyers are reduced to distinct ids first, so a buyer with many orders adds
    one row to the anti-join, not one per order."""
    buyers = shop.orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    never = shop.users.join(buyers, "user_id", "left_anti")
    return top_k(never, n, asc("signup_date"), asc("user_id"))


USERS_WITHOUT_ORDERS_SQL = """
SELECT u.* FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.user_id)
ORDER BY signup_date NULLS LAST, user_id
LIMIT 100
"""


def recently_active_users(shop: Shop, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30,
                          n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most orders at or after ``as_of`` minus
    ``days`` days (no upper bound). The cutoff is a literal, so the filter
    reaches the Parquet scan."""
    cutoff = as_of - dt.timedelta(days=days)
    recent = shop.orders.where(F.col("order_date") >= ntz_literal(cutoff))
    g = (shop.users.join(orders_per_user(recent), "user_id")
         .groupBy(*NAME)
         .agg(F.sum("num_orders").alias("recent_orders"),
              as_double(F.sum("spend")).alias("recent_revenue")))
    return top_k(g, n, desc("recent_orders"), *[asc(c) for c in NAME])


RECENTLY_ACTIVE_USERS_SQL = """
SELECT u.user_id, u.first_name, u.last_name, count(*) AS recent_orders,
       sum(o.total_amount)::DOUBLE AS recent_revenue
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
WHERE o.order_date >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY 1, 2, 3
ORDER BY recent_orders DESC, user_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST
LIMIT 20
"""


def above_country_average(shop: Shop) -> DataFrame:
    """Buyers whose spend is above the mean buyer spend of their home country.

    The per-country means are a table of one row per country; Spark broadcasts
    it at run time when it measures it small."""
    g = (_buyers(shop).where(F.col("country").isNotNull())
         .groupBy("user_id", "country").agg(F.sum("spend").alias("spend")))
    means = g.groupBy("country").agg(mean("spend").alias("avg_spent"))
    return (g.join(means, "country")
            .where(as_double("spend") > F.col("avg_spent"))
            .select("user_id", "country", as_double("spend").alias("total_spent"), "avg_spent")
            .orderBy(asc("country"), desc("total_spent")))


ABOVE_COUNTRY_AVERAGE_SQL = """
WITH s AS (
  SELECT u.user_id, u.country, sum(o.total_amount) AS spend
  FROM shop_users u JOIN shop_orders o ON o.user_id = u.user_id
  WHERE u.country IS NOT NULL GROUP BY 1, 2),
m AS (SELECT country, sum(spend)::DOUBLE / count(spend) AS avg_spent FROM s GROUP BY country)
SELECT s.user_id, s.country, s.spend::DOUBLE AS total_spent, m.avg_spent
FROM s JOIN m ON s.country = m.country
WHERE s.spend::DOUBLE > m.avg_spent
ORDER BY country NULLS LAST, total_spent DESC NULLS LAST
"""


def _spend_all_accounts(shop: Shop) -> DataFrame:
    return _accounts(shop).groupBy(*NAME).agg(F.sum("spend").alias("spend"))


def spend_segments(shop: Shop, low: float = 100, high: float = 500) -> DataFrame:
    """Every account labelled by total spend; accounts without orders keep a
    null total and are 'No spend'."""
    return (_spend_all_accounts(shop)
            .select(*NAME, as_double("spend").alias("total_spent"),
                    spend_segment("spend", low, high).alias("segment"))
            .orderBy(desc("total_spent")))


SPEND_SEGMENTS_SQL = """
SELECT user_id, first_name, last_name, spend::DOUBLE AS total_spent,
       CASE WHEN spend IS NULL OR spend = 0 THEN 'No spend'
            WHEN spend < 100 THEN 'Low value'
            WHEN spend < 500 THEN 'Medium value'
            ELSE 'High value' END AS segment
FROM (SELECT u.user_id, u.first_name, u.last_name, sum(o.total_amount) AS spend
      FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
      GROUP BY 1, 2, 3)
ORDER BY total_spent DESC NULLS LAST
"""


def top_spend_segments(shop: Shop, low: float = 100, high: float = 500,
                       n: int = 30) -> DataFrame:
    """The ``n`` highest-spending accounts with their segment; accounts
    without orders count as zero."""
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(38,2)"))
    rows = (_spend_all_accounts(shop)
            .select(*NAME, as_double(spend).alias("total_spent"),
                    spend_segment(spend, low, high).alias("segment")))
    return top_k(rows, n, desc("total_spent"), *[asc(c) for c in NAME])


TOP_SPEND_SEGMENTS_SQL = """
SELECT user_id, first_name, last_name, spend::DOUBLE AS total_spent,
       CASE WHEN spend = 0 THEN 'No spend'
            WHEN spend < 100 THEN 'Low value'
            WHEN spend < 500 THEN 'Medium value'
            ELSE 'High value' END AS segment
FROM (SELECT u.user_id, u.first_name, u.last_name,
             coalesce(sum(o.total_amount), 0) AS spend
      FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
      GROUP BY 1, 2, 3)
ORDER BY total_spent DESC, user_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST
LIMIT 30
"""


def arpu_by_country(shop: Shop) -> DataFrame:
    """Average spend per account in each home country, accounts without
    orders counted as zero."""
    g = (_accounts(shop).groupBy("user_id", "country")
         .agg(F.coalesce(F.sum("spend"), F.lit(0).cast("decimal(38,2)")).alias("spend")))
    return (g.groupBy("country").agg(mean("spend").alias("arpu"))
            .orderBy(desc("arpu")))


ARPU_BY_COUNTRY_SQL = """
SELECT country, sum(spend)::DOUBLE / count(spend) AS arpu
FROM (SELECT u.user_id, u.country, coalesce(sum(o.total_amount), 0) AS spend
      FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
      GROUP BY 1, 2)
GROUP BY country ORDER BY arpu DESC NULLS LAST
"""


def top_spend_decile(shop: Shop, tiles: int = 10) -> DataFrame:
    """The first of ``tiles`` equal tiles of all accounts by spend (accounts
    without orders at zero): the first ceil(N / tiles) accounts by spend, then
    user_id and names, which is what ``ntile(tiles) = 1`` selects.

    A global ``ntile`` window would put every account in one task; this counts
    the accounts and takes the first rows with the distributed
    :func:`first_rows`."""
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(38,2)"))
    rows = _spend_all_accounts(shop).select(*NAME, as_double(spend).alias("total_spent"))
    n_accounts = shop.users.select(*NAME).distinct().count()
    keep = -(-n_accounts // tiles)
    first = first_rows(rows, keep, desc("total_spent"), *[asc(c) for c in NAME])
    return (first.withColumn("spend_decile", F.lit(1).cast("bigint"))
            .orderBy(desc("total_spent"), *[asc(c) for c in NAME]))


TOP_SPEND_DECILE_SQL = """
SELECT user_id, first_name, last_name, total_spent, spend_decile FROM (
  SELECT user_id, first_name, last_name, total_spent,
         ntile(10) OVER (ORDER BY total_spent DESC, user_id NULLS LAST,
                         first_name NULLS LAST, last_name NULLS LAST)::BIGINT AS spend_decile
  FROM (SELECT u.user_id, u.first_name, u.last_name,
               coalesce(sum(o.total_amount), 0)::DOUBLE AS total_spent
        FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id
        GROUP BY 1, 2, 3))
WHERE spend_decile = 1
ORDER BY total_spent DESC, user_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST
"""


def country_payment_revenue(shop: Shop) -> DataFrame:
    """Revenue per buyer's home country and payment method, in long form."""
    per_user_method = (shop.orders.where(F.col("user_id").isNotNull())
                       .groupBy("user_id", "payment_method")
                       .agg(F.sum("total_amount").alias("spend")))
    return (shop.users.join(per_user_method, "user_id")
            .groupBy("country", "payment_method")
            .agg(as_double(F.sum("spend")).alias("revenue"))
            .orderBy(asc("country"), desc("revenue")))


COUNTRY_PAYMENT_REVENUE_SQL = """
SELECT u.country, o.payment_method, sum(o.total_amount)::DOUBLE AS revenue
FROM shop_orders o JOIN shop_users u ON o.user_id = u.user_id
GROUP BY 1, 2 ORDER BY country NULLS LAST, revenue DESC NULLS LAST
"""


def customer_summary(shop: Shop, low: float = 100, high: float = 500) -> DataFrame:
    """One row per distinct account id: order count, spend, first and last
    order and spend segment; the table later account reports read."""
    accounts = shop.users.select("user_id").distinct()
    return (accounts.join(buyer_rollup(shop), "user_id", "left")
            .select("user_id",
                    F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders"),
                    as_double("spend").alias("total_spent"),
                    F.col("first_order").alias("first_order_date"),
                    F.col("last_order").alias("last_order_date"),
                    spend_segment("spend", low, high).alias("segment")))


CUSTOMER_SUMMARY_SQL = """
SELECT a.user_id, coalesce(s.num_orders, 0) AS num_orders, s.spend::DOUBLE AS total_spent,
       s.first_order_date, s.last_order_date,
       CASE WHEN s.spend IS NULL OR s.spend = 0 THEN 'No spend'
            WHEN s.spend < 100 THEN 'Low value'
            WHEN s.spend < 500 THEN 'Medium value'
            ELSE 'High value' END AS segment
FROM (SELECT DISTINCT user_id FROM shop_users) a
LEFT JOIN (SELECT user_id, count(*) AS num_orders, sum(total_amount) AS spend,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM shop_orders GROUP BY user_id) s ON s.user_id = a.user_id
"""


def cohort_retention(shop: Shop) -> DataFrame:
    """Per signup month and months since signup: the cohort's accounts, how
    many of them ordered in that month, and that share in percent.

    Accounts and order activity are each reduced to distinct (account, month)
    before the join, so the join moves at most one row per buyer and month."""
    accounts = (shop.users.where(F.col("signup_date").isNotNull())
                .select("user_id", month_start("signup_date").alias("signup_month")).distinct())
    active = (shop.orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
              .select("user_id", month_start("order_date").alias("order_month")).distinct())
    sizes = accounts.groupBy("signup_month").agg(F.count_distinct("user_id").alias("cohort_size"))
    offsets = (accounts.join(active, "user_id")
               .withColumn("months_since_signup",
                           months_between("signup_month", "order_month"))
               .where(F.col("months_since_signup") >= 0)
               .groupBy("signup_month", "months_since_signup")
               .agg(F.count_distinct("user_id").alias("active_accounts")))
    return (offsets.join(sizes, "signup_month")
            .select("signup_month", "months_since_signup", "cohort_size", "active_accounts",
                    ratio(F.col("active_accounts") * 100, "cohort_size").alias("retention_pct"))
            .orderBy("signup_month", "months_since_signup"))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', signup_date)::TIMESTAMP AS signup_month
           FROM shop_users WHERE signup_date IS NOT NULL),
o AS (SELECT DISTINCT user_id, date_trunc('month', order_date)::TIMESTAMP AS order_month
      FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT signup_month, count(DISTINCT user_id) AS cohort_size FROM a GROUP BY 1),
act AS (SELECT a.signup_month,
               ((year(o.order_month) - year(a.signup_month)) * 12
                + month(o.order_month) - month(a.signup_month))::BIGINT AS months_since_signup,
               count(DISTINCT a.user_id) AS active_accounts
        FROM a JOIN o ON o.user_id = a.user_id GROUP BY 1, 2)
SELECT act.signup_month, act.months_since_signup, sizes.cohort_size, act.active_accounts,
       (act.active_accounts * 100)::DOUBLE / sizes.cohort_size AS retention_pct
FROM act JOIN sizes ON sizes.signup_month = act.signup_month
WHERE act.months_since_signup >= 0
ORDER BY 1, 2
"""


def basket_size_by_segment(shop: Shop) -> DataFrame:
    """Mean lines and units per order of the accounts in each spend segment.
    Orders without lines count as empty; re-sent lines count once."""
    segments = customer_summary(shop).select("user_id", "segment")
    placed = (shop.orders.where("order_id IS NOT NULL").select("order_id", "user_id").distinct()
              .join(segments, "user_id").select("segment", "order_id").distinct())
    sizes = (shop.items.where("order_id IS NOT NULL").repartition("order_id")
             .groupBy("order_id", "order_item_id").agg(F.max("quantity").alias("units"))
             .groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("units").alias("units")))
    totals = (placed.join(sizes, "order_id", "left").groupBy("segment")
              .agg(F.count("*").alias("num_orders"), F.sum("lines").alias("lines"), F.sum("units").alias("units")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (segments.select("segment").distinct().join(totals, "segment", "left")
            .select("segment", count("num_orders").alias("num_orders"),
                    ratio(count("lines"), "num_orders").alias("mean_lines"),
                    ratio(count("units"), "num_orders").alias("mean_units")))


BASKET_SIZE_BY_SEGMENT_SQL = f"""
WITH s AS (SELECT user_id, segment FROM ({CUSTOMER_SUMMARY_SQL})),
o AS (SELECT DISTINCT s.segment, o.order_id FROM shop_orders o JOIN s ON s.user_id = o.user_id),
i AS (SELECT order_id, count(*) AS lines, coalesce(sum(quantity), 0) AS units
      FROM (SELECT DISTINCT order_item_id, order_id, quantity FROM shop_order_items) GROUP BY order_id)
SELECT k.segment, count(o.order_id) AS num_orders,
       coalesce(sum(i.lines), 0)::DOUBLE / nullif(count(o.order_id), 0) AS mean_lines,
       coalesce(sum(i.units), 0)::DOUBLE / nullif(count(o.order_id), 0) AS mean_units
FROM (SELECT DISTINCT segment FROM s) k LEFT JOIN o ON o.segment = k.segment LEFT JOIN i ON i.order_id = o.order_id
GROUP BY k.segment
"""

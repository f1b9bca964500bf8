"""Analyses of payment attempts against their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import hours_between, ratio
from cartwheel.operators.ranking import top_k

asc = F.asc_nulls_last
desc = F.desc_nulls_last


def slowest_payments(shop: Shop, status: str = "paid", n: int = 100) -> DataFrame:
    """The ``n`` payments of exactly ``status`` that came the most clock-hour
    boundaries after their order."""
    pays = (shop.payments.where(F.col("payment_status") == status)
            .select("order_id", "payment_date"))
    rows = (shop.orders.select("order_id", "order_date").join(pays, "order_id")
            .withColumn("hours_to_payment", hours_between("order_date", "payment_date")))
    return top_k(rows, n, desc("hours_to_payment"), asc("order_id"), asc("payment_date")) \
        .select("order_id", "order_date", "payment_date", "hours_to_payment")


SLOWEST_PAYMENTS_SQL = """
SELECT o.order_id, o.order_date, y.payment_date,
       (date_diff('day', o.order_date::DATE, y.payment_date::DATE) * 24
        + hour(y.payment_date) - hour(o.order_date))::BIGINT AS hours_to_payment
FROM shop_orders o JOIN shop_payments y ON y.order_id = o.order_id
WHERE y.payment_status = 'paid'
ORDER BY hours_to_payment DESC NULLS LAST, order_id, payment_date NULLS LAST
LIMIT 100
"""


def refund_rate_by_method(shop: Shop, refunded: str = "refunded") -> DataFrame:
    """Percent of order-payment pairs refunded, per payment method. Payments
    are first counted per order, so the join moves one row per order."""
    per_order = (shop.payments.groupBy("order_id")
                 .agg(F.count("*").alias("n"),
                      F.count_if(F.col("payment_status") == refunded).alias("r")))
    g = (shop.orders.select("order_id", "payment_method").join(per_order, "order_id")
         .groupBy("payment_method")
         .agg(F.sum("n").alias("num_orders"), F.sum("r").alias("num_refunded")))
    return (g.select("payment_method", "num_orders", "num_refunded",
                     ratio(F.col("num_refunded") * 100, "num_orders").alias("refund_rate_pct"))
            .orderBy(desc("refund_rate_pct")))


REFUND_RATE_BY_METHOD_SQL = """
SELECT o.payment_method, count(*) AS num_orders,
       count(*) FILTER (WHERE y.payment_status = 'refunded') AS num_refunded,
       (count(*) FILTER (WHERE y.payment_status = 'refunded') * 100)::DOUBLE / count(*)
         AS refund_rate_pct
FROM shop_orders o JOIN shop_payments y ON y.order_id = o.order_id
GROUP BY o.payment_method ORDER BY refund_rate_pct DESC NULLS LAST
"""


def failed_payments(shop: Shop, status: str = "failed", n: int = 100) -> DataFrame:
    """The ``n`` most recent orders with a payment of exactly ``status``."""
    pays = (shop.payments.where(F.col("payment_status") == status)
            .select("order_id", "payment_id", "payment_status"))
    rows = shop.orders.select("order_id", "user_id", "order_date", "total_amount") \
        .join(pays, "order_id")
    return top_k(rows, n, desc("order_date"), asc("order_id"), asc("payment_id")) \
        .select("order_id", "user_id", "total_amount", "payment_status")


FAILED_PAYMENTS_SQL = """
SELECT o.order_id, o.user_id, o.total_amount, y.payment_status
FROM shop_orders o JOIN shop_payments y ON y.order_id = o.order_id
WHERE y.payment_status = 'failed'
ORDER BY o.order_date DESC NULLS LAST, o.order_id, y.payment_id
LIMIT 100
"""

"""What orders should have brought in, what was billed and what was collected.

Orders, lines and payments are tagged, put in one table and dealt out by order
once; the steps that follow (leaving out re-sent rows, ordering attempts, adding
up) find each order's rows together and need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import ratio
from cartwheel.operators.versions import with_position

ORDER, LINE, PAYMENT = "order", "line", "payment"


def _status(c: str) -> Column:
    """A status without regard to case and surrounding spaces."""
    return F.lower(F.trim(c))


def _tagged(df: DataFrame, kind: str, key: str | None, amount: str, status: str | None = None,
            date: str | None = None) -> DataFrame:
    return with_position(df).where("order_id IS NOT NULL").select(
        "order_id", F.lit(kind).alias("kind"), (F.col(key) if key else F.lit(0)).cast("long").alias("key"),
        F.col(amount).alias("amount"), (_status(status) if status else F.lit(None).cast("string")).alias("status"),
        (F.col(date) if date else F.lit(None)).cast("timestamp_ntz").alias("date"), "_position")


def _once(rows: DataFrame) -> DataFrame:
    """The last stored of the rows that repeat an order, a line or a payment; all
    rows of an order lie in one partition."""
    return (rows.repartition("order_id").groupBy("order_id", "kind", "key")
            .agg(F.max_by(F.struct("amount", "status", "date"), F.col("_position")).alias("v"))
            .select("order_id", "kind", "key", "v.*"))


def reconcile_orders(shop: Shop) -> DataFrame:
    """Stated total, lines and payments of every order_id that any of the three
    tables holds, with the gaps between them.

    ``known_order`` tells whether the orders table has it; its last stored row
    gives total_amount. Re-sent lines and payments count once. Paid and refunded
    amounts (a refund was collected first) are told apart by payment status.
    line_gap is total less lines, uncollected is total less what was paid or
    refunded; both are null without a total, all sums over nothing are 0."""
    rows = _once(_tagged(shop.orders, ORDER, None, "total_amount")
                 .union(_tagged(shop.items, LINE, "order_item_id", "line_amount"))
                 .union(_tagged(shop.payments, PAYMENT, "payment_id", "amount", "payment_status")))
    kind, money = F.col("kind"), "decimal(22,2)"
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("amount"))), F.lit(0)).cast(money)
    sums = rows.groupBy("order_id").agg(
        F.max(kind == ORDER).alias("known_order"),
        F.max(F.when(kind == ORDER, F.col("amount"))).alias("total_amount"),
        total(kind == LINE).alias("line_total"),
        total((kind == PAYMENT) & (F.col("status") == "paid")).alias("paid_amount"),
        total((kind == PAYMENT) & (F.col("status") == "refunded")).alias("refunded_amount"))
    return sums.select(
        "*", (F.col("total_amount") - F.col("line_total")).cast(money).alias("line_gap"),
        (F.col("total_amount") - F.col("paid_amount") - F.col("refunded_amount")).cast(money).alias("uncollected"))


RECONCILE_ORDERS_SQL = """
WITH o AS (SELECT order_id, arg_max_null(total_amount, pos) AS total_amount
           FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders) GROUP BY order_id),
i AS (SELECT order_id, sum(line_amount) AS line_total
      FROM (SELECT DISTINCT order_item_id, order_id, line_amount FROM shop_order_items) GROUP BY order_id),
y AS (SELECT order_id, sum(amount) FILTER (lower(trim(payment_status)) = 'paid') AS paid,
             sum(amount) FILTER (lower(trim(payment_status)) = 'refunded') AS refunded
      FROM (SELECT DISTINCT payment_id, order_id, payment_status, amount FROM shop_payments) GROUP BY order_id),
k AS (SELECT order_id FROM o UNION SELECT order_id FROM i UNION SELECT order_id FROM y)
SELECT k.order_id, o.order_id IS NOT NULL AS known_order, o.total_amount,
       coalesce(i.line_total, 0) AS line_total, coalesce(y.paid, 0) AS paid_amount,
       coalesce(y.refunded, 0) AS refunded_amount, o.total_amount - coalesce(i.line_total, 0) AS line_gap,
       o.total_amount - coalesce(y.paid, 0) - coalesce(y.refunded, 0) AS uncollected
FROM k LEFT JOIN o USING (order_id) LEFT JOIN i USING (order_id) LEFT JOIN y USING (order_id)
WHERE k.order_id IS NOT NULL
"""


def payment_attempts_per_order(shop: Shop) -> DataFrame:
    """How many orders took how many payment attempts, and how many of the failed
    ones were followed by a paid one of the same order.

    An attempt follows another if it is later, or at the same time with a higher
    payment_id; undated attempts count but follow nothing. Re-sent rows count
    once, payments of unknown orders not at all."""
    rows = _once(_tagged(shop.orders, ORDER, None, "total_amount")
                 .union(_tagged(shop.payments.where("payment_id IS NOT NULL"), PAYMENT, "payment_id", "amount",
                                "payment_status", "payment_date")))
    attempt = F.col("kind") == PAYMENT
    when = F.when(attempt & F.col("date").isNotNull(), F.struct("date", "key"))
    failed = attempt & (F.col("status") == "failed")
    last_paid = F.max(F.when(F.col("status") == "paid", when)).over(Window.partitionBy("order_id"))
    orders = (rows.select("order_id", "kind", attempt.alias("attempt"), failed.alias("failed"),
                          (failed & (when < last_paid)).alias("recovered"))
              .groupBy("order_id").agg(
                  F.max(F.col("kind") == ORDER).alias("known"), F.count_if("attempt").alias("num_attempts"),
                  F.count_if("failed").alias("failed"), F.count_if("recovered").alias("recovered")).where("known"))
    return (orders.groupBy("num_attempts").agg(
                F.count("*").alias("num_orders"), F.sum("failed").alias("failed_attempts"),
                F.sum("recovered").alias("recovered_attempts"))
            .withColumn("recovered_pct", ratio(F.col("recovered_attempts") * 100, "failed_attempts"))
            .orderBy("num_attempts"))


PAYMENT_ATTEMPTS_PER_ORDER_SQL = """
WITH a AS (SELECT DISTINCT payment_id, order_id, payment_date, lower(trim(payment_status)) AS status
           FROM shop_payments WHERE order_id IS NOT NULL),
f AS (SELECT a.*, status = 'failed' AS failed, status = 'failed' AND EXISTS (
               SELECT 1 FROM a b WHERE b.order_id = a.order_id AND b.status = 'paid'
               AND (b.payment_date > a.payment_date
                    OR b.payment_date = a.payment_date AND b.payment_id > a.payment_id)) AS recovered FROM a),
o AS (SELECT k.order_id, count(f.payment_id) AS num_attempts, count(*) FILTER (f.failed) AS failed,
             count(*) FILTER (f.recovered) AS recovered
      FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL) k LEFT JOIN f USING (order_id) GROUP BY 1)
SELECT num_attempts, count(*) AS num_orders, sum(failed)::BIGINT AS failed_attempts,
       sum(recovered)::BIGINT AS recovered_attempts, sum(recovered) * 100.0::DOUBLE / nullif(sum(failed), 0) AS recovered_pct
FROM o GROUP BY num_attempts ORDER BY num_attempts
"""

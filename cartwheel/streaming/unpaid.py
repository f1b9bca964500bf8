"""Orders matched with their payments as both stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schema as S
from cartwheel.functions import ntz_literal
from cartwheel.streaming.keyed import batch_writer, landing_stream, latest_by_key, run_to_end


def match_payments_stream(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Keep, per order, its earliest date, its earliest settled payment and its
    failed attempts, as order and payment files land in any order.

    Both streams feed one aggregation instead of a stream-stream join: a join
    would need a time limit to bound its buffers, and would then miss what comes
    later. The state holds one small row per order and one per failed attempt,
    so an order with very many attempts makes no large row, and copies of a row
    change nothing. A refund counts as settled, since the money had come in."""
    orders = landing_stream(spark, landing, S.ORDERS, S.SCHEMAS[S.ORDERS], files_per_batch).select(
        "order_id", F.lit(None).cast("long").alias("failed_attempt"), "order_date",
        F.lit(None).cast("timestamp_ntz").alias("settled_date"))
    status = F.lower(F.trim("payment_status"))
    payments = landing_stream(spark, landing, S.PAYMENTS, S.SCHEMAS[S.PAYMENTS], files_per_batch).select(
        "order_id", F.when(status == "failed", F.col("payment_id")).alias("failed_attempt"),
        F.lit(None).cast("timestamp_ntz").alias("order_date"),
        F.when(status.isin("paid", "refunded"), F.col("payment_date")).alias("settled_date"))
    facts = (orders.unionByName(payments).where(F.col("order_id").isNotNull())
             .groupBy("order_id", "failed_attempt")
             .agg(F.min("order_date").alias("order_date"), F.min("settled_date").alias("settled_date")))
    run_to_end(facts, batch_writer(table_root), checkpoint, output_mode="update")


def read_unpaid_orders(spark: SparkSession, table_root: str, hours: int = 72,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Orders without a settled payment within ``hours`` of their date: order_id,
    order_date and failed_attempts. With ``as_of``, only those whose time was up
    by then; otherwise all. Orders without a date are never due."""
    facts = latest_by_key(spark, table_root, ["order_id", "failed_attempt"], ["order_date", "settled_date"])
    due = F.col("order_date") + F.make_dt_interval(hours=F.lit(hours))
    unpaid = (facts.groupBy("order_id")
              .agg(F.min("order_date").alias("order_date"), F.min("settled_date").alias("settled_date"),
                   F.count("failed_attempt").alias("failed_attempts"))
              .where(F.col("order_date").isNotNull() & (F.col("settled_date").isNull() | (F.col("settled_date") > due))))
    return (unpaid if as_of is None else unpaid.where(due < ntz_literal(as_of))) \
        .select("order_id", "order_date", "failed_attempts")


UNPAID_ORDERS_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS order_date FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY 1 HAVING min(order_date) IS NOT NULL),
f AS (SELECT order_id, count(DISTINCT payment_id) AS failed_attempts FROM shop_payments
      WHERE lower(trim(payment_status)) = 'failed' GROUP BY 1)
SELECT o.order_id, o.order_date, coalesce(f.failed_attempts, 0) AS failed_attempts
FROM o LEFT JOIN f ON f.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.order_id
                  AND lower(trim(p.payment_status)) IN ('paid', 'refunded')
                  AND p.payment_date <= o.order_date + INTERVAL 72 HOUR)
"""

"""Streaming jobs over the order extract."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schema as S
from cartwheel.functions import day_of
from cartwheel.streaming.keyed import batch_writer, landing_stream, latest_by_key, run_to_end

ORDER_COLUMNS = S.SCHEMAS[S.ORDERS].fieldNames()


def upsert_orders(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                  files_per_batch: int | None = None, after: Callable[[int], None] | None = None) -> None:
    """Stream the order files of ``landing`` into the keyed orders table at
    ``table_root``: a later row with the same order_id replaces the earlier
    one. Each batch keeps only the last arrival of each order_id, so the table
    grows by changed keys, not by rows. ``after`` is called with the number of
    each stored batch, for example to compact the table."""
    stream = landing_stream(spark, landing, S.ORDERS, S.SCHEMAS[S.ORDERS], files_per_batch)
    write = batch_writer(table_root)

    def latest_of_batch(df: DataFrame, batch_id: int) -> None:
        last = F.max_by(F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("_arrival")),
                        F.col("_arrival"))
        rows = (df.groupBy("order_id").agg(last.alias("v"))
                .select(*[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS],
                        F.col("v._arrival").alias("_arrival")))
        write(rows, batch_id)
        if after:
            after(batch_id)

    run_to_end(stream, latest_of_batch, checkpoint)


def read_orders_table(spark: SparkSession, table_root: str, columns: list[str] | None = None) -> DataFrame:
    """The keyed orders table: the latest version of each order, with all columns or
    with order_id and ``columns`` only, which moves less data."""
    values = columns or [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = latest_by_key(spark, table_root, ["order_id"], values, "_arrival")
    return latest.select("order_id", *values)


def daily_revenue_stream(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Keep per-day order counts and revenue current as order files land.

    A streaming aggregation in update mode: the state store (in the
    checkpoint) holds one row per day, each batch writes the days it changed,
    and no watermark is set, so a late order still counts in its own day."""
    stream = landing_stream(spark, landing, S.ORDERS, S.SCHEMAS[S.ORDERS], files_per_batch)
    daily = (stream.groupBy(day_of("order_date").alias("order_day"))
             .agg(F.count("*").alias("num_orders"),
                  F.sum("total_amount").alias("revenue")))
    run_to_end(daily, batch_writer(table_root), checkpoint, output_mode="update")


def read_daily_revenue(spark: SparkSession, table_root: str) -> DataFrame:
    latest = latest_by_key(spark, table_root, ["order_day"], ["num_orders", "revenue"])
    return (latest.select("order_day", "num_orders", F.col("revenue").cast("double"))
            .orderBy(F.asc_nulls_last("order_day")))


DAILY_REVENUE_SQL = """
SELECT order_date::DATE AS order_day, count(*) AS num_orders,
       sum(total_amount)::DOUBLE AS revenue
FROM shop_orders GROUP BY 1 ORDER BY order_day NULLS LAST
"""

# The last row of each order_id in one order file; {orders_file} is its path.
LATEST_ORDERS_SQL = """
SELECT order_id, user_id, order_date, status, total_amount, payment_method,
       shipping_country, shipping_city
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_row_number DESC) AS rn
      FROM read_parquet('{orders_file}', file_row_number = true))
WHERE rn = 1
"""

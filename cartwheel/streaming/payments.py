"""Streaming jobs over the payment extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schema as S
from cartwheel.functions import hour_start
from cartwheel.streaming.keyed import batch_writer, landing_stream, latest_by_key, run_to_end


def hourly_payment_outcomes_stream(spark: SparkSession, landing: str, table_root: str,
                                   checkpoint: str, files_per_batch: int | None = None) -> None:
    """Count payment attempts and amounts per clock hour of payment_date and
    status as payment files land. Hour windows are computed as a grouping
    key rather than with ``window()``, so undated attempts keep a (null)
    window instead of being dropped; there is no watermark, so late attempts
    still count. State holds one row per hour and status."""
    stream = landing_stream(spark, landing, S.PAYMENTS, S.SCHEMAS[S.PAYMENTS], files_per_batch)
    hourly = (stream.groupBy(hour_start("payment_date").alias("window_start"),
                             "payment_status")
              .agg(F.count("*").alias("num_payments"), F.sum("amount").alias("total_amount")))
    run_to_end(hourly, batch_writer(table_root), checkpoint, output_mode="update")


def read_hourly_payment_outcomes(spark: SparkSession, table_root: str) -> DataFrame:
    latest = latest_by_key(spark, table_root, ["window_start", "payment_status"],
                           ["num_payments", "total_amount"])
    return latest.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(hours=F.lit(1))).alias("window_end"),
        "payment_status", "num_payments", F.col("total_amount").cast("double"))


HOURLY_PAYMENT_OUTCOMES_SQL = """
SELECT date_trunc('hour', payment_date)::TIMESTAMP AS window_start,
       (date_trunc('hour', payment_date) + INTERVAL 1 HOUR)::TIMESTAMP AS window_end,
       payment_status, count(*) AS num_payments, sum(amount)::DOUBLE AS total_amount
FROM shop_payments GROUP BY 1, 2, 3
"""

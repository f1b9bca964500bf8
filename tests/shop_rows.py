"""Small hand-built shop tables, with the awkward rows the jobs must handle.

All names, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import SparkSession

from cartwheel import Shop
from cartwheel import schema as S


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


USERS = [
    (1, "Ana", "Lee", "u1@example.com", ts("2023-01-15 10:00:00"), "North", "Alder", True),
    (2, "Bo", "Kim", "u2@example.com", ts("2023-01-31 23:59:59"), "North", "Alder", False),
    (3, "Cy", "Roy", "u3@example.com", ts("2023-02-01 00:00:00"), "North", "Birch", None),
    (4, "Di", "Fox", "u4@example.com", ts("2023-02-10 08:00:00"), "South", "Cedar", True),
    (5, "Ed", "Oak", "u5@example.com", ts("2023-03-05 09:00:00"), "South", "Cedar", False),
]
PRODUCTS = [
    (1, "lamp", "Home", "Light", D("50.00"), ts("2023-01-01 00:00:00"), True),
    (2, "ball", "Sports", "Field", D("25.00"), ts("2023-01-02 00:00:00"), True),
    (3, "coat", "Clothing", "Winter", D("100.00"), ts("2023-01-03 00:00:00"), True),
    (4, "lamp", "Home", "Light", D("99.99"), ts("2023-01-04 00:00:00"), True),
    (5, "radio", "Electronics", "Audio", D("10.00"), ts("2023-01-05 00:00:00"), False),
]
ORDERS = [
    (1, 1, ts("2024-01-31 23:59:00"), "delivered", D("200.00"), "card", "South", "Cedar"),
    (2, 1, ts("2024-02-01 00:01:00"), "cancelled", D("300.00"), "card", "North", "Alder"),
    (3, 2, ts("2024-02-04 12:00:00"), "delivered", D("50.00"), "upi", "North", "Alder"),
    (4, 2, ts("2024-02-04 12:00:00"), "pending", D("50.00"), "upi", "North", "Alder"),
    (5, 3, ts("2024-02-05 00:00:00"), "shipped", D("100.00"), "cod", "North", "Birch"),
    (6, 4, ts("2024-03-20 10:59:00"), "delivered", D("99.99"), "cod", "South", "Cedar"),
]
ITEMS = [
    (1, 1, 1, 1, D("50.00"), D("0"), D("50.00")),
    (2, 1, 2, 1, D("25.00"), D("0"), D("25.00")),
    (3, 1, 2, 1, D("25.00"), D("0"), D("25.00")),
    (4, 1, 3, 1, D("100.00"), D("0"), D("100.00")),
    (5, 2, 1, 2, D("125.00"), D("0"), D("250.00")),
    (6, 2, 2, 1, D("49.99"), D("0"), D("49.99")),
    (7, 3, 2, 1, D("49.98"), D("0"), D("49.98")),
    (8, 5, 3, 1, D("111.11"), D("10"), D("100.00")),
    (9, 6, 4, 1, D("99.99"), D("0"), D("99.99")),
]
PAYMENTS = [
    (1, 1, ts("2024-02-01 00:01:00"), "paid", D("200.00")),
    (2, 2, ts("2024-02-01 05:01:00"), "refunded", D("300.00")),
    (3, 3, ts("2024-02-07 12:00:00"), "paid", D("50.00")),
    (4, 4, ts("2024-02-04 12:00:00"), "failed", D("0.00")),
    (5, 5, ts("2024-02-05 00:59:59"), "paid", D("100.00")),
    (6, 6, ts("2024-03-20 11:01:00"), "paid", D("99.99")),
]

ROWS = {S.USERS: USERS, S.PRODUCTS: PRODUCTS, S.ORDERS: ORDERS, S.ORDER_ITEMS: ITEMS,
        S.PAYMENTS: PAYMENTS}


def frames(spark: SparkSession, rows: dict | None = None) -> dict:
    rows = {**ROWS, **(rows or {})}
    return {t: spark.createDataFrame(rows[t], S.SCHEMAS[t]) for t in S.TABLES}


def shop(spark: SparkSession, **changes) -> Shop:
    """The hand-built shop, with whole tables replaced by ``changes``
    (keyword = table name)."""
    return Shop(spark, None, frames(spark, changes))


def write_folder(spark: SparkSession, folder: str, **changes) -> str:
    """Write the hand-built shop as Parquet tables into ``folder``."""
    for t, df in frames(spark, changes).items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{t}.parquet"))
    return folder

"""Loading, key checks, stored tables and CSV round trips."""

from __future__ import annotations

import os

import pytest
from cartwheel import schema as S
from cartwheel.warehouse import csv
from tests import shop_rows as R
from tests.conftest import normalise


def _report(df):
    return {r["table_name"]: (r["row_count"], r["key_problems"], r["loaded"])
            for r in df.collect()}


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up names with commas, quotes, padding, line breaks and other scripts.
    users = R.USERS + [
        (6, ' "Quoted", Name ', "O'Brien,Jr", "MiXed@Example.COM ", R.ts("2023-05-05 05:05:05"),
         "velmora ", "Zürich", True),
        (7, "Line\nBreak", "名前", "x" * 600, None, None, "", None),
    ]
    df = spark.createDataFrame(users, S.SCHEMAS[S.USERS])
    path = os.path.join(scratch_dir, "users_csv")
    csv.csv_export(df, path)
    csv.csv_export(df, path)  # replaces, never appends
    back = csv.csv_read(spark, path, S.SCHEMAS[S.USERS])
    want = [r if r[0] != 7 else r[:6] + (None, None) for r in users]
    assert normalise(back.collect()) == normalise(want)
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in header)
    assert "True" in text and "2023-05-05 05:05:05" in text


def test_csv_ingest_fails_whole_read_on_bad_value(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders_csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("order_id,user_id,order_date,status,total_amount,payment_method,"
                "shipping_country,shipping_city\n")
        f.write("1,1,2024-01-31 23:59:00,delivered,12.5,card,South,Cedar\n")
        f.write("2,,2024-02-01 00:01:00,pending,oops,card,,\n")
    with pytest.raises(Exception):
        csv.csv_ingest(spark, path, S.SCHEMAS[S.ORDERS])


def test_csv_ingest_reads_declared_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders_csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("order_id,user_id,order_date,status,total_amount,payment_method,"
                "shipping_country,shipping_city\n")
        f.write("1,1,2024-01-31 23:59:00,delivered,12.5,card,South,Cedar\n")
        f.write("2,,,pending,,card,,\n")
    df = csv.csv_ingest(spark, path, S.SCHEMAS[S.ORDERS])
    assert df.schema == S.SCHEMAS[S.ORDERS]
    rows = sorted(df.collect(), key=lambda r: r[0])
    assert float(rows[0]["total_amount"]) == 12.5
    assert rows[1]["user_id"] is None and rows[1]["order_date"] is None

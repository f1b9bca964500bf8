"""Unpaid orders from two streams: rules on hand-built rows, restarts, SQL."""

from __future__ import annotations

import os

from cartwheel import jobs
from cartwheel import schema as S
from cartwheel.streaming.unpaid import UNPAID_ORDERS_SQL, match_payments_stream, read_unpaid_orders
from tests import shop_rows as R
from tests.conftest import data_dir, duck_over, normalise


def _order(number, date):
    return number, 1, date and R.ts(date), None, None, None, None, None


def _payment(number, order, date, status):
    return number, order, date and R.ts(date), status, None


def _land(spark, landing, table, number, rows):
    """One more file of ``table`` in the landing folder."""
    staged = f"{landing}-staged/{table}-{number}"
    spark.createDataFrame(rows, S.SCHEMAS[table]).coalesce(1).write.parquet(staged)
    part = next(n for n in os.listdir(staged) if n.startswith("part-"))
    os.makedirs(landing, exist_ok=True)
    os.link(f"{staged}/{part}", f"{landing}/{table}.{number}.parquet")


def test_orders_and_payments_match_whichever_comes_first(spark, scratch_dir):
    landing, table, state = (f"{scratch_dir}/{n}" for n in ("landing", "table", "state"))
    _land(spark, landing, S.PAYMENTS, 1, [
        _payment(1, 1, "2024-01-04 10:00:00", " Paid "),   # the last moment
        _payment(2, 2, "2024-01-04 10:00:01", "paid"),     # a second late
        _payment(3, 3, "2023-12-01 00:00:00", "refunded"),
        _payment(4, 4, None, "paid"), _payment(5, 4, None, "FAILED"), _payment(5, 4, None, "failed")])
    _land(spark, landing, S.ORDERS, 1, [_order(1, "2024-01-01 10:00:00"), _order(4, None)])
    match_payments_stream(spark, landing, table, state, files_per_batch=1)
    assert read_unpaid_orders(spark, table).count() == 0
    _land(spark, landing, S.ORDERS, 2, [_order(n, "2024-01-01 10:00:00") for n in (2, 3, 4, 4, 5)] + [_order(6, None)])
    _land(spark, landing, S.PAYMENTS, 2, [_payment(6, 4, "2025-01-01 00:00:00", "failed"), _payment(7, 99, None, "failed")])
    match_payments_stream(spark, landing, table, state, files_per_batch=1)
    got = read_unpaid_orders(spark, table)
    at = R.ts("2024-01-01 10:00:00")
    assert sorted(map(tuple, got.collect())) == [(2, at, 0), (4, at, 2), (5, at, 0)]
    assert read_unpaid_orders(spark, table, as_of=R.ts("2024-01-04 10:00:00")).count() == 0


def test_unpaid_orders_equal_sql_over_the_whole_tables(spark, scratch_dir):
    match_payments_stream(spark, data_dir("odd"), f"{scratch_dir}/t", f"{scratch_dir}/c")
    want = duck_over(data_dir("odd")).execute(UNPAID_ORDERS_SQL).fetchall()
    assert normalise(read_unpaid_orders(spark, f"{scratch_dir}/t").collect()) == normalise(want) != []


def test_unpaid_orders_of_tables_stored_as_folders(spark, scratch_dir):
    got = jobs.stream_unpaid_orders(spark, R.write_folder(spark, scratch_dir))
    assert normalise(got.collect()) == [(4, R.ts("2024-02-04 12:00:00"), 1)]

"""Streaming jobs equal the batch result, across stops, restarts and replays."""

from __future__ import annotations

import glob
import os
import time

import duckdb
import pyarrow.parquet as pq

from cartwheel import jobs
from cartwheel.streaming import orders as so
from cartwheel.streaming import payments as sp
from tests import shop_rows as R
from tests.conftest import data_dir, duck_over, normalise


def _split_into_landing(src: str, landing: str, table: str, parts: int) -> list[str]:
    """Copy one table file into ``parts`` files that land one after another."""
    data = pq.read_table(src)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{table}.{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        stamp = time.time() - 1000 + i * 10
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def test_upsert_keeps_last_row_of_each_order(spark, scratch_dir):
    folder = data_dir("odd")
    so.upsert_orders(spark, folder, f"{scratch_dir}/t", f"{scratch_dir}/c")
    got = normalise(so.read_orders_table(spark, f"{scratch_dir}/t").collect())
    sql = so.LATEST_ORDERS_SQL.format(orders_file=f"{folder}/shop_orders.parquet")
    want = normalise(duck_over(folder).execute(sql).fetchall())
    assert got == want


def test_upsert_survives_restart_and_replay(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = _split_into_landing(f"{data_dir('odd')}/shop_orders.parquet", landing,
                                "shop_orders", 3)
    held_back = files[-1] + ".later"
    os.rename(files[-1], held_back)
    table, ck = f"{scratch_dir}/t", f"{scratch_dir}/c"
    so.upsert_orders(spark, landing, table, ck, files_per_batch=1)
    mid = so.read_orders_table(spark, table).count()
    assert mid > 0
    os.rename(held_back, files[-1])
    so.upsert_orders(spark, landing, table, ck, files_per_batch=1)
    # Forget that the last batch finished: the restart replays it.
    commits = sorted(glob.glob(f"{ck}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    so.upsert_orders(spark, landing, table, ck, files_per_batch=1)
    got = normalise(so.read_orders_table(spark, table).collect())
    con = duck_over(data_dir("odd"))
    sql = so.LATEST_ORDERS_SQL.format(orders_file=f"{data_dir('odd')}/shop_orders.parquet")
    assert got == normalise(con.execute(sql).fetchall())


def test_daily_revenue_counts_every_row_once_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = _split_into_landing(f"{data_dir('odd')}/shop_orders.parquet", landing,
                                "shop_orders", 4)
    later = [f + ".later" for f in files[2:]]
    for f, g in zip(files[2:], later):
        os.rename(f, g)
    table, ck = f"{scratch_dir}/t", f"{scratch_dir}/c"
    so.daily_revenue_stream(spark, landing, table, ck, files_per_batch=1)
    for f, g in zip(files[2:], later):
        os.rename(g, f)
    so.daily_revenue_stream(spark, landing, table, ck, files_per_batch=1)
    got = normalise(so.read_daily_revenue(spark, table).collect())
    want = normalise(duck_over(data_dir("odd")).execute(so.DAILY_REVENUE_SQL).fetchall())
    assert got == want


def test_hourly_payment_outcomes_match_batch(spark, scratch_dir):
    folder = data_dir("odd")
    sp.hourly_payment_outcomes_stream(spark, folder, f"{scratch_dir}/t", f"{scratch_dir}/c")
    got = normalise(sp.read_hourly_payment_outcomes(spark, f"{scratch_dir}/t").collect())
    want = normalise(duck_over(folder).execute(sp.HOURLY_PAYMENT_OUTCOMES_SQL).fetchall())
    assert got == want


def _sql_over_folders(folder: str, table: str, sql: str) -> list[tuple]:
    """``sql`` over a table that is stored as a folder of part files."""
    return normalise(duckdb.sql(sql.replace(table, f"read_parquet('{folder}/{table}.parquet/*.parquet')")).fetchall())


def test_daily_revenue_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    folder = R.write_folder(spark, scratch_dir)
    want = _sql_over_folders(folder, "shop_orders", so.DAILY_REVENUE_SQL)
    assert normalise(jobs.stream_daily_revenue(spark, folder).collect()) == want != []


def test_upsert_takes_the_parts_of_a_folder_by_name(spark, scratch_dir):
    folder = f"{scratch_dir}/shop_orders.parquet"
    os.makedirs(folder)
    for part, status, age in ((0, "pending", 0), (1, "delivered", 1000)):
        rows = duckdb.sql(f"SELECT * REPLACE ('{status}' AS status) FROM '{data_dir('odd')}/shop_orders.parquet'").arrow()
        path = f"{folder}/part-0000{part}.parquet"
        pq.write_table(rows if hasattr(rows, "num_rows") else rows.read_all(), path)
        os.utime(path, (time.time() - age,) * 2)  # the last part was the first to be written
    got = jobs.stream_order_upsert(spark, scratch_dir)
    orders = duckdb.sql(f"SELECT count(DISTINCT order_id) FROM '{folder}/*.parquet'").fetchall()[0][0]
    assert [tuple(r) for r in got.groupBy("status").count().collect()] == [("delivered", orders)]


def test_hourly_payment_outcomes_read_a_table_stored_as_a_folder(spark, scratch_dir):
    folder = R.write_folder(spark, scratch_dir)
    want = _sql_over_folders(folder, "shop_payments", sp.HOURLY_PAYMENT_OUTCOMES_SQL)
    assert normalise(jobs.stream_payment_outcomes_hourly(spark, folder).collect()) == want != []

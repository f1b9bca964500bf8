"""Compaction of the streamed orders table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from cartwheel import schema as S
from cartwheel.streaming.keyed import Compactor, stored_parts
from cartwheel.streaming.orders import read_orders_table, upsert_orders
from tests import shop_rows as R


def test_merged_batches_read_the_same_and_readers_keep_their_files(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    compactor = Compactor(spark, table, ["order_id"], "_arrival", every=3)
    os.makedirs(landing)
    expected, opened = {}, []
    for n in range(8):
        rows = [(*r[:3], f"state {n}", *r[4:]) for r in R.ORDERS[n % 3:n % 3 + 3]]
        pq.write_table(spark.createDataFrame(rows, S.SCHEMAS[S.ORDERS]).toArrow(), f"{landing}/shop_orders.{n}.parquet")
        expected |= {r[0]: r for r in rows}
        upsert_orders(spark, landing, table, os.path.join(scratch_dir, "state"), after=compactor.wrote)
        opened.append(len(stored_parts(spark, table)[1]))
        assert {r.order_id: tuple(r) for r in read_orders_table(spark, table).collect()} == expected
        if n == 3:
            reader = compactor.reader()
            readers = reader.__enter__()
            before = readers.count()
    assert max(opened) < 3
    assert readers.count() == before  # the files it began with are still there
    reader.__exit__(None, None, None)
    # A merge that stopped part-way left no mark of completion: it does not count.
    os.makedirs(os.path.join(table, "_base", "upto=99"))
    compactor.compact()
    assert {r.order_id: tuple(r) for r in read_orders_table(spark, table).collect()} == expected
    assert [n for n in os.listdir(table) if n.startswith("_batch=")] == []
    assert len(os.listdir(os.path.join(table, "_base"))) == 2

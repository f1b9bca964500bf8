"""Generated tables: shapes, rules, key integrity and independence of layout."""

from __future__ import annotations

from pyspark.sql import functions as F
from cartwheel import schema as S
from cartwheel.plans.products import total_mismatches
from cartwheel.sources import synthetic as G

# Invented places and goods.
PLACES = {"Norland": ["Alba", "Brum"], "Southmark": ["Cinder", "Dale", "Elm"]}
CATEGORIES = {"Garden": ["Pots", "Tools"], "Toys": ["Blocks"]}


def test_groups_follow_the_most_frequent_spelling_and_place(spark):
    rows = [("Norland", "Alba")] * 3 + [("norland", "Alba "), ("Southmark", "Alba"), ("Southmark", "Dale"), (None, "X")]
    got = G.groups(spark.createDataFrame(rows, "country string, city string"), "country", "city")
    assert got == {"Norland": ["Alba"], "Southmark": ["Dale"]}


def test_an_order_stored_twice_is_paid_once_by_its_last_row(spark):
    rows = "VALUES (1L, TIMESTAMP_NTZ'2024-01-01 00:00:00', 'pending', 5.00BD), " \
        "(1L, TIMESTAMP_NTZ'2024-01-02 00:00:00', 'delivered', 7.00BD)"
    orders = spark.sql(f"SELECT * FROM {rows} AS t(order_id, order_date, status, total_amount)").coalesce(1)
    got = G.derive_payments(orders).collect()
    assert [(r.order_id, r.payment_status, float(r.amount)) for r in got] == [(1, "paid", 7.0)]


def test_an_order_in_several_files_is_paid_by_its_last_stored_row(spark, scratch_dir):
    for name, status, total in (("a", "delivered", 7), ("b", "pending", 5), ("c", "shipped", 9)):
        row = spark.sql(f"SELECT 1L AS order_id, 2L AS user_id, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS order_date, "
                        f"'{status}' AS status, CAST({total} AS decimal(12,2)) AS total_amount")
        row.toPandas().to_parquet(f"{scratch_dir}/{name}.parquet", coerce_timestamps="us")
    got = G.derive_payments(spark.read.parquet(scratch_dir)).collect()
    assert [(r.order_id, r.payment_status, float(r.amount)) for r in got] == [(1, "paid", 9.0)]


def test_lines_for_given_orders_use_given_items(spark):
    orders = spark.createDataFrame([(i * 7,) for i in range(400)] + [(7,), (None,)], "order_id long")
    products = spark.createDataFrame([(100_000 + 3 * i,) for i in range(20)] + [(100_000,), (None,)], "product_id long")
    lines = G.gen_lines_for(orders, products)
    assert lines.schema.simpleString() == S.SCHEMAS[S.ORDER_ITEMS].simpleString()
    rows = lines.collect()
    assert {r.order_id for r in rows} == {i * 7 for i in range(400)}
    assert {r.product_id for r in rows} == {100_000 + 3 * i for i in range(20)}
    assert len({r.order_item_id for r in rows}) == len(rows)
    assert {tuple(r) for r in G.gen_lines_for(orders.repartition(3), products.repartition(5)).collect()} == set(map(tuple, rows))
    assert G.gen_lines_for(orders, products.limit(0)).count() == 0


def test_users_are_valid_and_unique(spark):
    u = G.gen_users(spark, PLACES, 2000, seed=3)
    assert u.select("user_id").distinct().count() == 2000
    assert u.agg(F.min("user_id"), F.max("user_id")).first() == (1, 2000)
    assert u.select("email").distinct().count() == 2000
    pairs = {(r[0], r[1]) for r in u.select("country", "city").distinct().collect()}
    assert all(city in PLACES[country] for country, city in pairs)
    opt = u.where("marketing_opt_in").count() / 2000
    assert 0.45 < opt < 0.55
    lo, hi = u.agg(F.min("signup_date"), F.max("signup_date")).first()
    assert G.START <= lo and hi <= G.END


def test_rows_do_not_depend_on_table_size_or_layout(spark):
    small = G.gen_products(spark, CATEGORIES, 100, seed=5).collect()
    big = G.gen_products(spark, CATEGORIES, 400, seed=5).where("product_id <= 100").collect()
    assert sorted(small) == sorted(big)
    again = G.gen_products(spark, CATEGORIES, 100, seed=5).repartition(7).collect()
    assert sorted(small) == sorted(again)
    other = G.gen_products(spark, CATEGORIES, 100, seed=6).collect()
    assert sorted(small) != sorted(other)


def test_status_weights_and_payment_rules(spark):
    items = G.gen_order_items(spark, 5000, 100, seed=11)
    orders = G.gen_orders(spark, items, PLACES, 5000, 100, seed=11)
    shares = {r[0]: r[1] / 5000 for r in orders.groupBy("status").count().collect()}
    for status, weight in G.STATUS_WEIGHTS:
        assert abs(shares[status] - weight / 100) < 0.03
    pays = G.derive_payments(orders, seed=11).join(orders, "order_id")
    settled = pays.where(F.col("status").isin("shipped", "delivered"))
    assert settled.where(F.col("payment_status") != "paid").count() == 0
    failed = pays.where(F.col("payment_status") == "failed")
    assert failed.where(F.col("amount") != 0).count() == 0
    ok = pays.where(F.col("payment_status") != "failed")
    assert ok.where(F.col("amount") != F.col("total_amount")).count() == 0
    delay = pays.select(((F.col("payment_date").cast("timestamp").cast("long")
                          - F.col("order_date").cast("timestamp").cast("long")) / 3600)
                        .alias("h"))
    lo, hi = delay.agg(F.min("h"), F.max("h")).first()
    assert lo >= 0 and hi <= 72

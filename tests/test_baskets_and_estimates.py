"""Basket mining, communities, estimates and clusters against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel import schema as S
from cartwheel.operators.graph import connected_components
from cartwheel.plans import baskets, orders, segments
from tests import shop_rows as R
from tests.conftest import data_dir


def _baskets(folder: str) -> dict:
    con = duckdb.connect()
    rows = con.execute(f"""SELECT order_id, product_id
        FROM read_parquet('{folder}/shop_order_items.parquet')
        WHERE order_id IS NOT NULL""").fetchall()
    out = defaultdict(set)
    for order_id, product_id in rows:
        out[order_id]
        if product_id is not None:
            out[order_id].add(product_id)
    return out


def _apriori(basket_sets: dict, need: int) -> dict:
    """Exact frequent sets by level-wise counting over every basket."""
    result = {}
    items = Counter(i for b in basket_sets.values() for i in b)
    level = {frozenset([i]) for i, c in items.items() if c >= need}
    size = 1
    while level:
        if size >= 2:
            counts = Counter()
            for b in basket_sets.values():
                for cand in level:
                    if cand <= b:
                        counts[cand] += 1
            level = {c for c in level if counts[c] >= need}
            result.update({c: counts[c] for c in level})
        size += 1
        singles = sorted({i for c in level for i in c})
        nxt = set()
        for c in level:
            for i in singles:
                if i not in c:
                    cand = c | {i}
                    if all(cand - {x} in level for x in cand):
                        nxt.add(frozenset(cand))
        level = nxt
    return result


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_frequent_product_sets_equal_brute_force(spark, sf):
    folder = data_dir(sf)
    b = _baskets(folder)
    need = math.ceil(0.002 * len(b))
    want = {tuple(sorted(k)): v for k, v in _apriori(b, need).items()}
    got_df = baskets.frequent_product_sets(Shop.read(spark, folder))
    got = {tuple(r["items"]): r["num_orders"] for r in got_df.collect()}
    assert got == want
    assert all(r["num_items"] == len(r["items"]) for r in got_df.collect())


def test_frequent_sets_on_hand_built_baskets(spark):
    # Ten orders; items 1 and 2 share six of them, 1, 2 and 3 four.
    items = []
    line = 1
    for order in range(1, 11):
        basket = [1, 2, 3] if order <= 4 else [1, 2] if order <= 6 else [order + 10]
        for p in basket + ([1] if order == 1 else []):
            items.append((line, order, p, 1, None, None, None))
            line += 1
    items.append((line, 11, None, 1, None, None, None))  # a basket with no known item
    shop = R.shop(spark, shop_order_items=items)
    got = {tuple(r["items"]): r["num_orders"] for r in
           baskets.frequent_product_sets(shop, min_support=0.3).collect()}
    assert got == {(1, 2): 6, (1, 3): 4, (2, 3): 4, (1, 2, 3): 4}


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_connected_components_on_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(100, j) for j in range(101, 140)]
    loose = [(500, 501), (501, 500), (502, 502)]
    edges = path + star + loose
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    want = {v: c for v, (c, _) in _components_brute([(a, b) for a, b in edges if a != b]).items()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_copurchase_components_equal_brute_force(spark, sf):
    folder = data_dir(sf)
    shared = Counter()
    for items in _baskets(folder).values():
        for a, b in combinations(sorted(items), 2):
            shared[(a, b)] += 1
    want = _components_brute([p for p, n in shared.items() if n >= 2])
    got = {r["product_id"]: (r["component_id"], r["component_size"]) for r in
           baskets.copurchase_components(Shop.read(spark, folder)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_median_within_rank_error(spark, sf):
    folder = data_dir(sf)
    con = duckdb.connect()
    values = defaultdict(list)
    for method, amount in con.execute(f"""SELECT payment_method, total_amount
            FROM read_parquet('{folder}/shop_orders.parquet')
            WHERE total_amount IS NOT NULL""").fetchall():
        values[method].append(float(amount))
    got = orders.approx_median_order_value(Shop.read(spark, folder)).collect()
    assert {r["payment_method"] for r in got} >= set(values)
    for r in got:
        v = sorted(values.get(r["payment_method"], []))
        assert r["num_orders"] == len(v)
        if not v:
            assert r["approx_median"] is None
            continue
        lo = sum(1 for x in v if x < r["approx_median"])
        hi = sum(1 for x in v if x <= r["approx_median"])
        target = len(v) / 2
        assert r["approx_median"] in v
        assert lo - 1 <= target + 0.01 * len(v) and hi + 1 >= target - 0.01 * len(v)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_distinct_buyers_within_five_percent(spark, sf):
    folder = data_dir(sf)
    con = duckdb.connect()
    exact = dict(con.execute(f"""SELECT date_trunc('month', order_date)::TIMESTAMP,
            count(DISTINCT user_id) FROM read_parquet('{folder}/shop_orders.parquet')
            GROUP BY 1""").fetchall())
    got = orders.approx_distinct_buyers_by_month(Shop.read(spark, folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["month"]]
        assert abs(r["approx_buyers"] - e) <= 0.05 * e


def test_rfm_clusters_recover_planted_groups(spark):
    # Made-up buyers in three clearly different groups: recent big spenders,
    # steady mid buyers and long-gone single buyers.
    rows, oid = [], 1
    groups = {}
    for user in range(1, 301):
        g = user % 3
        groups[user] = g
        n, amount, day = [(12, "400.00", "2024-12-20"), (4, "60.00", "2024-06-01"),
                          (1, "15.00", "2022-02-01")][g]
        for i in range(n):
            rows.append((oid, user, R.ts(f"{day} 10:00:00"), "delivered", R.D(amount), "card",
                         None, None))
            oid += 1
    shop = Shop(spark, None, {S.ORDERS: spark.createDataFrame(rows, S.SCHEMAS[S.ORDERS])})
    out = segments.rfm_customer_clusters(shop, k=3).collect()
    assert len(out) == 300 and len({r["user_id"] for r in out}) == 300
    by_group = defaultdict(Counter)
    for r in out:
        by_group[groups[r["user_id"]]][r["cluster"]] += 1
    purity = sum(max(c.values()) for c in by_group.values()) / 300
    assert purity == 1.0
    labels = {groups[r["user_id"]]: r["segment"] for r in out}
    assert labels[0] == "Champions"


@pytest.mark.parametrize("candidates", [1, 2, 5, 50, 100000])
def test_pruned_top_pairs_equal_full_count(spark, candidates):
    from cartwheel.operators.baskets import basket_lines, pair_counts
    from cartwheel.operators.ranking import top_k
    b = basket_lines(Shop.read(spark, data_dir("odd")).items)
    full = [tuple(r) for r in top_k(pair_counts(b), 20, F.desc("orders_together"), "a",
                                    "b").collect()]
    got = [tuple(r) for r in baskets.top_pairs(b, b.select("product_id").distinct(), 20, candidates)
           .orderBy(F.desc("orders_together"), "a", "b").collect()]
    assert got == full

"""Suggested items: rules on hand-built rows, hits on held-out purchases."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from cartwheel import Shop, jobs
from cartwheel.plans.recommendations import companions, recommend_items
from tests import shop_rows as R
from tests.conftest import data_dir

AS_OF = dt.datetime(2024, 7, 1)


def test_suggestions_fill_up_with_what_the_buyer_lacks(spark):
    got = defaultdict(list)
    for r in recommend_items(R.shop(spark), AS_OF, n=3).orderBy("rank").collect():
        got[r.user_id].append((r.rank, r.product_id))
    # Buyer 1 has items 1, 2 and 3; item 4 has one buyer, item 5 none.
    assert got == {1: [(1, 4), (2, 5)], 2: [(1, 3), (2, 1), (3, 4)], 3: [(1, 2), (2, 1), (3, 4)],
                   4: [(1, 2), (2, 3), (3, 1)]}
    assert recommend_items(R.shop(spark), dt.datetime(2020, 1, 1)).count() == 0


def test_candidates_of_a_buyer_move_once(spark, capsys):
    recommend_items(R.shop(spark), AS_OF).explain()
    assert capsys.readouterr().out.count("hashpartitioning(user_id") == 1


def test_items_that_go_together_are_learned(spark):
    orders = [(i, i, dt.datetime(2024, 1, 1), None, None, None, None, None) for i in range(1, 201)]
    items = [(i * 10 + k, i, p, 1, None, None, None) for i in range(1, 201)
             for k, p in enumerate([1, 2] if i % 20 == 0 else [3 + i % 3])]
    links = companions(R.shop(spark, shop_orders=orders, shop_order_items=items), AS_OF)
    assert sorted(map(tuple, links.collect())) == [(1, 2, 1.0), (2, 1, 1.0)]


def test_held_out_purchases_are_hit_as_often_as_by_popular_items(spark):
    folder = data_dir("sf0.01")
    shop = Shop.read(spark, folder)
    known = {r.product_id for r in shop.products.collect()}
    orders = {r.order_id: r for r in shop.orders.where("user_id IS NOT NULL AND order_date IS NOT NULL").collect()}
    before, after = defaultdict(set), defaultdict(set)
    for line in shop.items.collect():
        if (o := orders.get(line.order_id)) and line.product_id in known:
            (before if o.order_date < AS_OF else after)[o.user_id].add(line.product_id)
    suggested = defaultdict(list)
    for r in jobs.recommend_items(spark, folder).collect():
        suggested[r.user_id].append(r.product_id)
    assert suggested.keys() == before.keys()
    popular = [p for p, _ in Counter(p for items in before.values() for p in items).most_common()]
    hits = base = 0
    for user, items in suggested.items():
        assert len(set(items)) == 10 and not before[user] & set(items)
        hits += len(after[user] & set(items))
        base += len(after[user] & set([p for p in popular if p not in before[user]][:10]))
    assert hits >= 0.8 * base > 0

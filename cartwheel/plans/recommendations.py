"""Which catalogue items to suggest to each buyer next.

Two things are learned from past orders: how many buyers each item has, and which
items go together far more often than their popularity explains. A buyer is
offered the companions of what they bought and the most popular items, those they
have already left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import ntz_literal
from cartwheel.operators.baskets import basket_lines, pair_counts
from cartwheel.session import checkpointed


def past_purchases(shop: Shop, as_of: dt.datetime) -> DataFrame:
    """Distinct (user_id, product_id): who bought what before ``as_of``, among the
    items of the catalogue."""
    placed = shop.orders.where((F.col("order_date") < ntz_literal(as_of)) & F.col("user_id").isNotNull())
    return (basket_lines(shop.items).join(placed.select("order_id", "user_id").distinct(), "order_id")
            .select("user_id", "product_id").distinct()
            .join(shop.products.select("product_id").distinct(), "product_id", "left_semi"))


def companions(shop: Shop, as_of: dt.datetime, least: float = 4.0, most: int = 20) -> DataFrame:
    """For each item up to ``most`` others that share its orders: product_id, other
    and strength, the share of the item's orders that hold the other one.

    The pair must be found at least ``least`` standard deviations more often than
    two independent items would be, and in three orders or more."""
    placed = shop.orders.where(F.col("order_date") < ntz_literal(as_of)).select("order_id")
    baskets = checkpointed(basket_lines(shop.items).join(placed, "order_id", "left_semi"))
    orders = baskets.agg(F.greatest(F.count_distinct("order_id"), F.lit(1))).first()[0]
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (sizes.select(F.col("product_id").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    chance = F.col("n_a") * F.col("n_b") / orders
    pairs = (pair_counts(baskets).where("orders_together >= 3").join(a, "a").join(b, "b")
             .where(F.col("orders_together") >= chance + least * F.sqrt(chance)))
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("other"),
                        (F.col("orders_together") / F.col("n_a")).alias("strength")).union(
        pairs.select("b", "a", F.col("orders_together") / F.col("n_b")))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("strength"), "other"))
    return both.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_rank")


def recommend_items(shop: Shop, as_of: dt.datetime = dt.datetime(2024, 7, 1), n: int = 10) -> DataFrame:
    """``n`` items for every buyer with a purchase before ``as_of``, best first:
    user_id, rank (from 1) and product_id.

    An item scores the share of buyers who have it, plus the strength of its links
    to what the buyer has. None was bought by them before; fewer than ``n`` come
    back only if the catalogue holds no more."""
    bought = checkpointed(past_purchases(shop, as_of))
    owned = bought.groupBy("user_id").agg(F.collect_set("product_id").alias("owned"))
    owned = checkpointed(owned)
    buyers, most = owned.agg(F.count("*"), F.max(F.size("owned"))).first()
    share = F.coalesce("buyers", F.lit(0)) / max(buyers, 1)
    popularity = checkpointed(
        shop.products.where("product_id IS NOT NULL").select("product_id").distinct()
        .join(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), "product_id", "left")
        .select("product_id", share.alias("share")))
    # Whoever has the most items still finds n others among so many popular ones.
    known = popularity.orderBy(F.desc("share"), "product_id").limit(n + (most or 0))
    top = known.agg(F.sort_array(F.collect_list(F.struct((-F.col("share")).alias("s"), F.col("product_id").alias("p")))).alias("t"))
    none, had = F.lit(0.0), F.lit(True)
    popular = (owned.select("user_id", F.explode(F.slice(F.array_except(
        top.select(F.col("t.p")).scalar(), F.col("owned")), 1, n)).alias("product_id"))
        .join(F.broadcast(known), "product_id")
        .select("user_id", "product_id", none.alias("strength"), "share", (~had).alias("had")))
    others = companions(shop, as_of).join(popularity.withColumnRenamed("product_id", "other"), "other")
    linked = bought.join(others, "product_id").select("user_id", "other", "strength", "share", ~had)
    # All that concerns a buyer moves once, to one place: candidates and what they have.
    scored = (popular.union(linked).union(bought.select("user_id", "product_id", none, none, had)).repartition("user_id")
              .groupBy("user_id", "product_id")
              .agg(F.sum("strength").alias("strength"), F.max("share").alias("share"), F.max("had").alias("had")).where("NOT had"))
    best = Window.partitionBy("user_id").orderBy(F.desc(F.col("share") + F.col("strength")), "product_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("user_id", "rank", "product_id"))

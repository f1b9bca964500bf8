"""Market-basket analyses: item pairs, frequent item sets, communities."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.operators.baskets import basket_lines, pair_counts
from cartwheel.operators.graph import connected_components
from cartwheel.operators.ranking import top_k
from cartwheel.operators.sizing import sized
from cartwheel.session import checkpointed

asc = F.asc_nulls_last


def top_pairs(lines: DataFrame, items: DataFrame, n: int, first_items: int = 1000) -> DataFrame:
    """The ``n`` pairs of ``items`` (column product_id) that share the most
    orders, ties by ids, exactly.

    A pair shares at most as many orders as either item is on. Pairs among the
    ``first_items`` most-ordered items give a lower bound for the n-th best
    pair; then pairs are counted among all items on at least that many orders.
    The long tail of items, and the pairs it would make, is never paired. Lines
    are counted per item before anything is joined to them by item.
    """
    freq = checkpointed(lines.groupBy("product_id").agg(F.count("*").alias("f")).join(items, "product_id", "left_semi"))

    def best(among: DataFrame) -> DataFrame:
        kept = lines.join(sized(among.select("product_id")), "product_id", "left_semi")
        return top_k(pair_counts(kept), n, F.desc("orders_together"), "a", "b")

    found, least = best(top_k(freq, first_items, F.desc("f"), "product_id")) \
        .agg(F.count("*"), F.min("orders_together")).first()
    return best(freq.where(F.col("f") >= (least if found == n else 1)))


def bought_together(shop: Shop, n: int = 20) -> DataFrame:
    """The ``n`` item pairs that share the most orders, by item name.

    Pair counts are computed on ids over items known to the catalogue
    (:func:`top_pairs`); the best ``n`` pairs are chosen before names are
    attached, since repeated catalogue rows only repeat a pair's row and never
    reorder pairs."""
    known = shop.products.select("product_id").distinct()
    best = top_pairs(basket_lines(shop.items), known, n)
    names = shop.products.select("product_id", "product_name")
    named = (best.join(names.toDF("a", "product_a"), "a")
             .join(names.toDF("b", "product_b"), "b"))
    return top_k(named, n, F.desc("orders_together"), "a", "b", asc("product_a"),
                 asc("product_b")).select("product_a", "product_b", "orders_together")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
          GROUP BY 1, 2)
SELECT pa.product_name AS product_a, pb.product_name AS product_b, pairs.orders_together
FROM pairs
JOIN shop_products pa ON pa.product_id = pairs.a
JOIN shop_products pb ON pb.product_id = pairs.b
ORDER BY orders_together DESC, a, b, product_a NULLS LAST, product_b NULLS LAST
LIMIT 20
"""


def _min_count(min_support: float, baskets: int) -> int:
    return math.ceil(Decimal(str(min_support)) * baskets)


def frequent_product_sets(shop: Shop, min_support: float = 0.002) -> DataFrame:
    """Every set of two or more items contained in at least
    ceil(min_support x M) baskets, M being the number of distinct orders.

    Mined with Spark's parallel FP-growth, which partitions the conditional
    pattern trees by item across the cluster; the support count is fixed
    exactly here and handed to it as a fraction safely inside its rounding.
    """
    baskets = checkpointed(shop.items.where(F.col("order_id").isNotNull()).groupBy("order_id")
                           .agg(F.collect_set("product_id").alias("items")))
    m = baskets.count()
    if m == 0:
        return shop.spark.createDataFrame([], "items array<bigint>, num_items int, "
                                              "num_orders bigint")
    need = _min_count(min_support, m)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / m,
                     minConfidence=1.0).fit(baskets)
    return (model.freqItemsets
            .where(F.size("items") >= 2)
            .select(F.array_sort("items").alias("items"),
                    F.size("items").alias("num_items"),
                    F.col("freq").cast("bigint").alias("num_orders")))


def copurchase_components(shop: Shop, min_shared: int = 2) -> DataFrame:
    """Communities of items bought together: items are linked when at least
    ``min_shared`` orders hold both, and a community is a connected set of
    linked items, named by its smallest id."""
    lines = basket_lines(shop.items)
    # An item on fewer than min_shared orders cannot share that many with any other.
    enough = (lines.groupBy("product_id").agg(F.count("*").alias("f"))
              .where(F.col("f") >= min_shared).select("product_id"))
    links = (pair_counts(lines.join(enough, "product_id", "left_semi"))
             .where(F.col("orders_together") >= min_shared)
             .select(F.col("a").alias("u"), F.col("b").alias("v")))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("vertex").alias("product_id"),
                    F.col("component").alias("component_id"), "component_size"))

"""How much each buyer will spend next, learned from past orders.

A buyer's own rate of spending says much when it rests on many orders and little
when it rests on one. So the forecast mixes it with a common level, and the more
orders a buyer has, the more their own rate counts. How many orders that takes,
and the level, are learned by forecasting the latest past period from the time
before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import ntz_literal
from cartwheel.operators.versions import last_stored
from cartwheel.session import checkpointed

#: Orders at which a buyer's own rate counts as much as the common level; one is chosen.
CANDIDATES = (0, 1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024)


def _spent(since: Column | None, until: Column) -> Column:
    """Aggregate: the total of the orders from ``since`` until before ``until``."""
    inside = F.col("order_date") < until if since is None else (F.col("order_date") >= since) & (F.col("order_date") < until)
    return F.coalesce(F.sum(F.when(inside, F.col("total_amount"))), F.lit(0)).cast("double")


def learn_weights(buyers: DataFrame, scale: float) -> tuple[int, float]:
    """The number of orders at which the own rate counts half, and the common
    level, that forecast ``later`` from ``earlier`` and ``earlier_orders`` with the
    least squared error. ``scale`` is the length of the later period over that of
    the earlier one. All candidates are measured in one pass; for each, the best
    level has a closed form."""
    sums = []
    for k in CANDIDATES:
        common = F.lit(float(k)) / (F.col("earlier_orders") + k)
        missed = F.col("later") - (1 - common) * F.col("earlier") * scale
        sums.append(F.struct(F.sum(common * common).alias("a"), F.sum(common * missed).alias("b"),
                             F.sum(missed * missed).alias("c")))
    found = buyers.where("earlier_orders > 0").agg(*sums).first()
    best = (float("inf"), 0, 0.0)
    for k, (a, b, c) in zip(CANDIDATES, found):
        if c is not None:
            level = max(b / a, 0.0) if a else 0.0
            best = min(best, (c - 2 * level * b + level * level * a, k, level))
    return best[1:]


def predict_buyer_spend(orders: DataFrame, as_of: dt.datetime = dt.datetime(2024, 7, 1),
                        days: int = 184, history_days: int = 912) -> DataFrame:
    """user_id and predicted_spend, the total that the buyer is expected to spend
    in the ``days`` from ``as_of`` on, for everyone with an order before it.

    ``history_days`` is how long the shop had been selling by then. Only orders
    before ``as_of`` count. Of rows that repeat an order_id the last stored one
    does; orders without buyer or date are left out, and missing totals add
    nothing. Orders are reduced to one row per buyer first, so a buyer with a
    large part of all orders is no burden.
    """
    if history_days <= days:
        raise ValueError("the history must be longer than the period to forecast")
    end, middle = ntz_literal(as_of), ntz_literal(as_of - dt.timedelta(days=days))
    past = last_stored(orders, "order_id").where(F.col("user_id").isNotNull() & (F.col("order_date") < end))
    buyers = checkpointed(past.groupBy("user_id").agg(
        F.count("*").alias("num_orders"), _spent(None, end).alias("spend"),
        F.count_if(F.col("order_date") < middle).alias("earlier_orders"),
        _spent(None, middle).alias("earlier"), _spent(middle, end).alias("later")))
    half, level = learn_weights(buyers, days / (history_days - days))
    own = F.col("num_orders") / (F.col("num_orders") + half)
    return buyers.select("user_id", F.greatest(
        own * F.col("spend") * (days / history_days) + (1 - own) * level, F.lit(0.0)).alias("predicted_spend"))

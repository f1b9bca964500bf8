"""Learned customer segments from recency, frequency and spend (RFM)."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import Shop
from cartwheel.functions import days_between, ntz_literal
from cartwheel.plans.rollups import orders_per_user
from cartwheel.session import checkpointed

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
MAX_ROUNDS = 40
# Segment names, from the best cluster (recent, frequent, high spend) down.
SEGMENT_NAMES = ["Champions", "Loyal", "Promising", "Needs attention", "At risk",
                 "Hibernating", "Lost"]


def rfm_features(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per buyer: recency_days (calendar days from the last dated
    order to ``as_of``), frequency (orders) and monetary (spend, 0 when no
    order has a total)."""
    per_user = orders_per_user(orders)
    return per_user.select(
        "user_id",
        days_between("last_order", ntz_literal(as_of)).alias("recency_days"),
        F.col("num_orders").alias("frequency"),
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("monetary"))


def rfm_customer_clusters(shop: Shop, k: int = 4, as_of: dt.datetime = DEFAULT_AS_OF,
                          seed: int = 42) -> DataFrame:
    """Cluster buyers on standardized (recency, log frequency, log spend) with
    Spark ML's k-means (k-means|| start, distributed Lloyd steps) and name the
    clusters by their centre's score, best first.

    Returns user_id, recency_days, frequency, monetary, cluster and segment.
    Buyers without a dated order get the largest recency seen, so every buyer
    is assigned.
    """
    feats = checkpointed(rfm_features(shop.orders, as_of))  # read by every step below
    worst = feats.agg(F.max("recency_days")).scalar()
    feats = feats.withColumn("recency_days",
                             F.coalesce("recency_days", worst, F.lit(0)).cast("bigint"))
    prepared = feats.select(
        "*",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"))
    assembler = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw")
    vec = assembler.transform(prepared)
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True,
                            withStd=True).fit(vec)
    # k-means passes over the data once per iteration: keep them cached meanwhile.
    train = scaler.transform(vec).select("_x").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed,
                       maxIter=MAX_ROUNDS).fit(train)
        if model.summary.numIter >= MAX_ROUNDS:
            logging.getLogger(__name__).warning("k-means stopped after %d rounds before it settled", MAX_ROUNDS)
    finally:
        train.unpersist()
    centres = model.clusterCenters()
    # Higher is better: recent (low recency), frequent, high spend.
    score = {i: -c[0] + c[1] + c[2] for i, c in enumerate(centres)}
    ranked = sorted(score, key=lambda i: -score[i])
    names = {cid: SEGMENT_NAMES[rank] if rank < len(SEGMENT_NAMES) else f"Segment {rank + 1}"
             for rank, cid in enumerate(ranked)}
    label = F.create_map(*[x for cid, name in names.items()
                           for x in (F.lit(cid), F.lit(name))])
    return (model.transform(scaler.transform(vec))
            .select("user_id", "recency_days", "frequency", "monetary",
                    F.col("cluster").cast("int").alias("cluster"),
                    F.element_at(label, F.col("cluster")).alias("segment")))

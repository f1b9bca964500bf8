"""The distributed first-n-rows path equals an in-memory top-k."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import ranking


@pytest.mark.parametrize("n", [1, 37, 500, 999, 1000, 5000])
def test_first_rows_distributed_equals_sorted_prefix(spark, n):
    rng = random.Random(n)
    # Made-up spend values with many ties, including zero and null.
    rows = [(i, rng.choice([None, 0.0, 5.0, 12.5, rng.random() * 100])) for i in range(1000)]
    df = spark.createDataFrame(rows, "user_id long, spend double").repartition(7)
    order = [F.desc_nulls_last("spend"), F.asc("user_id")]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:n]
    got = [tuple(r) for r in ranking.first_rows(df, n, *order).collect()]
    assert sorted(got) == sorted(want)
    assert got == want

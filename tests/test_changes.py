"""Extracts of new and changed rows applied to the stored tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cartwheel import schema as S
from cartwheel.warehouse.changes import changed_rows
from tests import shop_rows as R

NONE = {S.USERS: [], S.PRODUCTS: [], S.ORDERS: [], S.ORDER_ITEMS: [], S.PAYMENTS: []}
NEW_ORDERS = [(6, 4, R.ts("2024-03-20 10:59:00"), "refunded", D("99.99"), "cod", "South", "Cedar"),  # changed
              (5, 3, R.ts("2024-02-05 00:00:00"), "shipped", D("100.00"), "cod", "North", "Birch"),  # as stored
              (7, 9, None, None, None, None, None, None)]
NEW_USER = (9, None, None, None, None, None, None, None)


def test_only_new_and_changed_rows_are_found(spark):
    rows = "id long, name string"
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], rows)
    new = spark.createDataFrame([(1, "a"), (2, "c"), (3, None), (5, None)], rows)
    assert sorted(map(tuple, changed_rows(new, stored, "id").collect())) == [(2, "c", True), (5, None, False)]

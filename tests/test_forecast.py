"""Expected spend per buyer: held-out accuracy, and what may not count."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cartwheel import Shop
from cartwheel.plans.forecast import predict_buyer_spend
from tests import shop_rows as R
from tests.conftest import data_dir, duck_over

START, END = dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)


# With 250 buyers, chance decides which of the two is a little better.
@pytest.mark.parametrize("scale, most", [("sf0.001", 1.1), ("sf0.01", 1.0), ("odd", 1.0)])
def test_forecast_holds_up_against_past_spend_scaled(spark, scale, most):
    got = {r.user_id: r.predicted_spend for r in predict_buyer_spend(Shop.read(spark, data_dir(scale)).orders).collect()}
    rows = duck_over(data_dir(scale)).execute(f"""
        SELECT user_id, coalesce(sum(total_amount) FILTER (order_date < '{START}'), 0)::DOUBLE,
               coalesce(sum(total_amount) FILTER (order_date >= '{START}' AND order_date < '{END}'), 0)::DOUBLE
        FROM (SELECT * FROM read_parquet('{data_dir(scale)}/shop_orders.parquet', file_row_number = true)
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row_number DESC) = 1)
        WHERE user_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY 1 HAVING min(order_date) < '{START}'""").fetchall()
    assert got.keys() == {user for user, _, _ in rows} and min(got.values()) >= 0
    error = sum((got[user] - later) ** 2 for user, _, later in rows)
    assert error <= most * sum((past * 184 / 912 - later) ** 2 for _, past, later in rows)


def _order(number, user, date, total):
    return number, user, date and dt.datetime.fromisoformat(date), None, total and D(total), None, None, None


def test_only_earlier_orders_count(spark):
    past = [_order(1, 1, "2023-05-01", "100"), _order(2, 1, "2024-03-01", "50"), _order(3, 2, "2024-06-30", None)]
    later = [_order(4, 1, "2024-07-01", "9999"), _order(5, 3, "2024-08-01", "10"), _order(6, None, "2023-01-01", "70"),
             _order(7, 4, None, "70")]
    both = [sorted(map(tuple, predict_buyer_spend(R.shop(spark, shop_orders=rows).orders).collect()))
            for rows in (past, past + later)]
    assert both[0] == both[1] and [r[0] for r in both[0]] == [1, 2]
    assert all(r[1] >= 0 for r in both[0])
    assert predict_buyer_spend(R.shop(spark, shop_orders=later[1:]).orders.where("user_id > 3")).count() == 0

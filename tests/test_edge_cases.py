"""Hand-built cases for ties, nulls, thresholds and calendar boundaries.
Row order is asserted here, since the SQL comparisons ignore it."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.plans import baskets, customers, orders, payments, products
from tests import shop_rows as R


@pytest.fixture(scope="module")
def shop(spark):
    return R.shop(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_gross_revenue_counts_every_status(shop):
    assert rows(orders.order_totals(shop)) == [(6, 799.99)]


def test_null_opt_in_stays_in_denominator(shop):
    got = dict(rows(customers.opt_in_by_country(shop)))
    assert got["South"] == 50.0 and got["North"] == pytest.approx(100 / 3)


def test_first_order_breaks_equal_times_on_order_id(shop):
    got = sorted(rows(orders.first_order_per_user(shop)))
    assert [(u, o) for u, o, _ in got] == [(1, 1), (2, 3), (3, 5), (4, 6)]


def test_recency_in_calendar_days_with_non_buyer_last(shop):
    got = rows(customers.user_recency(shop, as_of=dt.datetime(2024, 3, 21)))
    assert [(r[0], r[4]) for r in got] == [(1, 49), (2, 46), (3, 45), (4, 1), (5, None)]


def test_equal_spend_shares_a_rank(shop):
    got = rows(customers.spend_rank_in_country(shop))
    assert [(r[1], r[5]) for r in got] == [(1, 1), (2, 2), (3, 2), (4, 1)]


def test_weeks_start_monday_and_skip_empty_weeks(shop):
    got = rows(orders.week_over_week_revenue(shop))
    assert [(r[0].date().isoformat(), r[1], r[2]) for r in got] == [
        ("2024-01-29", 600.0, None), ("2024-02-05", 100.0, 600.0),
        ("2024-03-18", 99.99, 100.0)]
    assert got[2][4] == pytest.approx(-0.01)


def test_hours_count_boundaries_not_elapsed_time(shop):
    got = rows(payments.slowest_payments(shop))
    assert [(r[0], r[3]) for r in got] == [(3, 72), (1, 1), (6, 1), (5, 0)]


def test_repeated_product_counts_once_per_order(shop):
    got = rows(baskets.bought_together(shop))
    assert got == [("lamp", "ball", 2), ("lamp", "coat", 1), ("ball", "coat", 1)]


def test_rolling_window_is_rows_not_days(shop):
    got = rows(orders.rolling_revenue(shop))
    assert got[-1][0] == dt.date(2024, 3, 20) and got[-1][2] == pytest.approx(799.99)


def test_median_interpolates_half_cents(shop):
    got = dict(rows(orders.median_order_value(shop)))
    assert got == {"card": 250.0, "cod": 99.995, "upi": 50.0}


def test_order_size_histogram_counts_lines(shop):
    assert rows(products.order_size_distribution(shop)) == [(1, 3), (2, 1), (4, 1)]


def test_sum_over_nothing_is_null(shop):
    got = {r[0]: (r[1], r[2]) for r in rows(products.active_product_revenue(shop))}
    assert got[True] == (4, pytest.approx(749.96)) and got[False] == (1, None)


def test_segment_thresholds_are_inclusive_below(shop):
    got = {r[0]: r[4] for r in rows(customers.spend_segments(shop))}
    assert got == {1: "High value", 2: "Medium value", 3: "Medium value", 4: "Low value",
                   5: "No spend"}


def test_arpu_counts_non_buyers(shop):
    got = dict(rows(customers.arpu_by_country(shop)))
    assert got["North"] == pytest.approx(700 / 3) and got["South"] == pytest.approx(49.995)


def test_two_minutes_can_span_two_months(shop):
    got = {r[0]: (r[2], r[3]) for r in rows(orders.order_frequency(shop))}
    assert got[1] == (2, 1.0) and got[2] == (1, 2.0)


def test_decile_with_fewer_accounts_than_tiles(shop):
    assert [r[0] for r in rows(customers.top_spend_decile(shop))] == [1]


def test_repeat_rate_counts_buyers_only(shop):
    assert rows(orders.repeat_purchase_rate(shop)) == [(50.0,)]


def test_one_cent_passes_the_tolerance(shop):
    got = rows(products.total_mismatches(shop))
    assert [(r[0], r[3]) for r in got] == [(3, pytest.approx(0.02))]

"""Cross-report invariants and plan shapes."""

from __future__ import annotations

import pytest

from cartwheel import Shop
from cartwheel.plans import cube, customers, orders, products
from cartwheel.warehouse.suite import REPORTS
from tests import shop_rows as R
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def shop(spark):
    return Shop.read(spark, data_dir("sf0.01"))


def _total(df, col):
    return sum(r[col] or 0 for r in df.collect())


def test_revenue_breakdowns_add_up_to_gross_revenue(shop):
    gross = orders.order_totals(shop).first()["total_revenue"]
    for df, col in [(orders.orders_by_status(shop), "total_revenue"),
                    (orders.monthly_revenue(shop), "total_revenue"),
                    (orders.aov_by_payment_method(shop), "total_revenue"),
                    (orders.orders_by_hour(shop), "revenue")]:
        assert _total(df, col) == pytest.approx(gross, rel=1e-12)
    last = orders.running_revenue(shop).collect()[-1]
    assert last["running_revenue"] == pytest.approx(gross, rel=1e-12)


def test_country_breakdowns_agree(shop):
    by_country = _total(customers.revenue_by_country(shop), "total_revenue")
    by_pair = _total(customers.country_payment_revenue(shop), "revenue")
    assert by_country == pytest.approx(by_pair, rel=1e-12)


def test_shares_add_up_to_one_hundred(shop):
    assert _total(products.category_share_delivered(shop), "revenue_share_pct") == \
        pytest.approx(100)
    months = {}
    for r in products.category_share_by_month(shop).collect():
        months[r["month"]] = months.get(r["month"], 0) + (r["cat_share_in_month_pct"] or 0)
    assert all(v == pytest.approx(100) for v in months.values())


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plans_have_no_cartesian_products_or_python(shop, name):
    plan = REPORTS[name](shop)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_sales_cube_multiplies_its_rows_only_by_the_subsets(spark, capsys):
    df = cube.sales_cube(R.shop(spark))
    df.explain()
    assert capsys.readouterr().out.count("Expand") == 1
    total = df.where("NOT (by_month OR by_country OR by_category)").first()
    assert (total.num_orders, total.num_buyers) == (5, 4)

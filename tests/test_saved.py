"""Saved queries against independent SQL answers, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tillroll import World
from tillroll.plans import saved

CASES = [
    (saved.channel_revenue_monthly, saved.CHANNEL_REVENUE_MONTHLY_SQL),
    (saved.channel_revenue_yoy, saved.CHANNEL_REVENUE_YOY_SQL),
    (saved.channel_revenue_monthly_yoy, saved.CHANNEL_REVENUE_MONTHLY_YOY_SQL),
    (saved.category_revenue, saved.CATEGORY_REVENUE_SQL),
    (saved.marketplace_revenue_by_warehouse, saved.MARKETPLACE_REVENUE_BY_WAREHOUSE_SQL),
    (saved.top_items_by_revenue, saved.TOP_ITEMS_BY_REVENUE_SQL),
    (saved.returns_by_reason, saved.RETURNS_BY_REASON_SQL),
    (saved.returns_rate_by_channel, saved.RETURNS_RATE_BY_CHANNEL_SQL),
    (saved.warehouse_stockout_weeks, saved.WAREHOUSE_STOCKOUT_WEEKS_SQL),
    (saved.warehouse_stockout_week_count, saved.WAREHOUSE_STOCKOUT_WEEK_COUNT_SQL),
    (saved.inventory_on_hand_series, saved.INVENTORY_ON_HAND_SERIES_SQL),
    (saved.customer_channel_overlap, saved.CUSTOMER_CHANNEL_OVERLAP_SQL),
    (saved.revenue_by_customer_state, saved.REVENUE_BY_CUSTOMER_STATE_SQL),
    (saved.buyer_age_profile, saved.BUYER_AGE_PROFILE_SQL),
    (saved.promo_share, saved.PROMO_SHARE_SQL),
    (saved.store_sales_by_month, saved.STORE_SALES_BY_MONTH_SQL),
    (saved.customer_running_total, saved.CUSTOMER_RUNNING_TOTAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(World.read(spark, path)), sql, path)


def test_flagship_is_sorted_and_channel_filter_is_a_subset(spark, odd_dir):
    world = World.read(spark, odd_dir)
    rows = saved.channel_revenue_monthly(world).collect()
    keys = [(r.channel, r.year, r.month) for r in rows]
    assert keys == sorted(keys)
    web = {(r.year, r.month): r.revenue for r in saved.channel_revenue_monthly(world, "web").collect()}
    assert web == {(r.year, r.month): r.revenue for r in rows if r.channel == "web"}


def test_yoy_always_three_rows_even_without_sales(spark, odd_dir):
    rows = saved.channel_revenue_yoy(World.read(spark, odd_dir), 1990, 1989).collect()
    assert sorted(r.channel for r in rows) == ["marketplace", "store", "web"]
    assert all(r.revenue is None and r.pct_change is None for r in rows)

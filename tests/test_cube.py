"""Cube slices, rollups and measures against independent SQL answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tillroll import World
from tillroll.plans import cube, saved

D = dt.date

CASES = [
    (cube.sales_cube, cube.SALES_CUBE_SQL),
    (cube.product_hierarchy_rollup, cube.PRODUCT_HIERARCHY_ROLLUP_SQL),
    (cube.calendar_rollup, cube.CALENDAR_ROLLUP_SQL),
    (cube.on_hand_semi_additive, cube.ON_HAND_SEMI_ADDITIVE_SQL),
    (cube.average_order_value, cube.AVERAGE_ORDER_VALUE_SQL),
    (cube.channel_share, cube.CHANNEL_SHARE_SQL),
    (cube.avg_customer_revenue, cube.AVG_CUSTOMER_REVENUE_SQL),
    (cube.late_reason_share, cube.LATE_REASON_SHARE_SQL),
    (cube.revenue_vs_baseline, cube.REVENUE_VS_BASELINE_SQL),
    (cube.period_revenue_by_warehouse, cube.PERIOD_REVENUE_BY_WAREHOUSE_SQL),
    (cube.product_filter_revenue, cube.PRODUCT_FILTER_REVENUE_SQL),
    (cube.scoped_revenue_by_warehouse, cube.SCOPED_REVENUE_BY_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(World.read(spark, path)), sql, path)


def test_every_rollup_level_sums_to_the_total(spark, odd_dir):
    rows = cube.product_hierarchy_rollup(World.read(spark, odd_dir)).collect()
    totals = {}
    for r in rows:
        totals[r.level] = totals.get(r.level, 0) + (r.revenue or 0)
    assert sorted(totals) == [0, 1, 2, 3, 4, 5]
    assert len(set(totals.values())) == 1


def test_contains_mode_is_a_superset_of_prefix(spark, odd_dir):
    world = World.read(spark, odd_dir)
    prefix = {r.category for r in cube.product_filter_revenue(world, "prefix", "ka").collect()}
    contains = {r.category for r in cube.product_filter_revenue(world, "contains", "ka").collect()}
    assert prefix <= contains


def test_cube_query_agrees_with_the_saved_queries(spark, odd_dir):
    world = World.read(spark, odd_dir)
    by_cat = {r.category: r.revenue for r in cube.cube_query(
        world, "sales", ["revenue"], ["category"],
        F.col("sold_date").between(F.lit(D(2025, 1, 1)), F.lit(D(2025, 12, 31)))).collect()}
    saved_cat = {r.category: r.revenue for r in saved.category_revenue(world).collect()}
    assert by_cat == saved_cat
    slice_ = cube.cube_query(world, "sales", ["revenue", "quantity", "order_count", "line_count"],
                             ["channel", "year", "quarter", "category"])
    assert sorted(slice_.collect(), key=str) == sorted(cube.sales_cube(world).collect(), key=str)
    rets = {r.channel: r.return_amount for r in cube.cube_query(world, "returns", ["return_amount"],
                                                                 ["channel"]).collect()}
    assert set(rets) == {"store", "web", "marketplace"}


def test_hierarchy_drill_levels(spark, odd_dir):
    world = World.read(spark, odd_dir)
    lines = world["store_sales"].where(F.col("ss_sold_date").isNotNull()).select(
        F.year("ss_sold_date").alias("year"), F.month("ss_sold_date").alias("month"), "ss_ext_sales_price")
    out = cube.hierarchy_drill(lines, ["year", "month"], {"revenue": F.sum("ss_ext_sales_price")})
    totals = {}
    for r in out.collect():
        totals[r.level] = totals.get(r.level, 0) + (r.revenue or 0)
    assert sorted(totals) == [0, 1, 2] and len(set(totals.values())) == 1

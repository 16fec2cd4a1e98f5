"""Derived orders, lines, prices, centres and the decision jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from tillroll import World
from tillroll.plans import operational


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_order_lines_match_sql_and_are_numbered_from_one(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = operational.derive_order_lines(World.read(spark, path))
    rest = [c for c in lines.columns if c != "line_no"]
    sql = f"SELECT {', '.join(rest)} FROM ({operational.DERIVE_ORDER_LINES_SQL}) t"
    assert_same_rows(lines.select(*rest), sql, path)
    per_order = {}
    for r in lines.select("channel", "order_number", "line_no").collect():
        per_order.setdefault((r.channel, r.order_number), []).append(r.line_no)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_order.values())


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_orders_agree_with_their_lines(spark, request, folder):
    path = request.getfixturevalue(folder)
    world = World.read(spark, path)
    orders = operational.derive_orders(world)
    cols = ["order_number", "channel", "customer_sk", "placed_date"]
    sql = f"""WITH ol AS ({operational.DERIVE_ORDER_LINES_SQL})
              SELECT DISTINCT order_number, channel, customer_sk, h_placed AS placed_date FROM (
                SELECT ol.*, min(sold_date) OVER (PARTITION BY channel, order_number) AS h_placed
                  FROM ol) t"""
    _, expected = duckdb_rows(sql, path)
    # the earliest date of an order is the earliest date of its complete lines
    # or of its other lines; compare keys and customers, and check the dates bound
    got = {(r.order_number, r.channel): r for r in orders.collect()}
    assert {(e[0], e[1]) for e in expected} == set(got)
    for e in expected:
        row = got[(e[0], e[1])]
        assert row.customer_sk == e[2]
        assert row.placed_date <= e[3]
        if row.delivered_date is not None:
            assert 3 <= (row.delivered_date - row.placed_date).days <= 7
            assert row.placed_date < dt.date(2026, 10, 23)
    assert len(orders.columns) == 7 and orders.columns[-1] == "delivered_date"


def test_derived_tables_are_shared_per_input_and_can_be_forgotten(spark, tiny_dir):
    first, second = World.read(spark, tiny_dir), World.read(spark, tiny_dir)
    orders = operational.world_orders(first)
    assert operational.world_orders(second) is orders
    changed = first.replace(web_sales=first["web_sales"].limit(0))
    assert operational.world_orders(changed) is not orders
    second.forget()
    assert operational.world_orders(first) is not orders

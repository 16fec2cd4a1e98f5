"""Decisions over the order desk's books, on small made-up tables with exact results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import desk

D = dt.date
AS_OF = D(2026, 11, 2)


@pytest.fixture
def books(spark, odd_dir, tmp_path):
    """A folder with hand-built orders and returns beside the other tables."""
    own = {"sales_order", "sales_line", "return_request_line"}
    for file in os.listdir(odd_dir):
        if file.removesuffix(".parquet") not in own:
            os.symlink(os.path.join(odd_dir, file), tmp_path / file)

    def write(name, rows):
        schema = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).schema
        spark.createDataFrame([tuple(r.get(f.name[3:]) for f in schema) for r in rows], schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    order = {"channel": "web", "customer_sk": -7, "placed_date": D(2026, 10, 1), "delivered_date": D(2026, 10, 20),
             "warehouse_sk": 1, "value": Decimal(100), "state": "released", "paid": Decimal(0)}
    write("sales_order", [order | {"order_number": 1}, order | {"order_number": 2, "delivered_date": D(2026, 7, 1)},
                          order | {"order_number": 3, "delivered_date": D(2026, 10, 1)}])
    line = {"line_no": 1, "customer_sk": -7, "warehouse_sk": 1, "sold_date": D(2026, 10, 1), "quantity": 1, "unit_price": Decimal(9000),
            "ext_sales_price": Decimal(9000)}
    write("sales_line", [line | {"order_number": n, "item_sk": -5} for n in (1, 1, 2, 3)])
    ask = {"customer_sk": -7, "order_number": 1, "item_sk": -5, "requested_date": D(2026, 10, 30), "quantity": 1, "unit_price": Decimal(20),
           "reason": "other", "requested_resolution": "refund", "state": "received", "obligations": []}
    asks = [ask, ask | {"customer_sk": -8}, ask | {"item_sk": -6}, ask | {"order_number": 2}, ask | {"unit_price": Decimal(900)},
            ask | {"unit_price": Decimal(5), "reason": "damaged"},
            ask | {"state": "settling", "way": "refund_no_return", "credited_date": D(2026, 10, 30),
                   "obligations": [("credit_note", D(2026, 10, 30), "open"), ("payment", D(2026, 10, 20), "open")]},
            # Asked for in time, but decided after the window.
            ask | {"order_number": 3}]
    write("return_request_line", [a | {"line_id": i, "request_number": i} for i, a in enumerate(asks)])
    return str(tmp_path)


def test_every_return_line_is_routed(spark, books):
    routes = {r.line_id: r.route for r in desk.decide_returns(spark, books).collect()}
    assert routes == {0: "refund_after_return", 1: "reject_not_ours", 2: "reject_not_ours", 3: "reject_late",
                      4: "to_customer_care", 5: "refund_no_return", 7: "reject_late"}
    one = desk.decide_returns(spark, books, keys=spark.createDataFrame([(3,), (3,)], "line_id long")).collect()
    assert [(r.line_id, r.route) for r in one] == [(3, "reject_late")]


def test_settling_lines_and_overdue_obligations(spark, books):
    assert {(r.line_id, r.route) for r in desk.settle_returns(spark, books).collect()} == {(6, "credit_note_issued"), (6, "money_overdue")}
    assert [(r.key, r.kind) for r in desk.overdue_obligations(spark, books).collect()] == [(6, "payment")]


def test_every_waiting_order_is_routed(spark, tiny_dir):
    routed = {r.order_number for r in desk.release_orders(spark, tiny_dir).collect()}
    orders = spark.read.parquet(os.path.join(tiny_dir, "sales_order.parquet"))
    assert routed == {r.so_order_number for r in orders.where("so_state in ('placed', 'held')").collect()}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_receivables_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(desk.customer_receivables(spark, path), desk.CUSTOMER_RECEIVABLES_SQL, path)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_request_views_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(desk.return_request_state(spark, path), desk.RETURN_REQUEST_STATE_SQL, path)
    assert assert_same_rows(desk.returns_monthly_by_category(spark, path), desk.RETURNS_MONTHLY_BY_CATEGORY_SQL, path)


def test_phases_agree_with_decisions(spark, books):
    phases = {r.line_id: r for r in desk.return_line_phases(spark, books).collect()}
    assert [i for i, r in phases.items() if not r.received] == [6]
    assert {i for i, r in phases.items() if r.late} == {3, 7} and [i for i, r in phases.items() if r.small_value] == [5]
    assert sorted(i for i, r in phases.items() if not r.bought_here) == [1, 2]


def test_timeline_is_sound(spark, tiny_dir):
    assert desk.desk_timeline(spark, tiny_dir).count() > 0
    assert desk.check_desk_timeline(spark, tiny_dir).collect() == []

"""Decisions carried out on the order desk's books."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.plans import carryout, desk

D = dt.date


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_routes_become_states(spark, request, folder, tmp_path):
    path, target = request.getfixturevalue(folder), str(tmp_path)
    rows = {(r.document, r.id): r for r in carryout.apply_decisions(spark, path, target=target).collect()}
    orders = {r.so_order_number: r for r in spark.read.parquet(f"{path}/sales_order.parquet").collect()}
    lines = {r.rl_line_id: r for r in spark.read.parquet(f"{path}/return_request_line.parquet").collect()}
    routes = {}
    for r in desk.release_orders(spark, path).collect():
        routes.setdefault(("order", r.order_number), set()).add(r.route)
    for r in desk.decide_returns(spark, path).collect():
        routes["return_line", r.line_id] = {r.route}
    assert rows.keys() == routes.keys()
    for (document, number), row in rows.items():
        route, stored = routes[document, number], orders[number] if document == "order" else lines[number]
        state, mark = (stored.so_state, stored.so_held_for) if document == "order" else (stored.rl_state, stored.rl_way)
        want = (state, mark, False, None, None)
        if route & {"hold_sales", "hold_ar"}:
            want = ("held", "both" if len(route) == 2 else "Sales" if "hold_sales" in route else "AR", False, None, None)
        elif route == {"release"}:
            want = ("released", None, False, None, None)
        elif route & {"release_confirmed", "to_customer_care"}:
            want = (state, mark, True, None, None)
        elif min(route).startswith("reject"):
            want = ("rejected", mark, False, None, None)
        elif min(route).endswith("no_return"):
            want = ("settling", min(route), False, "credit_note" if "refund" in min(route) else "replacement", D(2026, 11, 9))
        else:
            want = ("awaiting_goods", min(route), False, "inbound", D(2026, 11, 16))
        assert (row.old_state, *row[3:]) == (state, *want)
    # The published books hold all documents, the decided ones changed.
    version = carryout.published_version(spark, target)
    changed = {r.so_order_number: r for r in spark.read.parquet(f"{target}/{version}/sales_order").collect()}
    assert changed.keys() == orders.keys() and all(
        changed[n] == orders[n] if ("order", n) not in rows else changed[n].so_state == rows["order", n].new_state for n in orders)
    awaited = {r.rl_line_id: r.rl_obligations for r in spark.read.parquet(f"{target}/{version}/return_request_line").collect()}
    for n, line in lines.items():
        row = rows.get(("return_line", n))
        new = [(row.expects, row.due_date, "open")] if row and row.expects else []
        assert [tuple(x) for x in awaited[n]] == [tuple(x) for x in line.rl_obligations] + new
    assert spark.read.parquet(f"{target}/{version}/forbidden_moves").count() == 0
    again = carryout.apply_decisions(spark, path, target=target)
    assert {(r.document, r.id): r for r in again.collect()} == rows and carryout.published_version(spark, target) == version


def test_forbidden_moves_are_reported(spark):
    # Made up: a cancelled order can't be released.
    orders = spark.createDataFrame([(1, "cancelled", None), (2, "placed", None)], "order_number long, state string, held_for string")
    verdicts = spark.createDataFrame([(1, "release"), (2, "release")], "order_number long, route string")
    actions = carryout.verdict_actions(verdicts, carryout.order_wiring(), "order_number", D(2026, 11, 2))
    changed, rows, forbidden = carryout.carry_out(orders, actions, carryout.ORDER_LIFECYCLE, "order_number", "held_for", "order")
    assert {r.order_number: r.state for r in changed.collect()} == {1: "cancelled", 2: "released"}
    assert [(r.document, r.id, r.from_state, r.to_state) for r in forbidden.collect()] == [("order", 1, "cancelled", "released")]

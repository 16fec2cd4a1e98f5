"""Order release: every route fires on small hand-built orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll import World
from tillroll.plans import release

D = dt.date
AS_OF = D(2026, 11, 2)
ORDER = ("order_number bigint, channel string, customer_sk bigint, warehouse_sk int, "
         "placed_date date, value decimal(17,2), delivered_date date, state string")
LINE = ("order_number bigint, line_no int, item_sk bigint, quantity int, ext_sales_price decimal(17,2), "
        "unit_price decimal(12,2), warehouse_sk int, sold_date date, customer_sk bigint, channel string")
PRICE = "item_sk bigint, channel string, valid_from date, price decimal(12,2), valid_to date"
CPRICE = "item_sk bigint, customer_sk bigint, valid_from date, price decimal(12,2), valid_to date"
INV = "inv_date date, inv_item_sk bigint, inv_warehouse_sk int, inv_quantity_on_hand int"


def M(x):
    return None if x is None else Decimal(x)


def _frames(spark):
    orders = spark.createDataFrame([
        (1, "web", 10, 1, D(2026, 11, 1), M(100), None, "placed"),       # clean -> release
        (2, "web", 20, 1, D(2026, 11, 1), M(90000), None, "placed"),     # clean, large -> confirmed
        (3, "web", 30, 2, D(2026, 11, 1), M(100), None, "held"),         # short stock + overdue
        (4, "web", 40, 1, D(2026, 11, 1), M(100), None, "placed"),       # price off
        (5, "web", 50, 3, D(2026, 11, 1), M(100), None, "placed"),       # warehouse out
        (6, "web", 60, 1, D(2026, 10, 1), M(100), D(2026, 10, 5), "released"),  # not pending
    ], ORDER)
    lines = spark.createDataFrame([
        (1, 1, 100, 1, M(10), M(10), 1, D(2026, 11, 1), 10, "web"),
        (2, 1, 100, 1, M(10), M(10), 1, D(2026, 11, 1), 20, "web"),
        (3, 1, 101, 5, M(50), M(10), 2, D(2026, 11, 1), 30, "web"),
        (4, 1, 100, 1, M(12), M(12), 1, D(2026, 11, 1), 40, "web"),
        (5, 1, 100, 1, M(10), M(10), 3, D(2026, 11, 1), 50, "web"),
    ], LINE)
    inventory = spark.createDataFrame([
        (D(2026, 10, 29), 100, 1, 50), (D(2026, 10, 29), 100, 3, 50),
        (D(2026, 10, 22), 101, 2, 99), (D(2026, 10, 29), 101, 2, None),   # latest reading NULL -> 0
    ], INV)
    prices = spark.createDataFrame([(100, "web", D(2026, 1, 1), M(10), None),
                                    (101, "web", D(2026, 1, 1), M(10), None)], PRICE)
    cprices = spark.createDataFrame([(100, 20, D(2026, 1, 1), M(10), None)], CPRICE)
    invoices = spark.createDataFrame([
        (900, 30, 1, D(2026, 9, 1), D(2026, 9, 15), M(50), M(0), "open"),
        (901, 10, 1, D(2026, 9, 1), D(2026, 12, 15), M(50), M(0), "open"),   # not yet due
    ], release.INVOICE_SCHEMA)
    outages = spark.createDataFrame([(3, D(2026, 11, 1), D(2026, 11, 3), "flood")], release.OUTAGE_SCHEMA)
    return orders, lines, inventory, prices, cprices, invoices, outages


def test_every_release_route(spark):
    got = release.release_order(*_frames(spark), as_of=AS_OF).collect()
    routes = {}
    for r in got:
        routes.setdefault(r.order_number, set()).add(r.route)
    assert routes == {1: {"release"}, 2: {"release_confirmed"}, 3: {"hold_sales", "hold_ar"},
                      4: {"hold_sales"}, 5: {"hold_sales"}}


def test_shortfall_reads_null_latest_stock_as_zero(spark):
    orders, lines, inventory, *_rest, outages = _frames(spark)
    pending = lines.where("order_number = 3").join(
        orders.select("channel", "order_number", "placed_date"), ["channel", "order_number"])
    short = release.order_shortfall(pending, inventory, outages, AS_OF).collect()
    assert [(r.on_hand, r.short, r.outage) for r in short] == [(0, 5, False)]


def test_applicable_price_prefers_the_customer_price(spark):
    _o, lines, _i, prices, cprices, *_ = _frames(spark)
    cp = spark.createDataFrame([(100, 10, D(2026, 1, 1), M(9), None), (100, 10, D(2027, 1, 1), M(8), None)],
                               CPRICE)
    priced = release.applicable_price(
        lines.withColumn("placed_date", lines.sold_date), prices, cp, ["channel", "order_number", "line_no"])
    got = {r.order_number: float(r.applicable_price) for r in priced.collect()}
    assert got[1] == 9.0 and got[2] == 10.0

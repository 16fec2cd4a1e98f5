"""Settlement and inbound monitoring: every route on hand-built lines, and
open work derived from the odd tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll import World
from tillroll.plans import ledger, settlement

D = dt.date
AS_OF = D(2026, 11, 2)
LINES = "line_id bigint, request_number bigint, item_sk bigint, quantity int, way string, customer_sk bigint, state string"
DOCS = ("line_id bigint, credit_note_id bigint, payment_id bigint, paid_date date, shipment_id bigint, "
        "shipped_date date")


def _ob(spark, rows):
    return spark.createDataFrame(
        [(i, "decide_return", settlement.LINE_ENTITY, k, kind, due, st, None, None, created)
         for i, (k, kind, due, st, created) in enumerate(rows)], ledger.OBLIGATION_SCHEMA)


def test_every_settle_route(spark):
    lines = spark.createDataFrame([
        (1, 1, 5, 1, "refund_no_return", 9, "settling"),
        (2, 1, 5, 1, "refund_after_return", 9, "settling"),
        (3, 2, 5, 1, "exchange", 9, "goods_received"),
        (4, 2, 5, 1, "refund_no_return", 9, "settling"),
        (5, 3, 5, 1, "replacement_no_return", 9, "settling"),
    ], LINES)
    docs = spark.createDataFrame([
        (1, 11, None, None, None, None),            # credit note issued, payment not yet
        (2, 12, 22, AS_OF, None, None),             # paid today
        (3, None, None, None, 33, AS_OF),           # shipped today
        (4, None, None, None, None, None),          # nothing, payment late
        (5, None, None, None, None, None),          # nothing, replacement late
    ], DOCS)
    obligations = _ob(spark, [
        (1, "credit_note", D(2026, 11, 5), "open", D(2026, 10, 28)),
        (2, "payment", D(2026, 11, 5), "open", D(2026, 10, 28)),
        (3, "replacement", D(2026, 11, 5), "open", D(2026, 10, 28)),
        (4, "credit_note", D(2026, 10, 27), "open", D(2026, 10, 20)),
        (5, "replacement", D(2026, 10, 29), "overdue", D(2026, 10, 20)),
    ])
    got = {}
    for r in settlement.settle(lines, obligations, docs, AS_OF).collect():
        got.setdefault(r.line_id, set()).add(r.route)
    assert got == {1: {"credit_note_issued"}, 2: {"money_received", "closed"},
                   3: {"goods_shipped", "closed"}, 4: {"money_overdue"}, 5: {"goods_overdue"}}


def test_every_inbound_route_and_reminder_once(spark):
    lines = spark.createDataFrame([(i, i, 5, 2, "exchange", 9, "awaiting_goods") for i in range(1, 7)], LINES)
    created = {1: D(2026, 10, 30), 2: D(2026, 10, 30), 3: D(2026, 9, 1), 4: D(2026, 10, 10),
               5: D(2026, 10, 10), 6: D(2026, 10, 30)}
    obligations = _ob(spark, [(k, "inbound", v, "open", v) for k, v in created.items()])
    receipts = spark.createDataFrame([(1, 2, "ok", AS_OF), (2, 1, "ok", AS_OF)],
                                     "line_id bigint, quantity int, condition string, received_date date")
    past = spark.createDataFrame([(5, "remind")], "line_id bigint, route string")
    got = {r.line_id: r.route for r in
           settlement.monitor_inbound(lines, obligations, receipts, past, AS_OF).collect()}
    assert got == {1: "complete", 2: "damaged", 3: "expired", 4: "remind"}


def test_obligation_due_passed_counts_working_days(spark):
    obligations = _ob(spark, [(1, "payment", D(2026, 10, 29), "open", D(2026, 10, 20)),    # Thu -> 2 wd late
                              (2, "payment", D(2026, 10, 30), "open", D(2026, 10, 20)),    # Fri -> 1 wd late
                              (3, "payment", D(2026, 10, 1), "fulfilled", D(2026, 9, 20))])
    rows = settlement.obligation_due_passed(obligations, AS_OF).collect()
    assert [(r.key, r.working_days_late) for r in rows] == [(1, 2)]


def test_no_run_since_finds_silent_jobs(spark):
    deployments = spark.createDataFrame([("nightly", "settle", 1440), ("hourly", "monitor", 60),
                                         ("new", "winback", 60)],
                                        "name string, recipe string, period_minutes int")
    runs = spark.createDataFrame([("nightly", dt.datetime(2026, 11, 1, 23)), ("hourly", dt.datetime(2026, 11, 2, 6))],
                                 "deployment string, started_at timestamp")
    got = {r.name: r.finding for r in settlement.no_run_since(deployments, runs, dt.datetime(2026, 11, 2, 12)).collect()}
    assert got == {"hourly": "no run in two periods", "new": "never ran"}

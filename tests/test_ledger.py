"""Actions, evidence, the verdict ledger, state changes, obligations,
write-back, approvals and digests on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.plans import ledger

D = dt.date
AS_OF = D(2026, 11, 2)  # a Monday


@pytest.fixture(scope="module")
def verdicts(spark):
    return spark.createDataFrame(
        [(1, "hold_sales", "short"), (1, "hold_ar", "due"), (2, "release", "ok"), (3, "release_confirmed", "ok")],
        "order_number bigint, route string, verdict_reason string")


def test_actions_fan_out_with_guards_and_due_dates(spark, verdicts):
    wiring = [
        ledger.ActionSpec("hold_sales", "hold", {"department": F.lit("Sales")}),
        ledger.ActionSpec("hold_ar", "hold", {"department": F.lit("AR")}),
        ledger.ActionSpec("release", "release", due_working_days=5),
        ledger.ActionSpec("release_confirmed", "release_confirmed", approval="sales_manager",
                          when=F.col("order_number") > 2, due_days=2),
        ledger.ActionSpec("release_confirmed", "never", when=F.col("order_number") < 0),
    ]
    rows = ledger.verdict_actions(verdicts, wiring, "order_number", AS_OF).collect()
    got = [(r.order_number, r.action, r.args.get("department"), r.approval_role, r.due_date) for r in rows]
    assert got == [(1, "hold", "Sales", None, None), (1, "hold", "AR", None, None),
                   (2, "release", None, None, D(2026, 11, 9)),
                   (3, "release_confirmed", None, "sales_manager", D(2026, 11, 4))]
    assert all(r.dry_run.startswith("would ") for r in rows)


def test_detail_holds_all_evidence(spark, verdicts):
    ctx = spark.createDataFrame([(1, i) for i in range(5)] + [(2, 0)], "order_number bigint, line_no int")
    rows = ledger.verdict_detail(verdicts, {"shortfall": ctx}, "order_number").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.order_number, r.route), []).append(r)
    assert len(by_key[(1, "hold_sales")]) == 5 and by_key[(1, "hold_sales")][0].of == 5
    assert len(by_key[(2, "release")]) == 1 and by_key[(2, "release")][0].of == 1


def test_moves_without_department_and_several_moves_of_one_key(spark):
    orders = spark.createDataFrame([(1, "placed", None), (2, "placed", None)], "order_number long, state string, held_for string")
    moves = spark.createDataFrame([(1, "released", None, None), (1, "held", "AR", None), (2, "released", None, None)],
                                  "order_number long, to_state string, held_for string, way string")
    lifecycle = [("placed", "held"), ("placed", "released")]
    table, rejects = ledger.apply_transitions(orders, moves, lifecycle, "order_number")
    assert sorted(tuple(r) for r in table.collect()) == [(1, "held", "AR"), (2, "released", None)]
    assert [(r.order_number, r.to_state) for r in rejects.collect()] == [(1, "released")]


def test_ledger_append_is_idempotent_and_current_takes_latest_run(spark, verdicts):
    path = tempfile.mkdtemp(prefix="tillroll-ledger-")
    params = {"tolerance": 0.01}
    assert ledger.append_verdicts(verdicts, path, "release_order", "r1", ["order_number"], D(2026, 11, 1), params) == 4
    assert ledger.append_verdicts(verdicts, path, "release_order", "r1", ["order_number"], D(2026, 11, 1), params) == 4
    later = verdicts.where("order_number = 1").limit(1)
    ledger.append_verdicts(later, path, "release_order", "r2", ["order_number"], AS_OF, params)
    history = ledger.read_ledger(spark, path)
    assert history.count() == 5
    current = ledger.verdict_current(history).collect()
    assert sorted((r.key, r.run, r.route) for r in current) == [
        ('{"order_number":1}', "r2", "hold_sales"), ('{"order_number":2}', "r1", "release"),
        ('{"order_number":3}', "r1", "release_confirmed")]


def test_transitions_apply_legal_moves_and_reject_the_rest(spark):
    orders = spark.createDataFrame([(1, "placed", None, None), (2, "held", "AR", None), (3, "released", None, None)],
                                   "order_number bigint, state string, held_for string, way string")
    actions = spark.createDataFrame(
        [(1, "held", "Sales", None), (1, "held", "AR", None), (2, "held", "AR", None), (3, "held", "Sales", None)],
        "order_number bigint, to_state string, held_for string, way string")
    table, rejects = ledger.apply_transitions(orders, actions, ledger.ORDER_LIFECYCLE, "order_number")
    got = {r.order_number: (r.state, r.held_for) for r in table.collect()}
    assert got == {1: ("held", "both"), 2: ("held", "AR"), 3: ("released", None)}
    assert [(r.order_number, r.from_state) for r in rejects.collect()] == [(3, "released")]


def test_obligations_open_once_and_fulfil(spark):
    empty = spark.createDataFrame([], ledger.OBLIGATION_SCHEMA)
    expects = spark.createDataFrame([("settle", "line", 7, "payment", D(2026, 11, 9))] * 2,
                                    "recipe string, entity string, key bigint, kind string, due date")
    none = spark.createDataFrame([], "entity string, key bigint, kind string, to string")
    opened = ledger.apply_obligations(empty, expects, none, "r1", AS_OF)
    assert [(r.state, r.kind) for r in opened.collect()] == [("open", "payment")]
    fulfil = spark.createDataFrame([("line", 7, "payment", "fulfilled")], "entity string, key bigint, kind string, to string")
    done = ledger.apply_obligations(opened, expects.limit(0), fulfil, "r2", D(2026, 11, 5)).collect()
    assert [(r.state, r.fulfilled_by, r.fulfilled_at) for r in done] == [("fulfilled", "r2", D(2026, 11, 5))]


def test_proposals_are_retry_stable_and_mails_once_per_quarter(spark):
    v = spark.createDataFrame([(5, 1, 3, 2.345, 12, "propose")],
                              "item_sk bigint, warehouse_sk int, on_hand int, weekly_demand double, proposed_qty bigint, route string")
    path = tempfile.mkdtemp(prefix="tillroll-proposals-")
    assert ledger.write_reorder_proposals(v, path, "r1") == 1
    first = spark.read.parquet(path).collect()
    assert ledger.write_reorder_proposals(v, path, "r1") == 1
    assert spark.read.parquet(path).collect() == first
    assert float(first[0].weekly_demand) == 2.35 and first[0].state == "proposed"
    mails = spark.createDataFrame([(9, "premium")], "customer_sk bigint, route string")
    mpath = tempfile.mkdtemp(prefix="tillroll-mails-") + "/m"
    assert ledger.record_winback_mails(mails, mpath, "r1", dt.datetime(2026, 11, 2, 9)) == 1
    with pytest.raises(ledger.KeyConflict):
        ledger.record_winback_mails(mails, mpath, "r2", dt.datetime(2026, 12, 30, 9))
    assert ledger.record_winback_mails(mails, mpath, "r3", dt.datetime(2027, 1, 2, 9)) == 1


def test_lapsed_confirmation_becomes_a_sales_hold_and_digest(spark):
    actions = spark.createDataFrame([(3, "release_confirmed"), (4, "release_confirmed")],
                                    "order_number bigint, action string")
    approvals = spark.createDataFrame([(3, D(2026, 10, 27), None), (4, D(2026, 10, 30), None)],
                                      "order_number bigint, raised_on date, decided_at date")
    holds = ledger.approval_lapses(actions, approvals, AS_OF, "order_number").collect()
    assert [(r.order_number, r.held_for) for r in holds] == [(3, "Sales")]
    notices = spark.createDataFrame([("finance", i) for i in range(5)] + [("logistics", 9)], "who string, about int")
    digest = {(r.who, r.subject, r.notices, r.all_notices) for r in ledger.action_digest(notices).collect()}
    assert digest == {*[("finance", str(i), 1, 5) for i in range(5)], ("logistics", "9", 1, 1)}


def test_decision_jobs_record_a_source_once(spark, tiny_dir):
    from tillroll import jobs
    from tillroll.session import source_dir
    work = source_dir(spark, "decisions", tiny_dir)
    for job, written in ((jobs.reorder_proposals, lambda: spark.read.parquet(f"{work}/proposals")),
                         (jobs.winback, lambda: spark.read.json(f"{work}/mails"))):
        first = job(spark, tiny_dir).count()
        assert first == job(spark, tiny_dir).count() == written().count()

"""Release decisions with days of their own: as orders arrive, day by day, and with their evidence."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from tillroll.plans import desk, waiting
from tillroll.streaming.decisions import stream_decisions

AS_OF = dt.date(2026, 11, 2)


def routes_on(spark, folder, day):
    out = {}
    for r in desk.release_orders(spark, folder, day).collect():
        out.setdefault(r.order_number, set()).add(r.route)
    return out


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_history_ends_with_todays_decision(spark, folder, tmp_path):
    runs = waiting.release_history(spark, folder, ledger_path=str(tmp_path)).collect()
    by_order = {}
    for r in sorted(runs, key=lambda r: (r.order_number, r.from_date)):
        by_order.setdefault(r.order_number, []).append(r)
    assert {n: set(rs[-1].routes) for n, rs in by_order.items()} == routes_on(spark, folder, AS_OF)
    middle = dt.date(2026, 10, 25)
    placed = {r.so_order_number: r.so_placed_date for r in spark.read.parquet(f"{folder}/sales_order.parquet").collect()}
    then = {n: set(r.routes) for n, rs in by_order.items() for r in rs if r.from_date <= middle <= r.to_date}
    assert then == {n: x for n, x in routes_on(spark, folder, middle).items() if placed[n] <= middle}
    for number, rs in by_order.items():
        assert rs[0].from_date == max(placed[number], dt.date(2026, 10, 19)) and rs[-1].to_date == AS_OF and rs[0].previous_routes is None
        for a, b in zip(rs, rs[1:]):
            assert b.from_date == a.to_date + dt.timedelta(days=1) and b.previous_routes == a.routes != b.routes
    # A repeated run adds nothing to the ledger.
    before = spark.read.parquet(str(tmp_path)).count()
    assert sorted(waiting.release_history(spark, folder, ledger_path=str(tmp_path)).collect()) == sorted(runs)
    assert spark.read.parquet(str(tmp_path)).count() == before


def test_evidence_explains_every_hold(spark, folder):
    found = {}
    rows = waiting.hold_evidence(spark, folder).collect()
    lines = spark.read.parquet(f"{folder}/sales_line.parquet").distinct()
    if lines.count() == lines.dropDuplicates(["sl_order_number", "sl_line_no"]).count():
        assert len({(r.order_number, r.finding, r.ref) for r in rows}) == len(rows)
    for r in rows:
        found.setdefault(r.order_number, set()).add("hold_ar" if r.finding == "invoice" else "hold_sales")
        assert r.finding not in ("stock",) or r.actual < r.expected
    holds = {n: {x for x in routes if x.startswith("hold")} for n, routes in routes_on(spark, folder, AS_OF).items()}
    assert found == {n: x for n, x in holds.items() if x} and found


def test_arriving_orders_in_any_batches(spark, folder, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for file in os.listdir(folder):
        if file != "sales_order.parquet":
            os.symlink(os.path.join(folder, file), source / file)
    orders = spark.read.parquet(f"{folder}/sales_order.parquet")
    shutil.copyfile(f"{folder}/sales_order.parquet", source / "sales_order.parquet")
    whole = sorted(stream_decisions(spark, str(source), str(tmp_path / "l1"), str(tmp_path / "c1")).collect())
    waits = {r.so_order_number: r.so_placed_date for r in orders.where("so_state in ('placed', 'held')").collect()}
    assert {r.order_number: r.as_of for r in whole} == waits and len(set(whole)) == len(whole)
    today = {n: x for n, x in routes_on(spark, folder, AS_OF).items() if waits[n] == AS_OF}
    assert {n: {r.route for r in whole if r.order_number == n} for n in today} == today
    # The same orders as files that arrive one by one, latest days first, with a stop in between.
    drops = tmp_path / "drops"
    orders.repartition(3, "so_order_number").write.parquet(str(drops))
    files = sorted(f for f in os.listdir(drops) if f.endswith(".parquet"))
    (tmp_path / "parts").mkdir()
    for file in os.listdir(source):
        if file != "sales_order.parquet":
            os.symlink(os.path.join(folder, file), tmp_path / "parts" / file)
    # All invoices are known from the start; new files bring the orders to decide.
    orders.where("so_state not in ('placed', 'held')").coalesce(1).write.parquet(str(tmp_path / "parts" / "sales_order.parquet"))
    for k, file in enumerate(files):
        shutil.copyfile(drops / file, tmp_path / "parts" / f"sales_order-{k}.parquet")
        split = stream_decisions(spark, str(tmp_path / "parts"), str(tmp_path / "l2"), str(tmp_path / "c2"), 1)
    assert sorted(split.collect()) == whole

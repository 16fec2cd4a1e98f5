"""Return lines followed as their documents arrive."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from tests.oracle import assert_same_rows
from tillroll.streaming import lifecycle

D = dt.date


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_states_match_sql(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    lines = lifecycle.follow_returns(spark, path, str(tmp_path / "t"), str(tmp_path / "c"))
    assert assert_same_rows(lifecycle.line_states(lines), lifecycle.RETURN_LIFECYCLES_SQL, path) > 0


def test_any_order_of_arrival_gives_the_same_states(spark, odd_dir, tmp_path):
    """Documents that come apart, late or twice, in files read one at a time with a stop after each."""
    rows = spark.read.parquet(f"{odd_dir}/return_request_line.parquet")
    parts = [rows.withColumns({c: rows[c] if c == keep else rows[c].substr(0, 0).try_cast("date") for c in ("rl_credited_date", "rl_refunded_date", "rl_shipped_date")})
             for keep in ("rl_shipped_date", "rl_refunded_date", "rl_credited_date")]
    source = tmp_path / "source"
    source.mkdir()
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        file = next((tmp_path / f"part{k}").glob("*.parquet"))
        shutil.copyfile(file, source / ("return_request_line.parquet" if k == 0 else f"return_request_line-{k}.parquet"))
        lines = lifecycle.follow_returns(spark, str(source), str(tmp_path / "t"), str(tmp_path / "c"), 1)
    assert_same_rows(lifecycle.line_states(lines), lifecycle.RETURN_LIFECYCLES_SQL, odd_dir)


def test_deadlines_and_late_documents(spark):
    """Made-up lines: goods on the last day, a day late, never, and documents after a rejection."""
    rows = [(1, "exchange", D(2026, 9, 1), None, None, D(2026, 10, 2)), (2, "exchange", D(2026, 9, 1), None, None, D(2026, 10, 3)),
            (3, "refund_after_return", D(2026, 9, 1), None, D(2026, 9, 5), None), (4, "reject_late", D(2026, 9, 1), D(2026, 9, 3), None, None),
            (5, "refund_after_return", D(2026, 9, 1), D(2026, 9, 9), D(2026, 9, 5), None), (6, "care", D(2026, 9, 1), None, D(2026, 9, 5), None),
            (7, "refund_no_return", D(2026, 11, 1), D(2026, 10, 1), D(2026, 10, 2), None), (8, None, D(2026, 11, 3), None, None, None)]
    lines = spark.createDataFrame(rows, "line_id long, way string, requested_date date, credited_date date, refunded_date date, shipped_date date")
    assert sorted(tuple(r) for r in lifecycle.line_states(lines).collect()) == [
        (1, "closed", D(2026, 10, 2)), (2, "not_returned", D(2026, 10, 2)), (3, "not_returned", D(2026, 10, 2)), (4, "rejected", D(2026, 9, 1)),
        (5, "closed", D(2026, 9, 9)), (6, "settling", D(2026, 9, 1)), (7, "closed", D(2026, 11, 1))]
    assert {(r.line_id, r.document) for r in lifecycle.documents_after_the_end(lines).collect()} == {(2, "shipped"), (4, "credited")}

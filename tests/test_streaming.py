"""Streams equal their batch queries, and a restart neither loses nor
double-counts input."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import entities
from tillroll.streaming import returns, revenue, stock

STREAMED = ("store_sales", "web_sales", "catalog_sales", "store_returns", "web_returns",
            "catalog_returns", "inventory")


def _source_with(folder: str, parts: dict[str, list[str]]) -> str:
    """A folder of links to the given table files (the stream's input)."""
    src = tempfile.mkdtemp(prefix="tillroll-src-")
    for name, files in parts.items():
        for i, f in enumerate(files):
            target = f"{name}.parquet" if i == 0 else f"{name}-{i}.parquet"
            os.symlink(f, os.path.join(src, target))
    return src


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_streams_equal_batch(spark, request, folder):
    path = request.getfixturevalue(folder)
    src = _source_with(path, {n: [os.path.join(path, f"{n}.parquet")] for n in STREAMED})
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    got = revenue.stream_channel_revenue_monthly(spark, src, f"{work}/r", f"{work}/rc")
    assert_same_rows(got, revenue.STREAM_CHANNEL_REVENUE_MONTHLY_SQL, path)
    got = returns.stream_returns_by_reason(spark, src, f"{work}/b", f"{work}/bc")
    assert_same_rows(got, returns.STREAM_RETURNS_BY_REASON_SQL, path)
    got = stock.stream_latest_stock(spark, src, f"{work}/s", f"{work}/sc")
    assert_same_rows(got, entities.LATEST_STOCK_SQL, path)


def test_restart_resumes_without_loss_or_double_counting(spark, odd_dir, tiny_dir):
    """Two drops of the same tables, the second arriving after a stop: the
    final table equals the batch answer over both drops."""
    names = ["store_sales", "web_sales", "catalog_sales", "inventory"]
    src = _source_with(odd_dir, {n: [os.path.join(odd_dir, f"{n}.parquet")] for n in names})
    work = tempfile.mkdtemp(prefix="tillroll-restart-")
    revenue.stream_channel_revenue_monthly(spark, src, f"{work}/r", f"{work}/rc")
    stock.stream_latest_stock(spark, src, f"{work}/s", f"{work}/sc")
    for n in names:
        # a new drop is a new file, so it gets a fresh modification time
        shutil.copy(os.path.join(tiny_dir, f"{n}.parquet"), os.path.join(src, f"{n}-1.parquet"))
    again = revenue.stream_channel_revenue_monthly(spark, src, f"{work}/r", f"{work}/rc")
    both = tempfile.mkdtemp(prefix="tillroll-both-")
    for n in names:
        spark.read.parquet(os.path.join(odd_dir, f"{n}.parquet"),
                           os.path.join(tiny_dir, f"{n}.parquet")).write.parquet(
            os.path.join(both, f"{n}.parquet"))
    import duckdb
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{both}/{n}.parquet/*.parquet')")
    for n in ("store_returns", "web_returns", "catalog_returns", "item", "customers",
              "customer_address", "warehouse", "reason"):
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{odd_dir}/{n}.parquet')")
    want = con.execute(revenue.STREAM_CHANNEL_REVENUE_MONTHLY_SQL).fetchall()
    got = [(r.channel, r.year, r.month, r.revenue) for r in again.collect()]
    assert sorted(got) == sorted((a, b, c, d) for a, b, c, d in want)
    latest = stock.stream_latest_stock(spark, src, f"{work}/s", f"{work}/sc")
    want_stock = con.execute(entities.LATEST_STOCK_SQL).fetchall()
    norm = lambda rows: sorted(tuple(-1 if v is None else v for v in r) for r in rows)
    assert norm(latest.collect()) == norm(want_stock)


def test_job_goes_on_where_it_stopped(spark, tiny_dir, odd_dir):
    src = _source_with(tiny_dir, {"inventory": [os.path.join(tiny_dir, "inventory.parquet")]})
    first = stock.stream_latest_stock_job(spark, src)
    before = (first.count(), len({f.rsplit("/", 2)[1] for f in first.inputFiles()}))
    again = stock.stream_latest_stock_job(spark, src)
    assert before == (again.count(), 1)
    shutil.copy(os.path.join(odd_dir, "inventory.parquet"), os.path.join(src, "inventory-1.parquet"))
    assert len({f.rsplit("/", 2)[1] for f in stock.stream_latest_stock_job(spark, src).inputFiles()}) == 2

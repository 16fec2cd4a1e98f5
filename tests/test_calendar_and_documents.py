"""Calendar attributes, Czech holidays, cross-period documents, the returns
review and the event stream's time range."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll import World
from tillroll.plans import desk, release, returnflow, timeline
from tillroll.sources.files import sink_csv
from tillroll.streaming import events as ev

D = dt.date


def test_cross_period_documents(spark):
    orders = spark.createDataFrame([(1, D(2025, 7, 3)), (2, D(2025, 10, 1)), (3, D(2025, 9, 30))],
                                   "order_number bigint, placed_date date")
    invoices = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("20.00")), (3, Decimal("5.00")),
                                      (3, Decimal("1.00"))], "order_number bigint, amount decimal(17,2)")
    got = release.invoices_for_orders_placed(orders, invoices, D(2025, 7, 1), D(2025, 9, 30)).collect()[0]
    assert (got.invoices, float(got.amount)) == (3, 16.0)
    notes = spark.createDataFrame([(1, D(2025, 5, 2)), (2, D(2025, 7, 2))], "credit_note_id bigint, issued_date date")
    pays = spark.createDataFrame([(10, 1, D(2025, 7, 5), Decimal("3.00")), (11, 2, D(2025, 7, 9), Decimal("4.00"))],
                                 "payment_id bigint, credit_note_id bigint, paid_date date, amount decimal(12,2)")
    got = returnflow.refunds_across_periods(notes, pays, D(2025, 7, 1), D(2025, 9, 30),
                                            D(2025, 4, 1), D(2025, 6, 30)).collect()[0]
    assert (got.payments, float(got.amount)) == (1, 3.0)


def test_returns_review_repeats_lines_with_two_receipts(spark, odd_dir):
    world = World.read(spark, odd_dir)
    history = desk.Desk(spark, odd_dir).returns()
    one = history.limit(1).select("line_id").collect()[0][0]
    receipts = spark.createDataFrame([(1, one, D(2026, 11, 1), "ok"), (2, one, D(2026, 11, 2), "damaged")],
                                     "receipt_id bigint, line_id bigint, received_date date, condition string")
    review = returnflow.returns_review(history, receipts, world["item"])
    assert review.count() == history.count() + 1
    rows = review.where(F.col("line_id") == one).collect()
    assert len(rows) == 2 and rows[0].amount == rows[1].amount


def test_stream_events_selects_a_time_range(spark):
    work = tempfile.mkdtemp(prefix="tillroll-range-")
    t = dt.datetime
    # made-up events for the test
    rows = [(1, "order_placed", t(2026, 10, 30, 9), '{"order_number":1}', False),
            (2, "line_received", t(2026, 11, 1, 9), '{"line_id":5}', False),
            (3, "receipt_posted", t(2026, 11, 3, 9), '{"line_id":5}', False)]
    sink_csv(spark.createDataFrame(rows, timeline.EVENT_SCHEMA).coalesce(1), f"{work}/in")
    stream = ev.stream_events(spark, f"{work}/in", t(2026, 10, 31), t(2026, 11, 3))
    q = (stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    got = [(r.seq, r.key, r.message) for r in spark.read.parquet(f"{work}/out").collect()]
    assert got == [(2, 5, "return_requested")]

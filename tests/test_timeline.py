"""The event timeline and its checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.plans import desk, timeline
from tillroll.session import materialize
from tillroll.sources.files import scan_csv, sink_csv


def test_timeline_is_sound_and_round_trips_through_csv(spark, odd_dir, tmp_path):
    books = desk.Desk(spark, odd_dir)
    events = materialize(desk.desk_timeline(spark, odd_dir))
    n = events.count()
    lines = books.returns().agg(*[F.count(c) for c in ("requested_date", "credited_date", "shipped_date", "refunded_date")]).first()
    assert n == books.orders().count() + sum(lines)
    assert timeline.check_timeline(events, books.orders(), books.returns()).count() == 0
    sink_csv(events, str(tmp_path / "csv"))
    back = scan_csv(spark, str(tmp_path / "csv"), timeline.EVENT_SCHEMA)
    assert sorted(back.collect()) == sorted(events.collect())
    broken = events.withColumn("seq", F.when(F.col("seq") == 1, F.lit(n + 5)).otherwise(F.col("seq")))
    found = {r.check for r in timeline.check_timeline(
        broken.unionByName(events.limit(1).withColumn("kind", F.lit("mystery"))), books.orders(), books.returns()).collect()}
    assert {"seq_not_1_to_n", "unknown_kind"} <= found

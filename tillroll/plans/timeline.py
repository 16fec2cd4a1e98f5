"""The event timeline: keyed business events derived from the documents,
and the checks a consumer relies on before replaying it.

Four kinds: ``order_placed`` (key order_number), ``line_received`` (a
return line requested; key line_id), ``receipt_posted`` and
``settlement_posted`` (a credit note, refund payment or replacement shipment;
both keyed by line_id). Times are Prague local times of the document's day, stored in
UTC; events are numbered 1..n by (time, kind, key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import stable_hash
from tillroll.operators.ids import dense_ids

LOCAL_ZONE = "Europe/Prague"
# Event kinds and the message each is delivered as.
MESSAGES = {"order_placed": "order_placed", "line_received": "return_requested",
            "receipt_posted": "receipt_posted", "settlement_posted": "settlement_posted"}
# Local hour each kind's events start at; minutes are spread by a stable hash.
KIND_HOUR = {"order_placed": 9, "line_received": 10, "receipt_posted": 13, "settlement_posted": 15}
EVENT_SCHEMA = "seq bigint, kind string, at timestamp, payload string, demo boolean"


def _at(day: str, kind: str, key: str) -> F.Column:
    minutes = stable_hash(F.lit(kind), F.col(key)) % 240
    local = F.timestamp_add("MINUTE", (F.lit(KIND_HOUR[kind] * 60) + minutes).cast("int"),
                            F.col(day).cast("timestamp_ntz"))
    return F.to_utc_timestamp(local.cast("timestamp"), LOCAL_ZONE)


def _events(df: DataFrame, kind: str, day: str, key: str) -> DataFrame:
    return df.where(F.col(day).isNotNull()).select(
        F.lit(kind).alias("kind"), _at(day, kind, key).alias("at"),
        F.col(key).cast("bigint").alias("_key"),
        F.to_json(F.struct(F.col(key).cast("bigint").alias(key))).alias("payload"),
        F.col(day).alias("_day"))


def derive_event_timeline(orders: DataFrame, history: DataFrame, docs: dict[str, DataFrame],
                          since: dt.date | None = None, demo_last: int = 0) -> DataFrame:
    """The timeline of the documents (from ``since`` on, when given),
    numbered by (time, kind, key); the last ``demo_last`` events are flagged
    ``demo`` (the ones replayed live)."""
    parts = [
        _events(orders, "order_placed", "placed_date", "order_number"),
        _events(history, "line_received", "requested_date", "line_id"),
        _events(docs["receipts"], "receipt_posted", "received_date", "line_id"),
        *[_events(docs[name], "settlement_posted", day, "line_id")
          for name, day in (("credit_notes", "issued_date"), ("shipments", "shipped_date"), ("payments", "paid_date"))],
    ]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    if since is not None:
        events = events.where(F.col("_day") >= F.lit(since))
    numbered = dense_ids(events, "_day", ["at", "kind", "_key"], "seq")
    out = numbered.select("seq", "kind", "at", "payload", "_day")
    if demo_last:
        total = numbered.agg(F.max("seq")).scalar()
        out = out.withColumn("demo", F.col("seq") > total - demo_last)
    else:
        out = out.withColumn("demo", F.lit(False))
    return out.drop("_day")


def event_key(payload: F.Column) -> F.Column:
    """The single integer value of a one-key JSON payload, else NULL."""
    parsed = F.from_json(payload, "map<string,bigint>")
    return F.when(F.size(parsed) == 1, F.element_at(F.map_values(parsed), 1))


def check_timeline(events: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Findings that stop a replay, one row each (check, seq, detail):
    ``seq`` not running 1..n, an event earlier than the one before it, an
    unknown kind, a payload that is not one integer key, a key that does not
    exist. No rows means the timeline is sound."""
    ev = events.withColumn("_key", event_key(F.col("payload")))
    prev = ev.select((F.col("seq") + 1).alias("seq"), F.col("at").alias("_prev_at"), F.lit(True).alias("_has_prev"))
    joined = ev.join(prev, "seq", "left")
    n = ev.agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m"),
               F.count_distinct("seq").alias("d"))
    gaps = n.where((F.col("m") != F.col("n")) | (F.col("d") != F.col("n"))).select(
        F.lit("seq_not_1_to_n").alias("check"), F.lit(None).cast("bigint").alias("seq"),
        F.concat(F.lit("max "), F.col("m").cast("string"), F.lit(", rows "), F.col("n").cast("string"))
        .alias("detail"))
    order = joined.where(F.col("_has_prev") & (F.col("at") < F.col("_prev_at"))).select(
        F.lit("out_of_time_order").alias("check"), "seq", F.col("at").cast("string").alias("detail"))
    kinds = ev.where(~F.col("kind").isin(list(MESSAGES))).select(
        F.lit("unknown_kind").alias("check"), "seq", F.col("kind").alias("detail"))
    payload = ev.where(F.col("_key").isNull()).select(
        F.lit("bad_payload").alias("check"), "seq", F.col("payload").alias("detail"))
    known_orders = orders.select(F.col("order_number").alias("_key")).distinct()
    known_lines = lines.select(F.col("line_id").alias("_key")).distinct()
    missing_orders = (ev.where((F.col("kind") == "order_placed") & F.col("_key").isNotNull())
                      .join(known_orders, "_key", "left_anti"))
    missing_lines = (ev.where((F.col("kind") != "order_placed") & F.col("kind").isin(list(MESSAGES))
                              & F.col("_key").isNotNull()).join(known_lines, "_key", "left_anti"))
    missing = missing_orders.unionByName(missing_lines).select(
        F.lit("unknown_key").alias("check"), "seq", F.col("payload").alias("detail"))
    return gaps.unionByName(order).unionByName(kinds).unionByName(payload).unionByName(missing)

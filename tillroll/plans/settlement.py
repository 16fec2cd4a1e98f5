"""Settling decided return lines and watching goods on their way back.

``settle`` routes
settling lines (overlapping routes); ``monitor_inbound`` routes lines
awaiting goods (exclusive routes, a reminder at most once).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.routing import reason_text, route_exclusive, route_overlapping
from tillroll.operators.workdays import working_days_between
from tillroll.plans.returnflow import AS_OF

LINE_ENTITY = "return_request_line"
LIVE = ("open", "overdue", "reopened")


def settle(lines: DataFrame, obligations: DataFrame, documents: DataFrame,
           as_of: dt.date = AS_OF) -> DataFrame:
    """Overlapping routes for settling or goods-received lines:
    credit_note_issued, money_received, goods_shipped (the document exists
    and its obligation is live), money_overdue, goods_overdue (working days
    past due > 0 and the document missing), closed (settled)."""
    cands = lines.where(F.col("state").isin("settling", "goods_received")).select(
        "line_id", "request_number", "item_sk", "quantity", "way", "customer_sk")
    live = obligations.where(F.col("state").isin(*LIVE) & (F.col("entity") == LINE_ENTITY)
                             & F.col("kind").isin("credit_note", "payment", "replacement"))
    late = working_days_between(live.withColumn("_as_of", F.lit(as_of)), "due", "_as_of", "late")
    per_line = late.groupBy(F.col("key").alias("line_id")).agg(
        F.max("late").alias("max_late"),
        F.count_if(F.col("kind") == "credit_note").alias("credit_note_open"),
        F.count_if(F.col("kind") == "payment").alias("payment_open"),
        F.count_if(F.col("kind") == "replacement").alias("replacement_open"))
    v = (cands.join(documents.select("line_id", "credit_note_id", "payment_id", "paid_date", "shipment_id",
                                     "shipped_date"), "line_id", "left")
         .join(per_line, "line_id", "left")
         .fillna(0, ["credit_note_open", "payment_open", "replacement_open"]))
    refund = F.col("way").isin("refund_no_return", "refund_after_return")
    goods = F.col("way").isin("replacement_no_return", "exchange")
    routed = route_overlapping(v, [
        ("credit_note_issued", F.col("credit_note_id").isNotNull() & (F.col("credit_note_open") > 0),
         reason_text("has credit note ", F.col("credit_note_id"))),
        ("money_received", F.col("payment_id").isNotNull() & (F.col("payment_open") > 0),
         reason_text("money went out on ", F.col("paid_date"))),
        ("goods_shipped", F.col("shipment_id").isNotNull() & (F.col("replacement_open") > 0),
         reason_text("new goods left on ", F.col("shipped_date"))),
        ("money_overdue", refund & F.col("payment_id").isNull() & (F.col("max_late") > 0),
         reason_text("money still owed, working days past due: ", F.col("max_late"))),
        ("goods_overdue", goods & F.col("shipment_id").isNull() & (F.col("max_late") > 0),
         reason_text("new goods still owed, working days past due: ", F.col("max_late"))),
        ("closed", (F.col("payment_id").isNotNull() & refund) | (F.col("shipment_id").isNotNull() & goods),
         reason_text("nothing left to do")),
    ])
    return routed.select("line_id", "way", "route", "verdict_reason")


def monitor_inbound(lines: DataFrame, obligations: DataFrame, receipts: DataFrame,
                    past_verdicts: DataFrame | None = None, as_of: dt.date = AS_OF,
                    inbound_reminder: int = 14, inbound_close: int = 30) -> DataFrame:
    """Exclusive routes for lines awaiting goods with a live inbound
    obligation: complete (ok quantity covers the line), damaged (anything
    bad, or partial), expired (open longer than ``inbound_close`` days),
    remind (open longer than ``inbound_reminder`` days, never reminded
    before), else no row. ``receipts``: (line_id, quantity, condition,
    received_date); ``past_verdicts``: earlier (line_id, route) rows."""
    inbound = obligations.where(F.col("state").isin(*LIVE) & (F.col("kind") == "inbound")
                                & (F.col("entity") == LINE_ENTITY)).select(
        F.col("key").alias("line_id"), "created_at")
    cands = (lines.where(F.col("state") == "awaiting_goods")
             .select("line_id", "quantity", "way", "customer_sk").join(inbound, "line_id"))
    got = receipts.groupBy("line_id").agg(
        F.sum(F.when(F.col("condition") == "ok", F.col("quantity")).otherwise(0)).alias("qty_ok"),
        F.sum(F.when(F.col("condition") != "ok", F.col("quantity")).otherwise(0)).alias("qty_bad"))
    v = (cands.join(got, "line_id", "left").fillna(0, ["qty_ok", "qty_bad"])
         .withColumn("days_open", F.greatest(F.datediff(F.lit(as_of), "created_at"), F.lit(0))))
    if past_verdicts is not None:
        reminded = past_verdicts.where(F.col("route") == "remind").groupBy("line_id").agg(
            F.count(F.lit(1)).alias("reminders"))
        v = v.join(reminded, "line_id", "left").fillna(0, ["reminders"])
    else:
        v = v.withColumn("reminders", F.lit(0))
    routed = route_exclusive(v, [
        ("complete", F.col("qty_ok") >= F.col("quantity"), reason_text("all pieces are back and sound")),
        ("damaged", (F.col("qty_bad") > 0) | ((F.col("qty_ok") > 0) & (F.col("qty_ok") < F.col("quantity"))),
         reason_text("pieces are missing or not sound")),
        ("expired", F.col("days_open") > inbound_close,
         reason_text("no goods came in ", str(inbound_close), " days; case ends")),
        ("remind", (F.col("days_open") > inbound_reminder) & (F.col("reminders") == 0),
         reason_text("no goods came in ", str(inbound_reminder), " days; ask once")),
    ])
    return routed.select("line_id", "way", "days_open", "route", "verdict_reason")


def obligation_due_passed(obligations: DataFrame, as_of: dt.date = AS_OF, grace: int = 1) -> DataFrame:
    """Live obligations more than ``grace`` working days past their due date."""
    live = obligations.where(F.col("state").isin(*LIVE)).withColumn("_as_of", F.lit(as_of))
    late = working_days_between(live, "due", "_as_of", "working_days_late")
    return late.where(F.col("working_days_late") > grace).drop("_as_of")


def no_run_since(deployments: DataFrame, runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Scheduled jobs that never ran, or whose last run started more than
    two periods before ``now``. deployments: (name, recipe, period_minutes);
    runs: (deployment, started_at)."""
    last = runs.groupBy("deployment").agg(F.max("started_at").alias("last_run"))
    limit = F.lit(now) - F.make_dt_interval(mins=F.col("period_minutes") * 2)
    joined = deployments.join(last, deployments["name"] == last["deployment"], "left").drop("deployment")
    return joined.where(F.col("last_run").isNull() | (F.col("last_run") < limit)).select(
        "name", "recipe", "period_minutes", "last_run",
        F.when(F.col("last_run").isNull(), "never ran").otherwise("no run in two periods").alias("finding"))

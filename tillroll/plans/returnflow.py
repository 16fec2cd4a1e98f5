"""Views over return requests, and the rules that decide a return line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_blanks
from tillroll.operators.routing import reason_text, route_exclusive

AS_OF = dt.date(2026, 11, 2)
DEFAULTS = {"return_window": 30, "abuse_share": 0.40, "small_value": 15.0, "care_threshold": 500.0}


def return_request_state(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """``received`` when a request has no lines or any line is received;
    ``closed`` when every line is rejected, not returned or closed; else
    ``decided``."""
    per = lines.groupBy("request_number").agg(
        F.bool_or(F.col("state") == "received").alias("_any_received"),
        F.bool_and(F.col("state").isin("rejected", "not_returned", "closed")).alias("_all_final"))
    return (requests.join(per, "request_number", "left")
            .withColumn("request_state",
                        F.when(F.col("_any_received").isNull() | F.col("_any_received"), "received")
                        .when(F.col("_all_final"), "closed").otherwise("decided"))
            .drop("_any_received", "_all_final"))


def returns_monthly_by_category(history: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of request and item category: distinct requests, lines,
    units, amount and open lines (state neither closed nor rejected)."""
    cats = items.select(F.col("i_item_sk").alias("item_sk"), strip_blanks("i_category").alias("category"))
    return (history.join(cats, "item_sk", "left")
            .groupBy(F.trunc("requested_date", "month").alias("month"), "category").agg(
                F.count_distinct("request_number").alias("requests"), F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").cast("bigint").alias("units"),
                F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(17,2)").alias("amount"),
                F.count_if(~F.col("state").isin("closed", "rejected")).alias("open_lines")))


def returns_review_report(history: DataFrame, receipts: DataFrame, items: DataFrame,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """This quarter (of ``as_of``) per category: distinct requests, of
    these the received (with a receipt) and the open ones, and the amount."""
    q_start = dt.date(as_of.year, (as_of.month - 1) // 3 * 3 + 1, 1)
    cats = items.select(F.col("i_item_sk").alias("item_sk"), strip_blanks("i_category").alias("category"))
    got = receipts.select("line_id").distinct().withColumn("_received", F.lit(True))
    rows = (history.where(F.col("requested_date").between(F.lit(q_start), F.lit(as_of)))
            .join(cats, "item_sk", "left").join(got, "line_id", "left"))
    return rows.groupBy("category").agg(
        F.count_distinct("request_number").alias("requests"),
        F.count_distinct(F.when(F.col("_received"), F.col("request_number"))).alias("received"),
        F.count_distinct(F.when(~F.col("state").isin("closed", "rejected"), F.col("request_number"))).alias("open"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(17,2)").alias("amount"))


def route_return_lines(v: DataFrame, p: dict) -> DataFrame:
    """One route for each return line that carries what the rules look at: the first rule that applies."""
    value = F.col("quantity") * F.col("unit_price")
    bad = F.col("reason").isin("damaged", "did_not_arrive")
    routed = route_exclusive(v, [
        ("reject_not_ours", F.col("delivered_date").isNull(), reason_text("no delivered order of this customer has the item")),
        ("reject_late", ~F.col("in_window"),
         reason_text("the return window of ", str(p["return_window"]), " days is over")),
        ("reject_abuse", F.col("share") > p["abuse_share"],
         reason_text("too much of what was bought comes back: ", F.format_number("share", 2))),
        ("to_customer_care", F.col("request_value") > p["care_threshold"],
         reason_text("large request, for a person to look at")),
        ("refund_no_return", (value < p["small_value"]) & bad, reason_text("not worth sending back: ", F.col("reason"))),
        ("replacement_no_return", bad & (F.col("item_on_hand") >= F.col("quantity")),
         reason_text("can be replaced from stock: ", F.col("reason"))),
        ("exchange", (F.col("requested_resolution") == "exchange")
         & (F.col("variant_on_hand") >= F.col("quantity")), reason_text("the wanted variant is there")),
        ("refund_after_return", F.lit(True), reason_text("refund once the goods are in")),
    ])
    return routed.select("line_id", "request_number", "customer_sk", "item_sk", "quantity", "route",
                         "verdict_reason")


def returns_review(history: DataFrame, receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Request x line x category, left-joined to receipts: a line with two
    receipts appears twice, with its amount on both rows."""
    cats = items.select(F.col("i_item_sk").alias("item_sk"), strip_blanks("i_category").alias("category"))
    return (history.join(cats, "item_sk", "left")
            .join(receipts.select("line_id", "receipt_id", "received_date", "condition"), "line_id", "left")
            .select("request_number", "requested_date", "line_id", "item_sk", "category", "quantity",
                    (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("amount"),
                    "state", "way", "receipt_id", "received_date", "condition"))


def refunds_across_periods(credit_notes: DataFrame, payments: DataFrame, paid_from: dt.date,
                           paid_to: dt.date, issued_from: dt.date, issued_to: dt.date) -> DataFrame:
    """Refunds paid in one period on credit notes issued in another (both
    periods inclusive), summed: each side filtered, then joined."""
    paid = payments.where(F.col("paid_date").between(F.lit(paid_from), F.lit(paid_to)))
    issued = credit_notes.where(F.col("issued_date").between(F.lit(issued_from), F.lit(issued_to)))
    j = paid.select("credit_note_id", F.col("amount").alias("_paid")).join(
        issued.select("credit_note_id"), "credit_note_id")
    return j.agg(F.count(F.lit(1)).alias("payments"), F.sum("_paid").alias("amount"))

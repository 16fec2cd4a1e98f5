"""How the order desk's documents follow from one another.

An order is invoiced; a customer asks to return some of it; a credit note or a
replacement answers the request; a refund pays the credit note out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.desk import Desk


def cross_period_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Between which quarters orders are invoiced and credit notes are paid out: documents and amounts per pair of quarters."""
    desk = Desk(spark, folder)
    quarter = lambda day: F.trunc(day, "quarter")

    def flow(name: str, rows: DataFrame, start: str, end: str, amount: str) -> DataFrame:
        return (rows.where(F.col(start).isNotNull() & F.col(end).isNotNull())
                .groupBy(F.lit(name).alias("flow"), quarter(start).alias("from_quarter"), quarter(end).alias("to_quarter"))
                .agg(F.count("*").alias("documents"), F.sum(F.coalesce(amount, F.lit(0))).cast("decimal(17,2)").alias("amount")))

    return (flow("order_invoice", desk.orders(), "placed_date", "invoiced_date", "value")
            .unionByName(flow("credit_refund", desk.returns(), "credited_date", "refunded_date", "refund_amount")))


CROSS_PERIOD_DOCUMENTS_SQL = """
SELECT 'order_invoice' AS flow, CAST(date_trunc('quarter', so_placed_date) AS DATE) AS from_quarter,
       CAST(date_trunc('quarter', so_invoiced_date) AS DATE) AS to_quarter, count(*) AS documents, sum(so_value) AS amount
  FROM sales_order WHERE so_invoiced_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'credit_refund', CAST(date_trunc('quarter', rl_credited_date) AS DATE), CAST(date_trunc('quarter', rl_refunded_date) AS DATE),
       count(*), coalesce(sum(rl_refund_amount), 0)
  FROM return_request_line WHERE rl_credited_date IS NOT NULL AND rl_refunded_date IS NOT NULL GROUP BY ALL
"""


def document_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that follows from an order, with the one it follows directly.

    Steps count from the order: requests are 1, credit notes and replacement shipments 2,
    refund payments 3. ``is_last`` marks documents that nothing follows.
    """
    desk = Desk(spark, folder)
    lines = desk.returns().join(desk.orders().select("order_number"), "order_number", "left_semi")
    credited, refunded, shipped = (F.col(c).isNotNull() for c in ("credited_date", "refunded_date", "shipped_date"))

    def document(step: int, from_kind: str, from_id: str, kind: str, day: str, is_last: Column, exists: Column) -> Column:
        return F.when(exists, F.struct(F.lit(step).alias("step"), F.lit(from_kind).alias("from_kind"), F.col(from_id).alias("from_id"),
                                       F.lit(kind).alias("kind"), F.col("line_id").alias("id"), F.col(day).alias("document_date"), is_last.alias("is_last")))

    answers = lines.select("order_number", F.inline(F.array_compact(F.array(
        document(2, "return_request", "request_number", "credit_note", "credited_date", ~refunded, credited),
        document(2, "return_request", "request_number", "replacement_shipment", "shipped_date", F.lit(True), shipped),
        document(3, "credit_note", "line_id", "refund_payment", "refunded_date", F.lit(True), credited & refunded)))))
    requests = lines.groupBy("order_number", F.col("request_number").alias("id")).agg(
        F.min("requested_date").alias("document_date"), (~F.bool_or(credited | shipped)).alias("is_last"))
    return requests.select("order_number", F.lit(1).alias("step"), F.lit("order").alias("from_kind"), F.col("order_number").alias("from_id"),
                           F.lit("return_request").alias("kind"), "id", "document_date", "is_last").unionByName(answers)


def documents_without_predecessor(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for unknown orders, and refunds without a credit note: ``kind``, ``id`` and the date of each."""
    desk = Desk(spark, folder)
    strays = desk.returns().join(desk.orders().select("order_number"), "order_number", "left_anti")
    requests = strays.groupBy(F.col("request_number").alias("id")).agg(F.min("requested_date").alias("document_date"))
    refunds = desk.returns().where("refunded_date is not null and credited_date is null")
    return (requests.select(F.lit("return_request").alias("kind"), "id", "document_date")
            .unionByName(refunds.select(F.lit("refund_payment").alias("kind"), F.col("line_id").alias("id"), F.col("refunded_date").alias("document_date"))))


DOCUMENT_FLOW_SQL = """
WITH l AS (SELECT * FROM return_request_line WHERE rl_order_number IN (SELECT so_order_number FROM sales_order))
SELECT rl_order_number AS order_number, 1 AS step, 'order' AS from_kind, rl_order_number AS from_id, 'return_request' AS kind,
       rl_request_number AS id, min(rl_requested_date) AS document_date,
       NOT bool_or(rl_credited_date IS NOT NULL OR rl_shipped_date IS NOT NULL) AS is_last FROM l GROUP BY rl_order_number, rl_request_number
UNION ALL
SELECT rl_order_number, 2, 'return_request', rl_request_number, 'credit_note', rl_line_id, rl_credited_date, rl_refunded_date IS NULL
  FROM l WHERE rl_credited_date IS NOT NULL
UNION ALL
SELECT rl_order_number, 2, 'return_request', rl_request_number, 'replacement_shipment', rl_line_id, rl_shipped_date, true
  FROM l WHERE rl_shipped_date IS NOT NULL
UNION ALL
SELECT rl_order_number, 3, 'credit_note', rl_line_id, 'refund_payment', rl_line_id, rl_refunded_date, true
  FROM l WHERE rl_credited_date IS NOT NULL AND rl_refunded_date IS NOT NULL
"""

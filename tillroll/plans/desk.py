"""Decisions over the order desk's own books.

The desk keeps its orders with their invoices (``sales_order``, ``sales_line``),
its prices and warehouse outages (``order_term``) and the returns that customers
ask for (``return_request_line``). This module gives these tables the shape that the
rules of ``release``, ``returnflow``, ``settlement`` and ``timeline`` take.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.snapshot import latest_snapshot
from tillroll.plans import release, returnflow, settlement, timeline
from tillroll.plans.release import AS_OF
from tillroll.plans.operational import customer_center
from tillroll.sources.world import World


class Desk:
    """The books of one folder. Exact repeats of a row count once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.world = World.read(spark, folder)

    def table(self, name: str, prefix: str) -> DataFrame:
        table = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return table.select(*[F.col(c).alias(c.removeprefix(prefix)) for c in table.columns])

    def orders(self) -> DataFrame:
        return self.table("sales_order", "so_")

    def lines(self) -> DataFrame:
        """Order lines with the channel and placing date of their order."""
        return (self.table("sales_line", "sl_").distinct()
                .join(self.orders().select("order_number", "channel"), "order_number"))

    def terms(self, kind: str) -> DataFrame:
        return self.table("order_term", "ot_").where(F.col("kind") == kind)

    def outages(self) -> DataFrame:
        """Outages without an end last until further notice."""
        end = F.coalesce("valid_to", F.lit(dt.date(9999, 12, 31)))
        return self.terms("outage").select("warehouse_sk", F.col("valid_from").alias("from_date"), end.alias("to_date"), "reason")

    def invoices(self) -> DataFrame:
        """One invoice per delivered order, numbered like the order."""
        return self.orders().where("invoice_status is not null").select(
            F.col("order_number").alias("invoice_id"), "customer_sk", "order_number", F.col("invoiced_date").alias("issued"),
            F.col("due_date").alias("due"), F.col("value").alias("amount"), "paid", F.col("invoice_status").alias("status"))

    def returns(self) -> DataFrame:
        return self.table("return_request_line", "rl_")

    def obligations(self) -> DataFrame:
        """What return lines wait for, one row each."""
        return self.returns().select(F.col("line_id").alias("key"), F.lit(settlement.LINE_ENTITY).alias("entity"),
                                     F.inline("obligations")).withColumnRenamed("due_date", "due")


def release_orders(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Route every placed or held order: hold it for stock, prices or debts, or release it."""
    desk = Desk(spark, folder)
    return release.release_order(desk.orders(), desk.lines(), desk.world["inventory"], desk.terms("list_price"),
                                 desk.terms("customer_price"), desk.invoices(), desk.outages(), as_of)


def return_facts(desk: Desk, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Return lines with what decides them.

    ``delivered_date`` is that of the customer's own order that the line names, if it was delivered and has
    the item; ``share`` is what the customer returned in a year of what they bought; stock is
    that of the customer's home warehouse. ``in_window`` counts the return window back from ``as_of``.
    """
    returns, sold = desk.returns(), desk.lines()
    value, since = F.col("quantity") * F.col("unit_price"), F.lit(as_of - dt.timedelta(days=365))
    request = returns.groupBy("request_number").agg(F.sum(value).alias("request_value"))
    delivered = (desk.orders().where(F.col("delivered_date") <= F.lit(as_of))
                 .select("order_number", "customer_sk", "delivered_date")
                 .join(sold.select("order_number", "item_sk").distinct(), "order_number"))
    returned = (returns.where((F.col("requested_date") >= since) & (F.col("state") != "rejected"))
                .groupBy("customer_sk").agg(F.sum(value).alias("returned")))
    bought = sold.where(F.col("sold_date") >= since).groupBy("customer_sk").agg(F.sum("ext_sales_price").alias("bought"))
    snapshot = latest_snapshot(desk.world["inventory"], "inv_date", ["inv_item_sk", "inv_warehouse_sk"])
    stock = snapshot.groupBy("inv_item_sk", "inv_warehouse_sk").agg(F.sum("inv_quantity_on_hand").alias("on_hand"))

    def on_hand(item: str, name: str) -> DataFrame:
        return stock.select(F.col("inv_item_sk").alias(item), F.col("inv_warehouse_sk").alias("center_sk"), F.col("on_hand").alias(name))

    return (lines.join(request, "request_number").join(delivered, ["order_number", "customer_sk", "item_sk"], "left")
            .join(returned, "customer_sk", "left").join(bought, "customer_sk", "left")
            .join(customer_center(desk.world).select("customer_sk", "center_sk"), "customer_sk", "left")
            .join(on_hand("item_sk", "item_on_hand"), ["item_sk", "center_sk"], "left")
            .join(on_hand("requested_variant_sk", "variant_on_hand"), ["requested_variant_sk", "center_sk"], "left")
            .fillna(0, ["item_on_hand", "variant_on_hand"])
            .withColumn("share", F.col("returned").cast("double") / F.expr("nullif(cast(bought as double), 0)"))
            .withColumn("in_window", F.col("delivered_date") >= F.lit(as_of - dt.timedelta(days=int(returnflow.DEFAULTS["return_window"])))))


def decide_returns(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, keys: DataFrame | None = None) -> DataFrame:
    """Route every return line that was received and not decided, or those of ``keys`` (``line_id``).

    A line is the customer's own if one of their delivered orders, the one it names,
    has the item. It is late if that order was delivered longer before ``as_of`` than the return window.
    """
    desk = Desk(spark, folder)
    received = desk.returns().where("state = 'received'")
    if keys is not None:
        received = received.join(keys.select("line_id").distinct(), "line_id", "left_semi")
    return returnflow.route_return_lines(return_facts(desk, received, as_of), returnflow.DEFAULTS)


def return_line_phases(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What is true of each return line on ``as_of``: waiting for a decision, bought here, late, of small value,
    in stock at the customer's home warehouse, and asked for by a customer who returns too much."""
    desk, rules = Desk(spark, folder), returnflow.DEFAULTS
    return return_facts(desk, desk.returns(), as_of).select(
        "line_id", (F.col("state") == "received").alias("received"), F.col("delivered_date").isNotNull().alias("bought_here"),
        F.coalesce(~F.col("in_window"), F.lit(False)).alias("late"),
        (F.col("quantity") * F.col("unit_price") < rules["small_value"]).alias("small_value"),
        (F.col("item_on_hand") >= F.col("quantity")).alias("in_stock_at_center"),
        F.coalesce(F.col("share") > rules["abuse_share"], F.lit(False)).alias("abusive_returner"))


def return_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """Where each return request stands: received, decided or closed, from the states of its lines."""
    lines = Desk(spark, folder).returns()
    requests = lines.groupBy("request_number").agg(F.min("customer_sk").alias("customer_sk"), F.min("order_number").alias("order_number"),
                                                   F.min("requested_date").alias("requested_date"))
    return returnflow.return_request_state(requests, lines)


def returns_monthly_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Requested returns per month and item category, and how many lines of them are open."""
    desk = Desk(spark, folder)
    return returnflow.returns_monthly_by_category(desk.returns(), desk.world["item"])


def settle_returns(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Follow up every return line that is being settled, from its credit note, payment and shipment."""
    desk = Desk(spark, folder)
    happened = lambda day: F.when(F.col(day) <= F.lit(as_of), F.col("line_id"))
    documents = desk.returns().select(
        "line_id", happened("credited_date").alias("credit_note_id"), happened("refunded_date").alias("payment_id"),
        F.col("refunded_date").alias("paid_date"), happened("shipped_date").alias("shipment_id"), "shipped_date")
    return settlement.settle(desk.returns(), desk.obligations(), documents, as_of)


def overdue_obligations(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What customers still wait for more than one working day past its date."""
    return settlement.obligation_due_passed(Desk(spark, folder).obligations(), as_of)


def customer_receivables(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What each customer with an open invoice owes, beside their orders that wait for release."""
    order = Desk(spark, folder).orders()
    is_open, waits = F.col("invoice_status") == "open", F.col("state").isin("placed", "held")
    late, owed = is_open & (F.col("due_date") < F.lit(as_of)), F.col("value") - F.col("paid")
    money = lambda rows, amount: F.coalesce(F.sum(F.when(rows, amount)), F.lit(0)).cast("decimal(17,2)")
    return order.groupBy("customer_sk").agg(
        F.count_if(is_open).alias("open_invoices"), money(is_open, owed).alias("open_amount"),
        F.count_if(is_open & (F.col("paid") > 0) & (F.col("paid") < F.col("value"))).alias("partly_paid"),
        F.count_if(late).alias("overdue_invoices"), money(late, owed).alias("overdue_amount"),
        F.min(F.when(late, F.col("due_date"))).alias("oldest_due"),
        F.count_if(waits).alias("waiting_orders"), money(waits, F.col("value")).alias("waiting_value"),
    ).where("open_invoices > 0")


CUSTOMER_RECEIVABLES_SQL = """
WITH open AS (
  SELECT so_customer_sk AS customer_sk, count(*) AS open_invoices, sum(so_value - so_paid) AS open_amount,
         count(*) FILTER (so_paid > 0 AND so_paid < so_value) AS partly_paid,
         count(*) FILTER (so_due_date < DATE '2026-11-02') AS overdue_invoices,
         coalesce(sum(so_value - so_paid) FILTER (so_due_date < DATE '2026-11-02'), 0) AS overdue_amount,
         min(so_due_date) FILTER (so_due_date < DATE '2026-11-02') AS oldest_due
    FROM sales_order WHERE so_invoice_status = 'open' GROUP BY 1),
waiting AS (
  SELECT so_customer_sk AS customer_sk, count(*) AS n, sum(so_value) AS v
    FROM sales_order WHERE so_state IN ('placed', 'held') GROUP BY 1)
SELECT open.*, coalesce(n, 0) AS waiting_orders, coalesce(v, 0) AS waiting_value
  FROM open LEFT JOIN waiting USING (customer_sk)
"""


def desk_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, return requests, credit notes, refunds and replacements of the desk as one numbered timeline."""
    desk = Desk(spark, folder)
    returns = desk.returns()
    documents = {"receipts": returns.limit(0).select("line_id", F.lit(None).cast("date").alias("received_date")),
                 "credit_notes": returns.select("line_id", F.col("credited_date").alias("issued_date")),
                 "shipments": returns.select("line_id", "shipped_date"),
                 "payments": returns.select("line_id", F.col("refunded_date").alias("paid_date"))}
    return timeline.derive_event_timeline(desk.orders(), returns, documents)


def check_desk_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Findings that would stop a replay of the desk's timeline; none when it is sound."""
    desk = Desk(spark, folder)
    return timeline.check_timeline(desk_timeline(spark, folder), desk.orders(), desk.returns())


RETURN_REQUEST_STATE_SQL = """
SELECT rl_request_number AS request_number, min(rl_customer_sk) AS customer_sk, min(rl_order_number) AS order_number,
       min(rl_requested_date) AS requested_date,
       CASE WHEN bool_or(rl_state = 'received') THEN 'received'
            WHEN bool_and(rl_state IN ('rejected', 'not_returned', 'closed')) THEN 'closed' ELSE 'decided' END AS request_state
  FROM return_request_line GROUP BY 1
"""

RETURNS_MONTHLY_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', rl_requested_date) AS DATE) AS month, trim(i_category) AS category,
       count(DISTINCT rl_request_number) AS requests, count(*) AS lines, sum(rl_quantity) AS units,
       sum(rl_quantity * rl_unit_price) AS amount, count(*) FILTER (rl_state NOT IN ('closed', 'rejected')) AS open_lines
  FROM return_request_line LEFT JOIN item ON i_item_sk = rl_item_sk GROUP BY ALL
"""

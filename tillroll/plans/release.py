"""Releasing pending orders: prices, invoices, stock and the release decision.

A pending order (placed or held) is held for Sales when a line is short of
stock (its warehouse is out, or the latest stock is below the quantity) or
is off its applicable price, held for AR when the customer has overdue
invoices, and otherwise released (with confirmation above a threshold).
Routes overlap: an order can be held for both reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.routing import reason_text, route_overlapping
from tillroll.operators.snapshot import latest_snapshot
from tillroll.plans.operational import derive_price_list, world_order_lines, world_orders
from tillroll.session import materialize
from tillroll.sources.world import World

AS_OF = dt.date(2026, 11, 2)
OUTAGE_SCHEMA = "warehouse_sk int, from_date date, to_date date, reason string"
INVOICE_SCHEMA = ("invoice_id bigint, customer_sk bigint, order_number bigint, issued date, "
                  "due date, amount decimal(17,2), paid decimal(17,2), status string")


# ------------------------------------------------------------------ prices

def _valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))


def applicable_price(lines: DataFrame, price_list: DataFrame, customer_prices: DataFrame,
                     key: list[str]) -> DataFrame:
    """``lines`` (key, item_sk, customer_sk, channel, placed_date) with the
    price valid on the placement day: the customer's own price, else the
    channel's list price. Periods are closed; a NULL end is open. Where
    periods overlap, the highest price wins, so a line never repeats.

    Both lookups are equi-joins on the item (and channel or customer) with
    the validity range as a residual condition.
    """
    day = F.col("placed_date")
    cp = customer_prices.select("item_sk", "customer_sk", "valid_from", "valid_to",
                                F.col("price").alias("_cp"))
    pl = price_list.select("item_sk", "channel", "valid_from", "valid_to", F.col("price").alias("_pl"))

    def cols(*extra: str) -> list[str]:
        return list(dict.fromkeys([*key, *extra]))

    own = (lines.select(*cols("item_sk", "customer_sk", "placed_date"))
           .join(cp, ["item_sk", "customer_sk"]).where(_valid_on(day))
           .groupBy(*key).agg(F.max("_cp").alias("_cp")))
    listed = (lines.select(*cols("item_sk", "channel", "placed_date"))
              .join(pl, ["item_sk", "channel"]).where(_valid_on(day))
              .groupBy(*key).agg(F.max("_pl").alias("_pl")))
    return (lines.join(own, key, "left").join(listed, key, "left")
            .withColumn("applicable_price", F.coalesce("_cp", "_pl")).drop("_cp", "_pl"))


def order_phases(orders: DataFrame, as_of: dt.date, large: float = 1_000_000) -> DataFrame:
    """Order flags: pending (placed or held), held, placed, large, and open
    (placed and not delivered by ``as_of``)."""
    state = F.col("state")
    return orders.select(
        "*", state.isin("placed", "held").alias("pending"), (state == "held").alias("held"),
        (state == "placed").alias("placed"), (F.col("value") > large).alias("large"),
        ((state == "placed") & (F.col("delivered_date").isNull()
                                | (F.col("delivered_date") > F.lit(as_of)))).alias("open"))


def invoice_phases(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoice flags: open, overdue (open and due before ``as_of``), partly
    paid, paid; and the open amount."""
    is_open = F.col("status") == "open"
    return invoices.select(
        "*", is_open.alias("is_open"), (is_open & (F.col("due") < F.lit(as_of))).alias("overdue"),
        ((F.col("paid") > 0) & (F.col("paid") < F.col("amount"))).alias("partly_paid"),
        (F.col("status") == "paid").alias("is_paid"),
        (F.col("amount") - F.col("paid")).alias("open_amount"))


def debtor_customers(customers: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers with at least one overdue invoice (a semi join)."""
    overdue = invoice_phases(invoices, as_of).where("overdue").select("customer_sk")
    return customers.join(overdue, "customer_sk", "left_semi")


# ------------------------------------------------------------- the checks

def outage_at(df: DataFrame, outages: DataFrame, as_of: dt.date, warehouse: str = "warehouse_sk",
              out: str = "outage") -> DataFrame:
    """Flag rows whose warehouse is out of service on ``as_of`` (closed
    periods). Outages on one day are at most one per warehouse, a bounded
    table, so it is de-duplicated and broadcast."""
    down = (outages.where((F.col("from_date") <= F.lit(as_of)) & (F.col("to_date") >= F.lit(as_of)))
            .select(F.col("warehouse_sk").alias("_down")).distinct())
    return (df.join(F.broadcast(down), F.col(warehouse) == F.col("_down"), "left")
            .withColumn(out, F.col("_down").isNotNull()).drop("_down"))


def order_shortfall(pending_lines: DataFrame, inventory: DataFrame, outages: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Lines whose warehouse is out, or whose latest stock (none or NULL is
    0) is below the quantity; ``short = quantity - on_hand``. Stock is read
    only for the candidates' (item, warehouse) pairs."""
    pairs = pending_lines.select(F.col("item_sk").alias("inv_item_sk"),
                                 F.col("warehouse_sk").alias("inv_warehouse_sk")).distinct()
    latest = latest_snapshot(inventory.join(pairs, ["inv_item_sk", "inv_warehouse_sk"], "left_semi"),
                             "inv_date", ["inv_item_sk", "inv_warehouse_sk"])
    stock = latest.select(F.col("inv_item_sk").alias("item_sk"),
                          F.col("inv_warehouse_sk").alias("warehouse_sk"),
                          F.col("inv_quantity_on_hand").alias("_qoh"))
    lines = pending_lines.join(stock, ["item_sk", "warehouse_sk"], "left")
    lines = outage_at(lines, outages, as_of)
    on_hand = F.coalesce("_qoh", F.lit(0))
    return (lines.where(F.col("outage") | (on_hand < F.col("quantity")))
            .select("channel", "order_number", "line_no", "item_sk", "quantity",
                    on_hand.alias("on_hand"), "outage", (F.col("quantity") - on_hand).alias("short")))


def order_price_differences(pending_lines: DataFrame, price_list: DataFrame,
                            customer_prices: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Lines with no applicable price, or off it by more than the tolerance."""
    key = ["channel", "order_number", "line_no"]
    # Two lines of an order may share a number.
    priced = applicable_price(pending_lines, price_list, customer_prices, [*key, "item_sk", "customer_sk"])
    off = F.col("applicable_price").isNull() | (
        F.abs(F.col("unit_price") - F.col("applicable_price")) > F.lit(tolerance))
    return priced.where(off).select(*key, "item_sk", "unit_price",
                                    F.col("applicable_price").alias("list_price"))


def order_overdue_invoices(pending: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Each pending order's customer's open invoices due before ``as_of``."""
    overdue = invoice_phases(invoices, as_of).where("overdue").select(
        "customer_sk", "invoice_id", "due", "open_amount")
    return pending.select("channel", "order_number", "customer_sk").join(overdue, "customer_sk")


def release_order(orders: DataFrame, lines: DataFrame, inventory: DataFrame, price_list: DataFrame,
                  customer_prices: DataFrame, invoices: DataFrame, outages: DataFrame,
                  as_of: dt.date = AS_OF, tolerance: float = 0.01,
                  confirmation_threshold: float = 50_000) -> DataFrame:
    """Overlapping routes for each pending order: ``hold_sales`` (shortfall
    or price difference), ``hold_ar`` (overdue invoices), and when clean
    ``release_confirmed`` above the threshold, else ``release``."""
    key = ["channel", "order_number"]
    pending = order_phases(orders, as_of).where("pending")
    pending_lines = lines.join(pending.select(*key, "placed_date"), key)
    n_short = order_shortfall(pending_lines, inventory, outages, as_of).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_short"))
    n_price = order_price_differences(pending_lines, price_list, customer_prices, tolerance).groupBy(
        *key).agg(F.count(F.lit(1)).alias("n_price"))
    n_due = order_overdue_invoices(pending, invoices, as_of).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_due"))
    v = (pending.join(n_short, key, "left").join(n_price, key, "left").join(n_due, key, "left")
         .fillna(0, ["n_short", "n_price", "n_due"]))
    clean = (F.col("n_short") == 0) & (F.col("n_price") == 0) & (F.col("n_due") == 0)
    routed = route_overlapping(v, [
        ("hold_sales", (F.col("n_short") > 0) | (F.col("n_price") > 0),
         reason_text("lines without enough stock: ", F.col("n_short"), "; lines at another price: ",
                     F.col("n_price"))),
        ("hold_ar", F.col("n_due") > 0, reason_text("customer has unpaid invoices past their date: ", F.col("n_due"))),
        ("release_confirmed", clean & (F.col("value") > F.lit(confirmation_threshold)),
         reason_text("nothing against it, but large enough to be confirmed by hand")),
        ("release", clean & (F.col("value") <= F.lit(confirmation_threshold)),
         reason_text("nothing against it")),
    ])
    return routed.select("order_number", "channel", "customer_sk", "value", "n_short", "n_price",
                         "n_due", "route", "verdict_reason")


def world_price_list(world: World, as_of: dt.date = AS_OF, template_year: int = 2025) -> DataFrame:
    """The world's list prices, derived once per input from its order lines."""
    return world.memo(("price_list", as_of, template_year), lambda: materialize(
        derive_price_list(world, template_year, as_of, world_order_lines(world, as_of))))


def invoices_for_orders_placed(orders: DataFrame, invoices: DataFrame, start: dt.date,
                               end: dt.date) -> DataFrame:
    """Invoices of the orders placed in ``[start, end]``: count and amount.
    The order side is filtered before the join."""
    placed = orders.where(F.col("placed_date").between(F.lit(start), F.lit(end))).select("order_number")
    return (invoices.join(placed, "order_number", "left_semi")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount")))

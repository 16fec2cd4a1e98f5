"""Release decisions on waiting orders, each as of days of its own.

``release.release_order`` decides all orders as of one day. Here every order brings the
days it is decided on, so that orders can be decided as they arrive, or day by day over
a period. Only outages and due dates depend on the day. Stock and prices are looked up
once per line, and the days are told apart after everything has been joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.snapshot import latest_snapshot
from tillroll.plans import ledger
from tillroll.plans.desk import Desk
from tillroll.plans.release import AS_OF, applicable_price
from tillroll.session import source_dir

PARAMETERS = {"price_tolerance": 0.01, "confirmation_threshold": 50_000}
HISTORY_DAYS = 15
HISTORY = "release_history"


def waiting(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("state").isin("placed", "held"))


def covers(outages: Column, day: Column) -> Column:
    """Whether one of the periods includes the day."""
    return F.exists(F.coalesce(outages, F.array()), lambda x: (x["from_date"] <= day) & (x["to_date"] >= day))


def checked_lines(desk: Desk, orders: DataFrame) -> DataFrame:
    """The lines of ``orders``, exact repeats once, with stock, price and outages.

    ``on_hand`` is the lowest latest reading of the line's item and warehouse, 0 without
    one; ``outages`` lists all periods in which the warehouse can't ship. ``short`` and
    ``off_price`` tell what is wrong with the line on any day.
    """
    lines = desk.table("sales_line", "sl_").distinct().join(orders.select("order_number", "channel", "placed_date"), "order_number")
    pair = ["item_sk", "warehouse_sk"]
    inventory = desk.world["inventory"].withColumnsRenamed({"inv_item_sk": "item_sk", "inv_warehouse_sk": "warehouse_sk"})
    stock = (latest_snapshot(inventory.join(lines.select(*pair).distinct(), pair, "left_semi"), "inv_date", pair)
             .groupBy(*pair).agg(F.min(F.coalesce("inv_quantity_on_hand", F.lit(0))).alias("on_hand")))
    # One row per warehouse, and warehouses are few.
    outages = F.broadcast(desk.outages().groupBy("warehouse_sk").agg(F.collect_set(F.struct("from_date", "to_date")).alias("outages")))
    priced = applicable_price(lines, desk.terms("list_price"), desk.terms("customer_price"),
                              ["order_number", "line_no", "item_sk", "customer_sk"])
    off = F.abs(F.col("unit_price") - F.col("applicable_price")) > PARAMETERS["price_tolerance"]
    return (priced.join(stock, pair, "left").fillna(0, ["on_hand"]).join(outages, "warehouse_sk", "left")
            .withColumn("short", F.col("on_hand") < F.col("quantity"))
            .withColumn("off_price", F.col("applicable_price").isNull() | off))


def release_routes(desk: Desk, orders: DataFrame, days: Column) -> DataFrame:
    """``order_number``, ``as_of`` and ``route`` of each order on each of its ``days``, an array of dates.

    An order on which several routes hold has a row for each. ``orders`` has unique order numbers.
    """
    lines = checked_lines(desk, orders).groupBy("order_number").agg(
        F.bool_or(F.col("short") | F.col("off_price")).alias("wrong"),
        F.array_distinct(F.flatten(F.collect_list("outages"))).alias("outages"))
    debts = desk.invoices().where("status = 'open'").groupBy("customer_sk").agg(F.min("due").alias("first_due"))
    days_ = (orders.select("order_number", "customer_sk", "value", days.alias("days"))
             .join(lines, "order_number", "left").join(debts, "customer_sk", "left")
             .withColumn("as_of", F.explode("days")))
    sales = F.coalesce("wrong", F.lit(False)) | covers(F.col("outages"), F.col("as_of"))
    debt = F.coalesce(F.col("first_due") < F.col("as_of"), F.lit(False))
    large = F.col("value") > PARAMETERS["confirmation_threshold"]
    routes = F.array(F.when(sales, "hold_sales"), F.when(debt, "hold_ar"),
                     F.when(~sales & ~debt, F.when(large, "release_confirmed").otherwise("release")))
    return days_.select("order_number", "as_of", F.explode(F.array_compact(routes)).alias("route"))


def hold_evidence(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What holds the waiting orders on ``as_of``, one row per order and finding.

    ``outage`` and ``stock`` give a line's quantity and what is in stock, ``price`` the
    applicable and the actual price, ``invoice`` the amount and the paid part of an invoice of
    the same customer that was due before the day.
    """
    desk = Desk(spark, folder)
    orders, day = waiting(desk.orders()), F.lit(as_of)
    money = lambda c: F.col(c).cast("decimal(12,2)")

    def finding(name: str, found: Column, expected: str, actual: str) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("finding"), F.col("line_no").cast("long").alias("ref"),
                                      money(expected).alias("expected"), money(actual).alias("actual")))

    lines = checked_lines(desk, orders).select("order_number", F.inline(F.array_compact(F.array(
        finding("outage", covers(F.col("outages"), day), "quantity", "on_hand"), finding("stock", F.col("short"), "quantity", "on_hand"),
        finding("price", F.col("off_price"), "applicable_price", "unit_price")))))
    late = desk.invoices().where((F.col("status") == "open") & (F.col("due") < day))
    invoices = (orders.select("order_number", "customer_sk").join(late.drop("order_number"), "customer_sk")
                .select("order_number", F.lit("invoice").alias("finding"), F.col("invoice_id").alias("ref"),
                        money("amount").alias("expected"), money("paid").alias("actual")))
    return lines.unionByName(invoices)


def release_history(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = HISTORY_DAYS,
                    ledger_path: str | None = None) -> DataFrame:
    """How the decision on each waiting order changed over the last ``days`` days.

    Decides every waiting order as of each day since it was placed, keeps each day's
    verdicts as a run of the ledger (a repeated day takes the place of its first run), and reads
    them back. Returns a row per order and longest row of days with the same routes.
    """
    desk, path = Desk(spark, folder), ledger_path or f"{source_dir(spark, HISTORY, folder)}/ledger"
    first, last = F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)
    orders = waiting(desk.orders()).where(F.col("placed_date") <= last)
    verdicts = release_routes(desk, orders, F.sequence(F.greatest("placed_date", first), last))
    ledger.append_runs(verdicts, path, HISTORY, F.concat(F.lit("day-"), F.col("as_of").cast("string")), ["order_number"], PARAMETERS)

    daily = (ledger.read_verdicts(spark, path, HISTORY, "order_number long").where(F.col("as_of").between(first, last))
             .groupBy("order_number", "as_of").agg(F.array_sort(F.collect_set("route")).alias("routes")))
    by_day = Window.partitionBy("order_number").orderBy("as_of")
    before = F.lag("routes").over(by_day)
    starts = (daily.withColumn("previous_routes", before).withColumn("last_day", F.max("as_of").over(Window.partitionBy("order_number")))
              .where(F.col("previous_routes").isNull() | (F.col("previous_routes") != F.col("routes"))))
    return starts.select("order_number", F.col("as_of").alias("from_date"),
                         F.coalesce(F.date_sub(F.lead("as_of").over(by_day), 1), "last_day").alias("to_date"), "routes", "previous_routes")

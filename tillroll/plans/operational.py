"""Operational tables derived from the sales facts: orders, order lines,
list prices and each customer's home warehouse.

Web and marketplace order numbers overlap on purpose, so web orders are
renumbered (+20,000,000) and every order-level step keys on the channel too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.hashing import stable_hash
from tillroll.functions.money import cents
from tillroll.operators.channels import channel_sales
from tillroll.operators.ids import ordered_ids, position_in_group
from tillroll.operators.snapshot import modal_value
from tillroll.session import materialize
from tillroll.sources.world import World

WEB_ORDER_OFFSET = 20_000_000
ORDER_KEY = ["channel", "order_number"]


def order_sales_lines(world: World) -> DataFrame:
    """Web and marketplace lines under their order numbers, with a
    ``complete`` flag: quantity > 0 and both price and warehouse known."""
    lines = channel_sales(world, ["web", "marketplace"],
                          ["line_ref", "item_sk", "sold_date", "customer_sk", "warehouse_sk",
                           "quantity", "ext_sales_price"])
    number = F.when(F.col("channel") == "web", F.col("line_ref") + WEB_ORDER_OFFSET).otherwise(
        F.col("line_ref"))
    complete = (F.coalesce(F.col("quantity") > 0, F.lit(False))
                & F.col("ext_sales_price").isNotNull() & F.col("warehouse_sk").isNotNull())
    return lines.select("channel", number.alias("order_number"), "item_sk", "sold_date",
                        "customer_sk", "warehouse_sk", "quantity", "ext_sales_price",
                        complete.alias("complete"))


def _order_headers(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Kept orders with customer, warehouse, placement date and value.

    One pass: every line is emitted twice, tagged as a customer vote and (if
    complete) a warehouse vote, and summed per (order, tag, value) with a
    map-side partial aggregate, so a hot order folds into a few rows per
    task. A second aggregate per order takes both modes (ties to the lower
    key) and the order totals together: one scan, two shuffles.
    """
    votes = lines.select(
        *ORDER_KEY, "sold_date", "ext_sales_price", "complete",
        F.explode(F.array(
            F.struct(F.lit("c").alias("kind"), F.col("customer_sk").cast("bigint").alias("value")),
            F.struct(F.lit("w").alias("kind"),
                     F.when(F.col("complete"), F.col("warehouse_sk")).cast("bigint").alias("value")),
        )).alias("vote"))
    counted = votes.groupBy(*ORDER_KEY, F.col("vote.kind").alias("kind"), F.col("vote.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.min("sold_date").alias("first_date"),
        F.sum(F.when(F.col("complete"), F.col("ext_sales_price"))).alias("value_sum"),
        F.bool_or("complete").alias("has_complete"))
    is_c, is_w = F.col("kind") == "c", F.col("kind") == "w"
    known = F.col("value").isNotNull()

    def best(tag) -> F.Column:
        return F.max(F.when(tag & known, F.struct(F.col("n"), (-F.col("value")).alias("neg"))))

    headers = counted.groupBy(*ORDER_KEY).agg(
        F.bool_or(is_c & F.col("has_complete")).alias("has_complete"),
        F.min(F.when(is_c, F.col("first_date"))).alias("placed_date"),
        F.sum(F.when(is_c, F.col("value_sum"))).cast("decimal(17,2)").alias("value"),
        best(is_c).alias("_c"), best(is_w).alias("_w"))
    headers = headers.select(
        *ORDER_KEY, (-F.col("_c.neg")).alias("customer_sk"),
        (-F.col("_w.neg")).cast("int").alias("warehouse_sk"), "placed_date", "value", "has_complete")
    return (headers.where(F.col("has_complete") & F.col("customer_sk").isNotNull()
                          & (F.col("placed_date") <= F.lit(as_of)))
            .drop("has_complete"))


def derive_orders(world: World, as_of: dt.date = dt.date(2026, 11, 2)) -> DataFrame:
    """Order headers as of a date.

    An order is kept when it has a complete line, a known customer and an
    earliest date on or before ``as_of``. Orders older than ten days are
    delivered 3 to 7 days after placement, the day picked by a stable hash.
    """
    headers = _order_headers(order_sales_lines(world), as_of)
    delay = 3 + stable_hash(F.lit("delivery"), F.col("order_number")) % 5
    delivered = F.when(F.col("placed_date") < F.lit(as_of - dt.timedelta(days=10)),
                       F.date_add("placed_date", delay.cast("int")))
    return headers.select("order_number", "channel", "customer_sk", "warehouse_sk",
                          "placed_date", "value", delivered.alias("delivered_date"))


def derive_order_lines(world: World, as_of: dt.date = dt.date(2026, 11, 2)) -> DataFrame:
    """Complete lines of kept orders, numbered per order by item, with unit
    price (rounded to cents), the order's customer and, for an undated line,
    the order's date."""
    lines = order_sales_lines(world)
    return lines_of_orders(lines, _order_headers(lines, as_of))


def lines_of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Complete ``lines`` (from ``order_sales_lines``) of the kept
    ``orders``, numbered per order, with unit price, the order's customer
    and, for an undated line, the order's date."""
    headers = orders.select(*ORDER_KEY, F.col("customer_sk").alias("_customer"), "placed_date")
    kept = lines.where("complete").join(headers, ORDER_KEY)
    # Lines are numbered in (channel, order, item) order, so each order's lines
    # are contiguous and a line's number is its position in that run; no
    # order, however large, is numbered in one task.
    ranked = ordered_ids(kept, [*ORDER_KEY, "item_sk"], "_id")
    numbered = position_in_group(ranked, ORDER_KEY, "_id", "line_no")
    return numbered.select(
        "order_number", "line_no", "item_sk", "quantity",
        "ext_sales_price",
        cents(F.col("ext_sales_price") / F.col("quantity")).alias("unit_price"),
        "warehouse_sk", F.coalesce("sold_date", "placed_date").alias("sold_date"),
        F.col("_customer").alias("customer_sk"), "channel")


# Order-level building blocks in plain SQL: lines with the complete flag,
# each order's modal customer and its placement date.
ORDER_CTES_SQL = """
WITH l AS (
  SELECT 'web' AS channel, ws_order_number + 20000000 AS order_number, ws_item_sk AS item_sk,
         ws_sold_date AS sold_date, ws_bill_customer_sk AS customer_sk,
         ws_warehouse_sk AS warehouse_sk, ws_quantity AS quantity, ws_ext_sales_price AS price
    FROM web_sales
  UNION ALL
  SELECT 'marketplace', cs_order_number, cs_item_sk, cs_sold_date, cs_bill_customer_sk,
         cs_warehouse_sk, cs_quantity, cs_ext_sales_price FROM catalog_sales),
c AS (SELECT *, COALESCE(quantity > 0, false) AND price IS NOT NULL AND warehouse_sk IS NOT NULL
                  AS complete FROM l),
cust AS (SELECT channel, order_number, customer_sk FROM (
           SELECT channel, order_number, customer_sk,
                  row_number() OVER (PARTITION BY channel, order_number
                                     ORDER BY COUNT(*) DESC, customer_sk) AS rn
             FROM c WHERE customer_sk IS NOT NULL GROUP BY 1, 2, 3) t WHERE rn = 1),
h AS (SELECT c.channel, c.order_number, min(sold_date) AS placed_date
        FROM c GROUP BY 1, 2 HAVING bool_or(complete) AND min(sold_date) <= DATE '2026-11-02')
"""

DERIVE_ORDER_LINES_SQL = ORDER_CTES_SQL + """
SELECT c.order_number, CAST(row_number() OVER (PARTITION BY c.channel, c.order_number
                                                ORDER BY c.item_sk) AS INTEGER) AS line_no,
       c.item_sk, c.quantity, c.price AS ext_sales_price,
       CAST(CAST(sign(c.price) * ((2 * abs(CAST(c.price * 100 AS BIGINT)) + c.quantity)
                                  // (2 * c.quantity)) AS DECIMAL(18, 0)) / 100 AS DECIMAL(12, 2))
         AS unit_price, c.warehouse_sk,
       COALESCE(c.sold_date, h.placed_date) AS sold_date, cust.customer_sk, c.channel
  FROM c JOIN h USING (channel, order_number) JOIN cust USING (channel, order_number)
 WHERE c.complete
"""

ORDER_HEADERS_SQL = ORDER_CTES_SQL + """
SELECT h.channel, h.order_number, cust.customer_sk, h.placed_date
  FROM h JOIN cust USING (channel, order_number)
"""


def derive_price_list(world: World, template_year: int = 2025,
                      as_of: dt.date = dt.date(2026, 11, 2), lines: DataFrame | None = None) -> DataFrame:
    """List price per (item, channel): the lower median of positive unit
    prices of the template year (all dates when that year has none), plus
    the prior year closed at 97 percent.

    The median comes from a price histogram per pair, so a pair with many
    lines costs one row per distinct price, never a sort of all its lines.
    """
    lines = (lines if lines is not None else derive_order_lines(world, as_of)).where(F.col("unit_price") > 0)
    in_year = F.year("sold_date") == template_year
    hist = lines.groupBy("item_sk", "channel", "unit_price").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(in_year).alias("n_year"))
    pair = Window.partitionBy("item_sk", "channel")
    upto = pair.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "item_sk", "channel", "unit_price",
        F.sum("n_all").over(upto).alias("cum_all"), F.sum("n_year").over(upto).alias("cum_year"),
        F.sum("n_all").over(pair).alias("tot_all"), F.sum("n_year").over(pair).alias("tot_year"))
    median_rank_all = F.ceil(F.col("tot_all") / 2)
    median_rank_year = F.ceil(F.col("tot_year") / 2)
    medians = ranked.groupBy("item_sk", "channel").agg(
        F.min(F.when(F.col("cum_all") >= median_rank_all, F.col("unit_price"))).alias("_all"),
        F.min(F.when((F.col("tot_year") > 0) & (F.col("cum_year") >= median_rank_year),
                     F.col("unit_price"))).alias("_year"))
    price = F.coalesce("_year", "_all").cast("decimal(12,2)")
    current = F.struct(F.lit(dt.date(template_year, 1, 1)).alias("valid_from"),
                       price.alias("price"), F.lit(None).cast("date").alias("valid_to"))
    prior = F.struct(F.lit(dt.date(template_year - 1, 1, 1)).alias("valid_from"),
                     cents(price * F.lit(0.97).cast("decimal(3,2)")).alias("price"),
                     F.lit(dt.date(template_year - 1, 12, 31)).alias("valid_to"))
    return (medians.select("item_sk", "channel", F.explode(F.array(current, prior)).alias("p"))
            .select("item_sk", "channel", "p.valid_from", "p.price", "p.valid_to"))


DERIVE_PRICE_LIST_SQL = f"""
WITH ol AS ({DERIVE_ORDER_LINES_SQL}),
p AS (SELECT item_sk, channel,
             quantile_disc(unit_price, 0.5) FILTER (WHERE year(sold_date) = 2025) AS py,
             quantile_disc(unit_price, 0.5) AS pa
        FROM ol WHERE unit_price > 0 GROUP BY 1, 2),
m AS (SELECT item_sk, channel, CAST(COALESCE(py, pa) AS DECIMAL(12, 2)) AS price FROM p)
SELECT item_sk, channel, DATE '2025-01-01' AS valid_from, price, CAST(NULL AS DATE) AS valid_to FROM m
UNION ALL
SELECT item_sk, channel, DATE '2024-01-01', CAST(ROUND(price * 0.97, 2) AS DECIMAL(12, 2)),
       DATE '2024-12-31' FROM m
"""


def customer_center(world: World) -> DataFrame:
    """Each customer's home warehouse: the most frequent warehouse of the
    web and marketplace lines billed to them (ties to the lower key), with
    the number of such lines; NULL and 0 when they have none."""
    lines = channel_sales(world, ["web", "marketplace"], ["customer_sk", "warehouse_sk"]).where(
        F.col("customer_sk").isNotNull())
    centers = modal_value(lines, ["customer_sk"], "warehouse_sk", "center_sk", "lines")
    customers = world["customers"].select(F.col("c_customer_sk").alias("customer_sk"))
    return customers.join(centers, "customer_sk", "left").select(
        "customer_sk", "center_sk", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


CUSTOMER_CENTER_SQL = """
WITH l AS (SELECT ws_bill_customer_sk AS customer_sk, ws_warehouse_sk AS wh FROM web_sales
           UNION ALL SELECT cs_bill_customer_sk, cs_warehouse_sk FROM catalog_sales),
n AS (SELECT customer_sk, wh, COUNT(*) AS k FROM l
       WHERE customer_sk IS NOT NULL AND wh IS NOT NULL GROUP BY 1, 2),
best AS (SELECT customer_sk, wh, SUM(k) OVER (PARTITION BY customer_sk) AS total,
                row_number() OVER (PARTITION BY customer_sk ORDER BY k DESC, wh) AS rn FROM n)
SELECT c.c_customer_sk AS customer_sk, b.wh AS center_sk, COALESCE(b.total, 0) AS lines
  FROM customers c LEFT JOIN best b ON b.customer_sk = c.c_customer_sk AND b.rn = 1
"""


def world_orders(world: World, as_of: dt.date = dt.date(2026, 11, 2)) -> DataFrame:
    """``derive_orders`` computed once per world into the shared checkpoint folder."""
    return world.memo(("orders", as_of), lambda: materialize(derive_orders(world, as_of)))


def world_order_lines(world: World, as_of: dt.date = dt.date(2026, 11, 2)) -> DataFrame:
    """``derive_order_lines`` computed once per world, from the materialized
    orders rather than deriving the order headers a second time."""
    return world.memo(("order_lines", as_of), lambda: materialize(
        lines_of_orders(order_sales_lines(world), world_orders(world, as_of))))

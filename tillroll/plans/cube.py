"""The sales cube, hierarchy rollups and business measures.

Measures: revenue (sum), quantity (sum), order count (distinct, recomputed
at every level since it does not add up), line count, and stock on hand,
which sums over items and warehouses but takes the latest reading over time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent
from tillroll.functions.text import equals_ignoring_case, strip_blanks
from tillroll.operators.channels import (CHANNEL_LIST_SQL, CHANNEL_SALES_SQL, channel_list, channel_returns,
                                         channel_sales)
from tillroll.operators.periods import in_years, period_bounds, text_match
from tillroll.operators.scope import row_scope
from tillroll.operators.snapshot import latest_snapshot
from tillroll.sources.world import World


def _item_attributes(world: World, *names: str) -> DataFrame:
    cols = {"category": "i_category", "class": "i_class", "brand": "i_brand",
            "manufacturer": "i_manufact"}
    return world["item"].select(F.col("i_item_sk").alias("item_sk"),
                                *[strip_blanks(cols[n]).alias(n) for n in names])


def sales_cube(world: World) -> DataFrame:
    """Revenue, units, orders and lines per channel, year, quarter and category."""
    lines = (channel_sales(world, "all", ["line_ref", "item_sk", "sold_date", "quantity",
                                          "ext_sales_price"])
             .where(F.col("sold_date").isNotNull()))
    joined = lines.join(_item_attributes(world, "category"), "item_sk")
    return joined.groupBy("channel", F.year("sold_date").alias("year"),
                          F.quarter("sold_date").alias("quarter"), "category").agg(
        F.sum("ext_sales_price").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("line_ref").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"))


SALES_CUBE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, CAST(year(sold_date) AS INTEGER) AS year, CAST(quarter(sold_date) AS INTEGER) AS quarter,
       trim(i.i_category) AS category, SUM(ext_sales_price) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS quantity, COUNT(DISTINCT line_ref) AS order_count,
       COUNT(*) AS line_count
  FROM sales JOIN item i ON sales.item_sk = i.i_item_sk
 WHERE sold_date IS NOT NULL
 GROUP BY 1, 2, 3, 4
"""

PRODUCT_LEVELS = ("category", "class", "brand", "manufacturer", "item_sk")


def _rollup_levels(df: DataFrame, levels: Sequence[str], aggs, keep_total: bool) -> DataFrame:
    """``rollup`` over the path with ``level`` = how many path columns are set."""
    n = len(levels)
    out = df.rollup(*levels).agg(*aggs, F.grouping_id().alias("_gid"))
    out = out.withColumn("level", (F.lit(n) - F.bit_count("_gid")).cast("int")).drop("_gid")
    if not keep_total:
        out = out.where(F.col("level") > 0)
    return out


def product_hierarchy_rollup(world: World, year: int = 2025) -> DataFrame:
    """Revenue at every level of category > class > brand > manufacturer > item.

    Groups use the whole path, since a class need not belong to one
    category. Lines are summed per item before the item join.
    """
    by_item = (channel_sales(world, "all", ["item_sk", "sold_date", "ext_sales_price"])
               .where(in_years("sold_date", year))
               .groupBy("item_sk").agg(F.sum("ext_sales_price").alias("revenue")))
    joined = by_item.join(_item_attributes(world, "category", "class", "brand", "manufacturer"),
                          "item_sk")
    out = _rollup_levels(joined, PRODUCT_LEVELS,
                         [F.sum("revenue").cast("decimal(17,2)").alias("revenue")], True)
    return out.select("level", *PRODUCT_LEVELS, "revenue")


PRODUCT_HIERARCHY_ROLLUP_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
j AS (SELECT trim(i.i_category) AS category, trim(i.i_class) AS class, trim(i.i_brand) AS brand,
             trim(i.i_manufact) AS manufacturer, sales.item_sk, ext_sales_price
        FROM sales JOIN item i ON sales.item_sk = i.i_item_sk
       WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT CAST(5 - bit_count(CAST(GROUPING(category, class, brand, manufacturer, item_sk) AS INTEGER))
            AS INTEGER) AS level,
       category, class, brand, manufacturer, item_sk, SUM(ext_sales_price) AS revenue
  FROM j GROUP BY ROLLUP (category, class, brand, manufacturer, item_sk)
"""

CALENDAR_LEVELS = ("year", "quarter", "month", "day")


def calendar_rollup(world: World) -> DataFrame:
    """Revenue and lines at year, quarter, month and day levels, all channels.

    Lines are first summed per day, so the rollup works on one row per day.
    """
    daily = (channel_sales(world, "all", ["sold_date", "ext_sales_price"])
             .where(F.col("sold_date").isNotNull())
             .groupBy(F.col("sold_date").alias("day"))
             .agg(F.sum("ext_sales_price").alias("_rev"), F.count(F.lit(1)).alias("_lines")))
    dated = daily.select(F.year("day").alias("year"), F.quarter("day").alias("quarter"),
                         F.month("day").alias("month"), "day", "_rev", "_lines")
    out = _rollup_levels(dated, CALENDAR_LEVELS,
                         [F.sum("_rev").cast("decimal(17,2)").alias("revenue"),
                          F.sum("_lines").cast("bigint").alias("lines")], False)
    return out.select("level", *CALENDAR_LEVELS, "revenue", "lines")


CALENDAR_ROLLUP_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
d AS (SELECT CAST(year(sold_date) AS INTEGER) AS year, CAST(quarter(sold_date) AS INTEGER) AS quarter,
             CAST(month(sold_date) AS INTEGER) AS month, sold_date AS day, ext_sales_price
        FROM sales WHERE sold_date IS NOT NULL),
r AS (SELECT CAST(4 - bit_count(CAST(GROUPING(year, quarter, month, day) AS INTEGER)) AS INTEGER) AS level,
             year, quarter, month, day, SUM(ext_sales_price) AS revenue, COUNT(*) AS lines
        FROM d GROUP BY ROLLUP (year, quarter, month, day))
SELECT * FROM r WHERE level > 0
"""


def on_hand_semi_additive(world: World, year: int = 2025) -> DataFrame:
    """Stock per warehouse and month: summed over items, latest non-NULL
    reading of each (item, warehouse) within the month; tied rows all count."""
    readings = (world["inventory"]
                .where(in_years("inv_date", year) & F.col("inv_quantity_on_hand").isNotNull())
                .select("inv_item_sk", F.col("inv_warehouse_sk").alias("warehouse_sk"),
                        F.trunc("inv_date", "month").alias("month"), "inv_date",
                        "inv_quantity_on_hand"))
    latest = latest_snapshot(readings, "inv_date", ["inv_item_sk", "warehouse_sk", "month"])
    return (latest.groupBy("warehouse_sk", "month")
            .agg(F.sum("inv_quantity_on_hand").cast("bigint").alias("on_hand")))


ON_HAND_SEMI_ADDITIVE_SQL = """
WITH r AS (SELECT inv_item_sk, inv_warehouse_sk AS warehouse_sk,
                  CAST(date_trunc('month', inv_date) AS DATE) AS month, inv_date, inv_quantity_on_hand
             FROM inventory
            WHERE inv_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
              AND inv_quantity_on_hand IS NOT NULL),
m AS (SELECT *, max(inv_date) OVER (PARTITION BY inv_item_sk, warehouse_sk, month) AS latest FROM r)
SELECT warehouse_sk, month, CAST(SUM(inv_quantity_on_hand) AS BIGINT) AS on_hand
  FROM m WHERE inv_date = latest GROUP BY 1, 2
"""


def average_order_value(world: World, channel: str = "marketplace", year: int = 2025) -> DataFrame:
    """Revenue divided by distinct orders, rounded to cents; one row."""
    lines = (channel_sales(world, channel, ["line_ref", "sold_date", "ext_sales_price"])
             .where(in_years("sold_date", year)))
    sums = lines.agg(F.sum("ext_sales_price").alias("revenue"),
                     F.count_distinct("line_ref").alias("orders"))
    aov = F.when(F.col("orders") > 0,
                 F.round(F.try_divide(F.col("revenue"), F.col("orders")), 2)).cast("decimal(17,2)")
    return sums.select("revenue", "orders", aov.alias("average_order_value"))


AVERAGE_ORDER_VALUE_SQL = """
WITH s AS (SELECT SUM(cs_ext_sales_price) AS revenue, COUNT(DISTINCT cs_order_number) AS orders
             FROM catalog_sales WHERE cs_sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
c AS (SELECT revenue, orders, CAST(revenue * 100 AS HUGEINT) AS cents FROM s)
SELECT revenue, orders,
       CASE WHEN orders > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders))
                                      AS DECIMAL(17, 0)) / 100 END AS average_order_value
  FROM c
"""


def channel_share(world: World, year: int = 2025) -> DataFrame:
    """Each channel's share of all-channel revenue in a year; three rows."""
    sums = (channel_sales(world, "all", ["sold_date", "ext_sales_price"])
            .where(in_years("sold_date", year))
            .groupBy("channel").agg(F.sum("ext_sales_price").alias("revenue")))
    spark = world["warehouse"].sparkSession
    per_channel = F.broadcast(channel_list(spark)).join(sums, "channel", "left")
    total = F.sum("revenue").over(Window.partitionBy())
    return per_channel.select("channel", "revenue", percent("revenue", total).alias("share_pct"))


CHANNEL_SHARE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
s AS (SELECT channel, SUM(ext_sales_price) AS revenue FROM sales
       WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1),
c AS (SELECT l.channel, s.revenue FROM ({CHANNEL_LIST_SQL}) l LEFT JOIN s USING (channel))
SELECT channel, revenue,
       CAST(revenue AS DOUBLE) * 100 / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0) AS share_pct
  FROM c
"""


def avg_customer_revenue(world: World, year: int = 2025) -> DataFrame:
    """Average per-customer revenue (all channels) per trimmed buy-potential band."""
    per_customer = (channel_sales(world, "all", ["sold_date", "customer_sk", "ext_sales_price"])
                    .where(in_years("sold_date", year) & F.col("customer_sk").isNotNull())
                    .groupBy("customer_sk").agg(F.sum("ext_sales_price").alias("revenue")))
    customers = world["customers"].select(F.col("c_customer_sk").alias("customer_sk"),
                                          strip_blanks("c_buy_potential").alias("buy_potential"))
    return (per_customer.join(customers, "customer_sk")
            .groupBy("buy_potential")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(F.col("revenue").cast("double")).alias("avg_revenue")))


AVG_CUSTOMER_REVENUE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
r AS (SELECT customer_sk, SUM(ext_sales_price) AS revenue FROM sales
       WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND customer_sk IS NOT NULL
       GROUP BY 1)
SELECT trim(c.c_buy_potential) AS buy_potential, COUNT(*) AS customers,
       AVG(CAST(r.revenue AS DOUBLE)) AS avg_revenue
  FROM r JOIN customers c ON r.customer_sk = c.c_customer_sk
 GROUP BY 1
"""


def late_reason_share(world: World, reason: str = "Arrived too late",
                      start: dt.date = dt.date(2025, 7, 1),
                      end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Per warehouse, the share of marketplace return lines citing one reason."""
    flagged = (world.dimension("reason")
               .select(F.col("r_reason_sk").cast("int").alias("cr_reason_sk"),
                       equals_ignoring_case("r_reason_desc", reason).alias("_hit")))
    rows = (world["catalog_returns"]
            .where(F.col("cr_returned_date").between(F.lit(start), F.lit(end))
                   & F.col("cr_warehouse_sk").isNotNull())
            .select("cr_warehouse_sk", "cr_reason_sk")
            .join(flagged, "cr_reason_sk", "left"))
    out = rows.groupBy(F.col("cr_warehouse_sk").alias("warehouse_sk")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).alias("reason_lines"))
    return (out.withColumn("share", F.col("reason_lines") / F.col("lines"))
            .orderBy(F.col("share").desc(), "warehouse_sk"))


LATE_REASON_SHARE_SQL = """
SELECT cr_warehouse_sk AS warehouse_sk, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE lower(trim(r.r_reason_desc)) = 'arrived too late') AS reason_lines,
       CAST(COUNT(*) FILTER (WHERE lower(trim(r.r_reason_desc)) = 'arrived too late') AS DOUBLE)
         / COUNT(*) AS share
  FROM catalog_returns LEFT JOIN reason r ON cr_reason_sk = r.r_reason_sk
 WHERE cr_returned_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
   AND cr_warehouse_sk IS NOT NULL
 GROUP BY 1 ORDER BY share DESC, warehouse_sk
"""


def revenue_vs_baseline(world: World, months: Sequence[int] = (11, 12), year: int = 2025,
                        base_years: Sequence[int] = (2022, 2023, 2024)) -> DataFrame:
    """A seasonal window's revenue per channel against the mean of the same
    window in earlier years (a base year without lines counts as 0)."""
    years = [year, *base_years]
    lines = channel_sales(world, "all", ["sold_date", "ext_sales_price"])
    in_window = F.lit(False)
    for y in years:
        in_window = in_window | in_years("sold_date", y)
    lines = lines.where(in_window & F.month("sold_date").isin(list(months)))
    yr = F.year("sold_date")
    sums = lines.groupBy("channel").agg(
        F.sum(F.when(yr == year, F.col("ext_sales_price"))).alias("revenue"),
        *[F.coalesce(F.sum(F.when(yr == b, F.col("ext_sales_price"))), F.lit(0)).alias(f"_b{i}")
          for i, b in enumerate(base_years)])
    baseline = sum((F.col(f"_b{i}").cast("double") for i in range(len(base_years))),
                   F.lit(0.0)) / len(base_years)
    spark = world["warehouse"].sparkSession
    out = F.broadcast(channel_list(spark)).join(sums, "channel", "left")
    out = out.select("channel", "revenue",
                     F.coalesce(baseline, F.lit(0.0)).alias("baseline"))
    pct = F.when(F.col("baseline") != 0,
                 (F.col("revenue").cast("double") / F.col("baseline") - 1) * 100)
    return out.withColumn("pct_vs_baseline", pct)


REVENUE_VS_BASELINE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
w AS (SELECT channel, year(sold_date) AS y, SUM(ext_sales_price) AS rev FROM sales
       WHERE month(sold_date) IN (11, 12) AND year(sold_date) IN (2022, 2023, 2024, 2025)
       GROUP BY 1, 2),
c AS (SELECT l.channel,
             (SELECT rev FROM w WHERE w.channel = l.channel AND y = 2025) AS revenue,
             (COALESCE((SELECT CAST(rev AS DOUBLE) FROM w WHERE w.channel = l.channel AND y = 2022), 0)
              + COALESCE((SELECT CAST(rev AS DOUBLE) FROM w WHERE w.channel = l.channel AND y = 2023), 0)
              + COALESCE((SELECT CAST(rev AS DOUBLE) FROM w WHERE w.channel = l.channel AND y = 2024), 0))
               / 3 AS baseline
        FROM ({CHANNEL_LIST_SQL}) l)
SELECT channel, revenue, baseline,
       CASE WHEN baseline <> 0 THEN (CAST(revenue AS DOUBLE) / baseline - 1) * 100 END AS pct_vs_baseline
  FROM c
"""


def period_revenue_by_warehouse(world: World, period: str = "last_month",
                                ref_date: dt.date = dt.date(2026, 11, 2)) -> DataFrame:
    """Web and marketplace revenue per warehouse name for a named period."""
    start, end = period_bounds(period, ref_date)
    sums = (channel_sales(world, ["web", "marketplace"],
                          ["sold_date", "warehouse_sk", "ext_sales_price"])
            .where((F.col("sold_date") >= F.lit(start)) & (F.col("sold_date") < F.lit(end)))
            .groupBy("warehouse_sk").agg(F.sum("ext_sales_price").alias("revenue")))
    wh = world.dimension("warehouse").select(
        F.col("w_warehouse_sk").cast("int").alias("warehouse_sk"),
        strip_blanks("w_warehouse_name").alias("warehouse_name"))
    return sums.join(wh, "warehouse_sk").groupBy("warehouse_name").agg(
        F.sum("revenue").cast("decimal(17,2)").alias("revenue"))


PERIOD_REVENUE_BY_WAREHOUSE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT trim(w.w_warehouse_name) AS warehouse_name, SUM(ext_sales_price) AS revenue
  FROM sales JOIN warehouse w ON sales.warehouse_sk = w.w_warehouse_sk
 WHERE channel IN ('web', 'marketplace')
   AND sold_date >= DATE '2026-10-01' AND sold_date < DATE '2026-11-01'
 GROUP BY 1
"""


def product_filter_revenue(world: World, mode: str = "prefix", term: str = "ka",
                           year: int = 2025) -> DataFrame:
    """Marketplace revenue by category for products whose name starts with
    (or contains) the term, exactly as stored: case-sensitive, untrimmed."""
    items = (world["item"].where(text_match("i_product_name", mode, term))
             .select(F.col("i_item_sk").alias("item_sk"),
                     strip_blanks("i_category").alias("category")))
    by_item = (channel_sales(world, "marketplace", ["item_sk", "sold_date", "ext_sales_price"])
               .where(in_years("sold_date", year))
               .groupBy("item_sk").agg(F.sum("ext_sales_price").alias("revenue")))
    return by_item.join(items, "item_sk").groupBy("category").agg(
        F.sum("revenue").cast("decimal(17,2)").alias("revenue"))


PRODUCT_FILTER_REVENUE_SQL = """
SELECT trim(i.i_category) AS category, SUM(cs_ext_sales_price) AS revenue
  FROM catalog_sales JOIN item i ON cs_item_sk = i.i_item_sk
 WHERE cs_sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
   AND starts_with(i.i_product_name, 'ka')
 GROUP BY 1
"""


def scoped_revenue_by_warehouse(world: World, warehouses: Sequence[int] = (2, 3),
                                year: int = 2025) -> DataFrame:
    """Revenue per channel and warehouse as seen by a caller limited to some
    warehouses: the scope applies to the base tables before aggregation."""
    scoped = row_scope(world, warehouses)
    return (channel_sales(scoped, "all", ["sold_date", "warehouse_sk", "ext_sales_price"])
            .where(in_years("sold_date", year))
            .groupBy("channel", "warehouse_sk")
            .agg(F.sum("ext_sales_price").alias("revenue")))


SCOPED_REVENUE_BY_WAREHOUSE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, warehouse_sk, SUM(ext_sales_price) AS revenue
  FROM sales
 WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
   AND (channel = 'store' OR warehouse_sk IN (2, 3))
 GROUP BY 1, 2
"""


# Conformed attributes a cube can be sliced by, and where each comes from.
ITEM_ATTRIBUTES = {"category": "i_category", "class": "i_class", "brand": "i_brand",
                   "manufacturer": "i_manufact"}
CALENDAR_ATTRIBUTES = ("year", "quarter", "month", "day")
MEASURES = ("revenue", "quantity", "order_count", "line_count", "return_amount", "return_quantity")


def _calendar_attrs(date_col: str):
    return {"year": F.year(date_col), "quarter": F.quarter(date_col), "month": F.month(date_col),
            "day": F.col(date_col)}


def cube_query(world: World, cube: str, measures: Sequence[str], by: Sequence[str],
               where=None) -> DataFrame:
    """Slice the sales or returns cube by conformed attributes.

    ``by`` may name channel, warehouse_sk, year, quarter, month, day and the
    item attributes category, class, brand and manufacturer (trimmed);
    ``measures`` are revenue, quantity, order_count (distinct orders,
    recomputed at every grain because it does not add up), line_count, and
    for returns return_amount and return_quantity. ``where`` filters the
    fact rows before aggregation. Only the item join is added, and only when
    an item attribute is asked for; facts are pre-aggregated per item first
    unless a distinct count needs the lines.
    """
    if cube == "sales":
        facts = channel_sales(world, "all", ["line_ref", "item_sk", "sold_date", "warehouse_sk",
                                             "quantity", "ext_sales_price"])
        date_col = "sold_date"
    elif cube == "returns":
        facts = channel_returns(world, "all", ["line_ref", "item_sk", "returned_date", "warehouse_sk",
                                               "return_quantity", "return_amount"])
        date_col = "returned_date"
    else:
        raise ValueError(f"unknown cube {cube!r}")
    if where is not None:
        facts = facts.where(where)
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures {unknown}")
    cal = _calendar_attrs(date_col)
    if any(b in CALENDAR_ATTRIBUTES for b in by):
        facts = facts.where(F.col(date_col).isNotNull())
    fact_keys = [cal[b].alias(b) if b in cal else F.col(b) for b in by if b not in ITEM_ATTRIBUTES]
    item_keys = [b for b in by if b in ITEM_ATTRIBUTES]
    agg = {"revenue": F.sum("ext_sales_price"), "quantity": F.sum("quantity").cast("bigint"),
           "line_count": F.count(F.lit(1)), "return_amount": F.sum("return_amount"),
           "return_quantity": F.sum("return_quantity").cast("bigint")}
    distinct = "order_count" in measures
    if item_keys and not distinct:
        partial = facts.groupBy("item_sk", *fact_keys).agg(*[agg[m].alias(m) for m in measures])
        items = world["item"].select(F.col("i_item_sk").alias("item_sk"),
                                     *[strip_blanks(ITEM_ATTRIBUTES[k]).alias(k) for k in item_keys])
        rollup = {"revenue": F.sum, "return_amount": F.sum, "quantity": F.sum, "return_quantity": F.sum,
                  "line_count": F.sum}
        return (partial.join(items, "item_sk").groupBy(*by)
                .agg(*[rollup[m](m).cast(partial.schema[m].dataType).alias(m) for m in measures]))
    if item_keys:
        items = world["item"].select(F.col("i_item_sk").alias("item_sk"),
                                     *[strip_blanks(ITEM_ATTRIBUTES[k]).alias(k) for k in item_keys])
        facts = facts.join(items, "item_sk")
    agg["order_count"] = F.count_distinct("channel", "line_ref")
    keys = [cal[b].alias(b) if b in cal else F.col(b) for b in by]
    return facts.groupBy(*keys).agg(*[agg[m].alias(m) for m in measures])


def hierarchy_drill(df: DataFrame, levels: Sequence[str], measures: dict, keep_total: bool = True) -> DataFrame:
    """Totals at every level of a hierarchy path (``rollup``), grouped by the
    whole path above each level, with ``level`` = how many path columns are
    set. ``measures`` maps output names to aggregate columns."""
    return _rollup_levels(df, levels, [c.alias(n) for n, c in measures.items()], keep_total)

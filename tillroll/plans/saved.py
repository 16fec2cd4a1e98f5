"""Saved analytical queries over the three sales channels, returns and stock.

Revenue is the sum of ``ext_sales_price``: NULL prices add nothing and a
group of only NULL prices has NULL revenue. Dimension joins are inner, so a
line with a NULL or unknown key drops out. Facts are aggregated to the join
key before a join with a dimension that grows with the data (item,
customers, addresses): the join then moves one row per key instead of one
row per line, and a hot key is already folded into one partial sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import percent
from tillroll.functions.text import equals_ignoring_case, strip_blanks
from tillroll.operators.channels import (CHANNEL_LIST_SQL, CHANNEL_RETURNS_SQL, CHANNEL_SALES_SQL,
                                         channel_list, channel_returns, channel_sales,
                                         resolve_channels)
from tillroll.operators.periods import in_years
from tillroll.sources.world import World


def revenue_sum(c: str = "ext_sales_price"):
    """Sum of money; NULLs add nothing, an all-NULL group gives NULL."""
    return F.sum(c)


def _channels_frame(world: World, channel: str = "all") -> DataFrame:
    spark = world["warehouse"].sparkSession
    return F.broadcast(channel_list(spark, resolve_channels(channel)))


def channel_revenue_monthly(world: World, channel: str = "all", year_from: int | None = 2020,
                            year_to: int | None = 2026) -> DataFrame:
    """Revenue per channel, year and month over an inclusive year range
    (``None`` leaves that end open)."""
    lines = (channel_sales(world, channel, ["sold_date", "ext_sales_price"])
             .where(in_years("sold_date", year_from, year_to)))
    return (lines.groupBy("channel", F.year("sold_date").alias("year"),
                          F.month("sold_date").alias("month"))
            .agg(revenue_sum().alias("revenue"))
            .orderBy("channel", "year", "month"))


CHANNEL_REVENUE_MONTHLY_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, CAST(year(sold_date) AS INTEGER) AS year, CAST(month(sold_date) AS INTEGER) AS month,
       SUM(ext_sales_price) AS revenue
  FROM sales
 WHERE sold_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
 GROUP BY 1, 2, 3
 ORDER BY 1, 2, 3
"""


def channel_revenue_yoy(world: World, year: int = 2025, prior_year: int = 2024) -> DataFrame:
    """Each channel's revenue in a year and a prior year, with percent change.

    One scan covers both years; the channel list keeps all three rows.
    """
    lines = (channel_sales(world, "all", ["sold_date", "ext_sales_price"])
             .where(in_years("sold_date", year) | in_years("sold_date", prior_year)))
    y = F.year("sold_date")
    sums = lines.groupBy("channel").agg(
        F.sum(F.when(y == year, F.col("ext_sales_price"))).alias("revenue"),
        F.sum(F.when(y == prior_year, F.col("ext_sales_price"))).alias("prior_revenue"))
    out = _channels_frame(world).join(sums, "channel", "left")
    return out.select("channel", "revenue", "prior_revenue",
                      percent(F.col("revenue") - F.col("prior_revenue"),
                              "prior_revenue").alias("pct_change"))


CHANNEL_REVENUE_YOY_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
sums AS (
  SELECT channel,
         SUM(CASE WHEN year(sold_date) = 2025 THEN ext_sales_price END) AS revenue,
         SUM(CASE WHEN year(sold_date) = 2024 THEN ext_sales_price END) AS prior_revenue
    FROM sales GROUP BY channel)
SELECT c.channel, s.revenue, s.prior_revenue,
       CAST(s.revenue - s.prior_revenue AS DOUBLE) * 100 / NULLIF(CAST(s.prior_revenue AS DOUBLE), 0)
         AS pct_change
  FROM ({CHANNEL_LIST_SQL}) c LEFT JOIN sums s USING (channel)
"""


def channel_revenue_monthly_yoy(world: World, channel: str = "all", year: int = 2025,
                                prior_year: int = 2024) -> DataFrame:
    """Month against the same month a year before, worst change first.

    A side with no lines (or only NULL prices) is 0, not NULL.
    """
    lines = (channel_sales(world, channel, ["sold_date", "ext_sales_price"])
             .where(in_years("sold_date", year) | in_years("sold_date", prior_year)))
    y = F.year("sold_date")
    zero = F.lit(0).cast("decimal(17,2)")
    sums = lines.groupBy("channel", F.month("sold_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(y == year, F.col("ext_sales_price"))), zero).alias("revenue"),
        F.coalesce(F.sum(F.when(y == prior_year, F.col("ext_sales_price"))),
                   zero).alias("prior_revenue"))
    delta = (F.col("revenue") - F.col("prior_revenue")).cast("decimal(18,2)")
    return (sums.select("channel", "month", "revenue", "prior_revenue", delta.alias("delta"),
                        percent(delta, "prior_revenue").alias("pct_change"))
            .orderBy(F.col("delta").asc_nulls_last(), "channel", "month"))


CHANNEL_REVENUE_MONTHLY_YOY_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
sums AS (
  SELECT channel, CAST(month(sold_date) AS INTEGER) AS month,
         COALESCE(SUM(CASE WHEN year(sold_date) = 2025 THEN ext_sales_price END), 0) AS revenue,
         COALESCE(SUM(CASE WHEN year(sold_date) = 2024 THEN ext_sales_price END), 0) AS prior_revenue
    FROM sales WHERE year(sold_date) IN (2024, 2025) GROUP BY 1, 2)
SELECT channel, month, revenue, prior_revenue, revenue - prior_revenue AS delta,
       CAST(revenue - prior_revenue AS DOUBLE) * 100 / NULLIF(CAST(prior_revenue AS DOUBLE), 0)
         AS pct_change
  FROM sums ORDER BY delta, channel, month
"""


def _revenue_by_item(world: World, channel: str, year_from: int, year_to: int) -> DataFrame:
    """Per-item revenue of dated lines in the years (partial sums before a join)."""
    return (channel_sales(world, channel, ["item_sk", "sold_date", "ext_sales_price"])
            .where(in_years("sold_date", year_from, year_to))
            .groupBy("item_sk").agg(revenue_sum().alias("revenue")))


def category_revenue(world: World, channel: str = "all", year: int = 2025) -> DataFrame:
    """Revenue per trimmed item category in one year, largest first."""
    by_item = _revenue_by_item(world, channel, year, year)
    item = world["item"].select(F.col("i_item_sk").alias("item_sk"),
                                strip_blanks("i_category").alias("category"))
    return (by_item.join(item, "item_sk")
            .groupBy("category").agg(F.sum("revenue").cast("decimal(17,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()))


CATEGORY_REVENUE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT trim(i.i_category) AS category, SUM(s.ext_sales_price) AS revenue
  FROM sales s JOIN item i ON s.item_sk = i.i_item_sk
 WHERE s.sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
 GROUP BY 1 ORDER BY revenue DESC NULLS LAST, category
"""


def marketplace_revenue_by_warehouse(world: World, year_from: int = 2020,
                                     year_to: int = 2026) -> DataFrame:
    """Marketplace revenue per trimmed warehouse name and year."""
    sums = (channel_sales(world, "marketplace", ["warehouse_sk", "sold_date", "ext_sales_price"])
            .where(in_years("sold_date", year_from, year_to))
            .groupBy("warehouse_sk", F.year("sold_date").alias("year"))
            .agg(revenue_sum().alias("revenue")))
    wh = world.dimension("warehouse").select(F.col("w_warehouse_sk").alias("warehouse_sk"),
                                             strip_blanks("w_warehouse_name").alias("warehouse_name"))
    return (sums.join(wh, "warehouse_sk")
            .groupBy("warehouse_name", "year").agg(F.sum("revenue").cast("decimal(17,2)").alias("revenue")))


MARKETPLACE_REVENUE_BY_WAREHOUSE_SQL = """
SELECT trim(w.w_warehouse_name) AS warehouse_name, CAST(year(cs_sold_date) AS INTEGER) AS year,
       SUM(cs_ext_sales_price) AS revenue
  FROM catalog_sales JOIN warehouse w ON cs_warehouse_sk = w.w_warehouse_sk
 WHERE cs_sold_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
 GROUP BY 1, 2
"""


def top_items_by_revenue(world: World, year: int = 2025, k: int = 10) -> DataFrame:
    """The k marketplace items with the highest revenue; ties go to the lower key."""
    by_item = _revenue_by_item(world, "marketplace", year, year)
    item = world["item"].select(F.col("i_item_sk").alias("item_sk"),
                                F.col("i_product_name").alias("product_name"))
    top = (by_item.join(item, "item_sk")
           .orderBy(F.col("revenue").desc_nulls_last(), F.col("item_sk").asc())
           .limit(k))
    ranked = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("item_sk").asc())
    return top.select(F.row_number().over(ranked).alias("rank"), "item_sk", "product_name",
                      "revenue")


TOP_ITEMS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT cs_item_sk AS item_sk, SUM(cs_ext_sales_price) AS revenue
    FROM catalog_sales JOIN item ON cs_item_sk = i_item_sk
   WHERE cs_sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
   GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC NULLS LAST, r.item_sk) AS INTEGER) AS rank,
       r.item_sk, i.i_product_name AS product_name, r.revenue
  FROM r JOIN item i ON r.item_sk = i.i_item_sk
 ORDER BY rank LIMIT 10
"""


def returns_by_reason(world: World, channel: str = "all", year: int = 2025) -> DataFrame:
    """Returned units and amount per trimmed reason text, by return date."""
    sums = (channel_returns(world, channel,
                            ["returned_date", "reason_sk", "return_quantity", "return_amount"])
            .where(in_years("returned_date", year))
            .groupBy("reason_sk").agg(F.sum("return_quantity").alias("returned_units"),
                                      F.sum("return_amount").alias("returned_amount")))
    reason = world.dimension("reason").select(F.col("r_reason_sk").alias("reason_sk"),
                                              strip_blanks("r_reason_desc").alias("reason"))
    return (sums.join(reason, "reason_sk")
            .groupBy("reason").agg(F.sum("returned_units").cast("bigint").alias("returned_units"),
                                   F.sum("returned_amount").cast("decimal(17,2)").alias("returned_amount")))


RETURNS_BY_REASON_SQL = f"""
WITH ret AS ({CHANNEL_RETURNS_SQL})
SELECT trim(r.r_reason_desc) AS reason, CAST(SUM(return_quantity) AS BIGINT) AS returned_units,
       SUM(return_amount) AS returned_amount
  FROM ret JOIN reason r ON ret.reason_sk = r.r_reason_sk
 WHERE returned_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
 GROUP BY 1
"""


def returns_rate_by_channel(world: World, year: int = 2025) -> DataFrame:
    """Returned amount as a percent of revenue, each fact dated by its own date."""
    revenue = (channel_sales(world, "all", ["sold_date", "ext_sales_price"])
               .where(in_years("sold_date", year))
               .groupBy("channel").agg(revenue_sum().alias("revenue")))
    returned = (channel_returns(world, "all", ["returned_date", "return_amount"])
                .where(in_years("returned_date", year))
                .groupBy("channel").agg(F.sum("return_amount").alias("returned_amount")))
    out = _channels_frame(world).join(revenue, "channel", "left").join(returned, "channel", "left")
    return out.select("channel", "revenue", "returned_amount",
                      percent("returned_amount", "revenue").alias("return_rate_pct"))


RETURNS_RATE_BY_CHANNEL_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}), ret AS ({CHANNEL_RETURNS_SQL}),
s AS (SELECT channel, SUM(ext_sales_price) AS revenue FROM sales
       WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1),
r AS (SELECT channel, SUM(return_amount) AS returned_amount FROM ret
       WHERE returned_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT c.channel, s.revenue, r.returned_amount,
       CAST(r.returned_amount AS DOUBLE) * 100 / NULLIF(CAST(s.revenue AS DOUBLE), 0) AS return_rate_pct
  FROM ({CHANNEL_LIST_SQL}) c LEFT JOIN s USING (channel) LEFT JOIN r USING (channel)
"""


def _zero_and_total(qty: str = "inv_quantity_on_hand"):
    return (F.count_if(F.col(qty) == 0).alias("zero_rows"), F.count(F.lit(1)).alias("total_rows"))


def warehouse_stockout_weeks(world: World, year: int = 2025) -> DataFrame:
    """Zero-stock rows and all rows per warehouse name and weekly snapshot."""
    per_key = (world["inventory"].where(in_years("inv_date", year))
               .groupBy("inv_warehouse_sk", "inv_date").agg(*_zero_and_total()))
    wh = world.dimension("warehouse").select(
        F.col("w_warehouse_sk").alias("inv_warehouse_sk"),
        strip_blanks("w_warehouse_name").alias("warehouse_name"))
    return (per_key.join(wh, "inv_warehouse_sk")
            .groupBy("warehouse_name", F.col("inv_date").alias("week_date"))
            .agg(F.sum("zero_rows").cast("bigint").alias("zero_rows"),
                 F.sum("total_rows").cast("bigint").alias("total_rows")))


WAREHOUSE_STOCKOUT_WEEKS_SQL = """
SELECT trim(w.w_warehouse_name) AS warehouse_name, inv_date AS week_date,
       COUNT(*) FILTER (WHERE inv_quantity_on_hand = 0) AS zero_rows, COUNT(*) AS total_rows
  FROM inventory JOIN warehouse w ON inv_warehouse_sk = w.w_warehouse_sk
 WHERE inv_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
 GROUP BY 1, 2
"""


def _named_warehouse_stock(world: World, warehouse: str, year: int) -> DataFrame:
    chosen = (world.dimension("warehouse")
              .where(equals_ignoring_case("w_warehouse_name", warehouse))
              .select(F.col("w_warehouse_sk").cast("int").alias("inv_warehouse_sk")))
    return (world["inventory"].where(in_years("inv_date", year))
            .join(chosen, "inv_warehouse_sk", "left_semi"))


def warehouse_stockout_week_count(world: World, warehouse: str = "eastbank central distribution",
                                  year: int = 2025) -> DataFrame:
    """Stock-out weeks of one warehouse in a year, with the first and last.

    A week is a stock-out week when at least half its rows read zero; week
    numbers count from the year's first snapshot date in the whole inventory.
    """
    first = (world["inventory"].where(in_years("inv_date", year))
             .agg(F.min("inv_date")).scalar())
    weeks = (_named_warehouse_stock(world, warehouse, year)
             .groupBy("inv_date").agg(*_zero_and_total())
             .where(2 * F.col("zero_rows") >= F.col("total_rows"))
             .select((F.floor(F.datediff("inv_date", first) / 7) + 1).cast("int").alias("week")))
    return weeks.agg(F.count(F.lit(1)).alias("stockout_weeks"),
                     F.min("week").alias("first_week"), F.max("week").alias("last_week"))


WAREHOUSE_STOCKOUT_WEEK_COUNT_SQL = """
WITH first AS (SELECT min(inv_date) AS d FROM inventory
                WHERE inv_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
weeks AS (
  SELECT inv_date FROM inventory
   WHERE inv_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
     AND inv_warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse
                               WHERE lower(trim(w_warehouse_name)) = 'eastbank central distribution')
   GROUP BY inv_date
  HAVING 2 * COUNT(*) FILTER (WHERE inv_quantity_on_hand = 0) >= COUNT(*)),
numbered AS (SELECT CAST(floor((weeks.inv_date - first.d) / 7) + 1 AS INTEGER) AS week
               FROM weeks, first)
SELECT COUNT(*) AS stockout_weeks, min(week) AS first_week, max(week) AS last_week FROM numbered
"""


def inventory_on_hand_series(world: World, warehouse: str = "Riverside DC",
                             year: int = 2025) -> DataFrame:
    """Total stock per weekly snapshot of one warehouse name in a year."""
    return (_named_warehouse_stock(world, warehouse, year)
            .groupBy(F.col("inv_date").alias("week_date"))
            .agg(F.sum("inv_quantity_on_hand").cast("bigint").alias("on_hand")))


INVENTORY_ON_HAND_SERIES_SQL = """
SELECT inv_date AS week_date, CAST(SUM(inv_quantity_on_hand) AS BIGINT) AS on_hand
  FROM inventory
 WHERE inv_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
   AND inv_warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse
                             WHERE lower(trim(w_warehouse_name)) = 'riverside dc')
 GROUP BY 1
"""


def channel_flags(lines: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group, whether it bought in store, on the web, on the marketplace."""
    return lines.groupBy(*by).agg(
        F.bool_or(F.col("channel") == "store").alias("in_store"),
        F.bool_or(F.col("channel") == "web").alias("in_web"),
        F.bool_or(F.col("channel") == "marketplace").alias("in_marketplace"))


def customer_channel_overlap(world: World, year: int = 2025) -> DataFrame:
    """Customers per combination of channels in one year; all lines with a
    NULL customer together count as one customer."""
    lines = (channel_sales(world, "all", ["sold_date", "customer_sk"])
             .where(in_years("sold_date", year)))
    flags = channel_flags(lines, ["customer_sk"])
    return (flags.groupBy("in_store", "in_web", "in_marketplace")
            .agg(F.count(F.lit(1)).alias("customers")))


CUSTOMER_CHANNEL_OVERLAP_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
f AS (SELECT customer_sk, bool_or(channel = 'store') AS in_store, bool_or(channel = 'web') AS in_web,
             bool_or(channel = 'marketplace') AS in_marketplace
        FROM sales WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
       GROUP BY customer_sk)
SELECT in_store, in_web, in_marketplace, COUNT(*) AS customers FROM f GROUP BY 1, 2, 3
"""


def revenue_by_customer_state(world: World, channel: str = "all", year: int = 2025) -> DataFrame:
    """Revenue per state of the address billed on the sale (not the home address)."""
    by_addr = (channel_sales(world, channel, ["sold_date", "addr_sk", "ext_sales_price"])
               .where(in_years("sold_date", year))
               .groupBy("addr_sk").agg(revenue_sum().alias("revenue")))
    addr = world["customer_address"].select(F.col("ca_address_sk").alias("addr_sk"),
                                            strip_blanks("ca_state").alias("state"))
    return by_addr.join(addr, "addr_sk").groupBy("state").agg(
        F.sum("revenue").cast("decimal(17,2)").alias("revenue"))


REVENUE_BY_CUSTOMER_STATE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT trim(a.ca_state) AS state, SUM(ext_sales_price) AS revenue
  FROM sales JOIN customer_address a ON sales.addr_sk = a.ca_address_sk
 WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
 GROUP BY 1
"""


def buyer_age_profile(world: World, channel: str = "all", year: int = 2025) -> DataFrame:
    """Sales lines per buyer age (year - birth year) in one year."""
    per_customer = (channel_sales(world, channel, ["sold_date", "customer_sk"])
                    .where(in_years("sold_date", year) & F.col("customer_sk").isNotNull())
                    .groupBy("customer_sk").agg(F.count(F.lit(1)).alias("lines")))
    customers = (world["customers"].where(F.col("c_birth_year").isNotNull())
                 .select(F.col("c_customer_sk").alias("customer_sk"), "c_birth_year"))
    return (per_customer.join(customers, "customer_sk")
            .groupBy((F.lit(year) - F.col("c_birth_year")).cast("int").alias("age"))
            .agg(F.sum("lines").cast("bigint").alias("lines")))


BUYER_AGE_PROFILE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT CAST(2025 - c.c_birth_year AS INTEGER) AS age, COUNT(*) AS lines
  FROM sales JOIN customers c ON sales.customer_sk = c.c_customer_sk
 WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND c.c_birth_year IS NOT NULL
 GROUP BY 1
"""


def promo_share(world: World, channel: str = "all", year: int = 2025) -> DataFrame:
    """Promoted revenue, total revenue and the promoted share; one row."""
    lines = (channel_sales(world, channel, ["sold_date", "promo_sk", "ext_sales_price"])
             .where(in_years("sold_date", year)))
    sums = lines.agg(
        F.sum(F.when(F.col("promo_sk").isNotNull(), F.col("ext_sales_price"))).alias("promo_revenue"),
        revenue_sum().alias("revenue"))
    return sums.select("promo_revenue", "revenue",
                       percent("promo_revenue", "revenue").alias("promo_share_pct"))


PROMO_SHARE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
s AS (SELECT SUM(ext_sales_price) FILTER (WHERE promo_sk IS NOT NULL) AS promo_revenue,
             SUM(ext_sales_price) AS revenue
        FROM sales WHERE sold_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT promo_revenue, revenue,
       CAST(promo_revenue AS DOUBLE) * 100 / NULLIF(CAST(revenue AS DOUBLE), 0) AS promo_share_pct
  FROM s
"""


def store_sales_by_month(world: World) -> DataFrame:
    """Store revenue per year and month over all years."""
    lines = channel_sales(world, "store", ["sold_date", "ext_sales_price"]).where(
        F.col("sold_date").isNotNull())
    return (lines.groupBy(F.year("sold_date").alias("year"), F.month("sold_date").alias("month"))
            .agg(revenue_sum().alias("revenue")).orderBy("year", "month"))


STORE_SALES_BY_MONTH_SQL = """
SELECT CAST(year(ss_sold_date) AS INTEGER) AS year, CAST(month(ss_sold_date) AS INTEGER) AS month,
       SUM(ss_ext_sales_price) AS revenue
  FROM store_sales WHERE ss_sold_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def customer_running_total(world: World) -> DataFrame:
    """Each dated store line of a known customer with the customer's
    cumulative store spend up to and including its day.

    Lines of one day share a total. Lines are first summed per (customer,
    day), the running sum runs over a customer's days (bounded by the
    calendar, however many lines a customer has), and the totals are joined
    back to the lines.
    """
    lines = (world["store_sales"]
             .where(F.col("ss_customer_sk").isNotNull() & F.col("ss_sold_date").isNotNull())
             .select(F.col("ss_customer_sk").alias("customer_sk"),
                     F.col("ss_sold_date").alias("sold_date"),
                     F.col("ss_ticket_number").alias("ticket_number"),
                     F.col("ss_item_sk").alias("item_sk"),
                     F.col("ss_ext_sales_price").alias("ext_sales_price")))
    daily = lines.groupBy("customer_sk", "sold_date").agg(F.sum("ext_sales_price").alias("_day"))
    upto = (Window.partitionBy("customer_sk").orderBy("sold_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = daily.select("customer_sk", "sold_date",
                           F.sum("_day").over(upto).cast("decimal(17,2)").alias("running_total"))
    return lines.join(running, ["customer_sk", "sold_date"]).select(
        "customer_sk", "sold_date", "ticket_number", "item_sk", "ext_sales_price", "running_total")


CUSTOMER_RUNNING_TOTAL_SQL = """
SELECT ss_customer_sk AS customer_sk, ss_sold_date AS sold_date, ss_ticket_number AS ticket_number,
       ss_item_sk AS item_sk, ss_ext_sales_price AS ext_sales_price,
       SUM(ss_ext_sales_price) OVER (PARTITION BY ss_customer_sk ORDER BY ss_sold_date
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
  FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date IS NOT NULL
"""

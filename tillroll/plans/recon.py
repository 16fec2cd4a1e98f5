"""The profiling battery: row counts, volumes, mixes and hygiene of the facts.

Each profile is one pass over the channel union rather than one query per
channel. Money is rounded to whole units (halves away from zero) after the
exact sums; percentages are computed from the exact sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import is_public_holiday
from tillroll.functions.money import percent, whole_units
from tillroll.functions.text import strip_blanks
from tillroll.operators.channels import (CHANNEL_RETURNS_SQL, CHANNEL_SALES_SQL, channel_returns,
                                         channel_sales)
from tillroll.plans.saved import channel_flags
from tillroll.sources.schemas import TABLES
from tillroll.sources.world import World


def recon_rowcounts(world: World) -> DataFrame:
    """Rows per table, repeats included; one row per table."""
    counts = [world[name].agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


RECON_ROWCOUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {name}" for name in TABLES)


def recon_channel_year(world: World) -> DataFrame:
    """Lines, distinct orders, units and revenue per channel and year; undated
    lines form a NULL year."""
    lines = channel_sales(world, "all", ["line_ref", "sold_date", "quantity", "ext_sales_price"])
    return lines.groupBy("channel", F.year("sold_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line_ref").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        whole_units(F.sum("ext_sales_price")).alias("revenue"))


RECON_CHANNEL_YEAR_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, CAST(year(sold_date) AS INTEGER) AS year, COUNT(*) AS lines,
       COUNT(DISTINCT line_ref) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(ext_sales_price), 0) AS DECIMAL(17, 0)) AS revenue
  FROM sales GROUP BY 1, 2
"""


def recon_channel_month(world: World) -> DataFrame:
    """Monthly revenue per channel, dated lines only."""
    lines = (channel_sales(world, "all", ["sold_date", "ext_sales_price"])
             .where(F.col("sold_date").isNotNull()))
    return lines.groupBy("channel", F.year("sold_date").alias("year"),
                         F.month("sold_date").alias("month")).agg(
        whole_units(F.sum("ext_sales_price")).alias("revenue"))


RECON_CHANNEL_MONTH_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, CAST(year(sold_date) AS INTEGER) AS year, CAST(month(sold_date) AS INTEGER) AS month,
       CAST(ROUND(SUM(ext_sales_price), 0) AS DECIMAL(17, 0)) AS revenue
  FROM sales WHERE sold_date IS NOT NULL GROUP BY 1, 2, 3
"""


def recon_returns_year(world: World) -> DataFrame:
    """Return lines, units and amount per channel and year; undated returns
    form a NULL year."""
    rets = channel_returns(world, "all", ["returned_date", "return_quantity", "return_amount"])
    return rets.groupBy("channel", F.year("returned_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("return_quantity").cast("bigint").alias("units"),
        whole_units(F.sum("return_amount")).alias("amount"))


RECON_RETURNS_YEAR_SQL = f"""
WITH ret AS ({CHANNEL_RETURNS_SQL})
SELECT channel, CAST(year(returned_date) AS INTEGER) AS year, COUNT(*) AS lines,
       CAST(SUM(return_quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(return_amount), 0) AS DECIMAL(17, 0)) AS amount
  FROM ret GROUP BY 1, 2
"""


def recon_reason_mix(world: World) -> DataFrame:
    """Return lines and amount per channel and trimmed reason text."""
    per_key = (channel_returns(world, "all", ["reason_sk", "return_amount"])
               .groupBy("channel", "reason_sk")
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("return_amount").alias("_amount")))
    reason = world.dimension("reason").select(F.col("r_reason_sk").cast("int").alias("reason_sk"),
                                              strip_blanks("r_reason_desc").alias("reason"))
    return per_key.join(reason, "reason_sk").groupBy("channel", "reason").agg(
        F.sum("_lines").cast("bigint").alias("lines"), whole_units(F.sum("_amount")).alias("amount"))


RECON_REASON_MIX_SQL = f"""
WITH ret AS ({CHANNEL_RETURNS_SQL})
SELECT channel, trim(r.r_reason_desc) AS reason, COUNT(*) AS lines,
       CAST(ROUND(SUM(return_amount), 0) AS DECIMAL(17, 0)) AS amount
  FROM ret JOIN reason r ON ret.reason_sk = r.r_reason_sk GROUP BY 1, 2
"""


def recon_category_channel_year(world: World) -> DataFrame:
    """Revenue per category (NULL shown as '(null)'), channel and year."""
    per_item = (channel_sales(world, "all", ["item_sk", "sold_date", "ext_sales_price"])
                .where(F.col("sold_date").isNotNull())
                .groupBy("channel", F.year("sold_date").alias("year"), "item_sk")
                .agg(F.sum("ext_sales_price").alias("_rev")))
    item = world["item"].select(F.col("i_item_sk").alias("item_sk"),
                                F.coalesce(strip_blanks("i_category"),
                                           F.lit("(null)")).alias("category"))
    return per_item.join(item, "item_sk").groupBy("category", "channel", "year").agg(
        whole_units(F.sum("_rev")).alias("revenue"))


RECON_CATEGORY_CHANNEL_YEAR_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT COALESCE(trim(i.i_category), '(null)') AS category, channel,
       CAST(year(sold_date) AS INTEGER) AS year,
       CAST(ROUND(SUM(ext_sales_price), 0) AS DECIMAL(17, 0)) AS revenue
  FROM sales JOIN item i ON sales.item_sk = i.i_item_sk
 WHERE sold_date IS NOT NULL GROUP BY 1, 2, 3
"""


def recon_store_year(world: World) -> DataFrame:
    """Store lines, distinct customers and revenue per store key and year."""
    lines = world["store_sales"].where(F.col("ss_sold_date").isNotNull())
    return lines.groupBy(F.col("ss_store_sk").alias("store_sk"),
                         F.year("ss_sold_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("ss_customer_sk").alias("customers"),
        whole_units(F.sum("ss_ext_sales_price")).alias("revenue"))


RECON_STORE_YEAR_SQL = """
SELECT ss_store_sk AS store_sk, CAST(year(ss_sold_date) AS INTEGER) AS year, COUNT(*) AS lines,
       COUNT(DISTINCT ss_customer_sk) AS customers,
       CAST(ROUND(SUM(ss_ext_sales_price), 0) AS DECIMAL(17, 0)) AS revenue
  FROM store_sales WHERE ss_sold_date IS NOT NULL GROUP BY 1, 2
"""


def recon_customer_state_year(world: World) -> DataFrame:
    """Web and marketplace revenue by the state of the customer's current
    address (two hops: customer, then address)."""
    per_customer = (channel_sales(world, ["web", "marketplace"],
                                  ["sold_date", "customer_sk", "ext_sales_price"])
                    .where(F.col("sold_date").isNotNull() & F.col("customer_sk").isNotNull())
                    .groupBy("channel", F.year("sold_date").alias("year"), "customer_sk")
                    .agg(F.sum("ext_sales_price").alias("_rev")))
    customers = world["customers"].select(F.col("c_customer_sk").alias("customer_sk"),
                                          F.col("c_current_addr_sk").alias("addr_sk"))
    addr = world["customer_address"].select(F.col("ca_address_sk").alias("addr_sk"),
                                            strip_blanks("ca_state").alias("state"))
    return (per_customer.join(customers, "customer_sk").join(addr, "addr_sk")
            .groupBy("channel", "state", "year").agg(whole_units(F.sum("_rev")).alias("revenue")))


RECON_CUSTOMER_STATE_YEAR_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, trim(a.ca_state) AS state, CAST(year(sold_date) AS INTEGER) AS year,
       CAST(ROUND(SUM(ext_sales_price), 0) AS DECIMAL(17, 0)) AS revenue
  FROM sales JOIN customers c ON sales.customer_sk = c.c_customer_sk
       JOIN customer_address a ON c.c_current_addr_sk = a.ca_address_sk
 WHERE channel IN ('web', 'marketplace') AND sold_date IS NOT NULL
 GROUP BY 1, 2, 3
"""


def recon_channel_overlap(world: World) -> DataFrame:
    """Customers per combination of channels for every year; NULL customers
    and undated lines are left out."""
    lines = (channel_sales(world, "all", ["sold_date", "customer_sk"])
             .where(F.col("sold_date").isNotNull() & F.col("customer_sk").isNotNull())
             .withColumn("year", F.year("sold_date")))
    flags = channel_flags(lines, ["year", "customer_sk"])
    return flags.groupBy("year", "in_store", "in_web", "in_marketplace").agg(
        F.count(F.lit(1)).alias("customers"))


RECON_CHANNEL_OVERLAP_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
f AS (SELECT CAST(year(sold_date) AS INTEGER) AS year, customer_sk,
             bool_or(channel = 'store') AS in_store, bool_or(channel = 'web') AS in_web,
             bool_or(channel = 'marketplace') AS in_marketplace
        FROM sales WHERE sold_date IS NOT NULL AND customer_sk IS NOT NULL GROUP BY 1, 2)
SELECT year, in_store, in_web, in_marketplace, COUNT(*) AS customers FROM f GROUP BY 1, 2, 3, 4
"""


def recon_inventory_zero_share(world: World) -> DataFrame:
    """Snapshot rows, zero rows and their percent (2 places) per year."""
    inv = world["inventory"]
    out = inv.groupBy(F.year("inv_date").alias("year")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("inv_quantity_on_hand") == 0).alias("zero_rows"))
    pct = F.round(F.col("zero_rows").cast("decimal(20,0)") * 100 / F.col("snapshots"), 2)
    return out.withColumn("zero_pct", pct.cast("decimal(5,2)"))


RECON_INVENTORY_ZERO_SHARE_SQL = """
WITH y AS (SELECT CAST(year(inv_date) AS INTEGER) AS year, COUNT(*) AS snapshots,
                  COUNT(*) FILTER (WHERE inv_quantity_on_hand = 0) AS zero_rows
             FROM inventory GROUP BY 1)
SELECT year, snapshots, zero_rows,
       CAST(CAST(zero_rows * 10000 AS HUGEINT) // snapshots
            + CASE WHEN (zero_rows * 10000) % snapshots * 2 >= snapshots THEN 1 ELSE 0 END
            AS DECIMAL(18, 0)) / 100 AS zero_pct
  FROM y
"""


def recon_warehouse_zero_weeks(world: World) -> DataFrame:
    """Zero rows and distinct items at zero per warehouse and year."""
    zero = F.col("inv_quantity_on_hand") == 0
    return world["inventory"].groupBy(F.col("inv_warehouse_sk").alias("warehouse_sk"),
                                      F.year("inv_date").alias("year")).agg(
        F.count_if(zero).alias("zero_rows"),
        F.count_distinct(F.when(zero, F.col("inv_item_sk"))).alias("zero_items"))


RECON_WAREHOUSE_ZERO_WEEKS_SQL = """
SELECT inv_warehouse_sk AS warehouse_sk, CAST(year(inv_date) AS INTEGER) AS year,
       COUNT(*) FILTER (WHERE inv_quantity_on_hand = 0) AS zero_rows,
       COUNT(DISTINCT CASE WHEN inv_quantity_on_hand = 0 THEN inv_item_sk END) AS zero_items
  FROM inventory GROUP BY 1, 2
"""


def recon_promo_share(world: World) -> DataFrame:
    """Promoted share of lines and of revenue per channel, all lines."""
    promoted = F.col("promo_sk").isNotNull()
    sums = (channel_sales(world, "all", ["promo_sk", "ext_sales_price"])
            .groupBy("channel").agg(
                F.count(F.lit(1)).alias("lines"), F.count_if(promoted).alias("promo_lines"),
                F.sum("ext_sales_price").alias("_rev"),
                F.sum(F.when(promoted, F.col("ext_sales_price"))).alias("_promo_rev")))
    return sums.select("channel", "lines", "promo_lines",
                       percent("promo_lines", "lines").alias("promo_line_pct"),
                       whole_units("_rev").alias("revenue"),
                       whole_units("_promo_rev").alias("promo_revenue"),
                       percent("_promo_rev", "_rev").alias("promo_revenue_pct"))


RECON_PROMO_SHARE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
s AS (SELECT channel, COUNT(*) AS lines, COUNT(*) FILTER (WHERE promo_sk IS NOT NULL) AS promo_lines,
             SUM(ext_sales_price) AS rev,
             SUM(ext_sales_price) FILTER (WHERE promo_sk IS NOT NULL) AS promo_rev
        FROM sales GROUP BY 1)
SELECT channel, lines, promo_lines, promo_lines * 100.0 / NULLIF(lines, 0) AS promo_line_pct,
       CAST(ROUND(rev, 0) AS DECIMAL(17, 0)) AS revenue,
       CAST(ROUND(promo_rev, 0) AS DECIMAL(17, 0)) AS promo_revenue,
       CAST(promo_rev AS DOUBLE) * 100 / NULLIF(CAST(rev AS DOUBLE), 0) AS promo_revenue_pct
  FROM s
"""


def recon_buyer_age(world: World, ref_year: int = 2026) -> DataFrame:
    """Distinct buyers and line-weighted mean age per channel, any date.

    Lines are counted per (channel, customer) before the customer join; the
    weighted mean is then ``sum(lines * age) / sum(lines)`` over known ages.
    """
    per_customer = (channel_sales(world, "all", ["customer_sk"])
                    .where(F.col("customer_sk").isNotNull())
                    .groupBy("channel", "customer_sk").agg(F.count(F.lit(1)).alias("_lines")))
    customers = world["customers"].select(F.col("c_customer_sk").alias("customer_sk"),
                                          "c_birth_year")
    age = (F.lit(ref_year) - F.col("c_birth_year")).cast("bigint")
    known = F.col("c_birth_year").isNotNull()
    out = per_customer.join(customers, "customer_sk").groupBy("channel").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.when(known, F.col("_lines") * age)).alias("_age_lines"),
        F.sum(F.when(known, F.col("_lines"))).alias("_known_lines"))
    return out.select("channel", "buyers",
                      F.when(F.col("_known_lines") > 0,
                             F.col("_age_lines").cast("double") / F.col("_known_lines"))
                      .alias("mean_age"))


RECON_BUYER_AGE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, COUNT(DISTINCT c.c_customer_sk) AS buyers,
       AVG(CAST(2026 - c.c_birth_year AS DOUBLE)) AS mean_age
  FROM sales JOIN customers c ON sales.customer_sk = c.c_customer_sk
 GROUP BY 1
"""


def recon_income_band_mix(world: World) -> DataFrame:
    """Distinct web and marketplace buyers per income band (NULL is a band)."""
    buyers = (channel_sales(world, ["web", "marketplace"], ["customer_sk"])
              .where(F.col("customer_sk").isNotNull()).distinct())
    customers = world["customers"].select(F.col("c_customer_sk").alias("customer_sk"),
                                          F.col("c_income_band_sk").alias("income_band_sk"))
    return buyers.join(customers, "customer_sk").groupBy("channel", "income_band_sk").agg(
        F.count(F.lit(1)).alias("buyers"))


RECON_INCOME_BAND_MIX_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, c.c_income_band_sk AS income_band_sk, COUNT(DISTINCT c.c_customer_sk) AS buyers
  FROM sales JOIN customers c ON sales.customer_sk = c.c_customer_sk
 WHERE channel IN ('web', 'marketplace') GROUP BY 1, 2
"""

HYGIENE_NULL_COLUMNS = ("sold_date", "item_sk", "customer_sk", "addr_sk", "promo_sk", "quantity",
                        "ext_sales_price")


def recon_hygiene(world: World) -> DataFrame:
    """Date spans, NULL percentages and cardinalities of the sales facts as
    (channel, metric, value) text rows, plus the item category list."""
    lines = channel_sales(world, "all", list(HYGIENE_NULL_COLUMNS))
    rows = F.count(F.lit(1))
    metrics = [
        ("min_date", F.min("sold_date").cast("string")),
        ("max_date", F.max("sold_date").cast("string")),
        ("rows", rows.cast("string")),
        *[(f"null_pct_{c}",
           F.round(F.count_if(F.col(c).isNull()).cast("decimal(20,0)") * 100 / rows, 2)
           .cast("decimal(5,2)").cast("string")) for c in HYGIENE_NULL_COLUMNS],
        ("distinct_items", F.count_distinct("item_sk").cast("string")),
        ("distinct_customers", F.count_distinct("customer_sk").cast("string")),
    ]
    names = [n for n, _ in metrics]
    wide = lines.groupBy("channel").agg(*[m.alias(n) for n, m in metrics])
    stacked = wide.select("channel", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])).alias("m"))
    per_channel = stacked.select("channel", "m.metric", "m.value")
    categories = (world["item"].select(strip_blanks("i_category").alias("c"))
                  .where(F.col("c").isNotNull()).distinct()
                  .agg(F.array_join(F.array_sort(F.collect_list("c")), ", ").alias("value"))
                  .select(F.lit("item").alias("channel"), F.lit("categories").alias("metric"),
                          "value"))
    return per_channel.unionByName(categories)


RECON_HYGIENE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}),
a AS (SELECT channel, CAST(min(sold_date) AS VARCHAR) AS min_date,
             CAST(max(sold_date) AS VARCHAR) AS max_date, CAST(COUNT(*) AS VARCHAR) AS rows,
             {", ".join(
                 f"printf('%.2f', ROUND(COUNT(*) FILTER (WHERE {c} IS NULL) * 100.0 / COUNT(*), 2))"
                 f" AS null_pct_{c}" for c in HYGIENE_NULL_COLUMNS)},
             CAST(COUNT(DISTINCT item_sk) AS VARCHAR) AS distinct_items,
             CAST(COUNT(DISTINCT customer_sk) AS VARCHAR) AS distinct_customers
        FROM sales GROUP BY channel)
SELECT channel, metric, value FROM a
UNPIVOT INCLUDE NULLS (value FOR metric IN (min_date, max_date, rows,
  {", ".join(f"null_pct_{c}" for c in HYGIENE_NULL_COLUMNS)}, distinct_items, distinct_customers))
UNION ALL
SELECT 'item', 'categories', string_agg(c, ', ' ORDER BY c)
  FROM (SELECT DISTINCT trim(i_category) AS c FROM item WHERE i_category IS NOT NULL) t
"""


def recon_holiday_share(world: World, country: str = "us") -> DataFrame:
    """Percent of each channel's yearly revenue made on public holidays.

    Lines are summed per day first; the holiday test then runs once per day.
    """
    daily = (channel_sales(world, "all", ["sold_date", "ext_sales_price"])
             .where(F.col("sold_date").isNotNull())
             .groupBy("channel", "sold_date").agg(F.sum("ext_sales_price").alias("_rev")))
    holiday = is_public_holiday("sold_date", country)
    sums = daily.groupBy("channel", F.year("sold_date").alias("year")).agg(
        F.sum("_rev").alias("_rev"),
        F.coalesce(F.sum(F.when(holiday, F.col("_rev"))), F.lit(0)).alias("_hol"))
    return sums.select("channel", "year", whole_units("_rev").alias("revenue"),
                       whole_units("_hol").alias("holiday_revenue"),
                       percent("_hol", "_rev").alias("holiday_pct"))


def recon_warehouse_share(world: World) -> DataFrame:
    """Web and marketplace lines and revenue per warehouse name; a NULL or
    unknown warehouse shows as '(null)'."""
    per_key = (channel_sales(world, ["web", "marketplace"], ["warehouse_sk", "ext_sales_price"])
               .groupBy("channel", "warehouse_sk")
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("ext_sales_price").alias("_rev")))
    wh = world.dimension("warehouse").select(
        F.col("w_warehouse_sk").cast("int").alias("warehouse_sk"),
        strip_blanks("w_warehouse_name").alias("_name"))
    joined = per_key.join(wh, "warehouse_sk", "left")
    return joined.groupBy("channel", F.coalesce("_name", F.lit("(null)")).alias("warehouse_name")).agg(
        F.sum("_lines").cast("bigint").alias("lines"), whole_units(F.sum("_rev")).alias("revenue"))


RECON_WAREHOUSE_SHARE_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, COALESCE(trim(w.w_warehouse_name), '(null)') AS warehouse_name, COUNT(*) AS lines,
       CAST(ROUND(SUM(ext_sales_price), 0) AS DECIMAL(17, 0)) AS revenue
  FROM sales LEFT JOIN warehouse w ON sales.warehouse_sk = w.w_warehouse_sk
 WHERE channel IN ('web', 'marketplace') GROUP BY 1, 2
"""


def recon_extended_months(world: World, since: dt.date = dt.date(2025, 11, 1)) -> DataFrame:
    """Monthly sales beside the returns dated in the same month, per channel,
    for months on or after ``since`` that have sales."""
    sales = (channel_sales(world, "all", ["sold_date", "ext_sales_price"])
             .where(F.col("sold_date") >= F.lit(since))
             .groupBy("channel", F.trunc("sold_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("ext_sales_price").alias("_rev")))
    rets = (channel_returns(world, "all", ["returned_date", "return_amount"])
            .where(F.col("returned_date") >= F.lit(since))
            .groupBy("channel", F.trunc("returned_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("_rlines"), F.sum("return_amount").alias("_ramt")))
    joined = sales.join(rets, ["channel", "month"], "left")
    return joined.select(
        "channel", "month", "lines", whole_units("_rev").alias("revenue"),
        F.coalesce("_rlines", F.lit(0)).cast("bigint").alias("return_lines"),
        F.when(F.col("_rlines").isNull(), F.lit(0)).otherwise(whole_units("_ramt"))
        .cast("decimal(17,0)").alias("return_amount"))


RECON_EXTENDED_MONTHS_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL}), ret AS ({CHANNEL_RETURNS_SQL}),
s AS (SELECT channel, CAST(date_trunc('month', sold_date) AS DATE) AS month, COUNT(*) AS lines,
             SUM(ext_sales_price) AS rev
        FROM sales WHERE sold_date >= DATE '2025-11-01' GROUP BY 1, 2),
r AS (SELECT channel, CAST(date_trunc('month', returned_date) AS DATE) AS month, COUNT(*) AS rlines,
             SUM(return_amount) AS ramt
        FROM ret WHERE returned_date >= DATE '2025-11-01' GROUP BY 1, 2)
SELECT s.channel, s.month, s.lines, CAST(ROUND(s.rev, 0) AS DECIMAL(17, 0)) AS revenue,
       COALESCE(r.rlines, 0) AS return_lines,
       CASE WHEN r.rlines IS NULL THEN 0 ELSE CAST(ROUND(r.ramt, 0) AS DECIMAL(17, 0)) END
         AS return_amount
  FROM s LEFT JOIN r USING (channel, month)
"""



def public_holidays_of_sales_years(world: World, country: str = "us") -> DataFrame:
    """The public holidays of every year in which a sale is dated (observed
    weekdays included), with the weekday name."""
    from tillroll.functions.calendar import calendar
    years = (channel_sales(world, "all", ["sold_date"]).where(F.col("sold_date").isNotNull())
             .select(F.year("sold_date").alias("year")).distinct())
    spark = world["warehouse"].sparkSession
    cal = F.broadcast(calendar(spark, country=country).where("holiday").select("date", "year", "day_name"))
    return cal.join(years, "year").select("date", F.lit(country).alias("country"), "day_name")

"""Derived entities: the channel unions, customer revenue, stock-outs and
the latest stock snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_blanks
from tillroll.operators.channels import (CHANNEL_RETURNS_SQL, CHANNEL_SALES_SQL, channel_returns,
                                         channel_sales)
from tillroll.operators.snapshot import latest_snapshot
from tillroll.sources.world import World


def sales_lines(world: World) -> DataFrame:
    """The three sales facts as one table labelled by channel; nothing filtered."""
    return channel_sales(world)


SALES_LINES_SQL = CHANNEL_SALES_SQL


def return_lines(world: World) -> DataFrame:
    """The three return facts as one table labelled by channel; nothing filtered."""
    return channel_returns(world)


RETURN_LINES_SQL = CHANNEL_RETURNS_SQL


def revenue_per_customer(world: World) -> DataFrame:
    """All-time revenue and lines over all channels per known customer, with
    income band, buy potential and birth year."""
    sums = (channel_sales(world, "all", ["customer_sk", "ext_sales_price"])
            .where(F.col("customer_sk").isNotNull())
            .groupBy("customer_sk").agg(F.sum("ext_sales_price").alias("revenue"),
                                        F.count(F.lit(1)).alias("lines")))
    customers = world["customers"].select(
        F.col("c_customer_sk").alias("customer_sk"), F.col("c_income_band_sk").alias("income_band_sk"),
        strip_blanks("c_buy_potential").alias("buy_potential"),
        F.col("c_birth_year").alias("birth_year"))
    return sums.join(customers, "customer_sk").select(
        "customer_sk", "revenue", "lines", "income_band_sk", "buy_potential", "birth_year")


REVENUE_PER_CUSTOMER_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT c.c_customer_sk AS customer_sk, SUM(ext_sales_price) AS revenue, COUNT(*) AS lines,
       c.c_income_band_sk AS income_band_sk, trim(c.c_buy_potential) AS buy_potential,
       c.c_birth_year AS birth_year
  FROM sales JOIN customers c ON sales.customer_sk = c.c_customer_sk
 GROUP BY c.c_customer_sk, c.c_income_band_sk, c.c_buy_potential, c.c_birth_year
"""


def weekly_stock_rows(inventory: DataFrame) -> DataFrame:
    """Zero and total rows per (warehouse, snapshot date), and whether that
    week is a stock-out week (at least half the rows read zero)."""
    weeks = inventory.groupBy(F.col("inv_warehouse_sk").alias("warehouse_sk"), "inv_date").agg(
        F.count_if(F.col("inv_quantity_on_hand") == 0).alias("zero_rows"),
        F.count(F.lit(1)).alias("total_rows"))
    return weeks.withColumn("stockout", 2 * F.col("zero_rows") >= F.col("total_rows"))


def stockouts_monthly_dc(world: World) -> DataFrame:
    """Per warehouse and month: stock-out weeks, weeks, zero rows and total rows."""
    weeks = weekly_stock_rows(world["inventory"])
    return weeks.groupBy("warehouse_sk", F.trunc("inv_date", "month").alias("month")).agg(
        F.count_if("stockout").alias("stockout_weeks"), F.count(F.lit(1)).alias("weeks"),
        F.sum("zero_rows").cast("bigint").alias("zero_rows"),
        F.sum("total_rows").cast("bigint").alias("total_rows"))


STOCKOUTS_MONTHLY_DC_SQL = """
WITH w AS (SELECT inv_warehouse_sk AS warehouse_sk, inv_date,
                  COUNT(*) FILTER (WHERE inv_quantity_on_hand = 0) AS zero_rows, COUNT(*) AS total_rows
             FROM inventory GROUP BY 1, 2)
SELECT warehouse_sk, CAST(date_trunc('month', inv_date) AS DATE) AS month,
       COUNT(*) FILTER (WHERE 2 * zero_rows >= total_rows) AS stockout_weeks, COUNT(*) AS weeks,
       CAST(SUM(zero_rows) AS BIGINT) AS zero_rows, CAST(SUM(total_rows) AS BIGINT) AS total_rows
  FROM w GROUP BY 1, 2
"""


def latest_stock(world: World) -> DataFrame:
    """Every inventory row at its (item, warehouse) pair's latest date; ties
    and a NULL latest quantity are kept."""
    latest = latest_snapshot(world["inventory"], "inv_date", ["inv_item_sk", "inv_warehouse_sk"])
    return latest.select(F.col("inv_item_sk").alias("item_sk"),
                         F.col("inv_warehouse_sk").alias("warehouse_sk"), "inv_date",
                         F.col("inv_quantity_on_hand").alias("quantity_on_hand"))


LATEST_STOCK_SQL = """
SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, inv_date,
       inv_quantity_on_hand AS quantity_on_hand
  FROM (SELECT *, max(inv_date) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk) AS latest
          FROM inventory) t
 WHERE inv_date = latest
"""

"""Sales lines with the attributes of everything they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import strip_blanks
from tillroll.operators.channels import channel_sales
from tillroll.operators.spread import hot_keys, look_up
from tillroll.sources.world import World


def sales_wide(world: World) -> DataFrame:
    """Every sales line of all channels beside its item, customer, the customer's current address and warehouse.

    No line is dropped or repeated: a NULL or unknown key leaves its attributes NULL.
    """
    items = world["item"].select(F.col("i_item_sk").alias("item_sk"), strip_blanks("i_product_name").alias("product_name"),
                                 strip_blanks("i_brand").alias("brand"), strip_blanks("i_category").alias("category"))
    addresses = world["customer_address"].select(F.col("ca_address_sk").alias("c_current_addr_sk"), strip_blanks("ca_city").alias("city"),
                                                 strip_blanks("ca_state").alias("state"))
    customers = (world["customers"].join(addresses, "c_current_addr_sk", "left")
                 .select(F.col("c_customer_sk").alias("customer_sk"), strip_blanks("c_buy_potential").alias("buy_potential"),
                         F.col("c_birth_year").alias("birth_year"), "city", "state"))
    warehouses = world.dimension("warehouse").select(F.col("w_warehouse_sk").alias("warehouse_sk"),
                                                     strip_blanks("w_warehouse_name").alias("warehouse_name"))
    lines = channel_sales(world, columns=["line_ref", "item_sk", "customer_sk", "sold_date", "quantity", "ext_sales_price", "warehouse_sk"])
    # Items come last, as their long names would make the rows of another shuffle wide.
    known = look_up(lines, customers, "customer_sk", "line_ref")
    wide = look_up(known, items, "item_sk", "line_ref", hot=hot_keys(lines, "item_sk"))
    return wide.join(F.broadcast(warehouses), "warehouse_sk", "left").select(
        "channel", "line_ref", "item_sk", "customer_sk", "sold_date", "quantity", "ext_sales_price", "product_name", "brand", "category",
        "buy_potential", "birth_year", "city", "state", "warehouse_name")


def wide_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales lines of the folder with their attributes."""
    return sales_wide(World.read(spark, folder))


SALES_WIDE_SQL = """
WITH lines AS (
  SELECT 'store' AS channel, ss_ticket_number AS line_ref, ss_item_sk AS item_sk, ss_customer_sk AS customer_sk, ss_sold_date AS sold_date,
         ss_quantity AS quantity, ss_ext_sales_price AS ext_sales_price, NULL AS warehouse_sk FROM store_sales
  UNION ALL SELECT 'web', ws_order_number, ws_item_sk, ws_bill_customer_sk, ws_sold_date, ws_quantity, ws_ext_sales_price, ws_warehouse_sk
    FROM web_sales
  UNION ALL SELECT 'marketplace', cs_order_number, cs_item_sk, cs_bill_customer_sk, cs_sold_date, cs_quantity, cs_ext_sales_price,
         cs_warehouse_sk FROM catalog_sales)
SELECT channel, line_ref, item_sk, customer_sk, sold_date, quantity, ext_sales_price, trim(i_product_name) AS product_name,
       trim(i_brand) AS brand, trim(i_category) AS category, trim(c_buy_potential) AS buy_potential, c_birth_year AS birth_year,
       trim(ca_city) AS city, trim(ca_state) AS state, trim(w_warehouse_name) AS warehouse_name
  FROM lines LEFT JOIN item ON i_item_sk = item_sk LEFT JOIN customers ON c_customer_sk = customer_sk
  LEFT JOIN customer_address ON ca_address_sk = c_current_addr_sk LEFT JOIN warehouse ON w_warehouse_sk = warehouse_sk
"""

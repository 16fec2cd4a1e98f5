"""Declared schemas of the retail world's raw tables.

Every read names its schema; nothing is inferred. Keys are 64-bit, small
codes (store, warehouse, promotion, reason, call centre, income band) are
32-bit, money is ``decimal(7,2)`` as stored and dates are ``date``.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType)

MONEY = DecimalType(7, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, S, D = LongType(), IntegerType(), StringType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "warehouse": _schema(("w_warehouse_sk", L), ("w_warehouse_id", S), ("w_warehouse_name", S),
                         ("w_warehouse_sq_ft", I), ("w_city", S), ("w_state", S), ("w_country", S)),
    "reason": _schema(("r_reason_sk", L), ("r_reason_id", S), ("r_reason_desc", S)),
    "item": _schema(("i_item_sk", L), ("i_item_id", S), ("i_rec_start_date", D),
                    ("i_rec_end_date", D), ("i_product_name", S), ("i_current_price", MONEY),
                    ("i_brand", S), ("i_class", S), ("i_category", S), ("i_manufact", S),
                    ("i_size", S), ("i_container", S), ("i_color", S)),
    "customers": _schema(("c_customer_sk", L), ("c_customer_id", S), ("c_current_addr_sk", L),
                         ("c_income_band_sk", I), ("c_buy_potential", S), ("c_first_name", S),
                         ("c_last_name", S), ("c_birth_year", I), ("c_email_address", S)),
    "customer_address": _schema(("ca_address_sk", L), ("ca_address_id", S), ("ca_street", S),
                                ("ca_city", S), ("ca_county", S), ("ca_state", S), ("ca_zip", S),
                                ("ca_country", S)),
    "store_sales": _schema(("ss_ticket_number", L), ("ss_item_sk", L), ("ss_sold_date", D),
                           ("ss_customer_sk", L), ("ss_addr_sk", L), ("ss_store_sk", I),
                           ("ss_promo_sk", I), ("ss_quantity", I), ("ss_ext_sales_price", MONEY)),
    "web_sales": _schema(("ws_order_number", L), ("ws_item_sk", L), ("ws_sold_date", D),
                         ("ws_bill_customer_sk", L), ("ws_bill_addr_sk", L), ("ws_warehouse_sk", I),
                         ("ws_promo_sk", I), ("ws_quantity", I), ("ws_ext_sales_price", MONEY)),
    "catalog_sales": _schema(("cs_order_number", L), ("cs_item_sk", L), ("cs_sold_date", D),
                             ("cs_bill_customer_sk", L), ("cs_bill_addr_sk", L),
                             ("cs_warehouse_sk", I), ("cs_call_center_sk", I), ("cs_promo_sk", I),
                             ("cs_quantity", I), ("cs_ext_sales_price", MONEY)),
    "store_returns": _schema(("sr_ticket_number", L), ("sr_item_sk", L), ("sr_returned_date", D),
                             ("sr_customer_sk", L), ("sr_store_sk", I), ("sr_reason_sk", I),
                             ("sr_return_quantity", I), ("sr_return_amt", MONEY)),
    "web_returns": _schema(("wr_order_number", L), ("wr_item_sk", L), ("wr_returned_date", D),
                           ("wr_returning_customer_sk", L), ("wr_reason_sk", I),
                           ("wr_return_quantity", I), ("wr_return_amt", MONEY)),
    "catalog_returns": _schema(("cr_order_number", L), ("cr_item_sk", L), ("cr_returned_date", D),
                               ("cr_returning_customer_sk", L), ("cr_warehouse_sk", I),
                               ("cr_reason_sk", I), ("cr_return_quantity", I),
                               ("cr_return_amount", MONEY)),
    "inventory": _schema(("inv_date", D), ("inv_item_sk", L), ("inv_warehouse_sk", I),
                         ("inv_quantity_on_hand", I)),
}

DIMENSIONS = ("item", "customers", "customer_address", "warehouse", "reason")
SALES_FACTS = ("store_sales", "web_sales", "catalog_sales")
RETURN_FACTS = ("store_returns", "web_returns", "catalog_returns")
FACTS = SALES_FACTS + RETURN_FACTS + ("inventory",)
TABLES = DIMENSIONS + FACTS

# The date column of each fact, used to partition published tables by month.
FACT_DATE = {
    "store_sales": "ss_sold_date", "web_sales": "ws_sold_date", "catalog_sales": "cs_sold_date",
    "store_returns": "sr_returned_date", "web_returns": "wr_returned_date",
    "catalog_returns": "cr_returned_date", "inventory": "inv_date",
}

# Primary keys as declared; facts repeat them, which check_keys reports.
PRIMARY_KEYS = {
    "item": ("i_item_sk",), "customers": ("c_customer_sk",),
    "customer_address": ("ca_address_sk",), "warehouse": ("w_warehouse_sk",),
    "reason": ("r_reason_sk",),
    "store_sales": ("ss_item_sk", "ss_ticket_number"),
    "web_sales": ("ws_item_sk", "ws_order_number"),
    "catalog_sales": ("cs_item_sk", "cs_order_number"),
    "store_returns": ("sr_item_sk", "sr_ticket_number"),
    "web_returns": ("wr_item_sk", "wr_order_number"),
    "catalog_returns": ("cr_item_sk", "cr_order_number"),
    "inventory": ("inv_date", "inv_item_sk", "inv_warehouse_sk"),
}

# Declared N:1 relations: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("store_sales", "ss_item_sk", "item", "i_item_sk"),
    ("web_sales", "ws_item_sk", "item", "i_item_sk"),
    ("catalog_sales", "cs_item_sk", "item", "i_item_sk"),
    ("store_returns", "sr_item_sk", "item", "i_item_sk"),
    ("web_returns", "wr_item_sk", "item", "i_item_sk"),
    ("catalog_returns", "cr_item_sk", "item", "i_item_sk"),
    ("inventory", "inv_item_sk", "item", "i_item_sk"),
    ("store_sales", "ss_customer_sk", "customers", "c_customer_sk"),
    ("store_returns", "sr_customer_sk", "customers", "c_customer_sk"),
    ("web_sales", "ws_bill_customer_sk", "customers", "c_customer_sk"),
    ("catalog_sales", "cs_bill_customer_sk", "customers", "c_customer_sk"),
    ("web_returns", "wr_returning_customer_sk", "customers", "c_customer_sk"),
    ("catalog_returns", "cr_returning_customer_sk", "customers", "c_customer_sk"),
    ("store_sales", "ss_addr_sk", "customer_address", "ca_address_sk"),
    ("web_sales", "ws_bill_addr_sk", "customer_address", "ca_address_sk"),
    ("catalog_sales", "cs_bill_addr_sk", "customer_address", "ca_address_sk"),
    ("customers", "c_current_addr_sk", "customer_address", "ca_address_sk"),
    ("web_sales", "ws_warehouse_sk", "warehouse", "w_warehouse_sk"),
    ("catalog_sales", "cs_warehouse_sk", "warehouse", "w_warehouse_sk"),
    ("catalog_returns", "cr_warehouse_sk", "warehouse", "w_warehouse_sk"),
    ("inventory", "inv_warehouse_sk", "warehouse", "w_warehouse_sk"),
    ("store_returns", "sr_reason_sk", "reason", "r_reason_sk"),
    ("web_returns", "wr_reason_sk", "reason", "r_reason_sk"),
    ("catalog_returns", "cr_reason_sk", "reason", "r_reason_sk"),
)

"""The three sales facts, and the three return facts, as one table each.

Each channel's table is projected to common names and labelled; only the
arms of the requested channels are built, so a one-channel query scans one
table. Filters and column pruning on the union reach every arm's scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.world import World

CHANNELS = ("store", "web", "marketplace")

SALES_TABLE = {"store": "store_sales", "web": "web_sales", "marketplace": "catalog_sales"}
RETURNS_TABLE = {"store": "store_returns", "web": "web_returns", "marketplace": "catalog_returns"}

# Common sales columns and each channel's source column (None: not carried).
SALES_COLUMNS = {
    "line_ref": ("ss_ticket_number", "ws_order_number", "cs_order_number", "bigint"),
    "item_sk": ("ss_item_sk", "ws_item_sk", "cs_item_sk", "bigint"),
    "sold_date": ("ss_sold_date", "ws_sold_date", "cs_sold_date", "date"),
    "customer_sk": ("ss_customer_sk", "ws_bill_customer_sk", "cs_bill_customer_sk", "bigint"),
    "addr_sk": ("ss_addr_sk", "ws_bill_addr_sk", "cs_bill_addr_sk", "bigint"),
    "store_sk": ("ss_store_sk", None, None, "int"),
    "warehouse_sk": (None, "ws_warehouse_sk", "cs_warehouse_sk", "int"),
    "promo_sk": ("ss_promo_sk", "ws_promo_sk", "cs_promo_sk", "int"),
    "quantity": ("ss_quantity", "ws_quantity", "cs_quantity", "int"),
    "ext_sales_price": ("ss_ext_sales_price", "ws_ext_sales_price", "cs_ext_sales_price",
                        "decimal(7,2)"),
}

RETURNS_COLUMNS = {
    "line_ref": ("sr_ticket_number", "wr_order_number", "cr_order_number", "bigint"),
    "item_sk": ("sr_item_sk", "wr_item_sk", "cr_item_sk", "bigint"),
    "returned_date": ("sr_returned_date", "wr_returned_date", "cr_returned_date", "date"),
    "customer_sk": ("sr_customer_sk", "wr_returning_customer_sk", "cr_returning_customer_sk",
                    "bigint"),
    "store_sk": ("sr_store_sk", None, None, "int"),
    "warehouse_sk": (None, None, "cr_warehouse_sk", "int"),
    "reason_sk": ("sr_reason_sk", "wr_reason_sk", "cr_reason_sk", "int"),
    "return_quantity": ("sr_return_quantity", "wr_return_quantity", "cr_return_quantity", "int"),
    "return_amount": ("sr_return_amt", "wr_return_amt", "cr_return_amount", "decimal(7,2)"),
}


def resolve_channels(channel: str | Iterable[str] = "all") -> tuple[str, ...]:
    """'all' or one channel name or a list of them, validated."""
    if isinstance(channel, str):
        chosen = CHANNELS if channel == "all" else (channel,)
    else:
        chosen = tuple(channel)
    unknown = [c for c in chosen if c not in CHANNELS]
    if unknown:
        raise ValueError(f"unknown channel(s) {unknown}; expected 'all' or one of {CHANNELS}")
    return tuple(c for c in CHANNELS if c in chosen)


def _arm(df: DataFrame, channel: str, spec: dict, columns: Iterable[str] | None) -> DataFrame:
    position = CHANNELS.index(channel)
    wanted = list(spec) if columns is None else [c for c in spec if c in set(columns)]
    exprs = [F.lit(channel).alias("channel")]
    for name in wanted:
        source, dtype = spec[name][position], spec[name][3]
        exprs.append((F.col(source) if source else F.lit(None)).cast(dtype).alias(name))
    return df.select(*exprs)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def channel_sales(world: World, channel: str | Iterable[str] = "all",
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Sales lines of the chosen channels, labelled; every row kept.

    ``line_ref`` is the ticket or order number and is not unique across
    channels. ``store_sk`` is NULL off the store channel, ``warehouse_sk``
    NULL on it.
    """
    return _union([_arm(world[SALES_TABLE[c]], c, SALES_COLUMNS, columns)
                   for c in resolve_channels(channel)])


def channel_returns(world: World, channel: str | Iterable[str] = "all",
                    columns: Iterable[str] | None = None) -> DataFrame:
    """Return lines of the chosen channels, labelled; only the marketplace
    carries a warehouse and only the store a store."""
    return _union([_arm(world[RETURNS_TABLE[c]], c, RETURNS_COLUMNS, columns)
                   for c in resolve_channels(channel)])


def channel_list(spark, channels: Iterable[str] = CHANNELS) -> DataFrame:
    """The channel names as a small table, to keep a row per channel."""
    return spark.createDataFrame([(c,) for c in channels], "channel string")


# The same unions in plain SQL, for checking results in another engine.
CHANNEL_SALES_SQL = """
SELECT 'store' AS channel, ss_ticket_number AS line_ref, ss_item_sk AS item_sk,
       ss_sold_date AS sold_date, ss_customer_sk AS customer_sk, ss_addr_sk AS addr_sk,
       ss_store_sk AS store_sk, CAST(NULL AS INTEGER) AS warehouse_sk, ss_promo_sk AS promo_sk,
       ss_quantity AS quantity, ss_ext_sales_price AS ext_sales_price
  FROM store_sales
UNION ALL
SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date, ws_bill_customer_sk, ws_bill_addr_sk,
       CAST(NULL AS INTEGER), ws_warehouse_sk, ws_promo_sk, ws_quantity, ws_ext_sales_price
  FROM web_sales
UNION ALL
SELECT 'marketplace', cs_order_number, cs_item_sk, cs_sold_date, cs_bill_customer_sk,
       cs_bill_addr_sk, CAST(NULL AS INTEGER), cs_warehouse_sk, cs_promo_sk, cs_quantity,
       cs_ext_sales_price
  FROM catalog_sales
"""

CHANNEL_RETURNS_SQL = """
SELECT 'store' AS channel, sr_ticket_number AS line_ref, sr_item_sk AS item_sk,
       sr_returned_date AS returned_date, sr_customer_sk AS customer_sk, sr_store_sk AS store_sk,
       CAST(NULL AS INTEGER) AS warehouse_sk, sr_reason_sk AS reason_sk,
       sr_return_quantity AS return_quantity, sr_return_amt AS return_amount
  FROM store_returns
UNION ALL
SELECT 'web', wr_order_number, wr_item_sk, wr_returned_date, wr_returning_customer_sk,
       CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), wr_reason_sk, wr_return_quantity, wr_return_amt
  FROM web_returns
UNION ALL
SELECT 'marketplace', cr_order_number, cr_item_sk, cr_returned_date, cr_returning_customer_sk,
       CAST(NULL AS INTEGER), cr_warehouse_sk, cr_reason_sk, cr_return_quantity, cr_return_amount
  FROM catalog_returns
"""

CHANNEL_LIST_SQL = "SELECT * FROM (VALUES ('store'), ('web'), ('marketplace')) AS c(channel)"

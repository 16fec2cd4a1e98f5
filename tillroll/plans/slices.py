"""All fact tables as cubes by month, each sliced by one attribute at a time, in one table.

The seven facts are brought to one shape and joined with their items and customers
once. Each row then counts under every attribute of its cube. Rows are summed per order
before orders are counted, so that neither a hot item nor a large store fills a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import strip_blanks
from tillroll.sources.world import World

# Columns of each cube: date, order, item, customer, money, quantity, and the keys that are attributes themselves.
SALES = {
    "store_sales": ("ss_sold_date", "ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_ext_sales_price", "ss_quantity",
                    {"store": "ss_store_sk", "promotion": "ss_promo_sk"}),
    "web_sales": ("ws_sold_date", "ws_order_number", "ws_item_sk", "ws_bill_customer_sk", "ws_ext_sales_price", "ws_quantity",
                  {"promotion": "ws_promo_sk"}),
    "catalog_sales": ("cs_sold_date", "cs_order_number", "cs_item_sk", "cs_bill_customer_sk", "cs_ext_sales_price", "cs_quantity",
                      {"warehouse": "cs_warehouse_sk", "promotion": "cs_promo_sk"}),
}
RETURNS = {
    "store_returns": ("sr_returned_date", None, "sr_item_sk", "sr_customer_sk", "sr_return_amt", "sr_return_quantity",
                      {"store": "sr_store_sk", "reason": "sr_reason_sk"}),
    "web_returns": ("wr_returned_date", None, "wr_item_sk", "wr_returning_customer_sk", "wr_return_amt", "wr_return_quantity",
                    {"reason": "wr_reason_sk"}),
    "catalog_returns": ("cr_returned_date", None, "cr_item_sk", "cr_returning_customer_sk", "cr_return_amount", "cr_return_quantity",
                        {"warehouse": "cr_warehouse_sk", "reason": "cr_reason_sk"}),
}
MEASURES = {"revenue": "decimal(17,2)", "quantity": "bigint", "order_count": "bigint", "line_count": "bigint",
            "return_amount": "decimal(17,2)", "on_hand": "bigint"}


def _member(attribute: str, member: Column | str) -> Column:
    return F.struct(F.lit(attribute).alias("attribute"), (F.col(member) if isinstance(member, str) else member).cast("string").alias("member"))


def _fact(world: World, cube: str) -> DataFrame:
    day, order, item, customer, money, quantity, keys = (SALES | RETURNS)[cube]
    amounts = ("revenue", "return_amount") if cube in SALES else ("return_amount", "revenue")
    return world[cube].where(F.col(day).isNotNull()).select(
        F.lit(cube).alias("cube"), F.trunc(day, "month").alias("month"), (F.col(order) if order else F.lit(None).cast("long")).alias("line_ref"),
        F.col(item).alias("item_sk"), F.col(customer).alias("customer_sk"), F.col(money).alias(amounts[0]),
        F.lit(None).cast("decimal(7,2)").alias(amounts[1]), F.col(quantity).cast("long").alias("quantity"),
        F.lit(1 if order else None).cast("long").alias("line_count"), F.array(*[_member(a, c) for a, c in keys.items()]).alias("keys"))


def _stock(world: World) -> DataFrame:
    """Each item and warehouse with its latest non-NULL reading of the month; readings of one day add up."""
    day = world["inventory"].groupBy("inv_item_sk", "inv_warehouse_sk", "inv_date").agg(F.sum("inv_quantity_on_hand").alias("on_hand"))
    read = F.when(F.col("on_hand").isNotNull(), F.col("inv_date"))
    return (day.groupBy(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"), F.trunc("inv_date", "month").alias("month"))
            .agg(F.max_by("on_hand", read).alias("on_hand")))


def cube_slices(world: World) -> DataFrame:
    """One row per cube, attribute, member and month, with the measures of that cube.

    Unknown and NULL members form one NULL member, so every attribute of a cube has the
    same totals. Rows without a date belong to no month and are left out.
    """
    items = world["item"].select(F.col("i_item_sk").alias("item_sk"), strip_blanks("i_category").alias("category"))
    addresses = world["customer_address"].select("ca_address_sk", strip_blanks("ca_state").alias("state"))
    customers = (world["customers"].join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
                 .select(F.col("c_customer_sk").alias("customer_sk"), "state"))
    facts = reduce(DataFrame.unionByName, [_fact(world, cube) for cube in SALES | RETURNS])
    sliced = (facts.join(items, "item_sk", "left").join(customers, "customer_sk", "left")
              .withColumn("slice", F.explode(F.array_append(F.array_append("keys", _member("category", "category")), _member("state", "state")))))
    group = ["cube", "slice.attribute", "slice.member", "month"]
    # One row per order first: orders are then counted without a set of their numbers.
    orders = sliced.groupBy(*group, "line_ref").agg(*[F.sum(c).alias(c) for c in ("revenue", "return_amount", "quantity", "line_count")])
    total = {"order_count": F.when(F.sum("line_count").isNotNull(), F.count("line_ref"))}
    moved = orders.groupBy("cube", "attribute", "member", "month").agg(*[total.get(m, F.sum(m)).cast(t).alias(m) for m, t in MEASURES.items() if m != "on_hand"])
    stock = (_stock(world).join(items, "item_sk", "left")
             .withColumn("slice", F.explode(F.array(_member("category", "category"), _member("warehouse", "warehouse_sk"))))
             .groupBy(F.lit("inventory").alias("cube"), "slice.attribute", "slice.member", "month").agg(F.sum("on_hand").alias("on_hand")))
    return (moved.unionByName(stock, allowMissingColumns=True)
            .select("cube", "attribute", "member", "month", *[F.col(m).cast(t).alias(m) for m, t in MEASURES.items()]))


def sliced_cubes(spark: SparkSession, folder: str) -> DataFrame:
    """The cubes of the folder's tables."""
    return cube_slices(World.read(spark, folder))


def _slices_sql() -> str:
    arms = []
    for cube, (day, order, item, customer, money, quantity, keys) in (SALES | RETURNS).items():
        source = (f"{cube} f LEFT JOIN item ON i_item_sk = {item} LEFT JOIN customers ON c_customer_sk = {customer}"
                  f" LEFT JOIN customer_address ON ca_address_sk = c_current_addr_sk")
        for attribute, member in ({"category": "trim(i_category)", "state": "trim(ca_state)"} | keys).items():
            measures = (f"sum({money}), sum({quantity}), count(DISTINCT {order}), count(*), NULL" if order else
                        f"NULL, sum({quantity}), NULL, NULL, sum({money})")
            arms.append(f"SELECT '{cube}', '{attribute}', CAST({member} AS VARCHAR), CAST(date_trunc('month', {day}) AS DATE), {measures}, NULL"
                        f" FROM {source} WHERE {day} IS NOT NULL GROUP BY ALL")
    for attribute, member in {"category": "trim(i_category)", "warehouse": "inv_warehouse_sk"}.items():
        arms.append(f"SELECT 'inventory', '{attribute}', CAST({member} AS VARCHAR), m, NULL, NULL, NULL, NULL, NULL,"
                    f" sum(CASE WHEN inv_date = latest THEN inv_quantity_on_hand END) FROM stock LEFT JOIN item ON i_item_sk = inv_item_sk GROUP BY ALL")
    return f"""
WITH months AS (SELECT *, CAST(date_trunc('month', inv_date) AS DATE) AS m FROM inventory),
stock AS (SELECT *, max(CASE WHEN inv_quantity_on_hand IS NOT NULL THEN inv_date END) OVER (PARTITION BY inv_item_sk, inv_warehouse_sk, m) AS latest FROM months),
slices(cube, attribute, member, month, revenue, quantity, order_count, line_count, return_amount, on_hand) AS (
{' UNION ALL '.join(arms)})
SELECT * FROM slices
"""


#: The same table, with a statement of its own for every attribute.
CUBE_SLICES_SQL = _slices_sql()

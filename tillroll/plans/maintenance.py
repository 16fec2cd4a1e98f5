"""Table maintenance: re-dating, currency conversion, dimension patches,
label trimming, cascading deletes and removal of copied weeks.

Mutators return new DataFrames or a new ``World``; nothing is changed in
place. ``tillroll.sources.publish`` writes the result once and refuses a
second application of the same step with other parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from tillroll.functions.money import col_of
from tillroll.operators.channels import (CHANNEL_SALES_SQL, RETURNS_TABLE, SALES_TABLE,
                                         channel_sales, resolve_channels)
from tillroll.sources.schemas import TABLES
from tillroll.sources.world import World

# ---------------------------------------------------------------- re-dating


def shift_years(c: Column | str, years: int) -> Column:
    """Move a date by whole calendar years; 29 February lands on the 28th
    when the target year has none; NULL stays NULL."""
    return F.add_months(col_of(c), 12 * years)


def redate_table(df: DataFrame, years: int, birth_year: str | None = None) -> DataFrame:
    """Shift every date column (found by type) and the birth year."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DateType):
            cols.append(shift_years(f.name, years).alias(f.name))
        elif f.name == birth_year:
            cols.append((F.col(f.name) + years).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def redate_world(world: World, years: int) -> World:
    """Every table with its dates (and customers' birth years) moved by ``years``."""
    return world.replace(**{name: redate_table(world[name], years,
                                               "c_birth_year" if name == "customers" else None)
                            for name in TABLES if name in world})


def redate_facts(world: World, years: int = 1) -> DataFrame:
    """The three sales facts as one table with sold dates moved by ``years``."""
    moved = redate_world(world, years)
    lines = channel_sales(moved, "all", ["line_ref", "item_sk", "sold_date", "quantity",
                                         "ext_sales_price"])
    return lines


REDATE_FACTS_SQL = f"""
WITH sales AS ({CHANNEL_SALES_SQL})
SELECT channel, line_ref, item_sk, CAST(sold_date + INTERVAL 1 YEAR AS DATE) AS sold_date, quantity,
       ext_sales_price
  FROM sales
"""

# ------------------------------------------------------- currency conversion


def convert_money(c: Column | str, rate: float, precision: int = 12, scale: int = 2) -> Column:
    """Multiply by the rate; below 100 in absolute value round to cents,
    else to the nearest 10; halves away from zero, negatives mirror."""
    wide = col_of(c).cast(f"decimal({precision},{scale})")
    product = wide * F.lit(rate).cast("decimal(12,6)")
    converted = F.when(F.abs(product) < 100, F.round(product, 2)).otherwise(F.round(product, -1))
    return converted.cast(f"decimal({precision},{scale})")


def convert_table(df: DataFrame, rate: float, precision: int = 12) -> DataFrame:
    """Widen and convert every money (decimal) column of a table."""
    return df.select(*[convert_money(f.name, rate, precision, f.dataType.scale).alias(f.name)
                       if isinstance(f.dataType, DecimalType) else F.col(f.name)
                       for f in df.schema.fields])


def convert_world(world: World, rate: float) -> World:
    """Every money column of every table converted at ``rate``."""
    return world.replace(**{name: convert_table(world[name], rate)
                            for name in TABLES if name in world})


def convert_currency(world: World, rate: float = 23) -> DataFrame:
    """Store sales money widened and converted, one row per store line."""
    ss = world["store_sales"]
    return ss.select(F.col("ss_ticket_number").alias("ticket_number"),
                     F.col("ss_item_sk").alias("item_sk"),
                     F.col("ss_ext_sales_price").cast("decimal(12,2)").alias("ext_sales_price"),
                     convert_money("ss_ext_sales_price", rate).alias("converted"))


CONVERT_CURRENCY_SQL = """
WITH p AS (SELECT ss_ticket_number AS ticket_number, ss_item_sk AS item_sk,
                  CAST(ss_ext_sales_price AS DECIMAL(12, 2)) AS ext_sales_price,
                  CAST(ss_ext_sales_price AS DECIMAL(18, 2)) * 23 AS product
             FROM store_sales)
SELECT ticket_number, item_sk, ext_sales_price,
       CAST(CASE WHEN abs(product) < 100 THEN product
                 ELSE sign(product) * floor((abs(product) + 5) / 10) * 10 END AS DECIMAL(12, 2))
         AS converted
  FROM p
"""

# ------------------------------------------------------------ dimension patch


def patch_dimension(dim: DataFrame, patch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite display columns of ``dim`` by key from ``patch`` (key plus
    some of ``columns``); keys never change, unknown patch keys add nothing,
    and applying the same patch twice equals applying it once."""
    renamed = patch.select(F.col(key).alias("_pkey"),
                           *[F.col(c).alias(f"_p_{c}") for c in columns if c in patch.columns])
    joined = dim.join(F.broadcast(renamed), F.col(key) == F.col("_pkey"), "left")
    return joined.select(*[
        F.when(F.col("_pkey").isNotNull(), F.col(f"_p_{f}")).otherwise(F.col(f)).alias(f)
        if f in columns and f in patch.columns else F.col(f) for f in dim.columns])


WAREHOUSE_NAME_PATCH = {1: "North Gate Hub", 4: "Lakeshore Depot", 9: "Nowhere"}


def patch_warehouse_names(world: World, patch: Mapping[int, str] = WAREHOUSE_NAME_PATCH) -> DataFrame:
    """Warehouses with display names overwritten from a small key -> name patch."""
    spark = world["warehouse"].sparkSession
    patch_df = spark.createDataFrame(list(patch.items()), "w_warehouse_sk bigint, w_warehouse_name string")
    return patch_dimension(world["warehouse"], patch_df, "w_warehouse_sk", ["w_warehouse_name"])


PATCH_DIMENSION_SQL = """
SELECT w_warehouse_sk, w_warehouse_id,
       CASE w_warehouse_sk WHEN 1 THEN 'North Gate Hub' WHEN 4 THEN 'Lakeshore Depot'
                           WHEN 9 THEN 'Nowhere' ELSE w_warehouse_name END AS w_warehouse_name,
       w_warehouse_sq_ft, w_city, w_state, w_country
  FROM warehouse
"""

# -------------------------------------------------------------- label trimming

ITEM_LABELS = ("i_brand", "i_class", "i_category", "i_manufact", "i_size", "i_container", "i_color",
               "i_product_name")


def trim_padding(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop trailing blanks (spaces only) from the columns; the result fails
    at execution if any value still ends with a blank."""
    out = []
    for f in df.columns:
        if f in columns:
            t = F.rtrim(F.col(f))
            out.append(F.when(t.endswith(" "), F.raise_error(F.lit(f"padding left in {f}")))
                       .otherwise(t).alias(f))
        else:
            out.append(F.col(f))
    return df.select(*out)


def trim_labels(world: World) -> DataFrame:
    """Item labels without fixed-width padding; leading blanks, case and
    accents stay."""
    item = trim_padding(world["item"], ITEM_LABELS)
    return item.select("i_item_sk", "i_product_name", "i_brand", "i_class", "i_category",
                       "i_manufact")


TRIM_LABELS_SQL = """
SELECT i_item_sk, rtrim(i_product_name, ' ') AS i_product_name, rtrim(i_brand, ' ') AS i_brand,
       rtrim(i_class, ' ') AS i_class, rtrim(i_category, ' ') AS i_category,
       rtrim(i_manufact, ' ') AS i_manufact
  FROM item
"""

# ------------------------------------------------------------ cascading delete


def cascade_delete(world: World, predicate: Column, channel: str = "marketplace") -> World:
    """Delete the channel's sales lines matching ``predicate`` together with
    the returns of the same order and item; no orphan return is left."""
    sales_name, returns_name = SALES_TABLE[channel], RETURNS_TABLE[channel]
    sales, rets = world[sales_name], world[returns_name]
    order_col, item_col = sales.columns[0], sales.columns[1]
    r_order, r_item = rets.columns[0], rets.columns[1]
    hit = F.coalesce(predicate, F.lit(False))
    deleted = (sales.where(hit).select(F.col(order_col).alias(r_order), F.col(item_col).alias(r_item))
               .distinct())
    return world.replace(**{
        sales_name: sales.where(~hit),
        returns_name: rets.join(deleted, [r_order, r_item], "left_anti"),
    })


def march_2025_warehouse_4() -> Column:
    return ((F.col("cs_warehouse_sk") == 4)
            & F.col("cs_sold_date").between(F.lit(dt.date(2025, 3, 1)), F.lit(dt.date(2025, 3, 31))))


def cascade_delete_returns(world: World) -> DataFrame:
    """Marketplace returns left after deleting the warehouse-4 lines of March
    2025 together with their returns."""
    return cascade_delete(world, march_2025_warehouse_4())["catalog_returns"]


CASCADE_DELETE_SQL = """
SELECT * FROM catalog_returns r
 WHERE NOT EXISTS (SELECT 1 FROM catalog_sales s
                    WHERE s.cs_warehouse_sk = 4
                      AND s.cs_sold_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
                      AND s.cs_order_number = r.cr_order_number AND s.cs_item_sk = r.cr_item_sk)
"""

# ---------------------------------------------------------- removing copied weeks


def extend_reset(world: World, base_end: dt.date = dt.date(2025, 12, 31),
                 channel: str = "all") -> World:
    """Remove copies beyond ``base_end``: first the returns whose sale (same
    order and item) is a copy, then the copied sales and stock snapshots.
    Undated sales and snapshots stay."""
    replaced: dict[str, DataFrame] = {}
    for ch in resolve_channels(channel):
        sales, rets = world[SALES_TABLE[ch]], world[RETURNS_TABLE[ch]]
        order_col, item_col, date_col = sales.columns[0], sales.columns[1], sales.columns[2]
        r_order, r_item = rets.columns[0], rets.columns[1]
        copied = F.coalesce(F.col(date_col) > F.lit(base_end), F.lit(False))
        copies = (sales.where(copied)
                  .select(F.col(order_col).alias(r_order), F.col(item_col).alias(r_item)).distinct())
        replaced[RETURNS_TABLE[ch]] = rets.join(copies, [r_order, r_item], "left_anti")
        replaced[SALES_TABLE[ch]] = sales.where(~copied)
    inv = world["inventory"]
    replaced["inventory"] = inv.where(~F.coalesce(F.col("inv_date") > F.lit(base_end), F.lit(False)))
    return world.replace(**replaced)


def extend_reset_sales(world: World, base_end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Marketplace sales left after removing the copies beyond ``base_end``."""
    return extend_reset(world, base_end, "marketplace")["catalog_sales"]


EXTEND_RESET_SQL = """
SELECT * FROM catalog_sales WHERE cs_sold_date <= DATE '2025-12-31' OR cs_sold_date IS NULL
"""

# --------------------------------------------------------------- sampled update


def sampled_update(df: DataFrame, scope: Column, key: Column, salt: str, percent: int,
                   values: Mapping[str, Column]) -> DataFrame:
    """Overwrite columns for a stable cohort: rows in ``scope`` whose
    ``stable_hash(salt, key) % 100 < percent`` get the new values (zeroed
    stock, a reassigned reason); every other row is unchanged."""
    from tillroll.functions.hashing import in_cohort
    hit = F.coalesce(scope, F.lit(False)) & in_cohort(key, salt, percent)
    return df.select(*[F.when(hit, values[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                       if c in values else F.col(c) for c in df.columns])


# ------------------------------------------------------- journaled stock changes

JOURNAL_SCHEMA = "inv_date date, inv_item_sk bigint, inv_warehouse_sk int, old_quantity int, inserted boolean"


def journaled_upsert(inventory: DataFrame, changes: DataFrame, mode: str = "set") -> tuple[DataFrame, DataFrame]:
    """Raise (``mode='add'``) or set the latest stock of (item, warehouse)
    pairs; a pair with no snapshot gets one on the change's date. Returns
    (new inventory, journal); the journal keeps every old row of each changed
    snapshot (NULL and restated ones included) or marks it inserted, so ``undo_journal``
    restores the input exactly. ``changes``: (inv_date, inv_item_sk,
    inv_warehouse_sk, quantity); the date is used only for inserts."""
    from tillroll.operators.snapshot import latest_snapshot
    keys = ["inv_item_sk", "inv_warehouse_sk"]
    latest = (latest_snapshot(inventory.join(changes.select(*keys), keys, "left_semi"), "inv_date", keys)
              .select("inv_date", *keys).distinct())
    target = (changes.select(F.col("inv_date").alias("_new_date"), *keys, "quantity")
              .join(latest, keys, "left")
              .select(F.coalesce("inv_date", "_new_date").alias("inv_date"), *keys, "quantity",
                      F.col("inv_date").isNull().alias("inserted")))
    snap = ["inv_date", *keys]
    old = inventory.join(target.select(*snap), snap, "left_semi")
    journal = (target.select(*snap, "inserted").distinct()
               .join(old.select(*snap, F.col("inv_quantity_on_hand").alias("old_quantity")), snap, "left")
               .select(*snap, "old_quantity", "inserted"))
    new_q = (F.col("quantity") if mode == "set"
             else F.coalesce(F.col("inv_quantity_on_hand"), F.lit(0)) + F.col("quantity"))
    updated = (inventory.join(target.where(~F.col("inserted")).select(*snap, "quantity"), snap, "left")
               .select(*snap, F.when(F.col("quantity").isNotNull(), new_q)
                       .otherwise(F.col("inv_quantity_on_hand")).cast("int").alias("inv_quantity_on_hand")))
    inserted = target.where("inserted").select(*snap, F.col("quantity").cast("int").alias("inv_quantity_on_hand"))
    return updated.unionByName(inserted).select(*inventory.columns), journal


def undo_journal(inventory: DataFrame, journal: DataFrame) -> DataFrame:
    """Put the journaled old rows back (NULL too) and drop inserted snapshots."""
    snap = ["inv_date", "inv_item_sk", "inv_warehouse_sk"]
    kept = inventory.join(journal.select(*snap).distinct(), snap, "left_anti")
    old = journal.where(~F.col("inserted")).select(*snap, F.col("old_quantity").alias("inv_quantity_on_hand"))
    return kept.select(*inventory.columns).unionByName(old)


# ----------------------------------------------------------- geography remap


def remap_geography(addresses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Many-to-one state -> region map: ``mapping`` (state, region,
    region_code, town, postcode_prefix) must hold a '(null)' row for
    addresses without a state. The new postcode is the prefix plus a
    two-digit suffix by a stable hash of the address; the map is a small
    table and is broadcast."""
    from tillroll.functions.hashing import stable_hash
    key = F.coalesce(F.upper(F.trim("ca_state")), F.lit("(null)"))
    mapped = addresses.join(F.broadcast(mapping.withColumnRenamed("state", "_state")),
                            key == F.col("_state"), "left")
    suffix = F.lpad((stable_hash(F.lit("zip"), F.col("ca_address_sk")) % 100).cast("string"), 2, "0")
    return mapped.select(
        *[c for c in addresses.columns if c not in ("ca_state", "ca_city", "ca_zip")],
        F.col("region").alias("ca_state"), F.col("town").alias("ca_city"),
        F.concat(F.col("postcode_prefix"), suffix).alias("ca_zip"), "region_code")


# ------------------------------------------------------------ publishing steps

def _publish_world(world: World, target: str, version: str, names=TABLES) -> int:
    from tillroll.sources.publish import publish_tables
    counts = publish_tables({n: world[n] for n in names if n in world}, target, version)
    return int(counts.agg(F.sum("rows")).collect()[0][0] or 0)


def publish_redated(world: World, years: int, target: str, log_dir: str) -> int:
    """Shift every date column and birth year of every table by ``years`` and
    publish the result under ``target``; the shift is recorded under
    ``log_dir`` and a second shift with other parameters is refused."""
    from tillroll.sources.publish import apply_once, fingerprint
    spark = world["warehouse"].sparkSession
    return apply_once(spark, log_dir, "redate", {"years": years},
                      lambda: _publish_world(redate_world(world, years), target,
                                             "v" + fingerprint({"redate": years})))


def publish_converted(world: World, rate: float, target: str, log_dir: str) -> int:
    """Convert every money column of every table at ``rate`` and publish;
    a second conversion with another rate is refused."""
    from tillroll.sources.publish import apply_once, fingerprint
    spark = world["warehouse"].sparkSession
    return apply_once(spark, log_dir, "currency", {"rate": rate},
                      lambda: _publish_world(convert_world(world, rate), target,
                                             "v" + fingerprint({"currency": rate})))


def publish_cascade_delete(world: World, predicate: Column, target: str, version: str,
                           channel: str = "marketplace") -> int:
    """Write the channel's sales without the deleted lines and its returns
    without theirs as one version: both tables are published together (the
    marker is written after both) or neither is."""
    after = cascade_delete(world, predicate, channel)
    return _publish_world(after, target, version, (SALES_TABLE[channel], RETURNS_TABLE[channel]))


#: What was copied to extend the facts: the table, the week copied and the week it was dated to.
EXTENSION_SCHEMA = "table_name string, copied_week date, dated_week date, rows bigint"


def publish_extend_reset(world: World, base_end: dt.date, target: str, version: str) -> int:
    """Publish the world without copies beyond ``base_end`` (returns of
    copied sales first, then the sales and stock snapshots), together with an
    empty list of extensions."""
    after = extend_reset(world, base_end)
    nothing = world["warehouse"].sparkSession.createDataFrame([], EXTENSION_SCHEMA)
    return _publish_world(after.replace(extensions=nothing), target, version, (*TABLES, "extensions"))

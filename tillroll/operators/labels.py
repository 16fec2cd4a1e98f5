"""Labels and declared relations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.world import World


def value_labels(df: DataFrame, column: str, labels: DataFrame, group: str, locale: str,
                 out: str | None = None) -> DataFrame:
    """Show a stored code by its label in ``locale``; an unlabelled code
    shows as itself. ``labels`` (group, key, locale, label) is a small
    table, broadcast."""
    out = out or f"{column}_label"
    mine = (labels.where((F.col("group") == group) & (F.col("locale") == locale))
            .select(F.col("key").alias("_lkey"), F.col("label").alias("_label")))
    joined = df.join(F.broadcast(mine), F.col(column).cast("string") == F.col("_lkey"), "left")
    return joined.withColumn(out, F.coalesce("_label", F.col(column).cast("string"))).drop("_lkey", "_label")


# Declared N:1 relations between entities: (from, to, [(from column, to column)]).
RELATIONS = {
    ("sales", "item"): [("item_sk", "i_item_sk")],
    ("sales", "customers"): [("customer_sk", "c_customer_sk")],
    ("sales", "customer_address"): [("addr_sk", "ca_address_sk")],
    ("sales", "warehouse"): [("warehouse_sk", "w_warehouse_sk")],
    ("returns", "reason"): [("reason_sk", "r_reason_sk")],
    ("returns", "item"): [("item_sk", "i_item_sk")],
    ("customers", "customer_address"): [("c_current_addr_sk", "ca_address_sk")],
}


def relation_join(df: DataFrame, entity: str, world: World, path: Sequence[str],
                  how: str = "inner") -> DataFrame:
    """Follow declared relations from ``entity`` through ``path`` (for
    example sales -> customers -> customer_address) without writing a join
    condition. Inner joins drop rows whose key is NULL or unknown."""
    current = entity
    for target in path:
        pairs = RELATIONS.get((current, target))
        if pairs is None:
            raise ValueError(f"no declared relation {current} -> {target}")
        right = world.dimension(target)
        cond = None
        for a, b in pairs:
            c = df[a] == right[b]
            cond = c if cond is None else cond & c
        df = df.join(right, cond, how)
        current = target
    return df

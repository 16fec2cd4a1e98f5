"""Row scope: what a caller limited to some warehouses may see."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F

from tillroll.sources.world import World


def row_scope(world: World, warehouses: Iterable[int]) -> World:
    """Restrict web and marketplace sales and inventory to the warehouses,
    before any aggregate reads them. Lines with a NULL warehouse are outside
    every scope. Store lines and return documents stay whole."""
    keys = sorted(set(int(w) for w in warehouses))
    return world.replace(
        web_sales=world["web_sales"].where(F.col("ws_warehouse_sk").isin(keys)),
        catalog_sales=world["catalog_sales"].where(F.col("cs_warehouse_sk").isin(keys)),
        inventory=world["inventory"].where(F.col("inv_warehouse_sk").isin(keys)),
    )

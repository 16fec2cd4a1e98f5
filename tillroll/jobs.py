"""Runnable jobs: each takes a session and the folder holding the world's
tables (``{folder}/{table}.parquet``) and returns the result DataFrame with
the default parameters of its query.

These are the entry points a scheduler calls; the functions they wrap take
a ``World`` and parameters and can be composed freely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (cube, decisions, entities, maintenance, operational, quality,
                            recon, release, returnflow, saved, settlement, timeline)
from tillroll.session import shared_dir, source_dir
from tillroll.sources import publish
from tillroll.sources.world import World


def _world(spark: SparkSession, path: str) -> World:
    return World.read(spark, path)


# saved queries
def channel_revenue_monthly(spark: SparkSession, path: str) -> DataFrame:
    return saved.channel_revenue_monthly(_world(spark, path))


def channel_revenue_yoy(spark: SparkSession, path: str) -> DataFrame:
    return saved.channel_revenue_yoy(_world(spark, path))


def channel_revenue_monthly_yoy(spark: SparkSession, path: str) -> DataFrame:
    return saved.channel_revenue_monthly_yoy(_world(spark, path))


def category_revenue(spark: SparkSession, path: str) -> DataFrame:
    return saved.category_revenue(_world(spark, path))


def marketplace_revenue_by_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return saved.marketplace_revenue_by_warehouse(_world(spark, path))


def top_items_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    return saved.top_items_by_revenue(_world(spark, path))


def returns_by_reason(spark: SparkSession, path: str) -> DataFrame:
    return saved.returns_by_reason(_world(spark, path))


def returns_rate_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return saved.returns_rate_by_channel(_world(spark, path))


def warehouse_stockout_weeks(spark: SparkSession, path: str) -> DataFrame:
    return saved.warehouse_stockout_weeks(_world(spark, path))


def warehouse_stockout_week_count(spark: SparkSession, path: str) -> DataFrame:
    return saved.warehouse_stockout_week_count(_world(spark, path))


def inventory_on_hand_series(spark: SparkSession, path: str) -> DataFrame:
    return saved.inventory_on_hand_series(_world(spark, path))


def customer_channel_overlap(spark: SparkSession, path: str) -> DataFrame:
    return saved.customer_channel_overlap(_world(spark, path))


def revenue_by_customer_state(spark: SparkSession, path: str) -> DataFrame:
    return saved.revenue_by_customer_state(_world(spark, path))


def buyer_age_profile(spark: SparkSession, path: str) -> DataFrame:
    return saved.buyer_age_profile(_world(spark, path))


def promo_share(spark: SparkSession, path: str) -> DataFrame:
    return saved.promo_share(_world(spark, path))


def store_sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    return saved.store_sales_by_month(_world(spark, path))


def customer_running_total(spark: SparkSession, path: str) -> DataFrame:
    return saved.customer_running_total(_world(spark, path))


# cube and measures
def sales_cube(spark: SparkSession, path: str) -> DataFrame:
    return cube.sales_cube(_world(spark, path))


def product_hierarchy_rollup(spark: SparkSession, path: str) -> DataFrame:
    return cube.product_hierarchy_rollup(_world(spark, path))


def calendar_rollup(spark: SparkSession, path: str) -> DataFrame:
    return cube.calendar_rollup(_world(spark, path))


def on_hand_semi_additive(spark: SparkSession, path: str) -> DataFrame:
    return cube.on_hand_semi_additive(_world(spark, path))


def average_order_value(spark: SparkSession, path: str) -> DataFrame:
    return cube.average_order_value(_world(spark, path))


def channel_share(spark: SparkSession, path: str) -> DataFrame:
    return cube.channel_share(_world(spark, path))


def avg_customer_revenue(spark: SparkSession, path: str) -> DataFrame:
    return cube.avg_customer_revenue(_world(spark, path))


def late_reason_share(spark: SparkSession, path: str) -> DataFrame:
    return cube.late_reason_share(_world(spark, path))


def revenue_vs_baseline(spark: SparkSession, path: str) -> DataFrame:
    return cube.revenue_vs_baseline(_world(spark, path))


def period_revenue_by_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return cube.period_revenue_by_warehouse(_world(spark, path))


def product_filter_revenue(spark: SparkSession, path: str) -> DataFrame:
    return cube.product_filter_revenue(_world(spark, path))


def scoped_revenue_by_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return cube.scoped_revenue_by_warehouse(_world(spark, path))


# derived entities
def channel_sales(spark: SparkSession, path: str) -> DataFrame:
    return entities.sales_lines(_world(spark, path))


def channel_returns(spark: SparkSession, path: str) -> DataFrame:
    return entities.return_lines(_world(spark, path))


def revenue_per_customer(spark: SparkSession, path: str) -> DataFrame:
    return entities.revenue_per_customer(_world(spark, path))


def stockouts_monthly_dc(spark: SparkSession, path: str) -> DataFrame:
    return entities.stockouts_monthly_dc(_world(spark, path))


def latest_stock(spark: SparkSession, path: str) -> DataFrame:
    return entities.latest_stock(_world(spark, path))


# profiling battery
def recon_rowcounts(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_rowcounts(_world(spark, path))


def recon_channel_year(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_channel_year(_world(spark, path))


def recon_channel_month(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_channel_month(_world(spark, path))


def recon_returns_year(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_returns_year(_world(spark, path))


def recon_reason_mix(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_reason_mix(_world(spark, path))


def recon_category_channel_year(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_category_channel_year(_world(spark, path))


def recon_store_year(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_store_year(_world(spark, path))


def recon_customer_state_year(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_customer_state_year(_world(spark, path))


def recon_channel_overlap(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_channel_overlap(_world(spark, path))


def recon_inventory_zero_share(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_inventory_zero_share(_world(spark, path))


def recon_warehouse_zero_weeks(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_warehouse_zero_weeks(_world(spark, path))


def recon_promo_share(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_promo_share(_world(spark, path))


def recon_buyer_age(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_buyer_age(_world(spark, path))


def recon_income_band_mix(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_income_band_mix(_world(spark, path))


def recon_hygiene(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_hygiene(_world(spark, path))


def recon_holiday_share(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_holiday_share(_world(spark, path))


def recon_warehouse_share(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_warehouse_share(_world(spark, path))


def recon_extended_months(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_extended_months(_world(spark, path))


# operational tables
def derive_orders(spark: SparkSession, path: str) -> DataFrame:
    return operational.derive_orders(_world(spark, path))


def derive_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return operational.derive_order_lines(_world(spark, path))


def derive_price_list(spark: SparkSession, path: str) -> DataFrame:
    return release.world_price_list(_world(spark, path))


def customer_center(spark: SparkSession, path: str) -> DataFrame:
    return operational.customer_center(_world(spark, path))


# decisions
def customer_return_share(spark: SparkSession, path: str) -> DataFrame:
    return decisions.customer_return_share(_world(spark, path))


def return_stock_at_center(spark: SparkSession, path: str) -> DataFrame:
    return decisions.return_stock_at_center(_world(spark, path))


def return_bought_here(spark: SparkSession, path: str) -> DataFrame:
    return decisions.return_bought_here(_world(spark, path))


def return_age_working_days(spark: SparkSession, path: str) -> DataFrame:
    return decisions.return_age_working_days(_world(spark, path))


def return_settlement_due(spark: SparkSession, path: str) -> DataFrame:
    return decisions.return_settlement_due(_world(spark, path))


def reorder_proposals(spark: SparkSession, path: str) -> DataFrame:
    """Propose purchases, and write the verdicts and proposals once per source and date."""
    work, run = source_dir(spark, "decisions", path), f"reorder-{decisions.AS_OF}"
    return decisions.run_reorder_proposals(_world(spark, path), f"{work}/ledger", f"{work}/proposals", run)


def winback(spark: SparkSession, path: str) -> DataFrame:
    """Offer lapsed customers a return, and record verdicts and mails once per source and date."""
    work, run = source_dir(spark, "decisions", path), f"winback-{decisions.AS_OF}"
    mailed_at = dt.datetime.combine(decisions.AS_OF, dt.time(12))
    return decisions.run_winback(_world(spark, path), f"{work}/ledger", f"{work}/mails", run, mailed_at)


# maintenance
def load_world(spark: SparkSession, path: str) -> DataFrame:
    """Publish the folder's tables under the shared folder; the target is
    named by the source, so loading the same source again changes nothing."""
    target = f"{shared_dir(spark)}/tillroll/world/{publish.fingerprint(path)}"
    return publish.load_world(spark, path, target)


def _changed(spark: SparkSession, path: str, change: str) -> tuple[World, str]:
    """The folder's world, and where a change of it is published: in one place as long as its files stay the same."""
    world = _world(spark, path)
    return world, f"{source_dir(spark, change, path)}/{publish.fingerprint(world.state())}"


def redate_facts(spark: SparkSession, path: str, years: int = 1) -> DataFrame:
    """Publish all tables with their dates moved by ``years``, once, and return the moved sales lines."""
    world, target = _changed(spark, path, "redate")
    maintenance.publish_redated(world, years, f"{target}/tables", f"{target}/steps")
    return maintenance.redate_facts(publish.read_published(spark, f"{target}/tables"), 0)


def convert_currency(spark: SparkSession, path: str, rate: float = 23) -> DataFrame:
    """Publish all tables with their money converted at ``rate``, once, and return store prices before and after."""
    world, target = _changed(spark, path, "currency")
    maintenance.publish_converted(world, rate, f"{target}/tables", f"{target}/steps")
    return maintenance.convert_currency(world, rate)


def patch_dimension(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.patch_warehouse_names(_world(spark, path))


def trim_labels(spark: SparkSession, path: str) -> DataFrame:
    return maintenance.trim_labels(_world(spark, path))


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    """Publish marketplace sales and returns without the deleted lines, both or neither, and return the returns that are left."""
    world, target = _changed(spark, path, "cascade_delete")
    maintenance.publish_cascade_delete(world, maintenance.march_2025_warehouse_4(), target, "march-2025-warehouse-4")
    return publish.read_published(spark, target)["catalog_returns"]


def extend_reset(spark: SparkSession, path: str, base_end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Publish all tables without copied weeks beyond ``base_end``, and return the marketplace sales that are left."""
    world, target = _changed(spark, path, "extend_reset")
    maintenance.publish_extend_reset(world, base_end, target, f"until-{base_end}")
    return publish.read_published(spark, target)["catalog_sales"]


# quality
def check_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_keys(_world(spark, path))


def check_columns(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_columns(_world(spark, path))


def reconcile_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return quality.reconcile_monthly_revenue(_world(spark, path))


# table maintenance and fingerprints
def table_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    return quality.world_fingerprints(_world(spark, path))


def public_holidays(spark: SparkSession, path: str) -> DataFrame:
    return recon.public_holidays_of_sales_years(_world(spark, path))

"""The profiling battery and derived entities against independent SQL answers."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tillroll import World
from tillroll.plans import entities, recon

CASES = [
    (entities.sales_lines, entities.SALES_LINES_SQL),
    (entities.return_lines, entities.RETURN_LINES_SQL),
    (entities.revenue_per_customer, entities.REVENUE_PER_CUSTOMER_SQL),
    (entities.stockouts_monthly_dc, entities.STOCKOUTS_MONTHLY_DC_SQL),
    (entities.latest_stock, entities.LATEST_STOCK_SQL),
    (recon.recon_rowcounts, recon.RECON_ROWCOUNTS_SQL),
    (recon.recon_channel_year, recon.RECON_CHANNEL_YEAR_SQL),
    (recon.recon_channel_month, recon.RECON_CHANNEL_MONTH_SQL),
    (recon.recon_returns_year, recon.RECON_RETURNS_YEAR_SQL),
    (recon.recon_reason_mix, recon.RECON_REASON_MIX_SQL),
    (recon.recon_category_channel_year, recon.RECON_CATEGORY_CHANNEL_YEAR_SQL),
    (recon.recon_store_year, recon.RECON_STORE_YEAR_SQL),
    (recon.recon_customer_state_year, recon.RECON_CUSTOMER_STATE_YEAR_SQL),
    (recon.recon_channel_overlap, recon.RECON_CHANNEL_OVERLAP_SQL),
    (recon.recon_inventory_zero_share, recon.RECON_INVENTORY_ZERO_SHARE_SQL),
    (recon.recon_warehouse_zero_weeks, recon.RECON_WAREHOUSE_ZERO_WEEKS_SQL),
    (recon.recon_promo_share, recon.RECON_PROMO_SHARE_SQL),
    (recon.recon_buyer_age, recon.RECON_BUYER_AGE_SQL),
    (recon.recon_income_band_mix, recon.RECON_INCOME_BAND_MIX_SQL),
    (recon.recon_hygiene, recon.RECON_HYGIENE_SQL),
    (recon.recon_warehouse_share, recon.RECON_WAREHOUSE_SHARE_SQL),
    (recon.recon_extended_months, recon.RECON_EXTENDED_MONTHS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(World.read(spark, path)), sql, path)

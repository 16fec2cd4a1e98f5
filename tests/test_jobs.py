"""Jobs that publish what they change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tillroll import World, jobs
from tillroll.plans import maintenance
from tillroll.session import source_dir
from tillroll.sources import publish
from tillroll.sources.schemas import TABLES


def published(spark, folder, change, part=""):
    state = publish.fingerprint(World.read(spark, folder).state())
    return publish.read_published(spark, f"{source_dir(spark, change, folder)}/{state}{part}")


def test_dates_and_money_change_in_all_tables_once(spark, odd_dir):
    assert_same_rows(jobs.redate_facts(spark, odd_dir), maintenance.REDATE_FACTS_SQL, odd_dir)
    assert_same_rows(jobs.convert_currency(spark, odd_dir), maintenance.CONVERT_CURRENCY_SQL, odd_dir)
    world, moved, converted = World.read(spark, odd_dir), published(spark, odd_dir, "redate", "/tables"), published(spark, odd_dir, "currency", "/tables")
    assert all(moved[n].count() == world[n].count() == converted[n].count() for n in TABLES)
    latest = lambda w: w["inventory"].agg(F.max("inv_date"), F.lit(0)).first()[0].year
    born = lambda w: w["customers"].agg(F.sum("c_birth_year"), F.count("c_birth_year")).first()
    assert latest(moved) == latest(world) + 1 and born(moved)[0] == born(world)[0] + born(world)[1]
    assert converted["item"].agg(F.max("i_current_price")).first()[0] > 10 * world["item"].agg(F.max("i_current_price")).first()[0]
    with pytest.raises(publish.StepConflict):
        jobs.redate_facts(spark, odd_dir, 2)
    with pytest.raises(publish.StepConflict):
        jobs.convert_currency(spark, odd_dir, 25)


def test_deletes_are_published_whole(spark, odd_dir):
    assert_same_rows(jobs.cascade_delete(spark, odd_dir), maintenance.CASCADE_DELETE_SQL, odd_dir)
    assert published(spark, odd_dir, "cascade_delete")["catalog_sales"].where(maintenance.march_2025_warehouse_4()).count() == 0
    assert_same_rows(jobs.extend_reset(spark, odd_dir), maintenance.EXTEND_RESET_SQL, odd_dir)
    left = published(spark, odd_dir, "extend_reset")
    assert left["inventory"].agg(F.max("inv_date")).first()[0].year == 2025
    assert left["store_sales"].agg(F.max("ss_sold_date")).first()[0].year == 2025

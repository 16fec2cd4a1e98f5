"""Smaller operators: cohorts, journaled stock, geography, fingerprints,
verdict reconciliation, labels, relations and member matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll import World
from tillroll.operators import labels
from tillroll.plans import maintenance

D = dt.date


def test_sampled_update_touches_a_stable_cohort_in_scope(spark, odd_dir):
    inv = World.read(spark, odd_dir)["inventory"]
    scope = (F.col("inv_warehouse_sk") == 5) & F.col("inv_date").between(F.lit(D(2025, 7, 1)), F.lit(D(2025, 10, 31)))
    once = maintenance.sampled_update(inv, scope, F.col("inv_item_sk"), "zero", 70,
                                      {"inv_quantity_on_hand": F.lit(0)})
    twice = maintenance.sampled_update(once, scope, F.col("inv_item_sk"), "zero", 70,
                                       {"inv_quantity_on_hand": F.lit(0)})
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    outside = inv.where(~F.coalesce(scope, F.lit(False)))
    assert sorted(outside.collect(), key=str) == sorted(once.where(~F.coalesce(scope, F.lit(False))).collect(), key=str)
    changed = once.where(scope & (F.col("inv_quantity_on_hand") == 0)).count()
    assert changed >= inv.where(scope & (F.col("inv_quantity_on_hand") == 0)).count()


def test_journaled_upsert_then_undo_restores_the_input(spark):
    inv = spark.createDataFrame([(D(2026, 10, 22), 1, 1, 5), (D(2026, 10, 29), 1, 1, None),
                                 (D(2026, 10, 29), 2, 1, 7)],
                                "inv_date date, inv_item_sk bigint, inv_warehouse_sk int, inv_quantity_on_hand int")
    changes = spark.createDataFrame([(D(2026, 11, 1), 1, 1, 10), (D(2026, 11, 1), 3, 2, 4)],
                                    "inv_date date, inv_item_sk bigint, inv_warehouse_sk int, quantity int")
    new, journal = maintenance.journaled_upsert(inv, changes, mode="add")
    got = {(r.inv_date, r.inv_item_sk): r.inv_quantity_on_hand for r in new.collect()}
    assert got[(D(2026, 10, 29), 1)] == 10 and got[(D(2026, 11, 1), 3)] == 4 and got[(D(2026, 10, 22), 1)] == 5
    back = maintenance.undo_journal(new, journal)
    assert sorted(back.collect(), key=str) == sorted(inv.collect(), key=str)


def test_remap_geography_falls_back_to_the_null_row(spark):
    addr = spark.createDataFrame([(1, "tx "), (2, None)], "ca_address_sk bigint, ca_state string").withColumn(
        "ca_city", F.lit("x")).withColumn("ca_zip", F.lit("0"))
    mapping = spark.createDataFrame([("TX", "Jihomoravsky", "JM", "Brno", "6"), ("(null)", "Praha", "PHA", "Praha", "1")],
                                    "state string, region string, region_code string, town string, postcode_prefix string")
    got = {r.ca_address_sk: (r.ca_state, r.ca_city, r.ca_zip[:1], len(r.ca_zip))
           for r in maintenance.remap_geography(addr, mapping).collect()}
    assert got == {1: ("Jihomoravsky", "Brno", "6", 3), 2: ("Praha", "Praha", "1", 3)}

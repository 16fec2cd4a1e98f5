"""Maintenance, quality checks and publishing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from tillroll import World
from tillroll.plans import maintenance
from tillroll.sources import publish
from tillroll.sources.schemas import TABLES


def test_currency_rounding_examples(spark):
    df = spark.createDataFrame([("4.00",), ("5.00",), ("-5.00",), ("4.34",), (None,)], "p string")
    got = [r[0] for r in df.select(maintenance.convert_money(F.col("p").cast("decimal(7,2)"), 23))
           .collect()]
    assert [None if g is None else float(g) for g in got] == [92.0, 120.0, -120.0, 99.82, None]


def test_redate_round_trip_keeps_all_but_leap_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2023, 3, 1),), (None,)], "d date")
    there = df.select(maintenance.shift_years("d", 1).alias("d"))
    back = there.select(maintenance.shift_years("d", -1).alias("d")).collect()
    assert [r.d for r in back] == [dt.date(2024, 2, 28), dt.date(2023, 3, 1), None]


def test_patch_twice_equals_once(spark, odd_dir):
    world = World.read(spark, odd_dir)
    once = maintenance.patch_warehouse_names(world)
    twice = maintenance.patch_warehouse_names(world.replace(warehouse=once))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_trim_labels_is_idempotent_and_leaves_no_padding(spark, odd_dir):
    world = World.read(spark, odd_dir)
    first = maintenance.trim_padding(world["item"], maintenance.ITEM_LABELS)
    second = maintenance.trim_padding(first, maintenance.ITEM_LABELS)
    assert sorted(first.collect()) == sorted(second.collect())
    for c in maintenance.ITEM_LABELS:
        assert first.where(F.col(c).endswith(" ")).count() == 0


def test_cascade_delete_law(spark, odd_dir):
    world = World.read(spark, odd_dir)
    after = maintenance.cascade_delete(world, maintenance.march_2025_warehouse_4())
    deleted = world["catalog_returns"].count() - after["catalog_returns"].count()
    assert deleted >= 0
    orphans = after["catalog_returns"].join(
        world["catalog_sales"].where(maintenance.march_2025_warehouse_4())
        .select(F.col("cs_order_number").alias("cr_order_number"),
                F.col("cs_item_sk").alias("cr_item_sk")), ["cr_order_number", "cr_item_sk"], "left_semi")
    assert orphans.count() == 0


def test_load_world_publishes_trimmed_tables_once(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="tillroll-world-")
    counts = {r.table_name: r.rows for r in publish.load_world(spark, odd_dir, target).collect()}
    raw = World.read(spark, odd_dir)
    assert counts == {name: raw[name].count() for name in TABLES}
    first_version = publish.published_version(spark, target)
    publish.load_world(spark, odd_dir, target)
    assert publish.published_version(spark, target) == first_version
    loaded = publish.read_published(spark, target)
    assert loaded["item"].columns == raw["item"].columns
    padded = loaded["warehouse"].where(F.col("w_warehouse_name") != F.trim("w_warehouse_name"))
    assert padded.count() == 0
    assert loaded["store_sales"].count() == raw["store_sales"].count()


def test_results_follow_replaced_files(spark, tiny_dir, odd_dir):
    folder, target = tempfile.mkdtemp(prefix="tillroll-in-"), tempfile.mkdtemp(prefix="tillroll-world-")
    for name in TABLES:
        shutil.copyfile(f"{odd_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    rows = lambda: {r.table_name: r.rows for r in publish.load_world(spark, folder, target).collect()}
    lines = lambda: World.read(spark, folder).memo(("lines",), lambda: spark.read.parquet(f"{folder}/web_sales.parquet").count())
    before = rows()["web_sales"], lines()
    shutil.copyfile(f"{tiny_dir}/web_sales.parquet", f"{folder}/web_sales.parquet")
    after = spark.read.parquet(f"{tiny_dir}/web_sales.parquet").count()
    assert before != (after, after)
    assert (rows()["web_sales"], lines()) == (after, after)


def test_load_world_refuses_a_mismatched_file(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="tillroll-bad-")
    for name in TABLES:
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    os.remove(os.path.join(folder, "reason.parquet"))
    spark.read.parquet(os.path.join(odd_dir, "reason.parquet")).withColumn(
        "r_reason_sk", F.col("r_reason_sk").cast("int")).write.parquet(
        os.path.join(folder, "reason.parquet"))
    with pytest.raises(Exception, match="reason"):
        publish.load_world(spark, folder, tempfile.mkdtemp(prefix="tillroll-world-"))


def test_apply_once_refuses_other_parameters(spark):
    log = tempfile.mkdtemp(prefix="tillroll-steps-")
    calls = []
    assert publish.apply_once(spark, log, "fx", {"rate": 23}, lambda: calls.append(1) or 7) == 7
    assert publish.apply_once(spark, log, "fx", {"rate": 23}, lambda: calls.append(1) or 9) == 7
    assert calls == [1]
    with pytest.raises(publish.StepConflict):
        publish.apply_once(spark, log, "fx", {"rate": 25}, lambda: 1)


def test_redate_and_currency_publish_once(spark, odd_dir):
    world = World.read(spark, odd_dir)
    target, log = tempfile.mkdtemp(prefix="tillroll-redate-"), tempfile.mkdtemp(prefix="tillroll-log-")
    rows = maintenance.publish_redated(world, 1, target, log)
    assert rows == sum(world[n].count() for n in TABLES)
    assert maintenance.publish_redated(world, 1, target, log) == rows
    with pytest.raises(publish.StepConflict):
        maintenance.publish_redated(world, 2, target, log)
    moved = publish.read_published(spark, target)
    before = world["web_sales"].agg(F.max("ws_sold_date")).collect()[0][0]
    after = moved["web_sales"].agg(F.max("ws_sold_date")).collect()[0][0]
    assert after.year == before.year + 1
    ctarget = tempfile.mkdtemp(prefix="tillroll-fx-")
    maintenance.publish_converted(world, 23, ctarget, log)
    with pytest.raises(publish.StepConflict):
        maintenance.publish_converted(world, 25, ctarget, log)
    converted = publish.read_published(spark, ctarget)["store_sales"]
    assert converted.schema["ss_ext_sales_price"].dataType.precision == 12


def test_cascade_delete_publishes_both_tables_together(spark, odd_dir):
    world = World.read(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="tillroll-cascade-")
    maintenance.publish_cascade_delete(world, maintenance.march_2025_warehouse_4(), target, "v1")
    after = publish.read_published(spark, target)
    assert after["catalog_sales"].where(maintenance.march_2025_warehouse_4()).count() == 0
    removed_sales = world["catalog_sales"].count() - after["catalog_sales"].count()
    assert removed_sales == world["catalog_sales"].where(maintenance.march_2025_warehouse_4()).count()
    assert after["catalog_returns"].count() <= world["catalog_returns"].count()


def test_bounded_dimensions_are_checked_before_broadcast(spark, tiny_dir):
    world = World.read(spark, tiny_dir)
    publish.check_bounds(world)
    big = spark.range(0, 10_001).select(F.col("id").alias("w_warehouse_sk"))
    with pytest.raises(ValueError, match="warehouse"):
        publish.check_bounds(world.replace(warehouse=big))


def test_undo_restores_restated_snapshots(spark):
    """Two readings of one snapshot come back as they were."""
    day = dt.date(2026, 10, 29)
    stock = spark.createDataFrame([(day, 1, 1, 5), (day, 1, 1, 9), (day, 2, 1, None)],
                                  "inv_date date, inv_item_sk long, inv_warehouse_sk int, inv_quantity_on_hand int")
    changes = spark.createDataFrame([(day, 1, 1, 7), (day, 2, 1, 3), (day, 3, 1, 4)],
                                    "inv_date date, inv_item_sk long, inv_warehouse_sk int, quantity int")
    after, journal = maintenance.journaled_upsert(stock, changes)
    assert after.count() == 4
    assert sorted(map(str, maintenance.undo_journal(after, journal).collect())) == sorted(map(str, stock.collect()))

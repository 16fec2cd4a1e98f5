"""Wide sales lines, and the flow of the order desk's documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tillroll.operators.spread import hot_keys, look_up
from tillroll.plans import documents, wide


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_wide_lines_match_sql(spark, folder):
    assert assert_same_rows(wide.wide_sales(spark, folder), wide.SALES_WIDE_SQL, folder) > 0


def test_hot_null_and_unknown_keys(spark):
    facts = spark.range(1000).select("id", F.expr("case when id < 400 then 1 when id < 700 then null when id = 999 then -1 else id end").alias("key"))
    names = spark.range(1, 950).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    assert [r.key for r in hot_keys(facts, "key", 100).collect()] == [1]
    found = {r.id: (r.key, r.name) for r in look_up(facts, names, "key", "id", 100).collect()}
    assert found == {i: (1, "n1") if i < 400 else (None, None) if i < 700 else (-1, None) if i == 999 else (i, f"n{i}" if i < 950 else None)
                     for i in range(1000)}


def test_documents_match_sql(spark, folder):
    assert assert_same_rows(documents.cross_period_documents(spark, folder), documents.CROSS_PERIOD_DOCUMENTS_SQL, folder) > 0
    assert assert_same_rows(documents.document_flow(spark, folder), documents.DOCUMENT_FLOW_SQL, folder) > 0


def test_every_document_has_both_ends(spark, folder):
    flow = documents.document_flow(spark, folder).collect()
    known = {(r.order_number, r.kind, r.id) for r in flow}
    assert all(r.from_kind == "order" and r.from_id == r.order_number or (r.order_number, r.from_kind, r.from_id) in known for r in flow)
    followed = {(r.order_number, r.from_kind, r.from_id) for r in flow}
    assert all(r.is_last == ((r.order_number, r.kind, r.id) not in followed) for r in flow)
    strays = {(r.kind, r.id) for r in documents.documents_without_predecessor(spark, folder).collect()}
    lines = spark.read.parquet(f"{folder}/return_request_line.parquet").collect()
    orders = {r.so_order_number for r in spark.read.parquet(f"{folder}/sales_order.parquet").collect()}
    assert strays == ({("return_request", r.rl_request_number) for r in lines if r.rl_order_number not in orders}
                      | {("refund_payment", r.rl_line_id) for r in lines if r.rl_refunded_date and not r.rl_credited_date})


def test_wide_lines_are_read_once_for_their_joins(spark, tiny_dir):
    plan = wide.wide_sales(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "ss_item_sk" in line for line in plan.splitlines()) == 1


def test_hot_keys_among_many_others(spark):
    facts = spark.range(20000).select(F.expr("case when id % 10 = 0 then 7 when id % 50 = 1 then null else id + 100 end").alias("key"))
    assert [r.key for r in hot_keys(facts, "key", 20).collect()] == [7]
    assert hot_keys(facts.where("key is null"), "key").count() == 0

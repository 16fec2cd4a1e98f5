"""The stages of the corpus pipeline on the smallest tables."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.pieces import decode_documents
from tillroll.session import BATCH_LIMIT


def test_stages(spark, tiny_dir):
    docs = before = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.columns == before.columns and docs.dtypes == before.dtypes, name
        docs = spark.createDataFrame(docs.collect(), before.schema)
    kept = {r.doc_id: r.text for r in docs.collect()}
    result = corpus_pipeline.run(spark, tiny_dir)
    assert {r.doc_id: r.text for r in result.collect()} == kept
    assert {r.doc_id: r.text for r in decode_documents(result).collect()} == kept
    assert 0.5 * before.count() < len(kept) < before.count()
    items = [r.text for r in spark.read.parquet(os.path.join(tiny_dir, "benchmark.parquet")).collect()]
    assert not any(item in text for item in items for text in kept.values())


@pytest.mark.parametrize("name", ["language", "near_copies", "repeated_passages", "benchmark_leaks", "token_ids"])
def test_texts_arrive_in_small_batches(spark, tiny_dir, name):
    """Each stage limits the bytes that a Python worker gets at once; the texts are made up."""
    spark.conf.unset(BATCH_LIMIT)
    few = spark.createDataFrame([(1, "one two three four five six", "en")], "doc_id long, text string, lang string")
    dict(corpus_pipeline.STAGES)[name](spark, few, tiny_dir)
    texts = spark.range(0, 100, 1, 1).select(F.expr("repeat('word ', 20000)").alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 3_000_000

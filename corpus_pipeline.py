"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept, and writes its own as a
Parquet table in the shared folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.blocks import read_table
from tillroll.llm.chunks import without_repeated_passages
from tillroll.llm.language import held_out, in_known_languages, learn_languages
from tillroll.llm.leaks import without_leaks
from tillroll.llm.overlap import one_of_each_group
from tillroll.llm.pieces import encode_and_decode
from tillroll.session import limit_batches, materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts unlike every labelled language."""
    limit_batches(spark)
    return in_known_languages(docs, learn_languages(docs.where(~held_out())))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    limit_batches(spark)
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    limit_batches(spark)
    return without_repeated_passages(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    limit_batches(spark)
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text with the SentencePiece vocabulary, and decode it from its ids."""
    limit_batches(spark)
    return encode_and_decode(docs)


STAGES = [
    ("language", known_languages),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of the folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs

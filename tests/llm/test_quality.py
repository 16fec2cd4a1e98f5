"""Quality scores on documents that the model has not seen. Some labels are wrong, which bounds what is reachable."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.quality import document_quality, features, learn_quality, score_quality


def test_features_stay_inside_words():
    data = np.frombuffer(b"abcd e abcd", np.uint8)
    buckets, rows = features(data, np.array([0, 6, 6, 11]))
    # A word, two strings of three and one of four letters for "abcd"; "e" is a word only.
    assert np.bincount(rows).tolist() == [5, 0, 4]
    assert sorted(buckets[rows == 2]) == sorted(set(buckets[rows == 0]) & set(buckets[rows == 2]))


def test_held_out_accuracy(spark, tiny_dir):
    folder = os.path.join(os.path.dirname(tiny_dir), "sf0.01")
    scored = document_quality(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.8


def test_odd_rows(spark):
    """Made-up rows with nulls, repeated labels and clashing columns."""
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 100_000), (4, "漢字")], "doc_id long, text string")
    texts = texts.withColumn("quality", F.lit("x")).withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (None, 1), (1, None), (2, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(texts, learn_quality(texts, labels)).collect()}
    assert len(scores) == 4 and scores[1] == scores[2]
    none = learn_quality(texts, labels.limit(0))
    assert {r.score for r in score_quality(texts, none).collect()} == {0.5}
    assert score_quality(texts.limit(0), none).collect() == []
    assert pytest.approx(0.5) == none.score(np.zeros(0, np.uint8), np.array([0, 0]))[0]

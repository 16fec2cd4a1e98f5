"""Inner product search against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import nearest
from tillroll.llm.nearest import KdTree, best_products


def brute_force(rows, k=5):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in vectors:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("shard", [16_000, 300])
def test_equals_all_products(spark, monkeypatch, shard):
    """Made-up vectors with clusters, ties, repeated rows and unusable components."""
    monkeypatch.setattr(nearest, "SHARD", shard)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + 0.1 * rng.normal(size=6)).astype(np.float32).tolist()) for i in range(1200)]
    rows += [(2000 + i, rows[0][1]) for i in range(60)] + [rows[50], rows[51]]
    rows += [(3000, None), (3050, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (3100, [float("nan")] * 6), (3150, [float("inf")] * 6), (None, [0.5] * 6)]
    frame = spark.createDataFrame(rows, "id long, vector array<float>").repartition(3).withColumn("shard", F.lit("x"))
    result = [tuple(r) for r in best_products(frame, F.col("id") % 50 == 0).collect()]
    assert len(result) == len(set(result)) and set(result) == brute_force(rows)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "id long, vector array<float>")
    assert [tuple(r) for r in best_products(frame, F.col("id") == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert best_products(frame.limit(0), F.col("id") == 0).collect() == []


def test_boxes_are_tight():
    vectors = np.random.default_rng(3).normal(size=(1000, 3))
    tree = KdTree.of(np.arange(1000), vectors)
    leaves = len(tree.low) // 2
    assert np.array_equal(tree.low[0], vectors.min(axis=0)) and len(tree.edges) == leaves + 2
    for leaf, (start, end) in enumerate(zip(tree.edges[:-1], tree.edges[1:])):
        assert np.array_equal(tree.high[leaves + leaf], tree.vectors[start:end].max(axis=0))

"""A quality score for texts, learned from labelled documents.

Words and the character strings inside them are hashed to buckets, and each bucket
has a vector. A document is the mean of its vectors, and a softmax over two classes
gives its label. Vectors and output weights are trained together by stochastic
gradient descent. For scoring, the product of both is kept: one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import Hasher, blocks, flat, read_table, spread
from tillroll.llm.overlap import SPACE

BUCKETS = 1 << 17
WIDTH = 16
GRAMS = (3, 4)
#: About this many labelled documents are learned from, whole.
DOCUMENTS = 4000
EPOCHS = 8
RATE = 0.3
THRESHOLD = 0.7


def features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of each word, and of each short string that doesn't cross a space."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space, hasher = SPACE[data], Hasher(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[ends] = True
    bounds = np.flatnonzero(edge)
    words = ~space[bounds[:-1]]
    starts, hashes = [bounds[:-1][words]], [hasher.spans(bounds[:-1][words], bounds[1:][words])]
    spaces = np.append(0, np.cumsum(space))
    for size in GRAMS:
        grams = hasher.grams(size)
        inside = np.flatnonzero(spaces[size:] == spaces[:len(grams)])
        starts.append(inside)
        hashes.append(grams[inside] ^ np.uint64(size))
    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(ends, starts, "right") - 1


@dataclass
class QualityModel:
    """``weights`` holds what each bucket adds to the log odds of label 1."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        buckets, rows = features(data, ends)
        count = np.bincount(rows, minlength=len(ends) - 1)
        total = np.bincount(rows, self.weights[buckets], len(ends) - 1)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(buckets: np.ndarray, shares: np.ndarray, ends: np.ndarray, labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Stochastic gradient descent over documents given as buckets with their shares of the mean."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps = ((epoch, row) for epoch in range(EPOCHS) for row in random.permutation(len(labels)))
    for epoch, row in steps:
        own, share = buckets[ends[row]:ends[row + 1]], shares[ends[row]:ends[row + 1]]
        if not len(own):
            continue
        mean = share @ vectors[own]
        odds = mean @ output + bias
        wrong = np.exp(odds - odds.max())
        wrong /= wrong.sum()
        wrong[labels[row]] -= 1
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        # Scaled so that a step moves the mean of a long document as far as that of a short one.
        vectors[own] -= np.outer(share * (rate / (share @ share)), output @ wrong)
        output -= rate * np.outer(mean, wrong)
        bias -= rate * wrong
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = DOCUMENTS) -> QualityModel:
    """Learn from about ``sample`` documents that have a ``quality`` label of 0 or 1.

    The sample is taken by a hash of ``doc_id``. Only its bucket counts reach the
    driver. Without labels every text scores 0.5.
    """
    labels = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")))
    share = min(1.0, sample / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            buckets, rows = features(*flat(block.column("text")))
            keys, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
            ends = np.searchsorted(keys, np.arange(block.num_rows + 1) * BUCKETS).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array((keys % BUCKETS).astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32))), block.column("quality")],
                ["doc_id", "buckets", "counts", "quality"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .mapInArrow(count, "doc_id long, buckets array<int>, counts array<int>, quality int").toArrow().sort_by("doc_id"))
    if not rows.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    lists = rows.column("buckets").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    counts = rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.float32)
    ends = np.append(0, np.cumsum(sizes))
    total = np.add.reduceat(np.append(counts, 0), ends[:-1])
    return train(lists.flatten().to_numpy(), counts / np.repeat(total, sizes), ends, rows.column("quality").to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of each whole text.

    Null and empty texts get the score of the share of labels alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(shared.value.score(*flat(block.column("text"))))],
                                             ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document of the folder, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    model = learn_quality(documents, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards by a hash of their id. Each shard builds a KD-tree:
median splits along the widest side, down to small leaves, with a tight box around
each node. No vector in a box can have a higher product with a query than the best
corner of the box. So a query visits nodes best bound first, and stops when the
bound falls below its k-th best score. Each query is answered in its own shard
first; its k-th score there travels with it and spares it most of the other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.blocks import read_table
from tillroll.session import materialize

SHARD = 16_000
LEAF = 128
QUERIES_AT_ONCE = 512
FACTOR = 256


@dataclass
class KdTree:
    """Vectors in leaf order. Node i has the children 2 i + 1 and 2 i + 2; leaves are the last level."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> KdTree:
        depth = max(int(np.ceil(np.log2(max(len(ids), 1) / LEAF))), 0)
        order, edges = np.arange(len(ids)), np.array([0, len(ids)])
        for _ in range(depth):
            middles = []
            for start, end in zip(edges[:-1], edges[1:]):
                part, middle = order[start:end], (end - start) // 2
                axis = np.argmax(np.ptp(vectors[part], axis=0))
                order[start:end] = part[np.argpartition(vectors[part, axis], middle)]
                middles.append(start + middle)
            edges = np.sort(np.append(edges, middles))
        ids, vectors = ids[order], vectors[order]
        low, high = (f.reduceat(vectors, edges[:-1], axis=0) for f in (np.minimum, np.maximum))
        levels = [(low, high)]
        while len(low) > 1:
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            levels.append((low, high))
        return cls(ids, vectors, *(np.concatenate(x) for x in zip(*levels[::-1])), edges)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, known: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of each query's ``k`` best vectors that are not below its ``known`` score."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        first_leaf = len(self.low) // 2
        found = []
        for own, query, bound, least in zip(query_ids, queries, bounds, known):
            scores, ids = np.zeros(0), np.zeros(0, np.int64)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= least:
                node = heapq.heappop(heap)[1]
                if node < first_leaf:
                    for child in (2 * node + 1, 2 * node + 2):
                        if bound[child] >= least:
                            heapq.heappush(heap, (-bound[child], child))
                    continue
                leaf = slice(self.edges[node - first_leaf], self.edges[node - first_leaf + 1])
                score = self.vectors[leaf] @ query
                good = np.flatnonzero((score >= least) & (self.ids[leaf] != own))
                if len(good):
                    scores, ids = np.append(scores, score[good]), np.append(ids, self.ids[leaf][good])
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                    if len(scores) == k:
                        least = max(least, scores[-1])
            found.append((scores, ids))
        return found


def usable(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled vectors of the rows without null or non-finite components."""
    lists = batch.column("vector")
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    vectors = np.zeros((len(sizes), width))
    vectors[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(FACTOR * values)
    good = lists.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(vectors).all(axis=1)
    return batch.column("id").to_numpy(zero_copy_only=False)[good], vectors[good]


FOUND = "query_id long, vec_id long, score long"
ASKED = ["query_ids", "queries", "known"]
BUILT = f"shard long, tree array<binary>, query_ids binary, queries binary, known binary, found array<struct<{FOUND.replace(' long', ': long')}>>"
BUILT_ARROW = pa.schema([("shard", pa.int64()), ("tree", pa.list_(pa.binary())), *[(c, pa.binary()) for c in ASKED],
                         ("found", pa.list_(pa.struct([(c, pa.int64()) for c in ("query_id", "vec_id", "score")])))])


def found_rows(query_ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sizes = [len(ids) for _, ids in found]
    scores, ids = (np.concatenate(x) if x else np.zeros(0) for x in (list(y) for y in (zip(*found) if found else ((), ()))))
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, sizes).astype(np.int64)), pa.array(ids.astype(np.int64)),
                                       pa.array(scores.astype(np.int64))], ["query_id", "vec_id", "score"])


def best_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query its ``k`` highest inner products with other vectors.

    ``vectors`` has ``id`` and ``vector``. Components x count as ``floor(256 x)``, so
    products are whole numbers (exact up to 2 ** 53). Vectors that are null, or hold
    a null or non-finite component, take no part; missing components of shorter
    vectors count as 0. Repeated ids count once, with the smallest vector. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, ties in order of ``vec_id``.
    """
    vectors = vectors.select("id", "vector", is_query.alias("asks")).where("id is not null")
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, shards = max(size.width or 0, 1), -(-size.n // SHARD) or 1
    # A shard is one task's work: its size is bounded by the number of shards.
    dealt = (vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("shard", "id")
             .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        ids, own = usable(batch, width)
        asks = np.isin(ids, batch.column("id").to_numpy()[batch.column("asks").fill_null(False).to_numpy(zero_copy_only=False)])
        tree = KdTree.of(ids, own) if len(ids) else None
        rows = []
        if tree:
            parts = (tree.ids, tree.vectors, tree.low, tree.high, tree.edges)
            rows.append({"shard": key[0].as_py(), "tree": [p.tobytes() for p in parts]})
        for start in range(0, int(asks.sum()), QUERIES_AT_ONCE):
            some = np.flatnonzero(asks)[start:start + QUERIES_AT_ONCE]
            found = tree.search(ids[some], own[some], k, np.full(len(some), -np.inf))
            known = np.array([scores[-1] if len(scores) == k else -np.inf for scores, _ in found])
            result = found_rows(ids[some], found)
            rows.append({"shard": key[0].as_py(), "query_ids": ids[some].tobytes(), "queries": own[some].tobytes(),
                         "known": known.tobytes(), "found": result.to_pylist()})
        return pa.Table.from_pylist(rows, BUILT_ARROW)

    built = materialize(dealt.groupBy("shard").applyInArrow(build, BUILT), "nearest")
    trees = built.where("tree is not null").select("shard", "tree", *[F.lit(None).cast("binary").alias(c) for c in ASKED])
    asked = (built.where("query_ids is not null").withColumn("home", F.col("shard"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
             .where("shard <> home").select("shard", F.lit(None).cast("array<binary>").alias("tree"), *ASKED))

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = tree = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["tree"]:
                    ids, own, low, high, edges = row["tree"]
                    shard, tree = row["shard"], KdTree(np.frombuffer(ids, np.int64), *(
                        np.frombuffer(x).reshape(-1, width) for x in (own, low, high)), np.frombuffer(edges, np.int64))
                elif row["shard"] == shard:
                    query_ids = np.frombuffer(row["query_ids"], np.int64)
                    yield found_rows(query_ids, tree.search(query_ids, np.frombuffer(row["queries"]).reshape(-1, width), k,
                                                            np.frombuffer(row["known"])))

    # Each shard's tree comes first, then the queries of the others, a block at a time.
    others = (trees.unionByName(asked).repartition("shard").sortWithinPartitions("shard", F.col("tree").isNull())
              .mapInArrow(answer, FOUND))
    own = built.where("found is not null").select(F.inline("found"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (own.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all embeddings of the folder."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return best_products(vectors, F.col("id") % 50 == 0)

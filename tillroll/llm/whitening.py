"""Whitening of vectors by shifted Cholesky QR.

Whitened vectors have uncorrelated components of variance one. They need the
principal components of the centred vectors, which follow from the factor R of a QR
decomposition: the singular vectors of R are those of the whole matrix. Q is never
stored. A pass over the vectors divides each row by the factors found so far (a
triangular solve), and sums the products of its columns; the Cholesky factor of that
small matrix is the next one. The first pass adds a shift, so that nearly dependent
columns can't break it. Two more passes bring R to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import blocks, flat, read_table, spread
from tillroll.session import materialize

FACTOR = 256
COMPONENTS = 4
PASSES = 3
#: Components in one block of vectors.
VALUES_AT_ONCE = 1 << 19
#: A component whose share of the variance is below this holds rounding errors only.
LEAST_SHARE = 1e-20


def whole_numbers(width: int):
    """Usable vectors as packed 64-bit numbers, ``floor(256 c)`` for each entry c; others are left out."""
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "vector", VALUES_AT_ONCE):
            lists = block.column("vector")
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            values = np.zeros((len(sizes), width))
            values[np.repeat(np.arange(len(sizes)), sizes), spread(np.zeros(len(sizes)), sizes)] = (
                lists.flatten().to_numpy(zero_copy_only=False))
            good = lists.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(values).all(axis=1)
            values = np.floor(FACTOR * values[good])
            if (np.abs(values) >= 2.0 ** 63).any():
                raise OverflowError(f"{FACTOR} times a vector's entry does not fit into 64 bits")
            yield pa.RecordBatch.from_arrays(
                [block.column("id").filter(pa.array(good)), pa.array([x.tobytes() for x in values.astype("<i8")], pa.binary())],
                ["id", "x"])
    return convert


def matrices(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for block in blocks(batches, "x", 8 * VALUES_AT_ONCE):
        yield flat(block.column("x"))[0].view("<i8").reshape(-1, width)


def summed(vectors: DataFrame, width: int, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all vectors of a small matrix made from each block of them; None without vectors.

    Each task sends one matrix, row by row; rows are added up in as many tasks.
    """
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix in matrices(batches, width):
            if len(matrix):
                total = product(matrix) if total is None else total + product(matrix)
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array([row.tobytes() for row in total], pa.binary()),
                 pa.array([total.dtype.str] * len(total))], ["row", "total", "kind"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rows[row["row"]] = rows.get(row["row"], 0) + np.frombuffer(row["total"], row["kind"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(rows), pa.int64()), pa.array([x.tobytes() for x in rows.values()], pa.binary()),
             pa.array([x.dtype.str for x in rows.values()], pa.string())], ["row", "total", "kind"])

    schema = "row long, total binary, kind string"
    rows = vectors.select("x").mapInArrow(partial, schema).repartition("row").mapInArrow(add, schema).collect()
    return np.stack([np.frombuffer(r.total, r.kind) for r in sorted(rows)]) if rows else None


def divided(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn."""
    for factor in factors:
        solved = np.empty_like(rows)
        for k in range(len(factor)):
            solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
        rows = solved
    return rows


def shifted_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of ``gram`` plus the smallest tenfold of ``shift`` that lets it be found."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def squared_distance(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """The exact sum over dimensions of ``(n x - sums) ** 2`` for each row."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    exact = x if most ** 2 * x.shape[1] < 1 << 63 else x.astype(object)
    return ((n * exact - sums.astype(exact.dtype)) ** 2).sum(axis=1).tolist()


WHITENED = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened value on the first principal components.

    ``vectors`` has ``id`` and ``vector``; other columns are ignored. Vectors that
    are null or hold a null or non-finite entry are left out; missing entries of
    shorter ones count as 0. Each entry c counts as x = ``floor(256 c)``, and the
    fit takes each distinct x vector once: ``n`` vectors with the sums S.

    Returns a row per remaining input row and ``component``, numbered from 1 by falling
    variance. ``deviation`` is the exact sum of ``(n x - S) ** 2`` over the dimensions, an
    error if it passes 64 bits; ``explained`` is the component's share of the variance;
    ``identity_error`` is the largest entry of the whitened vectors' covariance
    less the identity. Components without variance can't be whitened and have no rows,
    so an empty table, or one with equal vectors only, gives none.
    """
    spark = vectors.sparkSession
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rows = materialize(vectors.select("id", "vector").mapInArrow(whole_numbers(width), "id long, x binary"), "whitening")
    distinct = materialize(rows.select("x").distinct(), "whitening")
    totals = summed(distinct, width, lambda x: np.stack((np.full(width, len(x)), x.sum(axis=0))))
    if totals is None:
        return spark.createDataFrame([], WHITENED)
    n, sums = int(totals[0, 0]), totals[1]
    mean, scale = sums / n, np.sqrt(n)

    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        def gram(x: np.ndarray, known: list[np.ndarray] = list(factors)) -> np.ndarray:
            part = divided((x - mean) / scale, known)
            return part.T @ part
        total = summed(distinct, width, gram)
        if not factors and not total.any():
            return spark.createDataFrame([], WHITENED)
        # Later factors are near the identity: a shift in the last digits only serves columns without variance.
        rounding = width * np.finfo(float).eps
        factors.append(shifted_cholesky(total, rounding if factors else 11 * (width + 1) * rounding * np.trace(total)))
    whole = np.linalg.multi_dot(factors[::-1])
    deviation, axes = np.linalg.svd(whole)[1:]
    share = deviation ** 2 / (deviation ** 2).sum()
    used = min(components, int((share > LEAST_SHARE).sum()))
    project = axes[:used].T / deviation[:used]

    def covariance(x: np.ndarray) -> np.ndarray:
        part = (x - mean) @ project / scale
        return part.T @ part

    error = float(np.abs(summed(distinct, width, covariance) - np.eye(used)).max())

    def result(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "x", 8 * VALUES_AT_ONCE):
            x = flat(block.column("x"))[0].view("<i8").reshape(-1, width)
            each = np.repeat(np.arange(len(x)), used)
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), pa.array(squared_distance(x, n, sums), pa.int64()).take(pa.array(each)),
                 pa.array(((x - mean) @ project).ravel()), pa.array(np.tile(share[:used], len(x))),
                 pa.array(np.full(len(each), error))],
                [column.split()[0] for column in WHITENED.split(", ")])

    return rows.mapInArrow(result, WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of the folder on their four strongest whitened components."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitened(vectors).withColumnRenamed("id", "vec_id")

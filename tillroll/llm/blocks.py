"""Texts as flat byte arrays, and the hashes and groups taken from them.

The operators of this package run inside ``mapInArrow``. They view a batch of
texts as one numpy array of UTF-8 bytes with row offsets, so that the work per
byte is vectorised and memory is bounded by the block size (a document longer
than a block forms a block of its own).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 2 << 20
#: For work that makes several arrays of each byte or word.
TEXT_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each row starts (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``size`` bytes, or lists ``size`` values, one row at least."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never split a key, from a partition sorted by that key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if held and not cut and held[-1].column(key)[-1].as_py() == keys[0]:
            held.append(batch)
            continue
        if ready := [*held, *[batch.slice(0, cut)] * bool(cut)]:
            yield pa.Table.from_batches(ready).combine_chunks()
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All members of the ranges ``start .. start + length``, one range after another."""
    lengths = np.asarray(lengths, np.int64)
    shift = np.repeat(np.asarray(starts, np.int64) - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(len(shift), dtype=np.int64) + shift


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x).astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BASE = 0x9E3779B97F4A7C15
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class Hasher:
    """Hashes of any span of a byte array, from one running polynomial sum.

    Equal spans have equal hashes wherever they stand, in any block. Such sums are known to
    collide for long spans of certain patterns, so spans above ``SUMMED`` bytes are hashed whole.
    """

    SUMMED = 256

    def __init__(self, data: np.ndarray, codes: np.ndarray | None = BYTE_CODES):
        """``codes`` gives each byte its value; None: ``data`` holds mixed 64-bit values."""
        self.data, self.codes = data, codes
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data if codes is None else codes[data]) * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = mix((self.sums[ends] - self.sums[starts]) * self.back[starts])
        for k in np.flatnonzero(ends - starts > self.SUMMED):
            span = self.data[starts[k]:ends[k]]
            digest = hashlib.blake2b(span if self.codes is None else self.codes[span], digest_size=8).digest()
            hashes[k] = int.from_bytes(digest, "little")
        return hashes

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * self.back[:n])


def characters(texts: list[str]) -> np.ndarray:
    """The code points of the texts, one text after another."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as a Spark ``bigint`` column."""
    return pa.array(x.view(np.int64))

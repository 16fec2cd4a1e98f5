"""Groups of documents whose similarity fingerprints differ in very few bits.

A document's 64 fingerprint bits are the majority votes of its shingles' hashes, so
texts that share most shingles get fingerprints that differ in few bits. Pairs of
fingerprints within the allowed difference come from a join of a binary trie with
itself:

1. Equal fingerprints count once. If two differ in at most ``DIFFERING`` bits and
   the bits are dealt to one more part than that, some part is equal. Each
   fingerprint goes to one trie for each part, with that part's bits on top, and
   tries are cut below them: no pair has to be sought between two cut pieces.
2. A piece with very many fingerprints is cut again, by parts of its other bits.
   Two or three cuts leave so few free bits that no piece can be large.
3. Within a piece, pairs of nodes go down together, one bit a level, and count the
   bits in which they differ. A pair of nodes beyond the allowed difference ends.

Tasks send spanning links rather than all pairs they find.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import TEXT_BYTES, blocks, read_table, signed, whole_groups
from tillroll.llm.components import components
from tillroll.session import materialize

WORDS = 3
SEED = 42
BITS = 64
DIFFERING = 2
#: Fingerprints in one piece of a trie, beyond which it is cut again.
PIECE = 1 << 18
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes) -> int:
    """The bits that more than half of the shingles' hashes have; no words: 0."""
    # For bytes, lower() changes A-Z only, and split() cuts at space and \x09-\x0D.
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(WORDS)))) if len(words) >= WORDS else iter([b" ".join(words)])
    n = max(len(words) - WORDS + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        some = hashes[start:start + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8)
        votes += np.unpackbits(some).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=TEXT_BYTES):
        texts = block.column("text").cast(pa.large_binary())
        values = np.fromiter((fingerprint(text.as_py() or b"") for text in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), signed(values)], ["doc_id", "fingerprint"])


def parts(free: int) -> list[int]:
    """The set bits of ``free``, dealt to one part more than the bits that may differ."""
    places = [bit for bit in range(BITS) if free >> bit & 1]
    count = DIFFERING + 1
    return [sum(1 << bit for bit in places[len(places) * k // count:len(places) * (k + 1) // count]) for k in range(count)]


def cut(pieces: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once for each part of its piece's free bits; ``mask`` holds the bits that a piece agrees in."""
    plans = F.create_map(*[x for mask in masks for x in (
        F.lit(_long(mask)), F.array(*[F.lit(_long(mask | part)) for part in parts(~mask & (1 << BITS) - 1)]))])
    return (pieces.withColumn("mask", F.explode(plans[F.col("mask")]))
            .withColumn("top", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def _long(bits: int) -> int:
    """64 bits as a signed number."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def trie_pieces(classes: DataFrame) -> DataFrame:
    """Fingerprints by the trie piece that they belong to; every close pair shares a piece."""
    masks = [0]
    large = classes.withColumn("mask", F.lit(0).cast("long"))
    done = None
    while True:
        pieces = materialize(cut(large, masks), "fingerprints")
        masks = sorted({mask | part for mask in masks for part in parts(~mask & (1 << BITS) - 1)})
        # Few keys come back, if any: each stands for more fingerprints than a piece may hold.
        over = materialize(pieces.groupBy("mask", "top").count().where(F.col("count") > PIECE).select("mask", "top"), "fingerprints")
        if over.isEmpty():
            return pieces if done is None else done.unionByName(pieces)
        small = pieces.join(over, ["mask", "top"], "left_anti")
        done = small if done is None else done.unionByName(small)
        large = pieces.join(over, ["mask", "top"], "left_semi").select(*classes.columns, "mask")


def close_pairs(values: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of one piece that differ in few bits.

    ``values`` are distinct within a piece and sorted there; pieces begin at ``starts``.
    A node is a range of values that agree in all bits above its level.
    """
    ends = np.append(starts[1:], len(values))
    some = ends - starts > 1
    nodes = np.stack([starts[some], ends[some]] * 2 + [np.zeros(some.sum(), np.int64)])
    waiting = [(BITS - 1, nodes)]
    ones = {}
    while waiting:
        level, nodes = waiting.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            waiting += [(level, nodes[:, :half]), (level, nodes[:, half:])]
            continue
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        a, b = nodes[0, single], nodes[2, single]
        near = np.bitwise_count(values[a] ^ values[b]) <= DIFFERING
        if near.any():
            yield a[near], b[near]
        nodes = nodes[:, ~single]
        if not nodes.shape[1]:
            continue
        if level not in ones:
            ones[level] = np.append(0, np.cumsum(values >> np.uint64(level) & np.uint64(1), dtype=np.int64))
        a, a_end, b, b_end, differ = nodes
        count = ones[level]
        a_cut, b_cut = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        apart = a != b
        below = np.concatenate([np.stack(x) for x in (
            (a, a_cut, b, b_cut, differ), (a_cut, a_end, b_cut, b_end, differ), (a, a_cut, b_cut, b_end, differ + 1),
            (a_cut[apart], a_end[apart], b[apart], b_cut[apart], differ[apart] + 1))], axis=1)
        full = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= DIFFERING)
        itself = (below[0] == below[2]) & (below[1] - below[0] == 1)
        waiting.append((level - 1, below[:, full & ~itself]))


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as ``(a, b)`` do, one at most for each id."""
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, np.maximum(root[a], root[b]), low)
        while not np.array_equal(above := root[root], root):
            root = above
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links of the close fingerprints in each trie piece; batches are sorted by piece."""
    for table in whole_groups(batches, "piece"):
        piece, mask, top, value, ids = (table.column(c).to_numpy() for c in ("piece", "mask", "top", "fingerprint", "id"))
        value = value.view(np.uint64)
        order = np.lexsort((value, top, mask))
        # A piece that was cut twice can hold a fingerprint more than once.
        order = order[np.append(True, np.any([x[order][1:] != x[order][:-1] for x in (mask, top, value)], axis=0))]
        mask, top, value, ids = (x[order] for x in (mask, top, value, ids))
        starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (top[1:] != top[:-1])))
        held = [np.zeros((2, 0), np.int64)]
        for a, b in close_pairs(value, starts):
            held.append(np.stack((ids[a], ids[b])))
            if sum(x.shape[1] for x in held) > 4 * PAIRS_AT_ONCE:
                held = [np.stack(spanning(*np.concatenate(held, axis=1)))]
        a, b = spanning(*np.concatenate(held, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint and the component of close fingerprints it belongs to.

    ``documents`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of characters other than space and ``\\x09-\\x0D``, with A-Z as a-z.
    Shingles are three words joined by spaces, repeats included; a shorter text is one
    shingle. Texts without words, null ones included, have the fingerprint 0 and link
    like any other. ``component_id`` is the smallest ``doc_id`` reachable through
    fingerprints that differ in at most two bits. An empty table gives no rows.
    """
    marked = materialize(documents.select("doc_id", "text").mapInArrow(fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    links = materialize(trie_pieces(classes).withColumn("piece", F.xxhash64("mask", "top"))
                        .repartition("piece").sortWithinPartitions("piece").mapInArrow(link, "a long, b long"), "fingerprints")
    groups = (classes.join(components(links), "id", "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (marked.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def close_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of documents with close fingerprints in the folder."""
    return fingerprint_groups(read_table(spark, folder, "documents"))

"""Removal of long byte strings that already occurred earlier in the corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts at an
earlier position (a smaller ``doc_id``, or further left in the same document).
The answer is exact. Every window of ``length`` bytes is represented by the
smallest hash of the ``ANCHOR``-byte strings in it, so equal windows meet under
equal keys and neighbouring windows share one row:

1. Each document yields one row per run of windows with the same key.
2. Under each key, runs with equal text are settled by their hash: the first
   stays. Keys met once are done. What is left are runs that differ somewhere.
3. The bytes of those runs are gathered by key. A suffix array is built over
   them, and the previous and next smaller positions in suffix order show for
   each window whether an earlier one shares all of its bytes.

A key with very many different runs (a common line in changing surroundings)
is split further: its windows are dealt out one by one by their own hashes.
Repeats inside one block are settled before the shuffle, so a passage found in
a third of all documents sends one row per block and not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import (Hasher, blocks, flat, mix, read_table, signed, spread,
                                 whole_groups)
from tillroll.session import materialize

LENGTH = 100
ANCHOR = 32
WIDE = 500
RUN = "key long, run long, doc_id long, at int, windows int, state int"
#: What is known of a run: a repeat of an earlier one, to be compared, or to be compared window by window.
FIRST, REPEAT, COMPARE, SPLIT = 0, 1, 2, 3


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def first_of_each(*columns: np.ndarray) -> np.ndarray:
    """Whether a row is the first with its values; rows stand in order of position."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    first = np.empty(len(order), bool)
    first[order] = new
    return first


def find_runs(length: int):
    """Per block: runs of windows that share their smallest anchor hash."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            data, ends = flat(block.column("text"))
            if len(data) < length:
                continue
            hasher = Hasher(data)
            grams = hasher.grams(ANCHOR)
            least = sliding_min(grams, length - ANCHOR + 1)
            counts = np.maximum(np.diff(ends) - length + 1, 0)
            # Windows that cross from one document into the next belong to neither.
            inside = np.zeros(len(data) + 1, np.int8)
            inside[ends[:-1][counts > 0]] = 1
            inside[(ends[:-1] + counts)[counts > 0]] -= 1
            inside = np.cumsum(inside, dtype=np.int8)[:len(least)].astype(bool)
            edge = np.ones(len(least), bool)
            edge[1:] = least[1:] != least[:-1]
            edge[ends[:-1][counts > 0]] = True
            edge[1:] |= inside[1:] != inside[:-1]
            starts = np.flatnonzero(edge)
            windows = np.diff(np.append(starts, len(least)))
            # If windows go on past their anchor, it recurs: the run may repeat itself, as "aaaa..." does.
            recurs = np.logical_or.reduceat((grams[:len(least)] == least) & ~np.append(edge[1:], True), starts)
            starts, windows, recurs = (x[inside[starts]] for x in (starts, windows, recurs))
            if not len(starts):
                continue
            doc = np.searchsorted(ends, starts, "right") - 1
            at = starts - ends[doc]
            order = np.lexsort((at, ids[doc]))
            starts, windows, recurs, doc, at = (x[order] for x in (starts, windows, recurs, doc, at))
            key, run = least[starts], hasher.spans(starts, starts + windows + length - 1)
            known = ~first_of_each(key, run)
            # A repeat within the block is settled; a key of its own keeps it off the shared one.
            key[known] = mix(ids[doc[known]].astype(np.uint64) * np.uint64(1 << 20) + at[known].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [signed(key), signed(run), pa.array(ids[doc]), pa.array(at.astype(np.int32)),
                 pa.array(windows.astype(np.int32)),
                 pa.array(np.where(known, REPEAT, np.where(recurs, COMPARE, FIRST)).astype(np.int32))],
                ["key", "run", "doc_id", "at", "windows", "state"])
    return find


def compare_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark each run that an earlier equal one repeats, and those that need their text."""
    for table in whole_groups(batches, "key"):
        key, run, doc, at, windows, state = (table.column(c).to_numpy() for c in table.column_names)
        first = first_of_each(key, run) & (state != REPEAT)
        edges = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        distinct = np.repeat(np.add.reduceat(first, edges, dtype=np.int64), np.diff(np.append(edges, len(key))))
        state = np.where(~first, REPEAT, np.where(distinct > WIDE, SPLIT, np.where(distinct > 1, COMPARE, state)))
        keep = state != FIRST
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[keep]), pa.array(doc[keep]), pa.array(at[keep]), pa.array(windows[keep]),
             pa.array(state[keep].astype(np.int32))], ["key", "doc_id", "at", "windows", "state"])


def cut_texts(length: int):
    """The bytes of runs to compare; of very common keys, single windows by their hashes.

    ``known`` counts the windows of a run that is settled already.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            runs = block.column("runs")
            block = block.filter(runs.is_valid())
            if not block.num_rows:
                continue
            data, ends = flat(block.column("text"))
            runs = block.column("runs")
            rows = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            key, at, windows, state = (runs.flatten().field(c).to_numpy(zero_copy_only=False)
                                       for c in ("key", "at", "windows", "state"))
            ids = block.column("doc_id").to_numpy()[rows]
            starts = ends[rows] + at
            near = state == COMPARE
            texts = [data[s:e].tobytes() for s, e in zip(starts[near], (starts + windows + length - 1)[near])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[near]), pa.array(ids[near]), pa.array(at[near]), pa.array(texts, pa.binary()),
                 pa.array(np.zeros(len(texts), np.int32))], ["key", "doc_id", "at", "piece", "known"])
            far = ~near
            if far.any():
                each = np.repeat(np.flatnonzero(far), windows[far])
                places = spread(starts[far], windows[far])
                order = np.lexsort((places - ends[rows[each]], ids[each]))
                places, each = places[order], each[order]
                digest, doc, at = Hasher(data).spans(places, places + length), ids[each], places - ends[rows[each]]
                # Repeats within the block are settled here, and leave as runs.
                again = ~first_of_each(digest)
                edge = np.append(True, (again[1:] != again[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1))
                edge |= ~again
                sizes = np.diff(np.append(np.flatnonzero(edge), len(edge)))
                digest, doc, at, again = digest[edge], doc[edge], at[edge], again[edge]
                digest[again] = mix(doc[again].astype(np.uint64) * np.uint64(1 << 20) + at[again].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [signed(digest), pa.array(doc), pa.array(at.astype(np.int32)), pa.nulls(len(doc), pa.binary()),
                     pa.array(np.where(again, sizes, 0).astype(np.int32))], ["key", "doc_id", "at", "piece", "known"])
    return cut


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The order of every suffix by its first ``length`` bytes, by prefix doubling; ends count as zeros."""
    padded = np.append(data, np.zeros(length, np.uint8)).astype(np.uint64)
    rank = np.zeros(len(data) + length - 8, np.uint64)
    for k in range(8):
        rank = (rank << np.uint64(8)) | padded[k:k + len(rank)]
    span, rank = 8, np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while span < length:
        step = min(span, length - span)
        pair = rank[:-step] * np.uint64(len(rank)) + rank[step:]
        rank, span = np.unique(pair, return_inverse=True)[1].astype(np.uint64), span + step
    return rank[:len(data)]


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place with a smaller value, or -1, by following links."""
    link = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(link >= 0)
    while len(open_ := open_[values[link[open_]] > values[open_]]):
        link[open_] = link[link[open_]]
        open_ = open_[link[open_] >= 0]
    return link


def has_previous(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor at each place reaches ``length`` bytes.

    ``places`` stand in corpus order. The longest factor that starts earlier is
    shared with the previous or the next smaller position in suffix order.
    """
    rank = ranks(data, length)[places]
    order = np.argsort(rank, kind="stable")
    by_rank, n = rank[order], len(order)
    before = smaller_before(order)
    after = n - 1 - smaller_before(order[::-1])[::-1]
    long = ((before >= 0) & (by_rank[before] == by_rank)) | ((after < n) & (by_rank[np.minimum(after, n - 1)] == by_rank))
    found = np.empty(n, bool)
    found[order] = long
    return found


def settle_texts(length: int):
    """Under each key, the windows whose bytes an earlier window has."""
    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            single = table.column("piece").combine_chunks().is_null().to_numpy(zero_copy_only=False)
            key, doc, at, known = (table.column(c).to_numpy() for c in ("key", "doc_id", "at", "known"))
            again = single.copy()
            again[single] = ~first_of_each(key[single]) | (known[single] > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[again]), pa.array(at[again]), pa.array(np.maximum(known[again], 1))],
                ["doc_id", "at", "windows"])
            if single.all():
                continue
            for block in blocks(table.filter(pa.array(~single)).combine_chunks().to_batches(), "piece", 1 << 40):
                data, ends = flat(block.column("piece"))
                doc, at = (block.column(c).to_numpy() for c in ("doc_id", "at"))
                windows = np.diff(ends) - length + 1
                places, rows = spread(ends[:-1], windows), np.repeat(np.arange(len(windows)), windows)
                where = at[rows] + places - ends[rows]
                order = np.lexsort((where, doc[rows]))
                hit = np.empty(len(order), bool)
                hit[order] = has_previous(data, places[order], length)
                edge = hit & np.append(True, ~hit[:-1] | (rows[1:] != rows[:-1]))
                first = np.flatnonzero(edge)
                size = np.add.reduceat(hit, first, dtype=np.int32) if len(first) else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[rows[first]]), pa.array(where[first].astype(np.int32)), pa.array(size.astype(np.int32))],
                    ["doc_id", "at", "windows"])
    return settle


def kept_texts(length: int):
    """Each document without its covered bytes."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, ends = flat(block.column("text"))
            runs = block.column("runs")
            rows = np.repeat(np.arange(block.num_rows), runs.value_lengths().fill_null(0).to_numpy())
            at, windows = (runs.flatten().field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("at", "windows"))
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, ends[rows] + at, 1)
            np.add.at(change, ends[rows] + at + windows + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            if len(data):
                opens[1:] &= ~gone[:-1]
            opens[ends[:-1][ends[:-1] < len(data)]] = gone[ends[:-1][ends[:-1] < len(data)]]
            total, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(opens))
            texts = [data[s:e][~gone[s:e]].tobytes() for s, e in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(ends)), pa.array(np.diff(total[ends])),
                 pa.array(np.diff(spans[ends])), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                 pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return keep


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Drop every byte that lies in a ``length``-byte string which starts earlier too.

    ``documents`` needs a unique ``doc_id`` and ``text``; other columns are
    ignored. A null text counts as empty; documents shorter than ``length`` and
    empty tables come back unchanged. Returns per document ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept``, the remaining bytes, which may end inside a UTF-8 character.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    texts = documents.select("doc_id", "text")
    marked = materialize(
        texts.mapInArrow(find_runs(length), RUN)
        .repartition("key").sortWithinPartitions("key", "doc_id", "at")
        .mapInArrow(compare_runs, "key long, doc_id long, at int, windows int, state int"), "repeats")
    wanted = (marked.where(F.col("state") != REPEAT).groupBy("doc_id")
              .agg(F.collect_list(F.struct("key", "at", "windows", "state")).alias("runs")))
    settled = (texts.join(wanted, "doc_id", "left")
               .mapInArrow(cut_texts(length), "key long, doc_id long, at int, piece binary, known int")
               .repartition("key").sortWithinPartitions("key", "doc_id", "at")
               .mapInArrow(settle_texts(length), "doc_id long, at int, windows int"))
    repeats = marked.where(F.col("state") == REPEAT).select("doc_id", "at", "windows").unionByName(settled)
    runs = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows")).alias("runs"))
    return texts.join(runs, "doc_id", "left").mapInArrow(
        kept_texts(length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings does to each document of the folder."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")

"""Documents that hold passages of a benchmark, also with small changes.

A document leaks an item if any ``QUOTE`` bytes of it, from whatever offset, stand
in the document with at most one edit in ``BYTES_PER_EDIT`` bytes. Items under
``2 QUOTE`` bytes leak as a whole too, as their edits may all lie in the middle.
A stretch of m bytes with at most k edits shares at least ``m + 1 - GRAM (k + 1)``
of its ``GRAM``-byte strings with the document, on diagonals (position in the
document less position in the item) no more than k apart. Shared strings are
counted in overlapping bands of diagonals. Only stretches that reach the bound are
verified, by an alignment that stays inside the band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.blocks import BYTE_CODES, Hasher, blocks, flat, read_table, spread

#: The shortest part of an item that counts, some ten words.
QUOTE = 60
GRAM = 12
#: One edit is allowed for each so many bytes of a passage.
BYTES_PER_EDIT = 20
BAND = 2 * QUOTE // BYTES_PER_EDIT
SHORTEST_ITEM = 40
#: Benchmarks beyond this many bytes are searched in several passes of this size.
BENCHMARK_BYTES = 4 << 20
MARKS = 1 << 22
SAME = np.arange(256, dtype=np.uint8)
SAME[65:91] += 32
SAME[9:14] = 32


@dataclass
class Passages:
    """One part of a benchmark, with its byte strings in sorted order.

    Row k looks for any ``spans[k]`` bytes of the text ``data[starts[k]:][:sizes[k]]``
    of item ``items[k]``.
    """

    items: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    spans: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, bytes]]) -> Passages:
        rows = [(item, text, span) for item, text in items
                for span in sorted({min(len(text), QUOTE), len(text) if len(text) < 2 * QUOTE else QUOTE})]
        sizes = np.array([len(text) for _, text, _ in rows])
        data = SAME[np.frombuffer(b"".join(text for _, text, _ in rows), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        places = spread(starts, sizes - GRAM + 1)
        owners = np.repeat(np.arange(len(rows)), sizes - GRAM + 1)
        grams = Hasher(data, BYTE_CODES).grams(GRAM)[places]
        order = np.argsort(grams, kind="stable")
        marks = np.zeros(MARKS, bool)
        marks[(grams % np.uint64(MARKS)).astype(np.int64)] = True
        return cls(np.array([item for item, _, _ in rows]), data, starts, sizes, np.array([span for _, _, span in rows]),
                   grams[order], owners[order], (places - starts[owners])[order], marks)


def edits(texts: np.ndarray, sizes: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits between each text and any part of its region, and where that part ends.

    ``regions`` starts at the band's first diagonal and is as long as the text and
    the band together. All pairs advance by one byte of the text at a time.
    """
    width, slant = 2 * BAND, np.arange(2 * BAND)
    cost = np.zeros((len(texts), width), np.int32)
    best = np.full(len(texts), texts.shape[1])
    ends = np.zeros(len(texts), np.int64)
    for i in range(texts.shape[1]):
        change = cost + (regions[:, i:i + width] != texts[:, i:i + 1])
        change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(change - slant, axis=1) + slant
        done = sizes == i + 1
        best[done] = cost[done].min(axis=1)
        ends[done] = cost[done].argmin(axis=1) + i + 1
    return best, ends


def same_after(*columns: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns equals the row ``by`` places further on."""
    other = np.arange(len(by)) + by
    inside = other < len(by)
    other[~inside] = 0
    return inside & np.logical_and.reduce([c == c[other] for c in columns])


def stretches(band: np.ndarray, row: np.ndarray, owner: np.ndarray, place: np.ndarray, known: Passages) -> tuple[np.ndarray, ...]:
    """Band, row, owner and start of each stretch of an item that shares enough strings with a band."""
    order = np.lexsort((place, owner, row, band))
    band, row, owner, place = band[order], row[order], owner[order], place[order]
    span = known.spans[owner]
    more = span - GRAM * (span // BYTES_PER_EDIT + 1)
    enough = same_after(band, row, owner, by=more)
    # A stretch belongs to the first string in it: it starts behind the string before that one.
    follows = same_after(band, row, owner, by=np.ones_like(place))[:-1]
    before = np.append(-1, np.where(follows, place[:-1], -1))[:len(place)]
    low = np.maximum(before + 1, place[np.minimum(np.arange(len(place)) + more, len(place) - 1)] - span + GRAM)
    count = np.where(enough, np.maximum(np.minimum(place, known.sizes[owner] - span) - low + 1, 0), 0)
    return *(np.repeat(x, count) for x in (band, row, owner)), spread(low, count)


def search(data: np.ndarray, ends: np.ndarray, known: Passages) -> tuple[np.ndarray, ...]:
    """Matches as arrays: row, item, edits and the byte behind the match."""
    data = SAME[data]
    grams = Hasher(data, BYTE_CODES).grams(GRAM)
    at = np.flatnonzero(known.marks[(grams % np.uint64(MARKS)).astype(np.int64)])
    first, last = (np.searchsorted(known.grams, grams[at], side) for side in ("left", "right"))
    hits = spread(first, last - first)
    at = np.repeat(at, last - first)
    row = np.searchsorted(ends, at, "right") - 1
    inside = at + GRAM <= ends[row + 1] if len(at) else np.zeros(0, bool)
    at, row, owner, place = at[inside], row[inside], known.owners[hits[inside]], known.places[hits[inside]]
    order = np.lexsort((place, owner, at - place))
    at, row, owner, place = at[order], row[order], owner[order], place[order]
    # Strings in an unbroken line are a quote without edits, which no other can beat.
    line = known.spans[owner] - GRAM
    exact = same_after(at - place, owner, place - np.arange(len(place)), by=line)
    found = [(row[exact], known.items[owner[exact]], np.zeros(exact.sum(), np.int64), (at + line + GRAM - ends[row])[exact])]
    number = np.unique(known.items, return_inverse=True)[1]
    pair = row * len(number) + number[owner]
    rest = ~np.isin(pair, pair[exact])
    at, row, owner, place = at[rest], row[rest], owner[rest], place[rest]
    band = (at - place) // BAND
    band, row, owner, start = stretches(np.concatenate((band, band - 1)), *(np.tile(x, 2) for x in (row, owner, place)), known)
    for part in range(0, len(band), 4096):
        b, r, o, s = (x[part:part + 4096] for x in (band, row, owner, start))
        span = known.spans[o]
        text = (known.starts[o] + s)[:, None] + np.arange(span.max())
        window = (b * BAND + s)[:, None] + np.arange(span.max() + 2 * BAND)
        outside = (window < ends[r][:, None]) | (window >= ends[r + 1][:, None])
        region = np.where(outside, 0, data[np.clip(window, 0, len(data) - 1)])
        fewest, stop = edits(known.data[np.minimum(text, len(known.data) - 1)], span, region)
        good = fewest <= span // BYTES_PER_EDIT
        found.append((r[good], known.items[o[good]], fewest[good].astype(np.int64), (window[:, 0] + stop - ends[r])[good]))
    return tuple(np.concatenate(x) for x in zip(*found))


def benchmark_parts(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in parts of bounded size. Null and very short items can't be told from chance."""
    part, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        text = (row.text or "").encode()
        if len(text) < SHORTEST_ITEM:
            continue
        if part and size + len(text) > BENCHMARK_BYTES:
            yield Passages.of(part)
            part, size = [], 0
        part.append((row.item_id, text))
        size += len(text)
    if part:
        yield Passages.of(part)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that share a passage, with the closest match.

    ``edits`` counts changed, added and missing bytes of the passage; ``ends_at`` is
    the byte offset behind it. Case and kinds of white space don't matter. Items
    under ``SHORTEST_ITEM`` bytes take no part. Null texts match nothing.
    """
    spark, schema = documents.sparkSession, "doc_id long, item_id long, edits long, ends_at long"
    result = spark.createDataFrame([], schema)
    for part in benchmark_parts(benchmark):
        known = spark.sparkContext.broadcast(part)

        def find(batches: Iterable[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                row, item, cost, stop = search(*flat(block.column("text")), known.value)
                order = np.lexsort((stop, cost, item, row))
                row, item, cost, stop = row[order], item[order], cost[order], stop[order]
                first = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))[:len(row)]
                ids = block.column("doc_id").take(pa.array(row[first]))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x[first]) for x in (item, cost, stop))],
                                                 ["doc_id", "item_id", "edits", "ends_at"])

        result = result.unionByName(documents.select("doc_id", "text").mapInArrow(find, schema))
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all of their columns."""
    for part in benchmark_parts(benchmark):
        known = documents.sparkSession.sparkContext.broadcast(part)

        def clean(batches: Iterable[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                keep = np.ones(block.num_rows, bool)
                keep[search(*flat(block.column("text")), known.value)[0]] = False
                yield block.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents of the folder."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

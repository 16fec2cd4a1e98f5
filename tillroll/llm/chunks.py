"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text and cuts it where the hash falls
into a small target range. Cuts depend on the last 16 bytes only, so a passage
is cut alike wherever it stands, and an insertion moves no cut behind it. Each
chunk is known by a digest; every chunk but the first with its digest is a
repeat. Repeats that follow one another are removed when together they hold
``SHORTEST`` bytes or more: single common phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.blocks import Hasher, blocks, flat, mix, read_table, signed, whole_groups
from tillroll.llm.repeats import first_of_each

#: A cut falls after every 16th byte on average, so that a passage of 50 words has cuts near both ends; in texts
#: without any, after 256 bytes.
CUT_BITS = 4
LONGEST = 256
SHORTEST = 100
GEAR = (mix(np.arange(256)) >> np.uint64(48)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the gear hash ``h = 2 h + GEAR[byte]`` of 16 bits, by doubling the span."""
    hashes = GEAR[data]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << np.uint16(span)
    return hashes


def cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where chunks start, ascending: at texts, and behind cuts, never inside a UTF-8 character."""
    first = np.zeros(len(data) + 1, bool)
    found = np.flatnonzero(gear_hashes(data) >> np.uint16(16 - CUT_BITS) == 0) + 1
    # The first 15 bytes of a text still feel the text before it, so no cut falls there.
    found = found[found - ends[np.searchsorted(ends, found, "left") - 1] >= 16]
    first[found] = True
    first[ends] = True
    starts = np.flatnonzero(first)
    gaps = np.diff(starts)
    long = np.flatnonzero(gaps > LONGEST)
    for start, gap in zip(starts[long], gaps[long]):
        first[start:start + gap:LONGEST] = True
    starts = np.flatnonzero(first[:-1])
    for _ in range(3):
        inside = data[np.minimum(starts, len(data) - 1)] & 0xC0 == 0x80
        starts = starts + (inside & (starts < len(data)))
    return np.unique(starts[starts < len(data)])


def find_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each document. Repeats within a block are settled and get a digest of their own."""
    for block in blocks(batches):
        data, ends = flat(block.column("text"))
        if not len(data):
            continue
        ids = block.column("doc_id").to_numpy(zero_copy_only=False)
        starts = cuts(data, ends)
        stops = np.append(starts[1:], len(data))
        doc = np.searchsorted(ends, starts, "right") - 1
        digest, at, size = Hasher(data).spans(starts, stops), starts - ends[doc], stops - starts
        order = np.lexsort((at, ids[doc]))
        digest, at, size, doc = digest[order], at[order], size[order], ids[doc[order]]
        known = ~first_of_each(digest, size)
        digest[known] = mix(doc[known].astype(np.uint64) * np.uint64(1 << 20) + at[known].astype(np.uint64))
        # Settled repeats that follow one another leave as one.
        joined = known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (at[1:] == at[:-1] + size[:-1])
        first = np.flatnonzero(np.append(True, ~joined))
        digest, doc, at, known, size = digest[first], doc[first], at[first], known[first], np.add.reduceat(size, first)
        yield pa.RecordBatch.from_arrays(
            [signed(digest), pa.array(doc), pa.array(at.astype(np.int32)), pa.array(np.where(known, -size, size).astype(np.int32))],
            ["digest", "doc_id", "at", "size"])


def later_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All chunks but the first with each digest."""
    for table in whole_groups(batches, "digest"):
        digest, doc, at, size = (table.column(c).to_numpy() for c in table.column_names)
        again = (size < 0) | ~first_of_each(digest, size)
        yield pa.RecordBatch.from_arrays([pa.array(doc[again]), pa.array(at[again]), pa.array(np.abs(size[again]))],
                                         ["doc_id", "at", "size"])


def cut_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its runs of repeated chunks."""
    for block in blocks(batches):
        data, ends = flat(block.column("text"))
        chunks = block.column("chunks")
        rows = np.repeat(np.arange(block.num_rows), chunks.value_lengths().fill_null(0).to_numpy())
        at, size = (chunks.flatten().field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("at", "size"))
        order = np.lexsort((at, rows))
        rows, starts = rows[order], ends[rows[order]] + at[order]
        stops = starts + size[order]
        first = np.flatnonzero(np.append(True, (starts[1:] != stops[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)])
        last = np.append(first[1:], len(rows))[:len(first)] - 1
        starts, stops, rows = starts[first], stops[last], rows[first]
        long = stops - starts >= SHORTEST
        starts, stops, rows = starts[long], stops[long], rows[long]
        change = np.zeros(len(data) + 1, np.int8)
        change[starts] += 1
        change[stops] -= 1
        kept = np.cumsum(change[:-1], dtype=np.int8) == 0
        texts = [data[s:e][kept[s:e]].tobytes().decode("utf-8", "replace") for s, e in zip(ends[:-1], ends[1:])]
        removed = np.bincount(rows, stops - starts, block.num_rows).astype(np.int64)
        runs = np.bincount(rows, minlength=block.num_rows)
        missing = block.column("text").is_null().to_numpy(zero_copy_only=False)
        done = {"text": pa.array(texts, pa.string(), mask=missing), "n_bytes": pa.array(np.diff(ends)),
                "n_removed": pa.array(removed), "n_spans": pa.array(runs)}
        names = [name for name in block.schema.names if name not in ("chunks", *done)]
        yield pa.RecordBatch.from_arrays([*[block.column(n) for n in names], *done.values()], [*names, *done])


def cleaned(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` without repeated passages, and what went."""
    chunks = (texts.select("doc_id", "text").mapInArrow(find_chunks, "digest long, doc_id long, at int, size int")
              .repartition("digest").sortWithinPartitions("digest", "doc_id", "at")
              .mapInArrow(later_chunks, "doc_id long, at int, size int")
              .groupBy("doc_id").agg(F.collect_list(F.struct("at", "size")).alias("chunks")))
    others = StructType([field for field in texts.schema if field.name != "text"])
    for name, kind in (("text", "string"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long")):
        others = others.add(name, kind)
    return texts.join(chunks, "doc_id", "left").mapInArrow(cut_repeats, others)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each document without passages that an earlier one has.

    Earlier means a smaller ``doc_id``, or further left in the same document; ``doc_id`` has to be unique.
    ``n_bytes`` is the length before, ``n_removed`` and ``n_spans`` tell what went.
    Null texts stay null; a text of repeats only becomes empty. Digests have 64
    bits, and a removal needs several neighbouring chunks to match.
    """
    return cleaned(documents.select("doc_id", "text"))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with all of their columns; ``text`` loses repeated passages and ``n_chars`` follows it."""
    rows = cleaned(documents.select("doc_id", "text", F.struct("*").alias("row")))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return rows.select(*[new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in documents.schema])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the folder without repeated passages."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))

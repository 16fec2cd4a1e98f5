"""Token ids of a corpus in compressed files, written and read in parallel.

Texts are encoded with a ``tokenizers`` file, in ascending order of ``doc_id``. One
count of all ids gives a frequency table that the whole corpus shares. A range
asymmetric numeral system packs the ids into blocks of whole documents. Inside a
block, many interleaved lanes advance together. Every ``SEGMENT`` ids there is a
checkpoint: the lanes' states, the place in the packed words and a checksum. Each
block, and each part behind a checkpoint, can be read without any other.

The folder holds ``table`` (id, frequency) and ``blocks`` (payload), as Parquet.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.blocks import Hasher, blocks, flat, read_table
from tillroll.llm.overlap import SPACE
from tillroll.llm.words import WordMemory
from tillroll.session import materialize, run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
LANES = 2048
SEGMENT = 1 << 18
BLOCK_IDS = 1 << 20
#: Frequencies add up to ``2 ** SCALE``. States stay between ``2 ** 31`` and ``2 ** 63``.
SCALE = 22
LOW = np.uint64(1 << 31)
MAGIC = b"TRB1"
HEADER = struct.Struct("<4sqqqq")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of ``2 ** SCALE``; what occurs keeps at least 1."""
    total = 1 << SCALE
    used = np.flatnonzero(counts)
    if len(used) > total:
        raise ValueError("too many different ids for the frequency table")
    scaled = np.zeros(len(counts), np.int64)
    scaled[used] = np.maximum(counts[used] * ((total - len(used)) / max(counts.sum(), 1)), 1).astype(np.int64)
    if len(used):
        scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled


class Coder:
    """Packs and unpacks ids under one frequency table."""

    def __init__(self, table: np.ndarray) -> None:
        self.frequency = table.astype(np.uint64)
        self.below = (np.cumsum(table) - table).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def pack(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states of the lanes, and the words in the order in which they are read."""
        states, words = np.full(LANES, LOW), []
        for start in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            row = ids[start:start + LANES]
            state, frequency = states[:len(row)], self.frequency[row]
            full = state >= frequency << np.uint64(63 - SCALE)
            words.append(state[full].astype(np.uint32))
            state[full] >>= np.uint64(32)
            times, rest = np.divmod(state, frequency)
            states[:len(row)] = (times << np.uint64(SCALE)) + rest + self.below[row]
        return states, np.concatenate(words[::-1] or [np.zeros(0, np.uint32)])

    def unpack(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        states, ids, read = states.copy(), np.empty(count, np.uint32), 0
        for start in range(0, count, LANES):
            state = states[:min(LANES, count - start)]
            slot = state & np.uint64((1 << SCALE) - 1)
            row = self.owner[slot.astype(np.int64)]
            state[:] = self.frequency[row] * (state >> np.uint64(SCALE)) + slot - self.below[row]
            low = np.flatnonzero(state < LOW)
            state[low] = state[low] << np.uint64(32) | words[read:read + len(low)]
            read += len(low)
            ids[start:start + len(row)] = row
        return ids

    def write_block(self, start: int, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
        parts = [ids[s:s + SEGMENT] for s in range(0, len(ids), SEGMENT)]
        packed = [self.pack(part) for part in parts]
        marks = np.array([(len(words), zlib.crc32(part.astype("<u4").tobytes())) for part, (_, words) in zip(parts, packed)], "<i8")
        return b"".join([HEADER.pack(MAGIC, start, len(doc_ids), len(ids), len(parts)), doc_ids.astype("<i8").tobytes(),
                         sizes.astype("<i8").tobytes(), marks.tobytes(), *[s.astype("<u8").tobytes() for s, _ in packed],
                         *[w.astype("<u4").tobytes() for _, w in packed]])

    def read_block(self, data: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Ids before the block, its documents, their sizes and all ids; raises if a checksum differs."""
        magic, start, documents, count, parts = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        at = HEADER.size
        doc_ids, sizes = np.frombuffer(data, "<i8", 2 * documents, at).reshape(2, documents)
        at += 16 * documents
        marks = np.frombuffer(data, "<i8", 2 * parts, at).reshape(parts, 2)
        at += 16 * parts
        states = np.frombuffer(data, "<u8", LANES * parts, at).reshape(parts, LANES)
        words = np.frombuffer(data, "<u4", -1, at + 8 * LANES * parts)
        ids, read = np.empty(count, np.uint32), 0
        for k, (size, checksum) in enumerate(marks):
            part = self.unpack(states[k], words[read:read + size], min(SEGMENT, count - k * SEGMENT))
            if zlib.crc32(part.astype("<u4").tobytes()) != checksum:
                raise ValueError(f"damaged ids after {start + k * SEGMENT}")
            ids[k * SEGMENT:k * SEGMENT + len(part)] = part
            read += size
        return start, doc_ids, sizes, ids


class TextEncoder:
    """The ids of texts by a byte-level tokenizer, word by word.

    The tokenizer never joins a character to a space behind it, so a text may be cut
    before each space that follows a character of another kind. Characters that may
    be wide spaces don't count as such.
    """

    def __init__(self, description: str) -> None:
        self.tokenizer, self.memory = Tokenizer.from_str(description), WordMemory()

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        first = SPACE[data]
        solid = ~first
        solid[1:] &= ~((data[1:] >= 128) & (data[:-1] == 0xC2))
        solid[2:] &= ~((data[2:] >= 128) & (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
        solid &= ~((data >= 28) & (data <= 31))
        first[1:] &= solid[:-1]
        first[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(first)
        stops = np.append(starts[1:], len(data))

        def learn(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words = [data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(starts[new], stops[new])]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids])

        ids, sizes = self.memory.encode(Hasher(data).spans(starts, stops), learn)
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, ends)]


_encoders: dict[str, TextEncoder] = {}


def encoder_of(description: str) -> TextEncoder:
    """The encoder of this process for a tokenizer; what it remembers serves later tasks too."""
    if description not in _encoders:
        _encoders.clear()
        _encoders[description] = TextEncoder(description)
    return _encoders[description]


def encode_texts(description: str, end_id: int, kind: str):
    """Blocks of whole documents in order, with the number of ids before each block in its partition."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, before = encoder_of(description), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, ...]] = []

        def block() -> pa.RecordBatch:
            nonlocal before, held
            doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held))
            row = [[part], [before], [doc_ids.tobytes()], [sizes.tobytes()], [ids.tobytes()]]
            before, held = before + len(ids), []
            return pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["part", "before", "doc_ids", "sizes", "ids"])

        for texts in blocks(batches):
            ids, ends = encoder.encode(*flat(texts.column("text")))
            ids = np.insert(ids, ends[1:], end_id).astype(kind)
            held.append((texts.column("doc_id").to_numpy(zero_copy_only=False), np.diff(ends) + 1, ids))
            if sum(len(x[2]) for x in held) >= BLOCK_IDS:
                yield block()
        if held:
            yield block()
    return encode


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids to a new ``folder``.

    Special tokens written out in a text are ordinary text. Each document ends with
    ``end_id``. A null text counts as empty. Equal ``doc_id`` values stay separate.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    width = max(Tokenizer.from_str(description).get_vocab_size(), end_id + 1)
    kind = "<u2" if width <= 1 << 16 else "<u4"
    encoded = materialize(
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode_texts(description, end_id, kind), "part long, before long, doc_ids binary, sizes binary, ids binary"), "tokens")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=width)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    counts = np.zeros(width, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    table = frequencies(counts)
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(table)], "id int, frequency long").coalesce(1).write.parquet(f"{folder}/table")
    # One number per partition: the ids of all partitions before it.
    sizes = encoded.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / int(kind[-1])).cast("long").alias("n")).orderBy("part").collect()
    starts = dict(zip([r.part for r in sizes], np.cumsum([0, *[r.n for r in sizes]]).tolist()))
    shared = spark.sparkContext.broadcast(table)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                payload = coder.write_block(starts[row["part"]] + row["before"], np.frombuffer(row["doc_ids"], np.int64),
                                            np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["ids"], kind))
                yield pa.RecordBatch.from_arrays([pa.array([payload], pa.binary())], ["payload"])

    encoded.mapInArrow(pack, "payload binary").write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32`` and ``ids`` (32-bit, little-endian)."""
    rows = spark.read.parquet(f"{folder}/table").orderBy("id").collect()
    table = spark.sparkContext.broadcast(np.array([r.frequency for r in rows], np.int64))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table.value)
        for batch in batches:
            for payload in batch.column("payload"):
                start, doc_ids, sizes, ids = coder.read_block(payload.as_py())
                ends = np.append(0, np.cumsum(sizes))
                texts = [ids[s:e].astype("<u4").tobytes() for s, e in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(start + ends[:-1]), pa.array(sizes), pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                     pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of the folder's documents to a new shared folder, and tell what the files hold."""
    files = run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, files).drop("ids")

"""Phrases whose words occur together far more often than chance would have it.

Every position of a text opens a window of up to ``LONGEST`` words, the first in one
column and the following ones in columns beside it, padded at the end of a piece.
Only these longest windows are counted. A shorter phrase begins as many windows as it
has occurrences, so one ROLLUP over the columns gives the counts of all lengths, the
total of the language included.

No phrase is more frequent than any run of words in it. Two passes therefore count words
and pairs, then triples of frequent pairs, by their hashes, and windows end before a run
that is too rare for any wanted phrase. The frequent ones are told by a filter of fixed
size. Where it errs, it lets a rare run pass, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.blocks import BYTE_CODES, TEXT_BYTES, Hasher, blocks, flat, mix, read_table, signed
from tillroll.session import materialize

LONGEST = 5
LEAST = 100
TOP = 2000
#: A candidate goes when a longer one holds it and has at least this share of its occurrences.
COVERED_PERCENT = 100
#: The longest runs that the filter tells.
TOLD = 3
#: 64-bit slots of the filter: 8 MB, however many runs are frequent.
SLOTS = 1 << 20
#: Shorter names make smaller shuffles; two runs with one name only make the filter err.
NAME = np.uint64((1 << 48) - 1)

PIECE_END, BLANK = np.zeros(256, bool), np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(10, 14)]] = True
BLANK[[32, 9]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]


class Words:
    """The words of a block of texts: where they lie, their hashes, and whether the next one is in the same piece."""

    def __init__(self, block: pa.RecordBatch):
        data, ends = flat(block.column("text"))
        self.data = LOWER[data]
        gap = PIECE_END[data] | BLANK[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        before, after = np.append(True, gap[:-1]) if len(gap) else gap, np.append(gap[1:], True) if len(gap) else gap
        self.starts = np.flatnonzero(~gap & (before | edge[:-1]))
        self.ends = np.flatnonzero(~gap & (after | edge[1:])) + 1
        self.row = np.searchsorted(ends, self.starts, "right") - 1
        piece = np.append(0, np.cumsum(PIECE_END[data]))[self.starts]
        self.joined = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        self.hashes = Hasher(self.data).spans(self.starts, self.ends)
        # Equal languages have equal hashes in every block.
        lang, lang_ends = flat(block.column("lang"))
        tongue = Hasher(lang).spans(lang_ends[:-1], lang_ends[1:])[self.row]
        self.names = mix(self.hashes ^ tongue)

    def runs(self, size: int) -> np.ndarray:
        """The name of the ``size`` words from each word on, with their language."""
        names = self.names
        for k in range(1, size):
            names = mix(names[:-1] * np.uint64(3) + self.hashes[k:])
        return names & NAME

    def frequent(self, known: np.ndarray) -> Iterator[np.ndarray]:
        """For runs of one word, two words and so on: which of them may be frequent, by the filter and all runs in them."""
        good = listed(known, self.runs(1))
        yield good
        good = good[:-1] & good[1:] & self.joined & listed(known, self.runs(2))
        yield good
        for size in range(3, LONGEST + 1):
            good = good[:-1] & good[1:]
            if size <= TOLD:
                good &= listed(known, self.runs(size))
            yield good


def hashed_counts(known=None):
    """How often words and pairs occur in a block, by name; with a filter of these: triples of frequent pairs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=TEXT_BYTES):
            words = Words(block)
            if known is None:
                names = np.concatenate((words.runs(1), words.runs(2)[words.joined]))
            else:
                _, pairs, *_ = words.frequent(known.value)
                names = words.runs(3)[pairs[:-1] & pairs[1:]]
            names, counts = np.unique(names, return_counts=True)
            yield pa.RecordBatch.from_arrays([signed(names), pa.array(counts)], ["name", "n"])
    return count


def add_frequent(table: np.ndarray, counted: DataFrame, least: int) -> None:
    """Set a bit of the filter for each name that occurs at least ``least`` times."""
    name = F.col("name")
    slots = (counted.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.shiftrightunsigned(name, 6).bitwiseAND(SLOTS - 1).alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(name & 63 as int)))").alias("bits")))
    for batch in slots.toArrow().to_batches():
        table[batch.column("slot").to_numpy()] |= batch.column("bits").to_numpy().view(np.uint64)


def frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each word, pair and triple that occurs at least ``least`` times in its language."""
    table = np.zeros(SLOTS, np.uint64)
    add_frequent(table, texts.mapInArrow(hashed_counts(), "name long, n long"), least)
    pairs = texts.sparkSession.sparkContext.broadcast(table)
    triples = table.copy()
    add_frequent(triples, texts.mapInArrow(hashed_counts(pairs), "name long, n long"), least)
    pairs.unpersist()
    return triples


def listed(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    return table[(names >> np.uint64(6)) & np.uint64(SLOTS - 1)] >> (names & np.uint64(63)) & np.uint64(1) > 0


def windows(known):
    """Each block's distinct windows with their counts. Where a window ends, '' fills the other columns."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=TEXT_BYTES):
            words = Words(block)
            n = len(words.starts)
            if not n:
                continue
            _, example, index = np.unique(words.hashes, return_index=True, return_inverse=True)
            text = [words.data[s:e].tobytes() for s, e in zip(words.starts[example], words.ends[example])]
            texts = pa.array([*text, b""], pa.binary()).cast(pa.string())
            lang = block.column("lang").dictionary_encode()
            none = len(text)
            keys = np.full((1 + LONGEST, n), none)
            keys[0] = lang.indices.to_numpy()[words.row]
            for k, good in enumerate(words.frequent(known.value)):
                keys[1 + k, :len(good)][good] = index[k:][good]
            order = np.lexsort(keys[::-1])
            keys = keys[:, order]
            first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(keys[0, first])), *[texts.take(pa.array(key)) for key in keys[1:, first]],
                 pa.array(np.diff(np.append(first, n)))], ["lang", *COLUMNS, "n"])
    return count


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words`` and ``n`` of every phrase with at least ``least`` occurrences; no words: all of the language."""
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(frequent_filter(texts, least))
    counted = texts.mapInArrow(windows(known), f"lang string, {', '.join(f'{c} string' for c in COLUMNS)}, n long")
    # Columns that a row sums over are null. Padding after a prefix would count a shorter phrase again.
    return (counted.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | F.col(COLUMNS[0]).isNull()).where("lang is not null")
            .select("lang", F.array_compact(F.array(*COLUMNS)).alias("words"), "n").where("not array_contains(words, '')"))


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose parts attract each other most.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); other columns are ignored, and
    null texts count as empty. With A-Z as a-z, texts are cut at ``. , ; : ! ?`` and line ends
    into pieces, and those at spaces and tabs into words. A phrase with a >= ``least``
    occurrences, cut into parts with l and r occurrences, scores ``1000 a n / (l r)``, rounded
    down, where n counts all words of the language. Its weakest cut counts, the first of
    equals. Phrases that never occur outside a longer one are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ranked by score, then a,
    then phrase in byte order. Repeated documents count each time; an empty table gives no rows.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = materialize(phrase_counts(texts, least), "phrases")
    phrases = counts.where("size(words) > 0")
    candidates = phrases.where("size(words) > 1")

    longer = candidates.where("size(words) > 2").select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"))
        .alias("words")).groupBy("lang", "words").agg(F.max("n").alias("most"))
    kept = (candidates.join(longer, ["lang", "words"], "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < COVERED_PERCENT * F.col("n"))))

    cuts = kept.select("lang", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    total = counts.where("size(words) = 0").select("lang", F.col("n").alias("total"))
    part = phrases.withColumnRenamed("n", "times")
    scored = (cuts.withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size(words))"))
              .join(part.select("lang", F.col("words").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(part.select("lang", F.col("words").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
              .join(total, "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(17)) * cast(total as decimal(17)))"
                                          " div (cast(l as decimal(18)) * cast(r as decimal(18)))")))
    weakest = (scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
               .select("lang", F.array_join("words", " ").alias("phrase"), "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language among the documents of the folder."""
    return collocations(read_table(spark, folder, "documents"))

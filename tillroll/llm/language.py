"""Language identification by character models.

Each language has a model of five characters with interpolated Kneser-Ney
smoothing. A text belongs to the language under which its characters cost the
fewest nats on average. The models of all languages share sorted hash arrays, so
one probe gives the probability of a character string under every language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import TEXT_BYTES, blocks, characters, mix, read_table, signed

ORDER = 5
BITS = 12
#: About this many labelled documents of each language are learned from, whole.
DOCUMENTS_PER_LANGUAGE = 2000
#: Of these, one in so many is kept back to calibrate scores and rejection, and one of each language at least.
KEPT_BACK = 5
#: With fewer texts kept back, a language's costs spread as widely as those of all languages at least.
FEW = 10
UNKNOWN = "und"
#: A text is rejected if it costs more than usual by this many nats a character and six standard errors.
REJECT_NATS = 1.0
REJECT_ERRORS = 6.0


@functools.cache
def letter_codes() -> np.ndarray:
    """A code under ``2 ** BITS`` for each character; 0 for all that are no letters."""
    letters = np.array([chr(i).isalpha() for i in range(0x110000)])
    codes = np.arange(0x110000)
    return np.where(letters, np.where(codes < 2048, codes, 2048 + codes % 2048), 0).astype(np.uint64)


def strings(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` characters at each letter and word end, packed, and the text of each."""
    gap = "\n" * ORDER
    texts = [(text or "").lower() + gap for text in texts]
    codes = letter_codes()[characters([gap, *texts])]
    packed = np.zeros(len(codes) - ORDER, np.uint64)
    for k in range(1, ORDER + 1):
        packed = packed << np.uint64(BITS) | codes[k:k + len(packed)]
    counts = np.flatnonzero(codes[ORDER:] + codes[ORDER - 1:-1])
    ends = np.cumsum([len(t) for t in texts])
    return packed[counts], np.searchsorted(ends, counts, "right")


@dataclass
class SortedHashes:
    """Keys in order of their hash, with the first place of each leading bit pattern."""

    hashes: np.ndarray
    first: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray) -> tuple[SortedHashes, np.ndarray]:
        """The table, and the order in which it holds the keys."""
        hashes = mix(keys)
        order = np.argsort(hashes)
        bits = max(int(len(keys)).bit_length(), 1)
        shift = np.uint64(64 - bits)
        first = np.searchsorted(hashes[order] >> shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        return cls(np.append(hashes[order], np.uint64(2 ** 64 - 1)), first, shift), order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        hashes = mix(keys)
        place = self.first[(hashes >> self.shift).astype(np.int64)]
        behind = np.flatnonzero(self.hashes[place] < hashes)
        while len(behind):
            place[behind] += 1
            behind = behind[self.hashes[place[behind]] < hashes[behind]]
        place[(self.hashes[place] != hashes) | (place == len(self.hashes) - 1)] = -1
        return place


@dataclass
class LanguageModel:
    """Character models of all languages, and what is usual for texts of each.

    ``tables[n]`` finds strings of n + 1 characters; ``costs[n]`` holds the nats of
    their last character by language. ``contexts`` and ``backoff`` do so for the
    step to shorter strings after a context. Both end with a row of zeros.
    """

    languages: list[str]
    tables: list[SortedHashes]
    costs: list[np.ndarray]
    contexts: list[SortedHashes]
    backoff: list[np.ndarray]
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    @classmethod
    def of(cls, languages: list[str], language: np.ndarray, packed: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """The model from counts of strings of ``ORDER`` characters."""
        width = len(languages)
        levels = []
        for n in range(ORDER, 0, -1):
            keys, row = np.unique(packed, return_inverse=True)
            table = np.zeros((len(keys), width))
            np.add.at(table, (row, language), counts)
            levels.append((keys, table))
            # A shorter string counts once for each different character before it.
            pairs = np.unique(np.stack((packed & np.uint64((1 << BITS * (n - 1)) - 1), packed >> np.uint64(BITS * (n - 1)),
                                        language.astype(np.uint64))), axis=1)
            packed, language = pairs[0], pairs[2].astype(np.int64)
            counts = np.ones(len(packed))
        model = cls(languages, [], [], [], [])
        lower_keys, lower = np.zeros(1, np.uint64), np.full((1, width), 2.0 ** -BITS)
        for n, (keys, table) in enumerate(reversed(levels)):
            ones, twos = (np.count_nonzero(table == k, axis=0) for k in (1, 2))
            discount = np.clip(ones / np.maximum(ones + 2 * twos, 1), 0.1, 0.95)
            contexts, row = np.unique(keys >> np.uint64(BITS), return_inverse=True)
            total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, row, table)
            np.add.at(kinds, row, table > 0)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            shorter = lower[np.searchsorted(lower_keys, keys & np.uint64((1 << BITS * n) - 1))]
            chance = np.maximum(table - discount, 0) / np.maximum(total, 1)[row] + rest[row] * shorter
            for found, values, names, costs in ((model.tables, chance, keys, model.costs), (model.contexts, rest, contexts, model.backoff)):
                hashed, order = SortedHashes.of(names)
                found.append(hashed)
                costs.append(np.append(-np.log(values[order]), np.zeros((1, width)), axis=0).astype(np.float32))
            lower_keys, lower = keys, chance
        return model

    def nats(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The mean cost of each text's characters by language, and their number."""
        packed, rows = strings(texts)
        # Most strings are known whole. Place -1 takes the last row, which costs nothing.
        place = self.tables[-1].find(packed)
        total = self.costs[-1].take(place, axis=0, mode="wrap")
        left = np.flatnonzero(place < 0)
        for n in range(ORDER - 1, -1, -1):
            context = self.contexts[n].find((packed[left] & np.uint64((1 << BITS * (n + 1)) - 1)) >> np.uint64(BITS))
            total[left] += self.backoff[n][context]
            if n:
                place = self.tables[n - 1].find(packed[left] & np.uint64((1 << BITS * n) - 1))
                total[left] += self.costs[n - 1][place]
                left = left[place < 0]
        total[left] += BITS * np.log(2)
        counts = np.bincount(rows, minlength=len(texts))
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(counts)
        if len(full):
            sums[full] = np.add.reduceat(total, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.float64)
        return sums / np.maximum(counts, 1)[:, None], counts

    def shares(self, nats: np.ndarray, counts: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """How likely each language is, from the distance of its cost to the lowest."""
        ahead = (nats - nats.min(axis=1, keepdims=True)) * np.sqrt(counts)[:, None] * (sharpness or self.sharpness)
        chance = np.exp(-np.minimum(ahead, 700))
        return chance / chance.sum(axis=1, keepdims=True)

    def calibrate(self, nats: np.ndarray, counts: np.ndarray, language: np.ndarray) -> None:
        """Fit the sharpness of scores, and the usual cost of each language, on texts not learned from."""
        picks = [0.25 * 2 ** k for k in range(8)]
        rows = np.arange(len(nats))
        loss = [-np.log(np.maximum(self.shares(nats, counts, s)[rows, language], 1e-9)).sum() for s in picks]
        self.sharpness = picks[int(np.argmin(loss))]
        own, width = nats[rows, language], len(self.languages)
        # Without a text to compare with, none is unusual.
        self.usual, self.spread = np.full(width, np.inf), np.ones(width)
        known = np.unique(language)
        self.usual[known] = [np.median(own[language == k]) for k in known]
        away = np.abs(own - self.usual[language]) * np.sqrt(counts) * 1.5
        for k in known:
            self.spread[k] = np.median(away[language == k])
            if np.count_nonzero(language == k) < FEW:
                self.spread[k] = max(self.spread[k], np.median(away), 1.0)

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its score, and whether the text is rejected as none of them."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        nats, counts = self.nats(texts)
        best = nats.argmin(axis=1)
        score = np.where(counts > 0, self.shares(nats, counts).max(axis=1), 0.0)
        above = nats.min(axis=1) - self.usual[best] - REJECT_ERRORS * self.spread[best] / np.sqrt(np.maximum(counts, 1))
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, counts)]
        return names, score, (counts == 0) | (above > REJECT_NATS)


def learn_languages(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of about ``per_language`` documents each.

    The sample is taken by a hash of ``doc_id``. Rows without a letter or language are
    left out. Only the sample's counts of character strings reach the driver. A
    language with a single text is learned from it, and rejects none.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    turn = F.hash("doc_id")
    found = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min(turn).alias("low"), F.max(turn).alias("high")).collect()
    sizes = {r.lang: r.n for r in found}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], [], [], [])
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    sample = labelled.where(drawn < share[F.col("lang")] * 1_000_003)
    # Of two texts or more, one at least is kept back and one learned from.
    low, high = (F.create_map(*[F.lit(x) for r in found for x in (r.lang, r[end])])[F.col("lang")] for end in ("low", "high"))
    kept_back = ((F.pmod(turn, F.lit(KEPT_BACK)) == 0) | (turn == low)) & (turn != high)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=TEXT_BYTES):
            packed, rows = strings(block.column("text").to_pylist())
            own = np.array([languages.index(x) for x in block.column("lang").to_pylist()])[rows]
            if len(packed):
                pairs, counts = np.unique(np.stack((packed, own.astype(np.uint64))), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(pairs[0]), pa.array(pairs[1].astype(np.int32)), pa.array(counts)],
                                                 ["packed", "language", "n"])

    counted = (sample.where(~kept_back).mapInArrow(count, "packed long, language int, n long")
               .groupBy("packed", "language").agg(F.sum("n").alias("n")).toArrow())
    if not counted.num_rows:
        return LanguageModel([], [], [], [], [])
    packed, language, n = (counted.column(c).to_numpy() for c in ("packed", "language", "n"))
    model = LanguageModel.of(languages, language.astype(np.int64), packed.view(np.uint64), n.astype(np.float64))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def cost(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=TEXT_BYTES):
            nats, counts = shared.value.nats(block.column("text").to_pylist())
            own = [languages.index(x) for x in block.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(list(nats), pa.list_(pa.float64())), pa.array(counts), pa.array(own, pa.int32())],
                                             ["nats", "n", "language"])

    rows = sample.where(kept_back).mapInArrow(cost, "nats array<double>, n long, language int").where("n > 0").collect()
    model.usual, model.spread = np.full(len(languages), np.inf), np.ones(len(languages))
    if rows:
        model.calibrate(np.array([r.nats for r in rows]), np.array([r.n for r in rows]), np.array([r.language for r in rows]))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of each document.

    Only the text is looked at. A null text, or one without a letter, is ``und``
    with score 0. ``rejected`` marks these and texts unlike all learned languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=TEXT_BYTES):
            names, score, rejected = shared.value.identify(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names), pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, rejected boolean")


def in_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that are not rejected, with all of their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=TEXT_BYTES):
            yield block.filter(pa.array(~shared.value.identify(block.column("text").to_pylist())[2]))

    return documents.mapInArrow(keep, documents.schema)


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document of the folder, learned from four fifths of their labels."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, learn_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")

"""Encoding with a SentencePiece vocabulary, and decoding.

The vocabulary is of the merging kind (BPE): its encoder joins neighbouring pieces,
best rank first. The outcome has a property that a Viterbi pass can use: of all
pieces that end at a position, exactly one follows the encoding of the text before
it in such a way that no merge would ever have joined the two. So all new words
advance together, character by character. Hashes of their substrings probe the
sorted keys of all pieces, longest first, and the admissible piece is kept as a back
pointer. Ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.llm.blocks import Hasher, blocks, characters, mix, read_table, spread
from tillroll.llm.words import WordMemory
from tillroll.session import materialize

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 0x2581
NEVER = np.iinfo(np.int64).max
#: Longer words are cut where no piece can reach across.
LONG_WORD = 24
#: So many ids are decoded at a time.
BLOCK_IDS = 1 << 17
#: Words are hashed from so many characters at a time.
HASHED_AT_ONCE = 1 << 18
#: New words are encoded in groups of about so many characters.
LEARNT_AT_ONCE = 1 << 18
#: Hashes of pieces are told from most others by so many leading bits.
PROBE_BITS = 20
#: Answers for 2 to this power pairs of pieces are remembered.
PAIR_BITS = 20


def side_by_side(codes: np.ndarray) -> np.ndarray:
    """A number for each character and the next one."""
    return codes[:-1].astype(np.int64) << 21 | codes[1:]


@dataclass
class Vocabulary:
    """Pieces by the hash of their characters, and how the encoder merges them.

    ``rank`` orders merges (single characters: -1). ``left`` and ``right`` are the
    two parts that a piece was last merged from. ``pairs`` holds all joinable pairs
    as ``left * size + right`` in sorted order, ``joined`` the piece each makes.
    ``neighbours`` holds all pairs of characters that stand side by side in a piece,
    ``probes`` marks the leading bits of all hashes. ``runs`` holds the pieces of
    nothing but spaces by their length.
    """

    texts: list[str]
    hashes: np.ndarray
    ids: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray
    longest: int
    byte_ids: np.ndarray
    output: list[bytes]
    neighbours: np.ndarray
    probes: np.ndarray
    runs: dict[int, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        texts = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        if any("▁" in t.lstrip("▁") for t in texts):
            raise ValueError("pieces that reach across words are not supported")
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        output = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else b"" if special[i] else t.replace("▁", " ").encode()
                  for i, t in enumerate(texts)]
        # Runs of spaces are merged last of all; they are encoded apart from words.
        own = [i for i in range(size) if not special[i] and not texts[i].startswith("▁▁")]
        ends = np.cumsum([len(texts[i]) for i in own])
        hashes = word_hashes(characters([texts[i] for i in own]), np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        probes = np.zeros(1 << PROBE_BITS, bool)
        probes[hashes >> np.uint64(64 - PROBE_BITS)] = True
        rank = np.array([-1 if len(t) == 1 else round(-model.get_score(i)) for i, t in enumerate(texts)])
        known = {texts[i]: i for i in own}
        splits = [(known[a], known[b], i) for i in own for k in range(1, len(texts[i]))
                  if (a := texts[i][:k]) in known and (b := texts[i][k:]) in known]
        splits = np.array(sorted(splits), np.int64).reshape(-1, 3)
        none = np.full(size, -1)
        words = cls(texts, hashes[order], np.array(own)[order], rank, none, none.copy(), splits[:, 0] * size + splits[:, 1],
                    splits[:, 2], max(len(texts[i]) for i in own), byte_ids, output,
                    np.unique(np.concatenate([side_by_side(characters([texts[i]])) for i in own])), probes,
                    {len(t): i for i, t in enumerate(texts) if t and not t.strip("▁")})
        lengths = np.array([len(t) for t in texts])
        for length in range(2, words.longest + 1):
            a, b, made = splits[lengths[splits[:, 2]] == length].T
            apart = words.stay_apart(a, b, rank[made])
            words.left[made[apart]], words.right[made[apart]] = a[apart], b[apart]
        return words

    def stay_apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether the encoder leaves neighbouring pieces apart, up to merges of rank ``before``.

        Both pieces are taken apart in the reverse order of their merges. At each
        point the two parts that touched must not have had a better merge than the
        one that happened.
        """
        apart = np.ones(len(a), bool)
        limit = np.full(len(a), NEVER) if before is None else before.astype(np.int64)
        # Of equal merges the one further left comes first.
        tie_joins = np.zeros(len(a), bool)
        open_ = np.arange(len(a))
        a, b = a.copy(), b.copy()
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * len(self.rank) + y
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merge = np.where((self.pairs[place] == key) & (x >= 0) & (y >= 0), self.rank[self.joined[place]], NEVER)
            joins = (merge < limit[open_]) | ((merge == limit[open_]) & tie_joins[open_] & (merge != NEVER))
            apart[open_[joins]] = False
            ranks = np.where(x >= 0, self.rank[x], -1), np.where(y >= 0, self.rank[y], -1)
            more = ~joins & (np.maximum(*ranks) >= 0)
            undo_left = more & (ranks[0] > ranks[1])
            undo_right = more & ~undo_left
            limit[open_[more]] = np.maximum(*ranks)[more]
            tie_joins[open_[undo_left]], tie_joins[open_[undo_right]] = False, True
            a[open_[undo_left]] = self.right[x[undo_left]]
            b[open_[undo_right]] = self.left[y[undo_right]]
            open_ = open_[more]
        return apart

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces that the encoder can make, and those pieces."""
        rows = np.flatnonzero(self.probes[hashes >> np.uint64(64 - PROBE_BITS)])
        if not len(rows):
            return rows, rows
        place = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
        pieces = self.ids[place]
        real = (self.hashes[place] == hashes[rows]) & ((self.rank[pieces] < 0) | (self.left[pieces] >= 0))
        return rows[real], pieces[real]

    def spaces(self, count: int) -> list[int]:
        """The pieces of a run of spaces: from the left, the longest piece that fits."""
        pieces = []
        while count:
            size = max(s for s in self.runs if s <= count)
            pieces.append(self.runs[size])
            count -= size
        return pieces

    def finish(self, extra: int, piece: int) -> list[int]:
        """All ids of a piece with ``extra`` more spaces before it; an unknown character is given as -1 - character."""
        if piece < 0:
            ids = [int(self.byte_ids[b]) for b in chr(-1 - piece).encode("utf-8", "replace")]
        elif extra and self.texts[piece] == "▁":
            extra, ids = extra + 1, []
        else:
            ids = [piece]
        return self.spaces(extra) + ids


def word_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of each word's characters. Words are in order and don't overlap."""
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(codes), HASHED_AT_ONCE)), len(starts)))
    return np.concatenate([Hasher(mix(codes[starts[a]:stops[b - 1]] + 1), None).spans(starts[a:b] - starts[a], stops[a:b] - starts[a])
                           for a, b in zip(edges[:-1], edges[1:])])


class Encoder:
    """Encodes texts word by word, and remembers words and which pieces stay apart."""

    def __init__(self, words: Vocabulary) -> None:
        self.words, self.memory = words, WordMemory()
        self.answers = np.full(1 << PAIR_BITS, -1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start."""
        texts = [f" {text}" if text else "" for text in texts]
        codes = characters(texts)
        codes = np.where(codes == 32, SPACE, codes).astype(np.uint32)
        ends = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        first = codes == SPACE
        first[1:] &= codes[:-1] != SPACE
        first[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(codes)))
        inside = spread(starts[sizes > LONG_WORD] + 1, sizes[sizes > LONG_WORD] - 1)
        if len(inside):
            # No merge joins characters that never stand side by side, so the parts can be encoded apart.
            pairs = codes[inside - 1].astype(np.int64) << 21 | codes[inside]
            first[inside[(codes[inside - 1] != SPACE) & ~np.isin(pairs, self.words.neighbours)]] = True
            starts = np.flatnonzero(first)
        stops = np.append(starts[1:], len(codes))
        ids, sizes = self.memory.encode(word_hashes(codes, starts, stops), lambda new: self.learn(codes, starts[new], stops[new]))
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, ends)]

    def learn(self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new words in one array, and the number of each word's ids."""
        solid = np.append(np.flatnonzero(codes != SPACE), len(codes))
        begin = np.minimum(solid[np.searchsorted(solid, starts)], stops)
        extra = np.maximum(begin - starts - 1, 0)
        lengths = stops - starts - extra
        order = np.argsort(-lengths, kind="stable")
        group = np.cumsum(lengths[order]) // LEARNT_AT_ONCE
        ids, sizes = [], np.zeros(len(starts), np.int64)
        for part in np.split(order, np.flatnonzero(np.diff(group)) + 1):
            pieces, first = self.encode_words(codes[spread((starts + extra)[part], lengths[part])], lengths[part])
            before = np.zeros(len(pieces), np.int64)
            before[first] = extra[part]
            # Most pieces are one id; unknown characters and runs of spaces can take more.
            odd = np.flatnonzero((pieces < 0) | (before > 0))
            longer = [self.words.finish(*both) for both in zip(before[odd].tolist(), pieces[odd].tolist())]
            width = np.ones(len(pieces), np.int64)
            width[odd] = [len(x) for x in longer]
            ids.append(np.repeat(pieces, width).astype(np.int32))
            ids[-1][spread((np.cumsum(width) - width)[odd], width[odd])] = [i for x in longer for i in x]
            sizes[part] = np.add.reduceat(width, first)
        places = np.zeros(len(starts), np.int64)
        places[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(ids)[spread(places, sizes)], sizes

    def encode_words(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words that follow each other in ``text``, longest word first, and where each word's pieces start.

        Characters without a piece are given as -1 - character.
        """
        hasher = Hasher(mix(text + 1), None)
        starts = np.cumsum(lengths) - lengths
        # The last piece of the text up to each character, and its length. Without a piece of its own, a character stands alone.
        last, width = np.full(len(text), -1, np.int64), np.ones(len(text), np.int64)
        for length in range(1, int(lengths[0]) + 1):
            ends = starts[:np.searchsorted(-lengths, -length, "right")] + length
            for size in range(min(length, self.words.longest), 0, -1):
                rows, pieces = self.words.find(hasher.spans(ends - size, ends))
                if not len(rows):
                    continue
                if size < length:
                    fits = self.stay_apart(last[ends[rows] - size - 1], pieces)
                    rows, pieces = rows[fits], pieces[fits]
                last[ends[rows] - 1], width[ends[rows] - 1] = pieces, size
                if len(rows) == len(ends):
                    break
                ends = np.delete(ends, rows)
        used = np.zeros(len(text), bool)
        at, begin = starts + lengths - 1, starts
        while len(at):
            used[at] = True
            at = at - width[at]
            at, begin = at[at >= begin], begin[at >= begin]
        pieces = np.where(last >= 0, last, -1 - text.astype(np.int64))[used]
        return pieces, (np.cumsum(used) - used)[starts]

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the encoder leaves neighbouring pieces apart. A pair's answer is kept until another takes its place."""
        pairs = (a + 1) * len(self.words.rank) + b
        places = mix(pairs) >> np.uint64(64 - PAIR_BITS)
        known = self.answers[places]
        apart = (known & 1).astype(bool)
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            apart[new] = self.words.stay_apart(a[new], b[new])
            self.answers[places[new]] = pairs[new] << 1 | apart[new]
        return apart


_encoders: dict[bytes, Encoder] = {}


def encoder_of(words: Vocabulary) -> Encoder:
    """The encoder of this process for a vocabulary; what it remembers serves later tasks too."""
    name = hashlib.sha256("\n".join(words.texts).encode()).digest()
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(words)
    return _encoders[name]


def decode(words: Vocabulary, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each run of ids, without the space that encoding puts in front."""
    sizes = np.array([len(b) for b in words.output])
    pool, places = np.frombuffer(b"".join(words.output), np.uint8), np.cumsum(sizes) - sizes
    data = pool[spread(places[ids], sizes[ids])].tobytes()
    edges = np.append(0, np.cumsum(sizes[ids]))[ends]
    return [data[s + (data[s:s + 1] == b" "):e] if e > s else b"" for s, e in zip(edges[:-1], edges[1:])]


def model_path(path: str | None = None) -> str:
    """The model file; by default the one in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_ids`` of each whole text.

    A null text has null ids, an empty one none. Characters without a piece are
    written as bytes. The vocabulary writes spaces as U+2581, so a text that holds
    this character itself is decoded with a space in its place.
    """
    words = documents.sparkSession.sparkContext.broadcast(Vocabulary.read(model_path(path)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(words.value)
        for block in blocks(batches):
            ids, ends = encoder.encode(block.column("text").to_pylist())
            missing = block.column("text").is_null()
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids), mask=missing)
            counts = pa.array(np.diff(ends), mask=missing.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists, counts], ["doc_id", "ids", "n_ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, n_ids long")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The encoded documents with all of their columns and the ``text`` of their ids; null ids give a null text."""
    words = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(model_path(path)))
    encoded = encoded.drop("text")

    def back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Encoding is over, and the words it remembers would take the memory that decoding needs.
        _encoders.clear()
        for block in blocks(batches, "ids", BLOCK_IDS):
            lists = block.column("ids")
            ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            texts = decode(words.value, lists.flatten().to_numpy(), ends)
            texts = [None if gone else text.decode("utf-8", "replace") for text, gone in zip(texts, lists.is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())], [*block.schema.names, "text"])

    return encoded.mapInArrow(back, StructType([*encoded.schema, StructField("text", StringType())]))


def encode_and_decode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_ids`` of each whole text, and the ``text`` that the ids give back.

    The ids are written as a table in the shared folder, and decoded from there.
    """
    return decode_documents(materialize(encode_documents(documents, path), "pieces"), path)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document of the folder, and the text decoded from them."""
    return encode_and_decode(read_table(spark, folder, "documents"))

"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm.pieces import Encoder, Vocabulary, decode, decode_documents, document_pieces, encode_documents, model_path, word_hashes

ODD = [None, "", " ", "  ", "   a", "a  b \n\tc ", "é é ﬁ 　x", "漢字仮名 🙂🙃", "aaaaaaaaaaaaaaaaaaa", " " * 45 + "x" + " " * 17,
       "x" * 5000, "the " * 3000, "\x00\x7f", ":\x00", "</s> <0x41>", "1234567890 3.14", "\n\n\n", " \n"]


@pytest.fixture(scope="module")
def words():
    return Vocabulary.read(model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def check(words, library, texts):
    ids, ends = Encoder(words).encode(texts)
    for text, start, end in zip(texts, ends[:-1], ends[1:]):
        assert ids[start:end].tolist() == library.encode(text or ""), text
    assert [t.decode() for t in decode(words, ids, ends)] == [t or "" for t in texts]


def test_equals_library(words, library):
    """Made-up words from frequent and rare letters, besides odd texts."""
    rnd = random.Random(4)
    letters = "etaoinshrdlu" * 4 + "éßñ漢.,-'’$#|ABCXYZ0123456789  "
    check(words, library, ODD + ["".join(rnd.choices(letters, k=rnd.randint(1, 300))) + " ing tion the" for _ in range(1500)])


def test_texts_without_spaces(words, library):
    """Made-up Chinese, encoded bytes and repeated letters: long words, cut where no piece reaches across."""
    rnd = random.Random(5)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = ["".join(chr(rnd.randint(0x4E00, 0x9FFF)) for _ in range(2000)), "".join(rnd.choices("的一是不了人我在有他这中大来上国", k=2000)),
             "".join(rnd.choices(base64, k=4000)), "  ".join("".join(rnd.choices(base64, k=60)) for _ in range(50)), "ab" * 300]
    check(words, library, texts)


def test_pairs_of_pieces_are_examined_once(words, library, monkeypatch):
    """Made-up words that share most pairs of neighbouring pieces."""
    examined, examine = [], Vocabulary.stay_apart
    monkeypatch.setattr(Vocabulary, "stay_apart", lambda self, a, b: examined.append(len(a)) or examine(self, a, b))
    rnd = random.Random(7)
    texts = [" ".join("".join(rnd.choices(["con", "ver", "sa", "tion", "al", "ing"], k=5)) for _ in range(200)) for _ in range(20)]
    encoder = Encoder(words)
    for text in texts:
        assert encoder.encode([text])[0].tolist() == library.encode(text)
    assert sum(examined) < sum(map(len, texts)) / 4


def test_hashing_words_takes_little_memory():
    """Made-up words of eight characters."""
    codes = np.random.default_rng(6).integers(97, 123, 2_000_000).astype(np.uint32)
    starts = np.arange(0, len(codes), 8)
    word_hashes(codes[:8], starts[:1], starts[:1] + 8)
    tracemalloc.start()
    hashes = word_hashes(codes, starts, starts + 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(codes)
    assert all(hashes[k] == word_hashes(codes[8 * k:8 * k + 8], starts[:1], starts[:1] + 8)[0] for k in range(0, len(starts), 5000))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_characters="▁", exclude_categories=["Cs"])), max_size=5))
def test_any_text(words, library, texts):
    check(words, library, texts)


def test_real_documents(spark, tiny_dir, library):
    documents = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    texts = {r.doc_id: r.text for r in documents.collect()}
    encoded = encode_documents(documents.withColumn("ids", F.lit("x")))
    rows = encoded.collect()
    assert len(rows) == len(texts)
    assert all(r.ids == library.encode(texts[r.doc_id]) and r.n_ids == len(r.ids) for r in rows)
    assert {r.doc_id: r.text for r in decode_documents(encoded).collect()} == texts


def test_documents_come_back_from_their_ids(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    result = document_pieces(spark, str(tmp_path))
    assert result.columns == ["doc_id", "ids", "n_ids", "text"]
    assert sorted((r.doc_id, r.text) for r in result.collect()) == rows


def test_null_and_empty(spark):
    frame = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    encoded = encode_documents(frame)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {1: None, 2: []}
    assert {r.doc_id: r.text for r in decode_documents(encoded).collect()} == {1: None, 2: ""}
    assert encode_documents(frame.limit(0)).collect() == []

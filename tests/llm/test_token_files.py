"""Token files against the tokenizers library, exact round trips and damaged blocks."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.token_files import Coder, SEGMENT, TOKENIZER_FILE, frequencies, read_token_files, write_token_files

ODD = [None, "", " ", "a  b \n\tc  ", "don't we'll 3.14  x", "  x 　 y  z \x1c q \x85 r", "漢字 🙂 é é ", "<|endoftext|> made up", "x  <|endoftext|> y<|endoftext|>",
       # Two made-up words whose polynomial hashes are the same: the Thue-Morse sequence and its inverse.
       "".join("ab"[k.bit_count() % 2] for k in range(2048)), "".join("ba"[k.bit_count() % 2] for k in range(2048)),
       "x" * 4000, "the " * 5000, "\n\n\n a", "word  word", "à a", "​ ᠎ x", "\r\n \r\n"]


def test_round_trip_and_checksum():
    rng = np.random.default_rng(1)
    for size in (1, 5000, SEGMENT + 77):
        ids = np.minimum(rng.geometric(0.01, size), 900)
        coder = Coder(frequencies(np.bincount(ids, minlength=1000)))
        data = coder.write_block(7, np.array([3]), np.array([size]), ids)
        start, docs, sizes, back = coder.read_block(data)
        assert (start, docs.tolist(), sizes.tolist()) == (7, [3], [size]) and np.array_equal(back, ids)
        assert size < 5000 or len(data) < 1.3 * size + 40_000
        if size > 1:
            # The last word belongs to ids at the end, so their checksum must differ.
            with pytest.raises(ValueError):
                coder.read_block(data[:-4] + bytes([data[-4] ^ 1]) + data[-3:])


def check(spark, documents, path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    write_token_files(documents, str(path), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    result = sorted(read_token_files(spark, str(path)).collect())
    start = 0
    rows = sorted(documents.select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(result)
    for row, found in zip(rows, result):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found.doc_id, found.start, found.n_tokens, found.ids_crc32) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())), row.text
        assert bytes(found.ids) == ids.tobytes()
        start += len(ids)


def test_odd_texts(spark, tmp_path):
    frame = spark.createDataFrame([(i * 7 % 17 - 3, t) for i, t in enumerate(ODD)], "doc_id long, text string").repartition(3)
    check(spark, frame.withColumn("ids", F.lit(1)), tmp_path / "files")


def test_documents(spark, tmp_path, tiny_dir):
    check(spark, spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")), tmp_path / "files")


def test_empty_table(spark, tmp_path):
    check(spark, spark.createDataFrame([], "doc_id long, text string"), tmp_path / "files")

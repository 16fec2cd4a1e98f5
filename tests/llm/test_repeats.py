"""Removal of repeated byte strings, against a search of all earlier strings."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import repeats
from tillroll.llm.repeats import has_previous, remove_repeats


def brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def invented(seed=1):
    """Made-up rows: shared passages, copies, periodic and odd texts."""
    rnd = random.Random(seed)
    words = lambda n: " ".join("".join(rnd.choices("abcdeéß", k=rnd.randint(2, 7))) for _ in range(n))
    shared, line = words(60), "The same common line of some seventy characters stands in many texts."
    rows = [(i, words(rnd.randint(1, 90)) + line + words(5)) for i in range(40)]
    rows += [(100 + i, words(9) + shared[i % 30:i % 30 + 150 + i] + words(9)) for i in range(25)]
    rows += [(200 + i, rows[i % 7][1]) for i in range(30)]
    return rows + [(300, None), (301, ""), (302, "a" * 400), (303, "ab" * 90 + "x" + "a" * 110), (304, "x" * 99),
                   (305, "x" * 105), (306, shared * 3), (-5, shared[40:200])]


def result(spark, rows):
    frame = (spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
             .withColumns({"key": F.lit("x"), "runs": F.lit(1), "at": F.lit(None)}))
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(frame).collect()}


def test_equals_search_of_all_earlier_strings(spark):
    rows = invented()
    assert result(spark, rows) == brute_force(rows, 100)


def test_very_common_lines_are_split_by_window(spark):
    """A line in more different surroundings than are compared at once."""
    rnd = random.Random(3)
    noise = lambda: "".join(rnd.choices("abcdefghij ", k=70))
    line = "A common line that is just a little shorter than what is looked for, as it happens."
    rows = [(i, noise() + line + noise()) for i in range(repeats.WIDE + 60)]
    rows += [(9000 + i, rows[i][1][20:180]) for i in range(20)]
    assert result(spark, rows) == brute_force(rows, 100)


def test_empty_table(spark):
    assert result(spark, []) == {}


def test_longest_previous_factor():
    data = np.frombuffer(b"abcabcabcdabcabcabcx" + b"q" * 20, np.uint8)
    places = np.arange(len(data) - 10 + 1)
    seen, expected = set(), []
    for p in places:
        expected.append(bytes(data[p:p + 10]) in seen)
        seen.add(bytes(data[p:p + 10]))
    assert has_previous(data, places, 10).tolist() == expected

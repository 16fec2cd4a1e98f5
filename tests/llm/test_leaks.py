"""Benchmark passages in documents, against an edit distance over all substrings."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.leaks import BYTES_PER_EDIT, QUOTE, SHORTEST_ITEM, find_leaks, without_leaks


def fewest_edits(parts, text):
    """The fewest edits between any of the parts, all of one length, and any part of the text."""
    parts, text = np.array([list(p) for p in parts]), np.array(list(text), int)
    steps = np.arange(len(text) + 1, dtype=np.int16)
    row = np.zeros((len(parts), len(text) + 1), np.int16)
    for i in range(parts.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (parts[:, i:i + 1] != text))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return int(row.min())


def brute_force(documents, items):
    found = {}
    for doc_id, text in documents:
        for item_id, item in items:
            data, item = ((t or "").lower().replace("\n", " ").encode() for t in (text, item))
            if len(item) < SHORTEST_ITEM:
                continue
            spans = {min(len(item), QUOTE)} | ({len(item)} if len(item) < 2 * QUOTE else set())
            costs = [c for m in spans if (c := fewest_edits([item[s:s + m] for s in range(len(item) - m + 1)], data))
                     <= m // BYTES_PER_EDIT]
            if costs:
                found[doc_id, item_id] = min(costs)
    return found


def test_quotes_from_every_offset(spark):
    """Made-up quotes of the shortest length, whole and with a changed byte inside, between other words."""
    rnd = random.Random(3)
    words = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(n))
    item = words(70)
    starts = range(len(item) - QUOTE + 1)
    quotes = [item[s:s + QUOTE] for s in starts]
    changed = [q[:k] + "z" + q[k + 1:] for q in quotes for k in [rnd.randrange(9, QUOTE - 9)]]
    rows = [(i, f"{words(20)} {q} {words(20)}") for i, q in enumerate(quotes + changed)]
    frame = spark.createDataFrame([*rows, (-1, words(90))], "doc_id long, text string")
    found = {r.doc_id: r.edits for r in find_leaks(frame, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert found == {i: int(i >= len(quotes)) for i, _ in rows}


def test_equals_edit_distance_over_all_substrings(spark):
    """Made-up items and documents that hold them whole, in part, changed a little or too much."""
    rnd = random.Random(7)
    words = lambda n: " ".join("".join(rnd.choices("abcde", k=rnd.randint(2, 7))) for _ in range(n))
    items = [(i, words(rnd.randint(9, 60))) for i in range(6)] + [(90, None), (91, "short"), (None, words(20))]
    documents = [(0, None), (1, ""), (2, "x"), (3, words(100))]
    for i in range(60):
        text = items[i % 6][1]
        if i % 4 == 0:
            text = text[len(text) // 3:]
        for _ in range(rnd.choice((0, 1, 3, 6, 14))):
            at = rnd.randrange(len(text))
            text = text[:at] + rnd.choice(("", "z", "zz")) + text[at + rnd.randint(0, 1):]
        documents.append((10 + i, rnd.choice(("", words(9))) + text.upper() + rnd.choice(("", "\n" + words(9)))))
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("edits", F.lit("x"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    result = {(r.doc_id, r.item_id): r.edits for r in find_leaks(frame, bench).collect()}
    expected = brute_force(documents, items[:-1])
    assert result == expected and 10 < len(expected) < 60
    clean = without_leaks(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in documents} - {d for d, _ in expected}


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(frame, bench).collect() == []
    assert without_leaks(frame, bench).count() == 1
    assert find_leaks(frame.limit(0), spark.createDataFrame([(1, "an item " * 9)], "item_id long, text string")).collect() == []

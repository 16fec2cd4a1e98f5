"""Removal of repeated passages, against a byte-by-byte gear hash and dictionary of chunks."""

import random

from pyspark.sql import functions as F

from tillroll.llm.chunks import CUT_BITS, GEAR, LONGEST, SHORTEST, remove_repeated_passages, without_repeated_passages


def chunks_of(data):
    starts, h, last = [0], 0, 0
    for i, byte in enumerate(data, 1):
        h = (2 * h + int(GEAR[byte])) & 0xFFFF
        if i >= 16 and h >> (16 - CUT_BITS) == 0 and i < len(data):
            starts += range(last + LONGEST, i, LONGEST)
            starts.append(i)
            last = i
    starts += range(last + LONGEST, len(data), LONGEST)
    moved = set()
    for start in starts:
        while start < len(data) and data[start] & 0xC0 == 0x80:
            start += 1
        moved.add(start)
    starts = sorted(moved - {len(data)}) + [len(data)]
    return list(zip(starts[:-1], starts[1:]))


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data, runs = (text or "").encode(), []
        for start, end in chunks_of(data) if data else []:
            if data[start:end] in seen:
                if runs and runs[-1][1] == start:
                    runs[-1][1] = end
                else:
                    runs.append([start, end])
            seen.add(data[start:end])
        runs = [r for r in runs if r[1] - r[0] >= SHORTEST]
        kept = b"".join(data[s:e] for s, e in zip([0, *[r[1] for r in runs]], [*[r[0] for r in runs], len(data)]))
        out[doc_id] = (None if text is None else kept.decode(), len(data), sum(e - s for s, e in runs), len(runs))
    return out


def test_equals_dictionary_of_chunks(spark):
    """Made-up rows: shared passages in new surroundings, copies, periodic and odd texts."""
    rnd = random.Random(5)
    words = lambda n: " ".join("".join(rnd.choices("abcdeéß漢", k=rnd.randint(2, 7))) for _ in range(n))
    passage = words(60)
    rows = [(i, words(rnd.randint(1, 80)) + passage + words(rnd.randint(1, 80))) for i in range(40)]
    rows += [(50 + i, rows[i % 3][1]) for i in range(9)]
    rows += [(70, None), (71, ""), (72, "a" * 3000), (73, "é" * 900), (74, "short"), (-1, passage), (75, words(900))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("chunks", F.lit(1))
    result = {r.doc_id: (r.text, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_passages(frame).collect()}
    assert result == brute_force(rows)
    whole = without_repeated_passages(frame.withColumn("n_chars", F.length("text")))
    assert whole.columns == ["doc_id", "text", "chunks", "n_chars"]
    assert {r.doc_id: (r.text, r.n_chars) for r in whole.collect()} == {
        i: (t[0], None if t[0] is None else len(t[0])) for i, t in result.items()}
    # Of the passage at most the ends are left, where a chunk reaches into its surroundings.
    assert all(result[i][2] > 0.5 * len(passage.encode()) for i in range(40))


def test_passages_of_fifty_words_go(spark):
    """Made-up passages, each in two documents with other words around it."""
    rnd = random.Random(8)
    words = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(3, 8))) for _ in range(n))
    passages = [words(51) for _ in range(2000)]
    rows = [(i, f"{words(9)} {passages[i % 2000]} {words(9)}") for i in range(4000)]
    result = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert result.where("n_removed > 0").count() == 2000


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []

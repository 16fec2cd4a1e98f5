"""Groups of overlapping shingle sets, against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.overlap import one_of_each_group, similar_groups


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def invented(seed=2):
    """Made-up rows: copies with every share of changed words, chains, shared passages and odd texts."""
    rnd = random.Random(seed)
    words = lambda n: ["".join(rnd.choices("abcdeÉß", k=rnd.randint(2, 5))) for _ in range(n)]
    rows, base, passage = [], words(120), words(50)
    for i in range(60):
        copy = list(base)
        for _ in range(rnd.randint(0, 5)):
            copy[rnd.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy[rnd.randint(0, 9):])))
    chain = words(80)
    for i in range(40):
        rows.append((100 + i, "\t".join(chain[i * 2:] + chain[:i * 2] if i % 2 else chain)))
        chain = chain[1:] + words(1)
    rows += [(200 + i, " ".join(words(rnd.randint(1, 40)) + passage + words(rnd.randint(1, 40)))) for i in range(60)]
    rows += [(300 + i, " ".join(words(rnd.randint(1, 12)))) for i in range(40)]
    return rows + [(400, None), (401, ""), (402, " \n"), (403, "a b c"), (404, "A  B\nC"), (405, "a b c d"), (406, "a"),
                   (407, "x " * 300), (408, "x " * 50), (409, rows[3][1].upper()), (-3, rows[5][1]), (-9, "a b c d")]


def test_equals_comparison_of_all_pairs(spark):
    rows = invented()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("name", F.lit(1))
    result = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame).collect()}
    expected = brute_force(rows)
    assert result == expected
    kept = one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in expected.items() if i == c}


def test_copied_text_links_with_a_longer_one(spark):
    # Made-up words: the longer text meets the much copied one in a single shingle of its prefix.
    text = " ".join(f"w{i}" for i in range(79))
    rows = [(i, text) for i in range(1, 21)] + [(0, text + "".join(f" more{i}" for i in range(25)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in similar_groups(frame).collect()} == {0}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (60, 70), (80, 80)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {**{i: 0 for i in range(1, 51)}, 70: 60}

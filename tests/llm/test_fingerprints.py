"""Fingerprints and their groups, against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tillroll.llm import fingerprints
from tillroll.llm.fingerprints import close_pairs, fingerprint_groups, parts, spanning


def brute_force(rows):
    marks = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        marks[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if group[j] < group[i] and (marks[i] ^ marks[j]).bit_count() <= 2:
                    group[i], changed = group[j], True
    return {i: (f"{m:016x}", group[i]) for i, m in marks.items()}


def invented():
    """Made-up texts: long ones with a changed word, short ones, odd ones and exact copies."""
    rnd = random.Random(4)
    base = [rnd.choice("abcdeÉß") * rnd.randint(1, 4) + str(rnd.randint(0, 99)) for _ in range(400)]
    rows = []
    for i in range(80):
        words = list(base)
        words[rnd.randrange(400)] = "changed"
        rows.append((i + 10, " ".join(words)))
    rows += [(100 + i, " ".join(rnd.choices("abcd", k=rnd.randint(1, 5)))) for i in range(80)]
    return rows + [(1, None), (2, ""), (3, " \t\n"), (4, "A"), (5, "a"), (6, "a\x0bB"), (7, "É b c"), (8, "é b c"),
                   (9, "x " * 70_000), (200, rows[0][1].upper()), (-4, rows[3][1])]


@pytest.mark.parametrize("piece", [1 << 18, 25])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(fingerprints, "PIECE", piece)
    rows = invented()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 as fingerprint", "2 as mask")
    result = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(frame).collect()}
    expected = brute_force(rows)
    assert result == expected
    assert len({c for _, c in expected.values()}) < len({f for f, _ in expected.values()}) < len(rows)


def test_empty_table(spark):
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("at_once", [1 << 18, 50])
def test_trie_finds_every_close_pair(monkeypatch, at_once):
    monkeypatch.setattr(fingerprints, "PAIRS_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    flips = (np.uint64(1) << rng.integers(0, 64, (3, 500), np.uint64))
    values = np.unique(np.repeat(rng.integers(0, 1 << 63, 50, np.uint64), 10) ^ flips[0] ^ flips[1] ^ flips[2])
    starts = np.array([0, 200])
    found = [(int(a), int(b)) for x, y in close_pairs(values, starts) for a, b in zip(x, y)]
    expected = {(a, b) for piece in (range(200), range(200, len(values))) for a in piece for b in piece
                if a < b and int(values[a] ^ values[b]).bit_count() <= 2}
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_parts_deal_all_free_bits():
    for mask in (0, (1 << 21) - 1):
        free = ~mask & (1 << 64) - 1
        dealt = parts(free)
        assert len(dealt) == 3 and sum(dealt) == free and all(a & b == 0 for a in dealt for b in dealt if a != b)


def test_spanning_links_keep_components():
    a, b = spanning(np.array([5, 7, 9, 1, 3]), np.array([7, 9, 5, 3, 1]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(3, 1), (7, 5), (9, 5)]

"""Collocations against counts of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import phrases
from tillroll.llm.phrases import collocations


def brute_force(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        wanted = [p for p, a in f.items() if len(p) > 1 and a >= least]
        for p in wanted:
            if any(len(q) > len(p) and f[q] >= f[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in wanted):
                continue
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def invented():
    """Made-up texts with fixed phrases, repeated words, pieces, odd characters and missing values."""
    rnd = random.Random(6)
    phrases_ = ["new York City hall", "Los\tangeles", "a a a a", "à la carte", "ß\x00x ﬀ"]
    rows = []
    for i in range(300):
        words = [rnd.choice(phrases_) if rnd.random() < 0.3 else rnd.choice("abcdefg") for _ in range(rnd.randint(1, 40))]
        rows.append(("".join(w + rnd.choice([" ", " ", " ", "  ", ". ", ",", "\n", "\x0b"]) for w in words), rnd.choice(["en", "de", None])))
    return rows + [(None, "en"), ("", "en"), (" .", None), (None, None), ("alone", "xx"), ("b c " * 3000, "en"), (rows[0][0], "en")]


@pytest.mark.parametrize("bits", [0, (1 << 64) - 1])
def test_equals_counts_of_every_phrase(spark, monkeypatch, bits):
    # With every bit set, the filter lets all rare pairs pass.
    exact = phrases.frequent_filter
    monkeypatch.setattr(phrases, "frequent_filter", lambda *x: exact(*x) | np.uint64(bits))
    rows = invented()
    frame = spark.createDataFrame(rows, "text string, lang string").repartition(5).selectExpr("*", "1 as n", "2 as w1")
    result = sorted(tuple(r) for r in collocations(frame, 10, 30).collect())
    assert result == brute_force(rows, 10, 30)
    assert len(result) > 60


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_products_beyond_64_bits(spark, monkeypatch):
    many = 3 * 10 ** 12
    monkeypatch.setattr(phrases, "phrase_counts", lambda texts, least: texts.sparkSession.createDataFrame(
        [("en", [], 10 * many), ("en", ["a"], many), ("en", ["b"], many - 1), ("en", ["a", "b"], many - 2)],
        "lang string, words array<string>, n long"))
    row = collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert row.score == 1000 * (many - 2) * 10 * many // (many * (many - 1))

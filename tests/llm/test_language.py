"""Language models: smoothing against its formula, and accuracy on texts not learned from."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.language import BITS, LanguageModel, identify_languages, in_known_languages, learn_languages, strings

#: Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": "ba ku re lo mi".split(), "bb": "ße lo tür gen mi".split(), "cc": "漢 字 仮 名 語".split()}


def invented(n, seed=1):
    rnd = random.Random(seed)
    text = lambda lang: " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(rnd.randint(1, 60)))
    return [(i, text(lang), lang) for i in range(n) if (lang := "aabbcc"[i % 3 * 2:][:2])]


def kneser_ney(texts):
    """The chance of a character after others, straight from the formula."""
    counts = [defaultdict(int) for _ in range(6)]
    for text in texts:
        for packed in strings([text])[0]:
            counts[5][tuple(int(packed) >> BITS * k & 4095 for k in range(4, -1, -1))] += 1
    for n in range(4, 0, -1):
        for string in counts[n + 1]:
            counts[n][string[1:]] += 1

    def chance(string):
        n = len(string)
        if not n:
            return 2.0 ** -BITS
        ones, twos = (sum(c == k for c in counts[n].values()) for k in (1, 2))
        discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.95)
        after = [c for s, c in counts[n].items() if s[:-1] == string[:-1]]
        if not after:
            return chance(string[1:])
        return max(counts[n].get(string, 0) - discount, 0) / sum(after) + discount * len(after) / sum(after) * chance(string[1:])

    return chance


def test_smoothing_equals_formula():
    texts = {"aa": [t for _, t, l in invented(18) if l == "aa"], "bb": [t for _, t, l in invented(18) if l == "bb"]}
    packed, language = zip(*[(p, k) for k, l in enumerate(texts) for t in texts[l] for p in strings([t])[0]])
    model = LanguageModel.of(list(texts), np.array(language), np.array(packed, np.uint64), np.ones(len(packed)))
    for probe in ("baku tür", "x", "kurelo mi, mi"):
        nats, counts = model.nats([probe, None])
        for k, l in enumerate(texts):
            chance = kneser_ney(texts[l])
            own = [-math.log(chance(tuple(int(p) >> BITS * j & 4095 for j in range(4, -1, -1)))) for p in strings([probe])[0]]
            assert nats[0, k] == pytest.approx(sum(own) / len(own), rel=1e-4)
        assert counts[1] == 0


def test_accuracy_rejection_and_odd_rows(spark):
    rows = invented(900) + [(10_000, None, "aa"), (10_001, "", None), (10_002, "1 2 3 !", "bb")]
    schema = "doc_id long, text string, lang string"
    model = learn_languages(spark.createDataFrame(rows, schema), 200)
    probe = invented(90, 2) + [(900, None, "aa"), (901, "", "bb"), (902, "12 $$", None), (903, "ωψξφχ " * 40, "aa"),
                               (904, "baku " * 50_000, "aa")]
    frame = spark.createDataFrame(probe, schema).withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in identify_languages(frame, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in probe[:90]) >= 88
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902, 904)] == ["und", "und", "und", "aa"]
    assert {i for i, r in found.items() if r.rejected} == {900, 901, 902, 903}
    kept = in_known_languages(frame, model)
    assert kept.columns == frame.columns and kept.count() == 91


def test_languages_with_few_texts(spark):
    """Unseen texts of a made-up rare language stay, whichever of its documents are learned from; another script does not."""
    schema = "doc_id long, text string, lang string"
    rnd = random.Random(6)
    rare = [(1000 + i, " ".join("".join(rnd.choices("дежзик", k=rnd.randint(2, 7))) for _ in range(80)), "dd") for i in range(40)]
    probe = spark.createDataFrame([*rare[24:], (900, "ωψξφχ " * 40, None)], schema)
    for start in range(0, 24, 4):
        found = identify_languages(probe, learn_languages(spark.createDataFrame(invented(300) + rare[start:start + 4], schema))).collect()
        assert {r.doc_id for r in found if r.rejected} == {900}, start


def test_no_labels(spark):
    frame = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert identify_languages(frame, learn_languages(frame)).first().lang_pred == "und"

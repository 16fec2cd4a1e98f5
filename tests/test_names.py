"""Confusable names against a comparison of all pairs."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from tillroll.operators.names import confusable_names, match_members


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] if len(a) < len(b) else a[same + 1:] == b[same + 1:])


def brute_force(values, members):
    def forms(name):
        name = " ".join(unicodedata.normalize("NFC", name).lower().split())
        return name, "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    out = []
    for term in {v for v in values if v is not None}:
        (c, p), found = forms(term), []
        for match in {m for m in members if m is not None and m != term}:
            d, q = forms(match)
            if score := 1.0 if c == d else 0.95 if one_edit(c, d) else 0.9 if p == q else None:
                found.append((match, score))
        best = max((s for _, s in found), default=0)
        out += [(term, m, s, Counter(s for _, s in found)[best] > 1) for m, s in found]
    return sorted(out)


# Made-up names with typos, padding, composed and decomposed accents.
NAMES = ["Brno", "brno ", "Brna", "Bno", "Brnoo", "Born", "Plzeň", "Plzeň", "Plzen", "PLZEN", "Plžen", "Žďár  nad Sázavou", "Zdar nad Sazavou",
         "žďár nad sázavou", "", " ", "a", "b", "ab", None, "Ústí", "Usti", "Usty", "x" * 400, "x" * 401, "x" * 399 + "y"]


def test_names_against_all_pairs(spark):
    frame = spark.createDataFrame([("city", n) for n in NAMES + NAMES[:5]] + [("brand", "Brno")], "attribute string, term string")
    rows = match_members(frame, frame).collect()
    assert sorted((r.term, r.match, float(r.score), r.ambiguous) for r in rows) == brute_force(NAMES, NAMES)
    scores = {(r.term, r.match): r.score for r in rows}
    assert all(scores[b, a] == s for (a, b), s in scores.items())


def test_dirty_values_find_members(spark):
    frame = lambda names: spark.createDataFrame([("city", n) for n in names], "attribute string, term string")
    rows = match_members(frame(["BRNO", "Plzen", "Nowhere"]), frame(["Brno", "Plzeň", "Praha"])).collect()
    assert sorted((r.term, r.match, float(r.score)) for r in rows) == [("BRNO", "Brno", 1.0), ("Plzen", "Plzeň", 0.95)]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_names_of_the_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = confusable_names(spark, path).where("attribute = 'product_name'").collect()
    names = [r[0] for r in spark.read.parquet(f"{path}/item.parquet").select("i_product_name").collect()]
    assert sorted((r.term, r.match, float(r.score), r.ambiguous) for r in rows) == brute_force(names, names)

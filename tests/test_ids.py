"""Dense ids in order of a key."""

from __future__ import annotations

from tillroll.operators.ids import dense_ids


def test_dense_ids_equal_a_global_row_number(spark):
    df = spark.createDataFrame([(d % 3, 10 - d, d) for d in range(10)], "b int, k int, v int")
    got = {r.v: r.id for r in dense_ids(df, "b", ["k"], "id", 5).collect()}
    want = {v: 5 + i for i, (_, _, v) in enumerate(sorted((b, k, v) for b, k, v in
                                                          [(d % 3, 10 - d, d) for d in range(10)]))}
    assert got == want


def test_ordered_ids_are_a_global_row_number_even_with_a_hot_key(spark):
    from tillroll.operators.ids import ordered_ids, position_in_group
    # one hot key holds most rows; exact copies included
    rows = [(1, i % 7) for i in range(300)] + [(k, 0) for k in range(2, 40)] + [(1, 3)] * 5
    df = spark.createDataFrame(rows, "k int, v int")
    got = ordered_ids(df, ["k", "v"], "id", 10, partitions=6).collect()
    assert sorted(r.id for r in got) == list(range(10, 10 + len(rows)))
    assert [(r.k, r.v) for r in sorted(got, key=lambda r: r.id)] == sorted(rows)
    pos = position_in_group(ordered_ids(df, ["k", "v"], "id"), ["k"], "id", "pos").collect()
    per = {}
    for r in pos:
        per.setdefault(r.k, []).append(r.pos)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())

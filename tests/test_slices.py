"""The sliced cubes against a statement per attribute, and their totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tillroll.plans import slices


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_slices_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(slices.sliced_cubes(spark, path), slices.CUBE_SLICES_SQL, path) > 0


def test_every_attribute_has_the_same_totals(spark, odd_dir):
    sums = [F.sum(m).alias(m) for m in slices.MEASURES if m != "order_count"]
    totals = slices.sliced_cubes(spark, odd_dir).groupBy("cube", "attribute", "month").agg(*sums)
    uneven = totals.groupBy("cube", "month").agg(F.count_distinct(F.struct(*[m for m in slices.MEASURES if m != "order_count"])).alias("n"))
    assert uneven.where("n <> 1").collect() == [] and uneven.select("cube").distinct().count() == 7

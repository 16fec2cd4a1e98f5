"""Latest rows per group, and the most frequent value per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, by: str, per: Sequence[str]) -> DataFrame:
    """Rows at the greatest ``by`` of each ``per`` group.

    Ties stay (restated snapshots give several rows); a NULL in ``per`` is a
    group of its own; a group whose ``by`` is all NULL keeps all its rows.
    Expressed as ``rank() == 1`` so the optimizer inserts a partial
    per-group limit before the shuffle: each map task forwards only its
    local latest rows, which also defuses a hot group.
    """
    w = Window.partitionBy(*per).orderBy(F.col(by).desc_nulls_last())
    return (df.withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def modal_value(df: DataFrame, key: Sequence[str], value: str, out: str | None = None,
                count_out: str | None = None) -> DataFrame:
    """Most frequent non-NULL ``value`` per ``key``; ties go to the lower value.

    Two aggregations, both combined map-side, so a hot key costs one
    partial row per task rather than a sorted partition.
    """
    out = out or value
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n")))
    best = counted.groupBy(*key).agg(
        F.max(F.struct(F.col("_n"), (-F.col(value)).alias("_neg"))).alias("_best"),
        F.sum("_n").alias("_total"))
    cols = [*key, (-F.col("_best._neg")).cast(df.schema[value].dataType).alias(out)]
    if count_out:
        cols.append(F.col("_total").alias(count_out))
    return best.select(*cols)

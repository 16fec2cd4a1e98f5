"""Dense, ordered ids without numbering a whole table in one partition.

Rows are numbered within a bucket (such as a day) by a window partitioned
by the bucket, and each bucket's offset (rows in earlier buckets) comes
from a running sum over the per-bucket counts, a table as small as the
number of buckets, broadcast back. The result equals a global
``row_number()`` over (bucket, order columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def dense_ids(df: DataFrame, bucket: str, order: Sequence[str], out: str, start: int = 1) -> DataFrame:
    """Add ``out`` = ``start`` + position of the row in (bucket, *order) order.

    ``bucket`` should have few distinct values compared with the rows (a day,
    a month): its counts are gathered into one small sorted table.
    """
    within = Window.partitionBy(bucket).orderBy(*order)
    numbered = df.withColumn("_n", F.row_number().over(within))
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), df[bucket].eqNullSafe(offsets[bucket]))
            .drop(offsets[bucket])
            .withColumn(out, (F.col("_off") + F.col("_n") + (start - 1)).cast("bigint"))
            .drop("_n", "_off"))


def dense_row_and_group_ids(df: DataFrame, bucket: str, row_order: Sequence[str],
                            group_order: Sequence[str], row_out: str, group_out: str,
                            row_start: int = 1, group_start: int = 1) -> DataFrame:
    """Number rows and their groups in one pass: ``row_out`` as ``dense_ids``
    over (bucket, *row_order), and ``group_out`` = the dense rank of
    (bucket, *group_order), both continuing across buckets. The per-bucket
    row and group counts make one small offsets table."""
    rows = Window.partitionBy(bucket).orderBy(*row_order)
    groups = Window.partitionBy(bucket).orderBy(*group_order)
    numbered = (df.withColumn("_n", F.row_number().over(rows))
                .withColumn("_g", F.dense_rank().over(groups)))
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_c"),
                                    F.count_distinct(F.struct(*group_order)).alias("_gc"))
    before = Window.orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.coalesce(F.sum("_gc").over(before), F.lit(0)).alias("_goff"))
    return (numbered.join(F.broadcast(offsets), df[bucket].eqNullSafe(offsets[bucket]))
            .drop(offsets[bucket])
            .withColumn(row_out, (F.col("_off") + F.col("_n") + (row_start - 1)).cast("bigint"))
            .withColumn(group_out, (F.col("_goff") + F.col("_g") + (group_start - 1)).cast("bigint"))
            .drop("_n", "_g", "_off", "_goff"))


def ordered_ids(df: DataFrame, order: Sequence[str], out: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``start`` + the row's position in ``order``, with no
    group ever numbered in one task.

    Rows are range-partitioned on the ordering plus a hash of the whole row
    (Spark samples the bounds, so partitions are balanced even when one key
    is hot, and rows that differ anywhere can fall on different sides of a
    bound), each partition is numbered on its own, and the per-partition
    counts (one row per partition) give the offsets. The numbered rows are
    written once to the shared folder, so a lost executor cannot renumber
    them. Rows with equal ``order`` values get consecutive ids in an
    unspecified order; exact copies of a row are interchangeable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
              .repartitionByRange(n, *order, "_tie")
              .withColumn("_pid", F.spark_partition_id()))
    # Range bounds come from sampling, so the numbered rows are stored once
    # and both the ids and the per-partition counts are read from that copy.
    numbered = materialize(ranged.withColumn("_n", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order, "_tie"))), "ids")
    counts = numbered.groupBy("_pid").agg(F.max("_n").alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_n") + (start - 1)).cast("bigint"))
            .drop("_tie", "_pid", "_n", "_off"))


def position_in_group(df: DataFrame, group: Sequence[str], ordered_id: str, out: str) -> DataFrame:
    """1-based position of each row in its group, for ids from
    ``ordered_ids`` whose ordering keeps each group contiguous: the row's id
    minus the group's first id, plus one (an aggregate and a join, no window
    over the group)."""
    first = df.groupBy(*group).agg(F.min(ordered_id).alias("_first"), F.count(F.lit(1)).alias(f"{out}_of"))
    return (df.join(first, list(group))
            .withColumn(out, (F.col(ordered_id) - F.col("_first") + 1).cast("int")).drop("_first"))

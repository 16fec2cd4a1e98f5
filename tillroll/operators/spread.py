"""Looking up attributes by keys that very many rows share, or that are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it has more than one in so many of all rows. So there are never more hot keys than this.
PARTS = 1000


def hot_keys(facts: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """The keys with more than one in ``parts`` of the rows that have a key: fewer than ``parts`` rows.

    A summary of ``parts`` counters finds all keys that may be hot. Only these are counted,
    so the rows are read twice but never shuffled.
    """
    keys = facts.select(key).where(F.col(key).isNotNull())
    likely = keys.freqItems([key], 1 / parts).first()[0]
    counts = keys.groupBy(F.when(F.col(key).isin(likely), F.col(key)).alias(key)).agg(F.count("*").alias("rows")).collect()
    total = sum(r["rows"] for r in counts)
    hot = [(r[key],) for r in counts if r[key] is not None and r["rows"] > total / parts]
    return facts.sparkSession.createDataFrame(hot, keys.schema)


def look_up(facts: DataFrame, dimension: DataFrame, key: str, spread_by: str, parts: int = PARTS,
            hot: DataFrame | None = None) -> DataFrame:
    """``facts`` with the other columns of ``dimension``, NULL where the key is NULL or unknown. No row is lost.

    ``dimension`` has ``key`` once per row. Its rows for hot keys are few and go to every
    task; all others meet in a shuffle. Rows that are done by then, and those with a NULL
    key, are dealt by ``spread_by``, so that they don't end in one task. If ``facts`` come
    from a join, pass ``hot``, the hot keys of the rows before it: the join then runs once.
    """
    attributes = [c for c in dimension.columns if c != key]
    known = dimension.join(F.broadcast(hot_keys(facts, key, parts) if hot is None else hot), key, "left_semi")
    known = known.select(F.col(key).alias("_hot"), F.struct(*attributes).alias("_known"))
    rows = (facts.join(F.broadcast(known), F.col(key) == F.col("_hot"), "left")
            .withColumn("_key", F.when(F.col("_hot").isNull(), F.col(key)))
            .withColumn("_part", F.when(F.col("_key").isNull(), F.pmod(F.xxhash64(spread_by), F.lit(parts))).otherwise(0)))
    rest = dimension.select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_part"), F.struct(*attributes).alias("_found"))
    found = F.coalesce("_known", "_found")
    return (rows.join(rest, ["_key", "_part"], "left")
            .select(*[F.col(c) for c in facts.columns], *[found[c].alias(c) for c in attributes]))

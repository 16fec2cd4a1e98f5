"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _to_least(links: DataFrame) -> DataFrame:
    """Each link ``(a, b)`` with the least id among ``a`` and all ends of its links."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has two id columns ``a`` and ``b``. Each round hangs the larger
    neighbours of every node on its least neighbour, then the smaller ones, until
    nothing moves; the number of rounds grows with the logarithm of the longest
    path. No node's neighbours are ever gathered in one row. Ids without a link
    to another id, and null ids, have no row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written in between, so that no plan holds both steps.
        links = materialize(_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "components")
        near = _to_least(links)
        links = materialize(near.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(near.select("a", F.col("least").alias("b")))
                            .where("a <> b").distinct(), "components")
        state = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state

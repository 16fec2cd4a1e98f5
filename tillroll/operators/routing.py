"""Route rows to decisions: first match wins, or every match counts.

A route is ``(name, condition, reason)`` where ``reason`` is a text column
(a template filled from columns and parameters). A NULL condition is not a
match; a NULL piece of a reason reads as ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Route = tuple[str, Column, Column]


def reason_text(*parts: Column | str) -> Column:
    """Concatenate literal text and columns; NULL pieces become ''."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit(""))
            for p in parts]
    return F.concat(*cols)


def route_exclusive(df: DataFrame, routes: Sequence[Route], default: str | None = None) -> DataFrame:
    """Add ``route`` and ``verdict_reason`` by the first true condition.

    With ``default=None`` rows that match nothing are dropped.
    """
    route = F.lit(default)
    reason = F.lit("" if default else None)
    for name, cond, why in reversed(list(routes)):
        route = F.when(cond, F.lit(name)).otherwise(route)
        reason = F.when(cond, why).otherwise(reason)
    out = df.withColumn("route", route).withColumn("verdict_reason", reason)
    return out if default else out.where(F.col("route").isNotNull())


def route_overlapping(df: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """One output row for every route whose condition is true."""
    hits = F.array(*[F.when(cond, F.struct(F.lit(name).alias("route"),
                                           why.cast("string").alias("verdict_reason")))
                     for name, cond, why in routes])
    return (df.withColumn("_hit", F.explode(F.filter(hits, lambda x: x.isNotNull())))
            .select("*", "_hit.route", "_hit.verdict_reason").drop("_hit"))

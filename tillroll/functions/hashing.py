"""A portable 32-bit hash for stable cohorts and picks.

``stable_hash(s)`` is the first eight hex digits of the MD5 of the text,
read as an unsigned integer. It is the same in Spark and in plain SQL
engines, so cohorts chosen by it can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_hash(*parts: Column | str, sep: str = ":") -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(sep, *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_cohort(key: Column, salt: str, percent: int) -> Column:
    """True for a stable ``percent`` share of keys under ``salt``."""
    return (stable_hash(F.lit(salt), key) % 100) < percent

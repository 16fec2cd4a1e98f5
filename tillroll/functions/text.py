"""Text cleaning for blank-padded, mixed-case labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import col_of


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing blanks; case and accents stay."""
    return F.trim(col_of(c))


def strip_trailing(c: Column | str) -> Column:
    """Remove trailing blanks only (fixed-width padding)."""
    return F.rtrim(col_of(c))


def folded(c: Column | str) -> Column:
    """Blank-stripped and lower-cased, for case-insensitive equality of names."""
    return F.lower(F.trim(col_of(c)))


def equals_ignoring_case(c: Column | str, value: str) -> Column:
    return folded(c) == F.lit(value.strip().lower())

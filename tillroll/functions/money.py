"""Money arithmetic on decimal columns, never on doubles.

Sums of ``decimal(7,2)`` widen to ``decimal(17,2)``; rounding is half away
from zero, which is what Spark's decimal ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_units(c: Column | str, precision: int = 17) -> Column:
    """Round money to whole units, halves away from zero."""
    return F.round(col_of(c), 0).cast(f"decimal({precision},0)")


def cents(c: Column | str, precision: int = 12) -> Column:
    """Round to two places, halves away from zero."""
    return F.round(col_of(c), 2).cast(f"decimal({precision},2)")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator * 100 / denominator`` as a double; NULL for a zero or NULL denominator."""
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    return F.when(den != 0, num * 100.0 / den)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL denominator."""
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    return F.when(den != 0, num / den)

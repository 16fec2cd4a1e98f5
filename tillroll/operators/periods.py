"""Date windows and text filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import col_of


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def in_years(c: Column | str, first: int | None, last: int | None = None) -> Column:
    """Dates in whole calendar years, as a range the scan can prune by.

    ``last`` defaults to ``first``; with no years at all, any non-NULL date.
    """
    x = col_of(c)
    if first is None and last is None:
        return x.isNotNull()
    last = first if last is None else last
    cond = x.isNotNull()
    if first is not None:
        cond = cond & (x >= F.lit(dt.date(first, 1, 1)))
    if last is not None:
        cond = cond & (x <= F.lit(dt.date(last, 12, 31)))
    return cond


def filter_within(df: DataFrame, c: str, start: dt.date, end: dt.date) -> DataFrame:
    """Both ends inclusive."""
    return df.where(F.col(c).between(F.lit(start), F.lit(end)))


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, 1)


PERIODS = ("last_month", "last_12_months", "this_year", "quarter", "half_year")


def period_bounds(period: str, ref_date: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open ``[start, end)`` of a named period before ``ref_date``.

    last_month: the previous calendar month; last_12_months: the 12
    complete months before ref_date's month; this_year: 1 January up to
    ref_date's month start; quarter, half_year: the previous complete one.
    """
    month_start = _month_start(ref_date)
    if period == "last_month":
        return _add_months(month_start, -1), month_start
    if period == "last_12_months":
        return _add_months(month_start, -12), month_start
    if period == "this_year":
        return dt.date(ref_date.year, 1, 1), month_start
    if period in ("quarter", "half_year"):
        size = 3 if period == "quarter" else 6
        current = dt.date(ref_date.year, (ref_date.month - 1) // size * size + 1, 1)
        return _add_months(current, -size), current
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def filter_period(df: DataFrame, c: str, period: str, ref_date: dt.date) -> DataFrame:
    start, end = period_bounds(period, ref_date)
    return df.where((F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(end)))


def text_match(c: Column | str, mode: str, term: str) -> Column:
    """prefix / contains: exact, case-sensitive; equals: trimmed, case-folded."""
    x = col_of(c)
    if mode == "prefix":
        return x.startswith(term)
    if mode == "contains":
        return x.contains(term)
    if mode == "equals":
        return F.lower(F.trim(x)) == term.strip().lower()
    raise ValueError(f"unknown text filter mode {mode!r}")


def filter_text(df: DataFrame, c: str, mode: str, term: str) -> DataFrame:
    return df.where(text_match(c, mode, term))

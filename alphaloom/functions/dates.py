"""Date columns for monthly panels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The research range used throughout: January 2000 to December 2023, inclusive.
RESEARCH_START = _dt.date(2000, 1, 1)
RESEARCH_END = _dt.date(2023, 12, 31)


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: str | Column) -> Column:
    """A ``yyyyMMdd`` integer or string, or ISO text, as a DATE; null when it is not a calendar date."""
    text = as_col(c).cast("string")
    return F.coalesce(F.try_to_date(text, "yyyyMMdd"), F.try_to_date(text, "yyyy-MM-dd"))


def in_range(c: str | Column, start=RESEARCH_START, end=RESEARCH_END) -> Column:
    """Inclusive date range test (null dates are outside)."""
    return as_col(c).between(F.lit(start), F.lit(end))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(as_col(c), "month")


def month_end(c: str | Column) -> Column:
    """Calendar last day of the date's month."""
    return F.last_day(as_col(c))


def is_month_end(c: str | Column) -> Column:
    col = as_col(c)
    return col == F.last_day(col)


def date_from_year_month(year: str | Column, month: str | Column, anchor: str = "end") -> Column:
    """Build a date from year and month, on the first day or the calendar last day."""
    first = F.make_date(as_col(year), as_col(month), F.lit(1))
    return F.last_day(first) if anchor == "end" else first


def month_sequence(start=RESEARCH_START, end=RESEARCH_END) -> Column:
    """Array of the first days of every month from ``start`` to ``end``.

    Stepping from first-of-month dates avoids the day drift of month steps from a
    29th-31st day.
    """
    return F.sequence(
        F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"), F.expr("interval 1 month")
    )

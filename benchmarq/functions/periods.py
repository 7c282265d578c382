"""Period parsing and month arithmetic as Spark column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats accepted for a period, tried in this order: day-first with one or
# two digit day and month, ISO date, then year-month.
PERIOD_FORMATS = ("d/M/yyyy", "yyyy-MM-dd", "yyyy-MM")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(c, formats=PERIOD_FORMATS) -> Column:
    """Parse period text with the first format that fits; NULL when none does.

    Surrounding white space is ignored. Impossible dates (31 February) give NULL
    because Spark parses strictly.
    """
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in formats])


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c), "month")


def parse_month(c, formats=PERIOD_FORMATS) -> Column:
    """Parse period text and floor it to the first of its month."""
    return month_start(parse_period(c, formats))


def month_label(c) -> Column:
    """Month as 'Mon yyyy', e.g. 'Apr 2021'."""
    return F.date_format(_col(c), "MMM yyyy")


def as_month(value) -> _dt.date:
    """Normalise a user-supplied month (date or ISO text) to its first day."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value if len(value) > 7 else value + "-01")
    return value.replace(day=1)


def add_months(day: _dt.date, months: int) -> _dt.date:
    """Shift a month start by whole months in Python (for literal parameters)."""
    total = day.year * 12 + day.month - 1 + months
    return _dt.date(total // 12, total % 12 + 1, 1)

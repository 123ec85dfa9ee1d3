"""Date parsing and date arithmetic relative to the reporting date."""

from __future__ import annotations

from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    lit,
    regexp_extract,
    replace,
    trunc,
)

from auditlake.functions.columns import ColumnOrName, as_column

# Require year, month and day, with an optional time. A plain cast would also accept '2024' and '2024-03'.
_DATE_PATTERN = (
    r"\A\p{Zs}*+(?!0000)(\d{4}[-/]\d\d?[-/]\d\d?)(?:[ T]\d\d:\d\d|\p{Zs}*+\z)"
)


class Period(NamedTuple):
    """An inclusive range of ages in days. If ``newest`` is None, future dates are included."""

    oldest: int
    newest: int | None = None


# Look-back periods. Ages 90 and 180 each fall in two periods; ages 271 to 359 fall in none.
CURRENT = Period(oldest=90)
THREE_MONTHS_AGO = Period(oldest=180, newest=90)
SIX_MONTHS_AGO = Period(oldest=270, newest=180)
TWELVE_MONTHS_AGO = Period(oldest=450, newest=360)


def safe_date(column: ColumnOrName) -> Column:
    """Convert a string, date or timestamp to a date, returning null instead of failing on invalid input.

    Strings must contain a four-digit year, a month and a day, separated by ``-`` or ``/``. Padding
    and a trailing time are ignored.
    """
    date_str = regexp_extract(as_column(column).cast("string"), _DATE_PATTERN, 1)
    return replace(date_str, lit("/"), lit("-")).try_cast("date")


def reporting_date(as_of: date | None = None) -> date:
    """Return the reporting date: ``as_of`` if given, otherwise today in UTC. Call this once per run."""
    return as_of or datetime.now(timezone.utc).date()


def in_period(date_col: ColumnOrName, as_of: date | Column, period: Period) -> Column:
    """Check whether a date falls in ``period`` relative to ``as_of``. Null dates return null."""
    start_date = date_sub(lit(as_of), period.oldest)
    if period.newest is None:
        return as_column(date_col) >= start_date
    return as_column(date_col).between(start_date, date_sub(lit(as_of), period.newest))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("long")


def quarter_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the date's calendar quarter."""
    return trunc(date_col, "quarter")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")

"""Column expressions for finding age and overdue status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from auditlake.functions.columns import ColumnOrName, as_column, first_matching_label
from auditlake.functions.dates import days_between

# Maps each ageing band to its inclusive upper bound in days overdue.
AGE_BANDS = {"1-30": 30, "31-90": 90, "91-180": 180, "181-365": 365}
OLDEST_BAND = "366+"


def days_open(
    opened_date: ColumnOrName, closed_date: ColumnOrName, as_of: date | Column
) -> Column:
    """Return the days from ``opened_date`` to ``closed_date`` (``as_of`` if null), regardless of status."""
    return days_between(opened_date, coalesce(closed_date, lit(as_of)))


def is_overdue(
    status: ColumnOrName, due_date: ColumnOrName, as_of: date | Column
) -> Column:
    """Return whether a finding was due before ``as_of`` and its normalised status isn't Closed."""
    return coalesce(
        (as_column(status) != "Closed") & (as_column(due_date) < as_of), lit(False)
    )


def age_band(days_overdue: ColumnOrName) -> Column:
    """Return the ageing band for a positive number of days overdue."""
    days = as_column(days_overdue)
    return first_matching_label(
        {band: days <= max_days for band, max_days in AGE_BANDS.items()}, OLDEST_BAND
    )

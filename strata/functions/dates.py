"""Date and time helpers. Unparseable strings return null, and results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from strata.functions.columns import ColumnOrName, as_column

DAYS_PER_YEAR = 365.25

# Fixed as-of date for age calculations in ad hoc queries, so that their results are reproducible.
REPORTING_DATE = date(2026, 1, 1)

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_ISO_SECONDS_PATTERN = rf"^{_DATE}T\d{{2}}:\d{{2}}:\d{{2}}(?:[.,]\d+)?{_OFFSET}\z"
_ISO_MINUTES_PATTERN = rf"^({_DATE}T\d{{2}}:\d{{2}})({_OFFSET})\z"


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid.

    A plain cast would also accept ``2025``, ``2025-3-1`` and trailing text.
    """
    text = as_column(text)
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a required offset or ``Z``, returning null if it is invalid."""
    text = as_column(text)
    return (
        when(text.rlike(_ISO_SECONDS_PATTERN), replace(text, lit(","), lit(".")))
        .when(
            text.rlike(_ISO_MINUTES_PATTERN),
            regexp_replace(text, _ISO_MINUTES_PATTERN, "$1:00$2"),
        )
        .try_cast("timestamp")
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def days_since(date_col: ColumnOrName, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return datediff(lit(as_of), date_col)


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age on ``as_of`` in 365.25-day years, truncated toward zero."""
    return (days_since(birth_date, as_of) / DAYS_PER_YEAR).cast("int")

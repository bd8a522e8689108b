"""Rounding and ratio helpers. A zero or null divisor returns null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, log1p, signum, try_divide

from strata.functions.columns import ColumnOrName, as_column

_NOISE_DIGITS = 7


def round_half_away(value: ColumnOrName, scale: int) -> Column:
    """Round a floating-point aggregate half away from zero.

    The last bits of a sum of doubles depend on the order of addition, so an exact tie such as
    1.005 may be computed as 1.0049999999999999. Rounding to a much larger scale first removes that error.
    """
    return F.round(F.round(value, scale + _NOISE_DIGITS), scale)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int) -> Column:
    """Divide ``numerator`` by ``denominator``, rounding half away from zero."""
    return round_half_away(try_divide(numerator, denominator), scale)


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero."""
    return ratio(as_column(part) * 100.0, total, scale)


def percent_label(percentage: ColumnOrName) -> Column:
    """Format a percentage with one decimal place, such as ``7.0%``."""
    return concat(as_column(percentage).cast("decimal(20,1)").cast("string"), lit("%"))


def signed_log(value: ColumnOrName) -> Column:
    """Apply a signed log1p transform to compress heavy tails. Supports zero and negative values."""
    return signum(value) * log1p(F.abs(value))

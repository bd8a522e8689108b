"""Decimal arithmetic with 20 integer digits and 16 fractional digits. Overflow returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, count, try_multiply, try_sum, when

from strata.functions.columns import ColumnOrName, as_column, let

_DECIMAL_TYPE = "decimal(36,16)"


def to_exact_decimal(value: ColumnOrName) -> Column:
    """Cast a number to ``decimal(36,16)`` based on its decimal representation, returning null on overflow."""
    return as_column(value).try_cast(_DECIMAL_TYPE)


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two values, keeping 16 decimal places.

    Spark would reduce the product's scale to 6, so the integer and fractional parts are multiplied separately.
    """

    def multiply(factors: Column) -> Column:
        (a, b), (c, d) = _split_whole_and_fraction(
            factors[0]
        ), _split_whole_and_fraction(factors[1])
        return to_exact_decimal(
            (to_exact_decimal(try_multiply(a, c)) + to_exact_decimal(a * d))
            + (to_exact_decimal(b * c) + to_exact_decimal(b * d))
        )

    return let(array(to_exact_decimal(left), to_exact_decimal(right)), multiply)


def exact_sum(value: ColumnOrName, approx_value: ColumnOrName) -> Column:
    """Sum exact decimals; return null if any overflowed, detected by comparing counts with ``approx_value``."""
    return when(count(value) == count(approx_value), to_exact_decimal(try_sum(value)))


def _split_whole_and_fraction(value: Column) -> tuple[Column, Column]:
    fraction = (value % 1).cast("decimal(16,16)")
    return (value - fraction).cast("decimal(20,0)"), fraction

"""Aggregate expressions shared by the gold tables. All support partial aggregation before the shuffle."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    rint,
    when,
    xxhash64,
)

from strata.functions.columns import ColumnOrName, as_column
from strata.functions.numbers import percent, round_half_away


def row_count() -> Column:
    """Count the rows in the group."""
    return count(lit(1))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: ColumnOrName) -> Column:
    """Sum ``column`` over the rows that match ``condition``. All other rows contribute 0."""
    return F.sum(when(condition, as_column(column)).otherwise(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts so that the result does not depend on row order.

    Amounts are scaled to integer millionths and summed as decimals, then the total is cast to the nearest double.
    Only individual amounts that exceed nine trillion or are non-finite fall back to floating-point addition.
    """
    micros = rint(as_column(amount) * 1e6).try_cast("bigint")
    exact_sum = (F.sum(micros.cast("decimal(20,0)")) * lit(Decimal("0.000001"))).cast(
        "double"
    )
    fallback_sum = F.sum(when(micros.isNull(), as_column(amount)))
    return coalesce(exact_sum + fallback_sum, exact_sum, fallback_sum)


def rounded_money_sum(amount: ColumnOrName) -> Column:
    """Return ``money_sum`` rounded half away from zero to two decimal places."""
    return F.round(money_sum(amount), 2)


def rounded_mean(column: ColumnOrName, scale: int) -> Column:
    """Return the mean of the non-null values, rounded half away from zero to ``scale`` decimal places."""
    return round_half_away(avg(column), scale)


def percent_of_rows(condition: ColumnOrName) -> Column:
    """Return the percentage of rows in the group that match ``condition``, treating null as false."""
    return percent(count_if(condition), row_count())


def fraction_true(flag: ColumnOrName) -> Column:
    """Return the fraction (0 to 1) of non-null flags that are true."""
    return avg(as_column(flag).cast("int"))


def approximate_median(column: ColumnOrName, accuracy: int = 2500) -> Column:
    """Return an approximate median: one of the group's n values, with a rank error of at most n / ``accuracy``.

    Uses a bounded-size quantile sketch, so no task holds all values of a group. The sketch
    grows with ``accuracy``, and a hot key shuffles one sketch from every task.
    """
    return percentile_approx(column, 0.5, accuracy)


def distinct_sketch(column: ColumnOrName, precision: int = 13) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values, with a standard error near 1%.

    The sketch uses four bytes per value at low cardinality and at most 2 ** ``precision`` bytes.
    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(
        when(as_column(column).isNotNull(), xxhash64(column)), precision
    )


def distinct_estimate(sketches: ColumnOrName) -> Column:
    """Estimate the distinct count from the union of the group's sketches.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    itself removes that dependency, so the estimate depends only on the set of values.
    """
    merged = hll_union_agg(sketches)
    return hll_sketch_estimate(hll_union(merged, merged))

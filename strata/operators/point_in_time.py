"""Point-in-time joins between facts and SCD Type 2 dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    sequence,
    struct,
    unix_date,
    when,
)

from strata.functions.aggregates import row_count
from strata.operators.history import END, IS_CURRENT, START_DATE
from strata.operators.joins import lookup_join
from strata.plans.reuse import materialize

# Approximate cap on versions compared per fact. Also the date bin width in days, as N days hold at most N versions.
MAX_COMPARISONS = 32


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    spread_by: Sequence[str] = (),
    volatile_entities: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the dimension version effective on its ``date_col``, dropping unmatched facts.

    Joining on the key alone compares a fact with every version of its entity, so this uses a single join on key
    and date bin. Only ``volatile_entities`` are split into multiple bins. Callers joining many batches can
    precompute them; the selection affects only performance. See ``lookup_join`` for ``spread_by``.
    """
    is_effective = (col(date_col) >= col(START_DATE)) & _is_before(
        col(date_col), col(END)
    )
    volatile_entities = (
        find_volatile_entities(history, key)
        if volatile_entities is None
        else volatile_entities
    )
    if volatile_entities.isEmpty():
        return lookup_join(
            facts, history, [key], "inner", is_effective, spread_by=spread_by
        )

    def get_bin(day: Column) -> Column:
        # Dates before the first change share one bin, as do dates after the last change.
        clamped = least(greatest(day, "_first_change"), "_last_change")
        return when(col("_last_change").isNull(), 0).otherwise(
            floor(unix_date(clamped) / MAX_COMPARISONS)
        )

    def add_bin(df: DataFrame, bin_expr: Column, salt_cols: Sequence[str]) -> DataFrame:
        with_bounds = lookup_join(df, volatile_entities, [key], spread_by=salt_cols)
        return with_bounds.withColumn("_period", bin_expr).drop(
            "_first_change", "_last_change"
        )

    version_bins = sequence(
        get_bin(col(START_DATE)), get_bin(coalesce(END, "_last_change"))
    )
    binned_facts = add_bin(facts, get_bin(col(date_col)), spread_by)
    binned_history = add_bin(history, explode(version_bins), [START_DATE])
    return lookup_join(
        binned_facts,
        binned_history,
        [key, "_period"],
        "inner",
        is_effective,
        spread_by=spread_by,
    ).drop("_period")


def find_volatile_entities(history: DataFrame, key: str) -> DataFrame:
    """Return entities with many versions, such as products repriced daily, and their first and last change dates."""
    entity_stats = history.groupBy(key).agg(
        row_count().alias("versions"),
        F.min(END).alias("_first_change"),
        F.max(START_DATE).alias("_last_change"),
    )
    volatile_entities = entity_stats.filter(col("versions") > MAX_COMPARISONS).drop(
        "versions"
    )
    return (
        volatile_entities.limit(0)
        if volatile_entities.isEmpty()
        else materialize(volatile_entities, "volatile")
    )


def differences(
    before: DataFrame, after: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the date intervals in which two histories differ, with ``before`` and ``after`` structs.

    Each struct holds the ``attributes``, or is null if that history has no version in the interval.
    """

    def get_boundaries(history: DataFrame, side: str) -> DataFrame:
        non_empty_versions = history.filter(_is_before(col(START_DATE), col(END)))
        exploded = non_empty_versions.withColumn(
            "day", explode(array_compact(array(START_DATE, END)))
        )
        state = when(col("day") == col(START_DATE), struct(*attributes))
        return exploded.select(
            key, col("day").alias(START_DATE), struct(state.alias("state")).alias(side)
        )

    sides = ("before", "after")
    window = Window.partitionBy(key).orderBy(START_DATE)
    boundaries = get_boundaries(before, "before").unionByName(
        get_boundaries(after, "after"), allowMissingColumns=True
    )
    # When one version ends on the date the next starts, max() picks the start, whose state is non-null.
    change_points = (
        boundaries.repartition(key)
        .groupBy(key, START_DATE)
        .agg(*(F.max(side).alias(side) for side in sides))
    )
    states = [
        last(side, ignorenulls=True).over(window)["state"].alias(side) for side in sides
    ]
    intervals = change_points.select(
        key, START_DATE, lead(START_DATE).over(window).alias(END), *states
    )
    return materialize(
        intervals.filter(~col("before").eqNullSafe(col("after"))), "differences"
    )


def current_only_join(
    facts: DataFrame, history: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each fact to the current version of its key, as with an SCD Type 1 dimension."""
    return lookup_join(facts, history.filter(IS_CURRENT), [key], how)


def find_unmatched_facts(
    facts: DataFrame, history: DataFrame, key: str, date_col: str, unknown_key: str
) -> DataFrame:
    """Return the facts that ``point_in_time_join`` cannot match to a version, with a ``reason`` column.

    The reason is ``no_date``, the value of ``unknown_key``, ``before_first_version`` or ``not_listed``.
    The join uses only each entity's first version and versions followed by a gap.
    """
    fact_date = col(date_col)
    window = Window.partitionBy(key).orderBy(START_DATE, asc_nulls_last(END))
    boundaries = (
        history.select(key, START_DATE, END)
        .withColumns(
            {
                "_is_first": lag(START_DATE).over(window).isNull(),
                "_resumes": lead(START_DATE).over(window),
            }
        )
        .filter(col("_is_first") | ~col(END).eqNullSafe(col("_resumes")))
        .withColumn("_next_edge", lead(START_DATE).over(window))
    )
    # Extend each boundary version to the next, with no lower bound on the first, so each date matches exactly one per key.
    in_range = (col("_is_first") | (fact_date >= col(START_DATE))) & _is_before(
        fact_date, col("_next_edge")
    )
    reason = (
        when(fact_date.isNull(), "no_date")
        .when(col(START_DATE).isNull(), unknown_key)
        .when(fact_date < col(START_DATE), "before_first_version")
        .when(
            (fact_date >= col(END)) & _is_before(fact_date, col("_resumes")),
            "not_listed",
        )
    )
    classified = lookup_join(facts, boundaries, [key], "left", in_range).select(
        *facts.columns, reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())


def _is_before(day: Column, end_date: Column) -> Column:
    """Return whether ``day`` is before ``end_date``, treating a null end date as unbounded."""
    return end_date.isNull() | (day < end_date)

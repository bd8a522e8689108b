"""SCD Type 2 history: one row per entity version, with effective start and end dates.

End dates are exclusive, and the current version has a null end date. History is built from full
snapshots, so an entity missing from a snapshot is treated as discontinued.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    inline,
    lag,
    lead,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from strata.operators.ranking import get_latest_per_key
from strata.sources.inline import inline_table

START_DATE = "effective_start_date"
END = "effective_end_date"
IS_CURRENT = "is_current"
DELIVERY_NO = "delivery_no"


@dataclass(frozen=True)
class Dimension:
    """Configuration for building an SCD Type 2 dimension from snapshots.

    Each version stores all ``attributes``, but only changes to ``tracked`` attributes create a new
    version. If ``null_safe`` is false, changes to or from null are ignored. Duplicate keys within a
    snapshot resolve to the row with the highest ``line_order``. Versions from the first snapshot
    start at ``backdated_to``, so facts that predate that snapshot still match a version.
    """

    key: str
    surrogate_key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    snapshot_date: str
    line_order: str
    null_safe: bool = True
    backdated_to: date = date(2000, 1, 1)

    def differs(self, old: Column, new: Column) -> Column:
        """Return whether any tracked attribute differs between two structs. The result is never null."""
        if self.null_safe:
            return reduce(
                or_, (~old[name].eqNullSafe(new[name]) for name in self.tracked)
            )
        return coalesce(
            reduce(or_, (old[name] != new[name] for name in self.tracked)), lit(False)
        )

    def version(
        self,
        values: Column,
        start_date: Column,
        end_date: Column,
        surrogate_key: Column,
    ) -> Column:
        """Build a dimension row as a struct, reading the business key from the ``key`` column."""
        return struct(
            surrogate_key.alias(self.surrogate_key),
            self.key,
            *(values[name].alias(name) for name in self.attributes),
            start_date.alias(START_DATE),
            end_date.cast("date").alias(END),
            end_date.isNull().alias(IS_CURRENT),
        )

    def new_surrogate(self, snapshot_date: Column, revision: int = 0) -> Column:
        """Generate a surrogate key for a new version, deterministic across retries.

        ``revision`` distinguishes multiple merges for the same date.
        """
        hash_input = concat_ws(
            "|",
            snapshot_date.cast("string"),
            lit(str(revision)),
            col(self.key).cast("string"),
        )
        return substring(sha2(hash_input, 256), 1, 32)


def get_snapshot_dates(snapshots: DataFrame, dimension: Dimension) -> list[date]:
    """Return the distinct snapshot dates in order. Safe to collect, since there is at most one per day."""
    return sorted(
        day
        for (day,) in snapshots.select(dimension.snapshot_date)
        .dropna()
        .distinct()
        .collect()
    )


def deduplicate_snapshots(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the latest row per key and snapshot date, dropping rows with a null key."""
    keyed_rows = snapshots.filter(col(dimension.key).isNotNull())
    return get_latest_per_key(
        keyed_rows, [dimension.key, dimension.snapshot_date], [dimension.line_order]
    )


def get_snapshot(
    snapshots: DataFrame, dimension: Dimension, snapshot_date: date | None
) -> DataFrame:
    """Return the key and attributes of each entity in the deduplicated snapshot for ``snapshot_date``."""
    snapshot = snapshots.filter(
        (col(dimension.snapshot_date) == lit(snapshot_date))
        & col(dimension.key).isNotNull()
    )
    return get_latest_per_key(snapshot, [dimension.key], [dimension.line_order]).select(
        dimension.key, *dimension.attributes
    )


def build_initial_versions(
    snapshot: DataFrame, dimension: Dimension, snapshot_date: date | None
) -> DataFrame:
    """Build a current, backdated version for each entity in the first snapshot, taken on ``snapshot_date``."""
    values = struct(*dimension.attributes)
    surrogate_key = dimension.new_surrogate(lit(snapshot_date))
    version = dimension.version(
        values, lit(dimension.backdated_to), lit(None), surrogate_key
    )
    return snapshot.select(version.alias("version")).select("version.*")


def detect_changes(
    current: DataFrame, snapshot: DataFrame, dimension: Dimension, keys: Sequence[str]
) -> DataFrame:
    """Flag whether each current version (``old``) ``closes`` and each snapshot row (``new``) ``opens`` a version.

    Unlike a full outer join, this leaves the result partitioned by ``keys``, so per-key checks need no shuffle.
    """
    existing = current.select(
        *keys,
        struct(dimension.surrogate_key, START_DATE, *dimension.attributes).alias("old"),
    )
    incoming = snapshot.select(*keys, struct(*dimension.attributes).alias("new"))
    old, new = (F.max(side).over(Window.partitionBy(*keys)) for side in ("old", "new"))
    is_changed = old.isNull() | new.isNull() | dimension.differs(old, new)
    return existing.unionByName(incoming, allowMissingColumns=True).withColumns(
        {
            "closes": is_changed & col("old").isNotNull(),
            "opens": is_changed & col("new").isNotNull(),
        }
    )


def merge_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    snapshot_date: date,
    revision: int = 0,
) -> DataFrame:
    """Merge a snapshot as of ``snapshot_date``, keeping or closing each current version and inserting new ones.

    All cases are handled in one shuffle. Both inputs must have one row per key; closed versions are not involved.
    """
    old = col("old")
    new = col("new")
    effective_date = lit(snapshot_date)
    existing = dimension.version(
        old,
        old[START_DATE],
        when(col("closes"), effective_date),
        old[dimension.surrogate_key],
    )
    inserted = dimension.version(
        new,
        effective_date,
        lit(None),
        dimension.new_surrogate(effective_date, revision),
    )
    merge_rows = detect_changes(current, snapshot, dimension, [dimension.key]).filter(
        old.isNotNull() | col("opens")
    )
    versions = merge_rows.select(
        dimension.key,
        when(old.isNotNull(), existing).otherwise(inserted).alias("version"),
    )
    return versions.select(
        *(
            name if name == dimension.key else f"version.{name}"
            for name in current.columns
        )
    )


def apply_corrections(
    snapshots: DataFrame, corrections: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace each corrected snapshot in full with the correction that has the highest ``delivery_no``."""
    date_col = dimension.snapshot_date
    # Small enough to broadcast: one row per corrected date.
    latest_deliveries = broadcast(
        corrections.groupBy(date_col).agg(F.max(DELIVERY_NO).alias(DELIVERY_NO))
    )
    replacements = corrections.join(
        latest_deliveries, [date_col, DELIVERY_NO], "left_semi"
    )
    return snapshots.join(latest_deliveries, date_col, "left_anti").unionByName(
        replacements, allowMissingColumns=True
    )


def rebuild_history(
    snapshots: DataFrame,
    dimension: Dimension,
    snapshot_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Build the same history as merging the snapshots sequentially, without a pass per snapshot.

    Pass the result of ``get_snapshot_dates`` as ``snapshot_dates`` if it is already available. Rows
    are deduplicated first, so later steps see at most one row per entity and snapshot.
    """
    snapshot_dates = (
        get_snapshot_dates(snapshots, dimension)
        if snapshot_dates is None
        else snapshot_dates
    )
    # One row per snapshot, holding its effective date range.
    date_ranges = inline_table(
        snapshots.sparkSession,
        zip(
            snapshot_dates,
            [dimension.backdated_to, *snapshot_dates[1:]],
            [*snapshot_dates[1:], None],
        ),
        f"{dimension.snapshot_date} date, {START_DATE} date, {END} date",
    )
    snapshot_rows = deduplicate_snapshots(snapshots, dimension).join(
        broadcast(date_ranges), dimension.snapshot_date
    )
    intervals = _collapse_unchanged_runs(snapshot_rows, dimension)
    if not dimension.null_safe:
        intervals = _merge_null_only_changes(intervals, dimension)
    surrogate_key = dimension.new_surrogate(col(dimension.snapshot_date))
    version = dimension.version(
        struct(*dimension.attributes), col(START_DATE), col(END), surrogate_key
    )
    return intervals.select(version.alias("version")).select("version.*")


def _collapse_unchanged_runs(
    snapshot_rows: DataFrame, dimension: Dimension
) -> DataFrame:
    """Collapse each run of consecutive rows with equal tracked values into its first row, with the last row's end date."""
    window = Window.partitionBy(dimension.key).orderBy(dimension.snapshot_date)
    start_state = struct(col(dimension.snapshot_date).alias("day"), *dimension.tracked)
    end_state = struct(col(END).alias("day"), *dimension.tracked)
    boundaries = snapshot_rows.withColumns(
        {
            "_is_first": ~lag(end_state).over(window).eqNullSafe(start_state),
            "_is_last": ~lead(start_state).over(window).eqNullSafe(end_state),
        }
    ).filter(col("_is_first") | col("_is_last"))
    run_end_date = when(col("_is_last"), col(END)).otherwise(lead(END).over(window))
    return boundaries.withColumn(END, run_end_date).filter("_is_first")


def _merge_null_only_changes(intervals: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge contiguous intervals into the preceding version when they differ from it only by nulls.

    Comparing adjacent rows is not enough, because the version may have started much earlier. Instead,
    each entity's intervals (at most one per snapshot) are reduced in date order.
    """
    interval = struct(dimension.snapshot_date, START_DATE, END, *dimension.attributes)
    timelines = intervals.groupBy(dimension.key).agg(
        sort_array(collect_list(interval)).alias("timeline")
    )

    def merge_interval(versions: Column, next_interval: Column) -> Column:
        last = try_element_at(versions, lit(-1))
        can_merge = (last[END] == next_interval[START_DATE]) & ~dimension.differs(
            last, next_interval
        )
        extended = array_append(
            F.slice(versions, 1, size(versions) - 1),
            last.withField(END, next_interval[END]),
        )
        return when(can_merge, extended).otherwise(
            array_append(versions, next_interval)
        )

    has_nulls = exists(
        "timeline",
        lambda entry: reduce(or_, (entry[name].isNull() for name in dimension.tracked)),
    )
    empty_timeline = array().cast(timelines.schema["timeline"].dataType.simpleString())
    merged = when(
        has_nulls, aggregate("timeline", empty_timeline, merge_interval)
    ).otherwise(col("timeline"))
    return timelines.select(dimension.key, inline(merged))

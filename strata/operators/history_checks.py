"""Integrity checks and merge metrics for SCD Type 2 dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from strata.functions.aggregates import row_count, sum_or_zero
from strata.operators.conform import union_all
from strata.operators.history import (
    END,
    IS_CURRENT,
    START_DATE,
    Dimension,
    detect_changes,
    deduplicate_snapshots,
    get_snapshot_dates,
)
from strata.sources.inline import inline_table

_CHANGE_TYPES = ["new", "changed", "reappeared", "discontinued", "touched_on_repeat"]


def audit_history(
    history: DataFrame, latest_snapshot: DataFrame, key: str
) -> DataFrame:
    """Report each entity's version counts, overlaps, gaps and consistency with the latest snapshot.

    A valid entity has no overlaps, and has one current version if it is in the snapshot or none if it is not.
    """
    window = Window.partitionBy(key).orderBy(START_DATE, asc_nulls_last(END))
    previous = col("_previous")
    gap_days = datediff(START_DATE, previous[END])
    entity_stats = (
        history.withColumn("_previous", lag(struct(END)).over(window))
        .groupBy(key)
        .agg(
            row_count().alias("version_count"),
            count_if(IS_CURRENT).alias("current_version_count"),
            F.min(START_DATE).alias("first_start_date"),
            count_if(
                previous.isNotNull() & (previous[END].isNull() | (gap_days < 0))
            ).alias("overlap_count"),
            sum_or_zero(greatest(gap_days, lit(0))).alias("gap_days"),
        )
    )
    snapshot_keys = (
        latest_snapshot.select(key).distinct().withColumn("_is_listed", lit(True))
    )
    in_snapshot = col("_is_listed").isNotNull()
    return entity_stats.join(snapshot_keys, key, "left").select(
        key,
        "version_count",
        "current_version_count",
        "first_start_date",
        in_snapshot.alias("in_latest_extract"),
        "overlap_count",
        "gap_days",
        (
            (col("overlap_count") == 0)
            & (col("current_version_count") == in_snapshot.cast("int"))
        ).alias("is_valid"),
    )


def compute_merge_metrics(
    history: DataFrame, snapshots: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return entity counts by change type and post-merge row counts for each snapshot after the first.

    ``rows_touched_on_repeat`` counts the versions that rerunning the same merge would close or
    insert. A nonzero value means the merge is not idempotent.
    """
    merge_dates = get_snapshot_dates(snapshots, dimension)[1:]
    merge_events = inline_table(
        snapshots.sparkSession,
        [(day, "merge") for day in merge_dates],
        "day date, event string",
    )
    events = union_all(
        [
            merge_events,
            _classify_changes(history, dimension),
            _find_rerun_changes(history, snapshots, dimension, merge_dates),
        ]
    )
    # This leaves one row per snapshot date, so the unpartitioned window below is safe.
    daily_counts = events.groupBy("day").agg(
        *(
            count_if(col("event") == name).alias(name)
            for name in ["merge", *_CHANGE_TYPES]
        )
    )
    inserted_count = col("new") + col("changed") + col("reappeared")
    closed_count = col("changed") + col("discontinued")
    window = Window.orderBy("day")
    running_totals = daily_counts.withColumns(
        {
            "total_rows": F.sum(inserted_count).over(window),
            "current_rows": F.sum(inserted_count - closed_count).over(window),
        }
    )
    return running_totals.filter(col("merge") > 0).select(
        col("day").alias(dimension.snapshot_date),
        (col("current_rows") - inserted_count).alias("unchanged_count"),
        *(
            col(name).alias(f"{name}_count")
            for name in ("changed", "new", "reappeared", "discontinued")
        ),
        "total_rows",
        "current_rows",
        col("touched_on_repeat").alias("rows_touched_on_repeat"),
    )


def _classify_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Emit a change event for each version's start, and for each version closed without an immediate successor."""
    window = Window.partitionBy(dimension.key).orderBy(START_DATE, asc_nulls_last(END))
    version_dates = history.select(
        START_DATE,
        END,
        lag(END).over(window).alias("last_end"),
        lead(START_DATE).over(window).alias("next_start"),
    )
    start_event = (
        when(col("last_end").isNull(), "new")
        .when(col("last_end") == col(START_DATE), "changed")
        .otherwise("reappeared")
    )
    end_event = when(~col(END).eqNullSafe(col("next_start")), "discontinued")
    events = version_dates.select(
        stack(lit(2), START_DATE, start_event, END, end_event).alias("day", "event")
    )
    return events.dropna()


def _find_rerun_changes(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    merge_dates: Sequence[date],
) -> DataFrame:
    """Compare each snapshot with the versions that were current immediately after its merge."""
    date_col = dimension.snapshot_date
    active_dates = F.filter(
        lit(list(merge_dates)).cast("array<date>"),
        lambda merge_date: (merge_date >= col(START_DATE))
        & (col(END).isNull() | (merge_date < col(END))),
    )
    active_versions = history.withColumn(date_col, explode(active_dates))
    changes = detect_changes(
        active_versions,
        deduplicate_snapshots(snapshots, dimension),
        dimension,
        [dimension.key, date_col],
    )
    change_count = col("closes").cast("int") + col("opens").cast("int")
    return changes.select(
        col(date_col).alias("day"),
        explode(array_repeat(lit("touched_on_repeat"), change_count)).alias("event"),
    )

"""SCD Type 2 dimension storage: an initial load followed by merges of full snapshots."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    lit,
    row_number,
    struct,
    when,
)

from strata.operators.history import (
    DELIVERY_NO,
    IS_CURRENT,
    START_DATE,
    Dimension,
    build_initial_versions,
    merge_snapshot,
    rebuild_history,
    get_snapshot,
)
from strata.storage.catalog import Table
from strata.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_OPEN, _CLOSED = "open", "closed"


class HistoryError(RuntimeError):
    """Raised when a merge would corrupt the dimension. The table is left unchanged."""


@dataclass(frozen=True)
class StoredDimension:
    """An SCD Type 2 table partitioned into open and closed versions, so merges never read or rewrite closed ones."""

    warehouse: Warehouse
    table: Table
    dimension: Dimension

    def read(self) -> DataFrame:
        """Return all versions."""
        return self.warehouse.read(self.table)

    def current(self) -> DataFrame:
        """Return the current (open) versions."""
        return self.warehouse.read(self.table, [_OPEN])

    def merged_days(self) -> list[date]:
        """Return the merged snapshot dates in order, repeating any date that was merged more than once."""
        return [
            date.fromisoformat(day)
            for day in self.warehouse.notes(self.table).get("merged_days", [])
        ]

    def merged_through(self) -> date | None:
        """Return the latest merged snapshot date, or None if nothing has been merged."""
        return max(self.merged_days(), default=None)

    def numbered(self) -> DataFrame:
        """Return all versions with ``version_no``, which numbers each entity's versions chronologically.

        Ties on the start date are broken by the revision used to generate the surrogate key.
        """
        merged_dates = self.merged_days()
        dimension = self.dimension
        surrogate_key = col(dimension.surrogate_key)
        max_revisions = max(Counter(merged_dates).values(), default=1)
        revision_keys = array(
            *(
                dimension.new_surrogate(col(START_DATE), revision)
                for revision in range(max_revisions)
            )
        )
        is_incremental = surrogate_key != dimension.new_surrogate(
            lit(min(merged_dates, default=None))
        )
        window = Window.partitionBy(dimension.key).orderBy(
            is_incremental, START_DATE, array_position(revision_keys, surrogate_key)
        )
        return self.read().withColumn("version_no", row_number().over(window))

    def backfill(self, source_df: DataFrame) -> None:
        """Run the initial load from the earliest snapshot in ``source_df``, replacing all stored history."""
        initial_counts = dict(islice(self._line_counts(source_df).items(), 1))
        snapshot_date = min(map(date.fromisoformat, initial_counts), default=None)
        versions = build_initial_versions(
            get_snapshot(source_df, self.dimension, snapshot_date),
            self.dimension,
            snapshot_date,
        )
        self.warehouse.replace(
            self.table,
            versions,
            _part(),
            merged_days=list(initial_counts),
            line_counts=initial_counts,
        )

    def rebuild(self, source_df: DataFrame) -> None:
        """Rebuild history from all snapshots at once. Equivalent to a backfill followed by every merge."""
        counts = self._line_counts(source_df)
        versions = rebuild_history(
            source_df, self.dimension, list(map(date.fromisoformat, counts))
        )
        self.warehouse.replace(
            self.table, versions, _part(), merged_days=list(counts), line_counts=counts
        )

    def replace(
        self, versions: DataFrame, snapshot_dates: Sequence[date], source_df: DataFrame
    ) -> None:
        """Overwrite history with ``versions``, marking ``snapshot_dates`` and all of ``source_df`` as merged."""
        notes = {
            "merged_days": [day.isoformat() for day in snapshot_dates],
            "line_counts": self._line_counts(source_df),
        }
        self.warehouse.replace(self.table, versions, _part(), **notes)

    def merge(self, snapshot: DataFrame, snapshot_date: date, **notes: object) -> None:
        """Merge one snapshot atomically. Repeating the merge leaves the rows unchanged.

        Metrics observed during the write verify that each entity has at most one open version.
        """
        merged_dates = self.merged_days()
        self._check_in_order(snapshot_date, merged_dates)
        versions = merge_snapshot(
            self.current(),
            snapshot,
            self.dimension,
            snapshot_date,
            revision=merged_dates.count(snapshot_date),
        )
        observation = Observation()
        key = self.dimension.key
        with_open_counts = versions.withColumn(
            "_open", count_if(IS_CURRENT).over(Window.partitionBy(key))
        )
        metrics = [
            F.max(struct("_open", key)).alias("most"),
            count_if(~col(IS_CURRENT)).alias("closed"),
        ]
        staged = self.warehouse.draft(
            self.table,
            with_open_counts.observe(observation, *metrics).drop("_open"),
            _part(),
        )
        max_open_count, key_value = observation.get["most"] or (0, None)
        if max_open_count > 1:
            raise HistoryError(
                f"{key} {key_value!r} would have {max_open_count} current versions"
            )
        self.warehouse.append(
            staged,
            [_OPEN],
            merged_days=[day.isoformat() for day in (*merged_dates, snapshot_date)],
            **notes,
        )
        log.info(
            "%s: the snapshot of %s closed %d versions",
            self.table.name,
            snapshot_date,
            observation.get["closed"],
        )

    def merge_new_snapshots(self, source_df: DataFrame) -> list[date]:
        """Merge snapshots that are new or have gained rows, oldest first, and return their dates.

        A snapshot that was merged while its files were still arriving is therefore merged again.
        Late-arriving rows dated before the last merged snapshot would change closed versions. That
        requires a restatement, so ``HistoryError`` is raised and nothing is merged.
        """
        counts = self.warehouse.notes(self.table).get("line_counts", {})
        merged_dates = self.merged_days()
        pending_counts = {
            day: count
            for day, count in self._line_counts(source_df).items()
            if count > counts.get(day, 0)
        }
        pending_dates = list(map(date.fromisoformat, pending_counts))
        for day, count in zip(pending_dates, pending_counts.values()):
            counts[day.isoformat()] = count
            if merged_dates == [day]:
                self.backfill(source_df)
            else:
                self.merge(
                    get_snapshot(source_df, self.dimension, day),
                    day,
                    line_counts=counts,
                )
        if not pending_dates:
            self.warehouse.ensure(self.table, self.read().schema)
        return pending_dates

    def replay_deliveries(self, source_df: DataFrame, corrections: DataFrame) -> None:
        """Rebuild history by merging each day's snapshot, then its ``corrections`` in ``delivery_no`` order.

        A version superseded by a correction on its start date is kept with a zero-length validity period.
        """
        date_col = col(self.dimension.snapshot_date)
        delivery_col = col(DELIVERY_NO)
        combined_df = source_df.unionByName(corrections, allowMissingColumns=True)
        deliveries = (
            combined_df.select(date_col, delivery_col)
            .distinct()
            .orderBy(date_col, delivery_col)
            .collect()
        )
        snapshots = [
            combined_df.filter((date_col == day) & delivery_col.eqNullSafe(delivery_no))
            for day, delivery_no in deliveries
        ]
        self.backfill(snapshots[0] if snapshots else source_df)
        for (day, _), delivery_df in zip(deliveries[1:], snapshots[1:]):
            self.merge(get_snapshot(delivery_df, self.dimension, day), day)

    def _line_counts(self, source_df: DataFrame) -> dict[str, int]:
        """Return row counts by snapshot date, in date order. Only one row per date is collected to the driver."""
        daily_counts = (
            source_df.groupBy(self.dimension.snapshot_date).count().dropna().collect()
        )
        return {day.isoformat(): count for day, count in sorted(daily_counts)}

    def _check_in_order(self, snapshot_date: date, merged_dates: list[date]) -> None:
        if not merged_dates:
            raise HistoryError(
                f"{self.table.name} needs its initial load before changes can be merged"
            )
        if snapshot_date < merged_dates[-1]:
            raise HistoryError(
                f"lines of {snapshot_date} are older than the merged snapshot of {merged_dates[-1]}; restate history"
            )


def _part() -> Column:
    return when(col(IS_CURRENT), _OPEN).otherwise(_CLOSED)

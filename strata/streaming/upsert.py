"""Merge-on-read upserts that keep the latest row per key from a change stream without rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strata.functions.columns import quoted
from strata.operators.joins import null_safe_join
from strata.operators.ranking import get_latest_per_key
from strata.plans.reuse import cached
from strata.storage.catalog import Table
from strata.storage.warehouse import Warehouse
from strata.streaming.sinks import for_each_available_batch


@dataclass(frozen=True)
class MergeOnReadTable:
    """A view with one row per key that merges a large base table with a small change table.

    A change replaces a row only if it is greater by ``newest_by``, so arrival order does not matter.
    A merge rewrites only the change table. Schedule compaction with ``fold`` to keep it small.
    """

    warehouse: Warehouse
    table: Table
    keys: Sequence[str]
    newest_by: Sequence[str]

    @property
    def base(self) -> Table:
        return Table(
            f"{self.table.name}_base",
            f"The rows of {self.table.name} as of its last fold",
        )

    @property
    def changed(self) -> Table:
        return Table(
            f"{self.table.name}_changed",
            f"The rows of {self.table.name} that take the place of base rows",
        )

    def read(self) -> DataFrame:
        changed_df = self.warehouse.read(self.changed)
        return self._base_rows(changed_df, "left_anti").unionByName(changed_df)

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes`` atomically. The merge is idempotent."""
        if not self.warehouse.exists(self.changed):
            self.warehouse.replace(self.base, self._newest(changes))
            self._ensure(changes.schema)
            return
        with cached(changes):
            existing_df = self.warehouse.read(self.changed).unionByName(
                self._base_rows(changes, "left_semi")
            )
            self.warehouse.replace(
                self.changed, self._newest(existing_df.unionByName(changes))
            )

    def merge_available(self, changes: DataFrame) -> DataFrame:
        """Upsert a stream's new rows, stop the query, and return the table."""
        for_each_available_batch(
            self.warehouse,
            self.table.name,
            changes,
            lambda batch_df, _: self.merge(batch_df),
        )
        self._ensure(changes.schema)
        return self.read()

    def fold(self) -> None:
        """Compact the change table into the base. Readers see the same rows before, between and after the two writes."""
        base_df = self.warehouse.replace(self.base, self.read())
        self.warehouse.replace(self.changed, base_df.limit(0))

    def _base_rows(self, other_df: DataFrame, how: str) -> DataFrame:
        return null_safe_join(
            self.warehouse.read(self.base),
            other_df.select(*self.keys).distinct(),
            self.keys,
            how,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.newest_by)

    def _ensure(self, schema: StructType) -> None:
        for backing_table in (self.base, self.changed):
            self.warehouse.ensure(backing_table, schema)
        base, changed = map(self.warehouse.qualified_name, (self.base, self.changed))
        join_condition = " AND ".join(
            f"old.{key} <=> new.{key}" for key in map(quoted, self.keys)
        )
        view_sql = f"SELECT * FROM {base} old ANTI JOIN {changed} new ON {join_condition} UNION ALL SELECT * FROM {changed}"
        self.warehouse.namespace.show_query(self.table, schema.names, view_sql)

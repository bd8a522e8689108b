"""A namespace of Parquet tables with atomic commits, so readers never see a partial write.

Spark's built-in overwrite deletes a table before writing the new rows, and fails when the table
is also an input. Writes are therefore staged in a new folder, then committed through a small
manifest file and a catalog update. A job that stops before the commit leaves the table unchanged.
Table files are never deleted, and each table supports only one writer at a time.
"""

from __future__ import annotations

import atexit
import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from strata.functions.columns import quoted
from strata.plans.concurrency import map_concurrently
from strata.session import new_work_folder
from strata.storage.catalog import (
    BATCH_COLUMN,
    Namespace,
    Table,
    cast_columns,
    build_batch_predicate,
)
from strata.storage.files import HadoopFileSystem

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "_part"
_APPEND_FOLDER = "rows"
_BATCHES_FOLDER = "batches"


class Warehouse:
    """Manages the tables under ``root``, registered in the catalog as ``namespace.table``.

    Writes accept ``notes``: small metadata values, such as the last batch applied, that are
    committed atomically with the rows. A restarted job reads them to determine where to resume.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str, comment: str = ""
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.root
        self.namespace = Namespace(spark, namespace)
        self.namespace.create(self.root, comment)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in shared storage. Its files and database are removed on application exit."""
        root = new_work_folder(spark, label)
        name = root.rpartition("/")[2]

        @atexit.register
        def drop_database() -> None:
            if active_session := SparkSession.getActiveSession():
                active_session.sql(f"DROP DATABASE IF EXISTS {quoted(name)} CASCADE")

        return cls(spark, root, name, f"Tables of one {label} run")

    def qualified_name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.namespace.name}.{table.name}"

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/_checkpoints/{name}"

    def exists(self, table: Table) -> bool:
        return self._files.exists(self._pointer(table, 1))

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the table's commit metadata, with the latest value for each key."""
        return self._version(table).notes

    def schema(self, table: Table) -> StructType:
        """Return the table's schema, which is empty before the first write."""
        return self._version(table).schema

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest version of the table, optionally limited to the given partitions."""
        version = self._version(table)
        if not version.number:
            raise LookupError(
                f"table {self.qualified_name(table)} has not been written yet"
            )
        if version.batches:
            return self._read_batches(table, version).selectExpr(
                *cast_columns(version.schema)
            )
        folders = [
            folder
            for folder in version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        return self._read_folders(table, version.schema, folders)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a batch-partitioned table with its physical schema, without casting."""
        return self._read_batches(table, self._version(table))

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partition_expr: Column | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite the table's data and schema, and read it back. ``rows`` may be derived from the same table."""
        staged = self.draft(table, rows, partition_expr)
        self.publish(staged, **notes)
        return self.read_draft(staged)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return them in input order."""
        return map_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def draft(
        self, table: Table, rows: DataFrame, partition_expr: Column | None = None
    ) -> StagedWrite:
        """Stage rows without exposing them to readers, so they can be validated before the commit.

        If given, ``partition_expr`` must be a non-null, low-cardinality number, date or single word.
        Rows are partitioned by it, and individual partitions can later be read or replaced.
        """
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        path = self._path(table, folder)
        if partition_expr is None:
            rows.write.parquet(path)
            return StagedWrite(table, rows.schema, [folder])
        rows.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        return StagedWrite(table, rows.schema, self._parts_in(table, folder))

    def draft_batch(
        self,
        table: Table,
        rows: DataFrame,
        type_overrides: Mapping[str, DataType] | None = None,
    ) -> StagedWrite:
        """Stage a numbered batch partition, for frequent appends. A table cannot mix batches with other writes.

        Columns in ``type_overrides`` are cast to the given types on read, including in earlier batches.
        """
        folder = f"{_BATCHES_FOLDER}/{BATCH_COLUMN}={self._version(table).number + 1}"
        self._files.set_aside(self._path(table, folder))
        rows.write.parquet(self._path(table, folder))
        schema = StructType(
            [
                StructField(c.name, (type_overrides or {}).get(c.name, c.dataType))
                for c in rows.schema
            ]
        )
        return StagedWrite(table, schema, [folder], stored=rows.schema)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._read_folders(staged.table, staged.schema, staged.folders)

    def publish(self, staged: StagedWrite, **notes: Any) -> None:
        """Commit a staged write as a full overwrite of its table."""
        current = self._version(staged.table)
        self._save(staged, current, notes, [], current.number + 1)

    def append(
        self, staged: StagedWrite, replacing: Collection[str] = (), **notes: Any
    ) -> None:
        """Commit a staged write as an append, overwriting the partitions listed in ``replacing``."""
        current = self._version(staged.table)
        if (current.batches and staged.stored is None) or (
            current.folders and staged.stored is not None
        ):
            raise ValueError(
                f"{staged.table.name} cannot hold both batches and other drafts"
            )
        retained_folders = [
            folder
            for folder in current.folders
            if _parse_partition_value(folder) not in replacing
        ]
        self._save(
            staged,
            current,
            notes,
            retained_folders,
            current.batches.start or current.number + 1,
        )

    def ensure(self, table: Table, schema: StructType) -> DataFrame:
        """Create an empty table if it is missing, otherwise refresh its catalog entry. Return its rows."""
        self._ensure(StagedWrite(table, schema, []))
        return self.read(table)

    def growing_folder(self, table: Table, schema: StructType) -> str:
        """Like ``ensure``, for a table that a writer appends files to directly. Return the output folder."""
        folder = self._path(table, _APPEND_FOLDER)
        self._files.make_folder(folder)
        self._ensure(StagedWrite(table, schema, [_APPEND_FOLDER]))
        return folder

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders across all tables, for storage retention policies."""
        tables = [Table(name, "") for name in self._files.names_in(self.root)]
        return [
            self._path(table, folder)
            for table in tables
            for folder in self._unused(table)
        ]

    def _unused(self, table: Table) -> list[str]:
        write_folders = [
            name
            for name in self._files.names_in(self._path(table))
            if name.startswith("rows-")
        ]
        data_folders = {
            folder
            for parent in write_folders
            for folder in self._parts_in(table, parent) or [parent]
        }
        batch_folders = {
            f"{_BATCHES_FOLDER}/{name}"
            for name in self._files.names_in(self._path(table, _BATCHES_FOLDER))
        }
        version = self._version(table)
        return sorted(
            (data_folders | batch_folders)
            - {
                *version.folders,
                *(f"{_BATCHES_FOLDER}/{BATCH_COLUMN}={n}" for n in version.batches),
            }
        )

    def _parts_in(self, table: Table, folder: str) -> list[str]:
        names = self._files.names_in(self._path(table, folder))
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _read_folders(
        self, table: Table, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(self._path(table, folder) for folder in folders))

    def _read_batches(self, table: Table, version: _TableVersion) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*version.stored]).add(BATCH_COLUMN, "integer")
        )
        return (
            reader.parquet(self._path(table, _BATCHES_FOLDER))
            .filter(build_batch_predicate(version.batches))
            .drop(BATCH_COLUMN)
        )

    def _ensure(self, empty_write: StagedWrite) -> None:
        if self.exists(empty_write.table):
            self._show(empty_write.table, self._version(empty_write.table))
        else:
            self.publish(empty_write)

    def _save(
        self,
        staged: StagedWrite,
        current: _TableVersion,
        notes: dict[str, Any],
        retained_folders: list[str],
        first_batch: int,
    ) -> None:
        manifest = {
            "schema": staged.schema.toNullable().jsonValue(),
            "notes": current.notes | notes,
        }
        if staged.stored is None:
            manifest |= {"folders": [*retained_folders, *staged.folders]}
        else:
            manifest |= {
                "first_batch": first_batch,
                "stored": staged.stored.toNullable().jsonValue(),
            }
        self._files.create_text(
            self._pointer(staged.table, current.number + 1), json.dumps(manifest)
        )
        self._show(staged.table, _TableVersion.from_json(current.number + 1, manifest))
        log.info(
            "%s: published version %d",
            self.qualified_name(staged.table),
            current.number + 1,
        )

    def _show(self, table: Table, version: _TableVersion) -> None:
        if version.batches:
            root = self._path(table, _BATCHES_FOLDER)
            self.namespace.show_batches(
                table, version.schema, version.stored, root, version.batches
            )
        elif version.folders == [_APPEND_FOLDER]:
            self.namespace.show_folder(
                table, version.schema, self._path(table, _APPEND_FOLDER)
            )
        else:
            self.namespace.show_version(
                table, version.schema, self._path(table), version.folders
            )

    def _version(self, table: Table) -> _TableVersion:
        """Return the latest version. Version numbers are contiguous, so exponential search avoids a file listing."""
        number, step = 0, 1
        while step:
            if self._files.exists(self._pointer(table, number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return _TableVersion()
        manifest = json.loads(self._files.read_text(self._pointer(table, number)))
        return _TableVersion.from_json(number, manifest)

    def _pointer(self, table: Table, number: int) -> str:
        return self._path(table, f"_version-{number:08d}.json")

    def _path(self, table: Table, *segments: str) -> str:
        return "/".join([self.root, table.name, *segments])


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to its table."""

    table: Table
    schema: StructType
    folders: list[str]
    stored: StructType | None = None


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    batches: range = range(0)
    stored: StructType | None = None

    @classmethod
    def from_json(cls, number: int, manifest: dict[str, Any]) -> _TableVersion:
        schema = StructType.fromJson(manifest["schema"])
        notes = manifest["notes"]
        if "folders" in manifest:
            return cls(number, schema, manifest["folders"], notes)
        batches = range(manifest["first_batch"], number + 1)
        return cls(
            number, schema, [], notes, batches, StructType.fromJson(manifest["stored"])
        )


def store_result(table: Table, rows: DataFrame) -> DataFrame:
    """Materialize an ad hoc query result as ``table`` in a scratch warehouse and read it back."""
    return Warehouse.scratch(rows.sparkSession, table.name).replace(table, rows)


def get_partition_values(rows: DataFrame, partition_expr: Column) -> set[str]:
    """Return the distinct partition values in ``rows`` as strings."""
    return {
        value
        for (value,) in rows.select(partition_expr.cast("string")).distinct().collect()
    }


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]

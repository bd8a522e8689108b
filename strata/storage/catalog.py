"""Catalog registration that exposes tables to SQL users under stable names, with their comments."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from strata.functions.columns import quoted

# A Hive metastore cannot filter on a partition column whose name starts with an underscore.
_FOLDER_COLUMN = "strata_folder"
BATCH_COLUMN = "strata_batch"


@dataclass(frozen=True)
class Table:
    """The name and documentation of a stored table."""

    name: str
    comment: str
    column_comments: Mapping[str, str] = field(default_factory=dict, compare=False)


@dataclass(frozen=True)
class Namespace:
    """A database in the session catalog. Its tables are external, so dropping one does not delete its files."""

    spark: SparkSession
    name: str

    def create(self, location: str, comment: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}"
        )

    def show_folder(self, table: Table, schema: StructType, folder: str) -> None:
        """Register a Parquet folder as an external table, or update the location if the table exists."""
        name = self._qualified(table.name)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder)}")
            return
        columns = ", ".join(
            _column_ddl(column) + _comment_clause(table, column.name)
            for column in schema
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"COMMENT {_quote_literal(table.comment)} LOCATION {_quote_literal(folder)}"
        )

    def show_version(
        self, table: Table, schema: StructType, root: str, folders: Sequence[str]
    ) -> None:
        """Register the table as a view with ``schema`` over exactly these folders under ``root``.

        The folders become partitions of a backing table, which the view filters. The view is
        replaced in a single statement, so data and schema change together and the name always
        resolves.
        """
        backing_table = self._files_table(table, schema, root)
        self._create_partitioned(
            backing_table, schema, f"{_FOLDER_COLUMN} string", root
        )
        locations = {
            _quote_literal(_fingerprint(folder)): f"{root}/{folder}"
            for folder in folders
        }
        self._add_partitions(backing_table, _FOLDER_COLUMN, locations)
        predicate = (
            f"{_FOLDER_COLUMN} IN ({', '.join(locations)})" if locations else "false"
        )
        columns = ", ".join(map(quoted, schema.names))
        self.show_query(
            table,
            schema.names,
            f"SELECT {columns} FROM {backing_table} WHERE {predicate}",
        )

    def show_batches(
        self,
        table: Table,
        schema: StructType,
        physical_schema: StructType,
        root: str,
        batches: range,
    ) -> None:
        """Register the table as a view over ``batches``, casting from ``physical_schema`` to ``schema``.

        If the backing table exists, only the last two partitions are added, so the cost does not grow
        with the table. The previous batch is included in case a job stopped before registering it.
        """
        backing_table = self._files_table(table, physical_schema, root)
        unregistered = (
            batches[-2:] if self.spark.catalog.tableExists(backing_table) else batches
        )
        self._create_partitioned(
            backing_table, physical_schema, f"{BATCH_COLUMN} int", root
        )
        self._add_partitions(
            backing_table,
            BATCH_COLUMN,
            {str(batch): f"{root}/{BATCH_COLUMN}={batch}" for batch in unregistered},
        )
        columns = ", ".join(cast_columns(schema))
        self.show_query(
            table,
            schema.names,
            f"SELECT {columns} FROM {backing_table} WHERE {build_batch_predicate(batches)}",
        )

    def show_query(self, table: Table, columns: Sequence[str], query: str) -> None:
        """Create or replace a view of ``query`` under the table's name."""
        column_list = ", ".join(
            quoted(name) + _comment_clause(table, name) for name in columns
        )
        name = self._qualified(table.name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({column_list}) COMMENT {_quote_literal(table.comment)} AS {query}"
        )

    def _files_table(self, table: Table, schema: StructType, root: str) -> str:
        return self._qualified(
            f"{table.name}__{_fingerprint(root + schema.simpleString())}"
        )

    def _create_partitioned(
        self, name: str, schema: StructType, partition_ddl: str, root: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_column_ddl, schema))}) USING parquet "
            f"PARTITIONED BY ({partition_ddl}) COMMENT 'All versions; query the view instead' LOCATION {_quote_literal(root)}"
        )

    def _add_partitions(
        self, name: str, column: str, locations: Mapping[str, str]
    ) -> None:
        if locations:
            partitions = (
                f"PARTITION ({column} = {key}) LOCATION {_quote_literal(path)}"
                for key, path in locations.items()
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"


def cast_columns(schema: StructType) -> list[str]:
    """Return SQL expressions that cast each column to its type in ``schema``."""
    return [
        f"CAST({quoted(c.name)} AS {c.dataType.simpleString()}) AS {quoted(c.name)}"
        for c in schema
    ]


def build_batch_predicate(batches: range) -> str:
    """Return a SQL predicate that matches rows in the given batch range."""
    return f"{BATCH_COLUMN} >= {batches.start} AND {BATCH_COLUMN} < {batches.stop}"


def _column_ddl(column: StructField) -> str:
    return f"{quoted(column.name)} {column.dataType.simpleString()}"


def _comment_clause(table: Table, column: str) -> str:
    return (
        f" COMMENT {_quote_literal(table.column_comments[column])}"
        if column in table.column_comments
        else ""
    )


def _fingerprint(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

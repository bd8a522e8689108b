"""Incremental ingestion of landing files into append-only bronze tables. Each file is read once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import astuple, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform_values
from pyspark.sql.types import StructType

from strata.functions.json_text import value_text
from strata.plans.concurrency import map_concurrently
from strata.plans.reuse import cached
from strata.sources import json_lines
from strata.sources.csv import CsvFeed
from strata.sources.json_lines import Field
from strata.sources.landing import INGESTED_AT, SOURCE_FILE, extract_partition_value
from strata.storage.catalog import BATCH_COLUMN, Table
from strata.storage.warehouse import Warehouse
from strata.streaming.sinks import (
    append_available,
    for_each_available_batch,
    is_batch_applied,
)

log = logging.getLogger(__name__)

SOURCE_OBJECT = "_source_object"

# Metadata columns added to the source fields during ingestion.
LOAD_COLUMNS = (json_lines.UNPARSED, SOURCE_FILE, INGESTED_AT, SOURCE_OBJECT)


def get_source_schema(warehouse: Warehouse, table: Table) -> StructType:
    """Return the schema of a bronze table without the ingestion metadata columns."""
    return StructType(
        [
            column
            for column in warehouse.schema(table)
            if column.name not in LOAD_COLUMNS
        ]
    )


def ingest_csv(
    warehouse: Warehouse, table: Table, feed: CsvFeed, landing_dir: str
) -> DataFrame:
    """Append the feed's new files, with source file and ingestion time, and return the table.

    If the feed declares no columns, its schema is read from a header on the first run and then reused.
    """
    stored_schema = None if feed.columns else get_source_schema(warehouse, table)
    schema = stored_schema or feed.schema(warehouse.spark, landing_dir)
    return append_available(
        warehouse, table, feed.stream(warehouse.spark, landing_dir, schema)
    )


def ingest_csv_feeds(
    warehouse: Warehouse,
    feeds: Mapping[Table, CsvFeed],
    landing_dir: str,
    splittable: Collection[str] = (),
) -> dict[Table, DataFrame]:
    """Ingest several feeds concurrently, each into its own table, and return the tables.

    ``splittable`` lists the folders of feeds with no multiline fields. Their large files can be split
    across tasks; otherwise a single task has to read the whole file.
    """

    def ingest_feed(table: Table) -> DataFrame:
        feed = (
            replace(feeds[table], multi_line=False)
            if feeds[table].folder in splittable
            else feeds[table]
        )
        return ingest_csv(warehouse, table, feed, landing_dir)

    return dict(zip(feeds, map_concurrently(warehouse.spark, ingest_feed, feeds)))


def ingest_json_objects(
    warehouse: Warehouse,
    checkpoint_name: str,
    landing_dir: str,
    get_table: Callable[[str], Table],
) -> list[str]:
    """Append new JSON Lines files to the table of the source object named by their ``object=`` folder.

    Values are stored as raw text. Their types are inferred from every line, saved in the table
    metadata and applied on read, so a type can widen without rewriting rows or losing precision.
    A new field becomes a new column, which is null in existing rows. Files outside an object's
    folder are ignored. Returns the objects that had new lines.
    """
    ingested_objects = set()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        def ingest_object(folder: str) -> None:
            # The name is percent-encoded twice: once for the folder and once for the file URI.
            source_object = unquote(unquote(folder))
            lines = batch_df.filter(col("folder") == folder).withColumn(
                SOURCE_OBJECT, lit(source_object)
            )
            _append_json(
                warehouse,
                get_table(source_object),
                lines,
                fields_by_folder[folder],
                batch_id,
            )
            ingested_objects.add(source_object)

        with cached(batch_df):
            fields_by_folder = json_lines.infer_fields(batch_df, "folder")
            map_concurrently(warehouse.spark, ingest_object, fields_by_folder)

    folder = extract_partition_value(SOURCE_FILE, json_lines.OBJECT_FOLDER)
    stream_df = json_lines.stream_lines(warehouse.spark, landing_dir).withColumn(
        "folder", folder
    )
    for_each_available_batch(
        warehouse, checkpoint_name, stream_df.dropna(subset="folder"), ingest_batch
    )
    return sorted(ingested_objects)


def get_json_fields(warehouse: Warehouse, table: Table) -> list[Field]:
    """Return an object's fields as inferred from the lines ingested so far."""
    return [
        Field(*field_spec) for field_spec in warehouse.notes(table).get("fields", [])
    ]


def _append_json(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    batch_fields: list[Field],
    batch_id: int,
) -> None:
    if is_batch_applied(warehouse, table, batch_id):
        return
    fields = json_lines.widen_fields(
        get_json_fields(warehouse, table),
        batch_fields,
        reserved=[*LOAD_COLUMNS, BATCH_COLUMN],
    )
    lines = lines.withColumn(
        "texts", transform_values("fields", lambda _, value: value_text(value))
    )
    bronze_df = lines.select(
        *(col("texts")[field.name].alias(field.column) for field in fields),
        *LOAD_COLUMNS,
    )
    draft = warehouse.draft_batch(
        table, bronze_df, {field.column: field.data_type() for field in fields}
    )
    warehouse.append(draft, batch_id=batch_id, fields=list(map(astuple, fields)))
    log.info(
        "%s: loaded batch %d and now has %d fields", table.name, batch_id, len(fields)
    )

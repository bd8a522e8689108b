"""Read, stream, validate and write CSV files with a header row."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from strata.functions.columns import computed_once, named
from strata.functions.dates import iso_date
from strata.sources.landing import FILE_STREAM_OPTIONS, is_data_line, add_lineage
from strata.storage.files import HadoopFileSystem

# RFC 4180: quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**DIALECT, "header": "true", "emptyValue": ""}


@dataclass(frozen=True)
class CsvFeed:
    """A set of CSV files under a landing directory that share a schema.

    ``columns`` is a DDL schema applied by position, ignoring the header. If omitted, column
    names come from the header and all values are read as strings. ``file_pattern`` supports the
    ``*`` wildcard. ``multi_line`` allows line breaks in quoted fields; disable it for feeds
    without them so Spark can split large files.
    """

    folder: str
    columns: str | None = None
    file_pattern: str = "*.csv"
    multi_line: bool = True

    def path(self, landing_dir: str) -> str:
        return f"{landing_dir}/{self.folder}"

    def names(self) -> list[str]:
        """Return the declared column names."""
        return StructType.fromDDL(self.columns).names

    def schema(self, spark: SparkSession, landing_dir: str) -> StructType:
        """Return the declared schema, falling back to the header of one of the files."""
        if self.columns:
            return StructType.fromDDL(self.columns)
        return spark.read.options(**self._options()).csv(self.path(landing_dir)).schema

    def read(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Read all files in the feed as a batch."""
        schema = self.schema(spark, landing_dir)
        df = (
            spark.read.schema(_dates_as_strings(schema))
            .options(**self._options())
            .csv(self.path(landing_dir))
        )
        return _parse_dates(df, schema)

    def stream(
        self, spark: SparkSession, landing_dir: str, schema: StructType
    ) -> DataFrame:
        """Stream files as they arrive, adding source file and ingest time columns."""
        reader = spark.readStream.schema(_dates_as_strings(schema)).options(
            **self._options(), **FILE_STREAM_OPTIONS
        )
        return _parse_dates(add_lineage(reader.csv(self.path(landing_dir))), schema)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse raw lines (``file_name``, ``line_no``, ``line_text``), ignoring files outside this feed."""
        return _parse_dates(
            self._split(lines).select("fields.*"), StructType.fromDDL(self.columns)
        )

    def malformed(self, lines: DataFrame, id_column: str) -> DataFrame:
        """Return the feed's malformed lines, with the first failed check as ``reason``."""
        schema = StructType.fromDDL(self.columns)
        fields = col("fields")
        delimiter_count = regexp_count(
            regexp_replace("line_text", '"[^"]*"', ""), lit(",")
        )
        bad_dates = [
            fields[name].isNotNull() & iso_date(fields[name]).isNull()
            for name in _get_date_columns(schema)
        ]
        reason = (
            when(btrim("line_text", lit(",")) == "", "all_empty")
            .when(delimiter_count + 1 != len(schema), "field_count")
            .when(fields[id_column].isNull(), "missing_id")
            .when(reduce(or_, bad_dates, lit(False)), "bad_date")
        )
        checked_lines = self._split(lines).select(
            "file_name", "line_no", "line_text", reason.alias("reason")
        )
        return checked_lines.filter(col("reason").isNotNull())

    def _split(self, lines: DataFrame) -> DataFrame:
        """Filter to the feed's data lines and parse each into a ``fields`` struct."""
        like_pattern = re.sub(r"[%_\\]", r"\\\g<0>", self.file_pattern).replace(
            "*", "%"
        )
        feed_lines = lines.filter(col("file_name").like(like_pattern) & is_data_line())
        schema_ddl = _dates_as_strings(StructType.fromDDL(self.columns)).toDDL()
        return feed_lines.withColumn(
            "fields", computed_once(from_csv("line_text", schema_ddl, DIALECT))
        )

    def _options(self) -> dict[str, object]:
        return {
            **DIALECT,
            "header": True,
            "multiLine": self.multi_line,
            "recursiveFileLookup": True,
            "pathGlobFilter": self.file_pattern,
            # When the schema comes from the header, fail on any file with a mismatched header.
            "enforceSchema": self.columns is not None,
        }


def overwrite_csv(df: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with ``df`` as CSV with headers. Nulls and empty strings become empty fields.

    Files are fully written to a staging directory before being moved into place. Any previous export
    is archived under a sibling ``_replaced`` directory rather than deleted.
    """
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    staging_dir = f"{fs.root.rpartition('/')[0]}/_drafts/{uuid.uuid4().hex}"
    df.write.options(**WRITE_OPTIONS).csv(staging_dir)
    fs.set_aside(fs.root)
    fs.move(staging_dir, fs.root)


def _get_date_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == DateType()]


def _dates_as_strings(schema: StructType) -> StructType:
    """Change date fields to strings for strict parsing later, since Spark's CSV reader parses dates leniently."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.dataType == DateType()
                else field
            )
            for field in schema
        ]
    )


def _parse_dates(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns(
        {name: iso_date(named(name)) for name in _get_date_columns(schema)}
    )

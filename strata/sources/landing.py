"""File inventory and row-level lineage for the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    substring_index,
    trim,
    url_decode,
    when,
)

from strata.functions.aggregates import row_count
from strata.functions.columns import ColumnOrName, as_column

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"

FILE_STREAM_OPTIONS = {
    # By default a file stream skips files that are a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Process large backlogs 1 TiB at a time to limit the work lost on failure.
    "maxBytesPerTrigger": str(2**40),
}


def add_lineage(df: DataFrame) -> DataFrame:
    """Add the source file and ingestion timestamp to a DataFrame read from files."""
    return df.withColumns(
        {SOURCE_FILE: col("_metadata.file_path"), INGESTED_AT: current_timestamp()}
    )


def file_path(uri: ColumnOrName) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def file_name(uri: ColumnOrName) -> Column:
    """Extract the percent-decoded file name from a URI."""
    return file_path(substring_index(uri, "/", -1))


def extract_partition_value(path: ColumnOrName, name: str) -> Column:
    """Return the value of the innermost ``name=value`` partition in a path, or null if there is none."""
    suffix = substring_index(path, f"/{name}=", -1)
    return when(suffix != as_column(path), substring_index(suffix, "/", 1))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the path, size and modification time of every file under ``folder`` without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(
            "path",
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
        )
    )


def compute_folder_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Return the total ``lines`` and ``bytes`` of the text files in each ``folder`` under ``root``."""
    lines = spark.read.option("recursiveFileLookup", True).text(root)
    files = (
        lines.select("_metadata.file_path", "_metadata.file_size")
        .groupBy("file_path", "file_size")
        .count()
    )
    folders = files.groupBy(
        file_path(regexp_replace("file_path", "/[^/]*$", "")).alias("folder")
    )
    return folders.agg(F.sum("count").alias("lines"), F.sum("file_size").alias("bytes"))


def count_rows_per_file(bronze_df: DataFrame) -> DataFrame:
    """Count the rows of a bronze table by source file name."""
    path_counts = bronze_df.groupBy(SOURCE_FILE).agg(row_count().alias("rows"))
    return path_counts.groupBy(file_name(SOURCE_FILE).alias("source_file")).agg(
        F.sum("rows").alias("row_count")
    )


def is_data_line() -> Column:
    """Return a predicate on (``line_no``, ``line_text``) that matches non-blank lines after the header."""
    return (col("line_no") > 1) & (trim("line_text") != "")


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Summarize each file's size, header and row counts from (``file_name``, ``line_no``, ``line_text``) rows.

    A broken export often has the right header and row count but only commas in its rows;
    ``is_empty_export`` flags those files.
    """
    files = lines.groupBy("file_name").agg(
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
        F.max(when(col("line_no") == 1, col("line_text"))).alias("header"),
        count_if(is_data_line()).alias("data_rows"),
        count_if(is_data_line() & col("line_text").rlike("[^,]")).alias(
            "non_empty_rows"
        ),
    )
    return files.select(
        "file_name",
        "size_bytes",
        "header",
        (regexp_count("header", lit(",")) + 1).alias("column_count"),
        "data_rows",
        "non_empty_rows",
        ((col("data_rows") > 0) & (col("non_empty_rows") == 0)).alias(
            "is_empty_export"
        ),
    )

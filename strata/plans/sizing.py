"""DataFrame size checks for broadcast and repartitioning decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, spark_partition_id, zeroifnull
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from strata.functions.columns import named

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_FIELD_BYTES = 8

# The uncompressed size limit for broadcasting file-backed data, and the estimate below which that check is skipped.
MAX_BROADCAST_BYTES = 64 * 2**20
_SMALL_TABLE_BYTES = 256 * 2**10

# Below the minimum, a shuffle costs more than it saves. With one row group per core, reads are already fully parallel.
_MIN_REPARTITION_BYTES = 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes or cached data, without running a job.

    Sources of unknown size, such as database tables, get a very large default estimate.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark goes by the compressed size of files, which can hide millions of rows, so these are
    also measured unpacked. Rows from elsewhere have no useful estimate and are only measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimate = estimate_size_bytes(df)
    if estimate <= threshold:
        return estimate <= _SMALL_TABLE_BYTES or fits_in_bytes(
            df, max(threshold, MAX_BROADCAST_BYTES)
        )
    if threshold < 0 or len(df._jdf.inputFiles()):
        return False
    limited_df = df.limit(threshold // _FIELD_BYTES + 1)
    return fits_in_bytes(limited_df, threshold)


def repartition_for_parallelism(
    df: DataFrame, keys: Sequence[str] = (), source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores, by near-unique ``keys`` if given, when the file scan would leave most idle.

    Each Parquet row group is read by a single task, which bottlenecks expensive per-row work such as
    parsing. For a stream, pass a batch read of its files as ``source_df``.
    """
    source_df = df if source_df is None else source_df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not _MIN_REPARTITION_BYTES
        < estimate_size_bytes(source_df)
        < cores * _ROW_GROUP_BYTES
    ):
        return df
    non_empty_partitions = source_df.select(spark_partition_id()).distinct().count()
    return df.repartition(cores, *keys) if non_empty_partitions * 2 < cores else df


def fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Scan ``df`` and return whether its in-memory size is at most ``max_bytes``."""
    fixed_bytes = lit(_FIELD_BYTES * (len(df.columns) + 1))
    variable_width_cols = [
        named(field.name)
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(col.cast("string"))) for col in variable_width_cols),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes

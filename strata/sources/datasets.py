"""Raw tables stored as Parquet at ``<data_dir>/<name>.parquet``, either a single file or a directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.plans.sizing import repartition_for_parallelism
from strata.sources.landing import FILE_STREAM_OPTIONS


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read the full table. Pass a near-unique key as ``spread_by`` to repartition before expensive per-row work."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_for_parallelism(df, spread_by) if spread_by else df


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read the table as a stream that also picks up files added later."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", spread_by)


def stream_parquet(
    spark: SparkSession, path: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Stream a Parquet file or directory, inferring the schema from the existing data."""
    static_df = spark.read.parquet(path)
    parent, sep, name = path.rstrip("/").rpartition("/")
    # Spark can only stream a single file if its path is a glob pattern.
    stream_df = (
        spark.readStream.schema(static_df.schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(f"{parent}{sep}{{{name}}}")
    )
    return (
        repartition_for_parallelism(stream_df, spread_by, static_df)
        if spread_by
        else stream_df
    )

"""Materialization and caching for DataFrames reused across actions, tolerant of executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_work_folder
from strata.storage.files import HadoopFileSystem

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back to truncate their lineage."""
    return _write_and_reload(rows, new_work_folder(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for the intermediate results of a long computation.

    The scratch tables are deleted on exit, so the final result must be materialized separately.
    Shuffle files are not needed once a table is written, so eager cleanup is enabled within the block.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with HadoopFileSystem.temporary_folder(spark, label) as folder:
            yield lambda rows: _write_and_reload(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

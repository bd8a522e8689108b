"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from strata.functions.aggregates import row_count
from strata.llm.documents import doc_key, filter_by_doc_keys, utf8
from strata.operators.joins import lookup_join
from strata.plans.reuse import materialize, scratch_tables
from strata.plans.sizing import get_shuffle_partitions
from strata.session import new_work_folder
from strata.storage.files import HadoopFileSystem


class DigestIndex:
    """An index of the SHA-256 digests of all texts seen so far, stored at ``path``, bucketed and sorted by digest.

    New data is joined against the existing buckets, so the index is never shuffled or rewritten.
    A new index has ``buckets`` buckets, defaulting to the session's shuffle partition count, and only
    ``compacted`` can change that number. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        fs = HadoopFileSystem(spark, path)
        self._spark, self._folder = spark, fs.root
        bucket_count_path = f"{self._folder}/_buckets"
        if not fs.exists(bucket_count_path):
            fs.create_text(
                bucket_count_path, str(buckets or get_shuffle_partitions(spark))
            )
        self.buckets = int(fs.read_text(bucket_count_path))

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an index in the shared work directory, for a corpus that arrives as a single batch."""
        return cls(spark, new_work_folder(spark, "digests"))

    def add(self, docs_df: DataFrame, batch_id: str) -> DataFrame:
        """Add a batch's new digests to the index and mark each row as kept or duplicate.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the batch with this text), ``kept``,
        ``digest`` and the key ``doc``. Each text is kept in the first batch that contains it, in the row with
        the largest id. Null ids rank lowest, and exactly one of several identical rows is kept. Null text is
        treated as empty. Re-adding a batch with the same ``batch_id``, e.g. after a failure, is idempotent.
        Texts of any length are hashed in full, other columns are ignored, and an empty batch adds nothing.
        """
        with scratch_tables(
            self._spark, "copies"
        ) as write_scratch, self.as_table() as table:
            digest = unhex(sha2(utf8(), 256)).alias("digest")
            digests_df = write_scratch(
                docs_df.select(
                    doc_key(), digest, monotonically_increasing_id().alias("row_no")
                )
            )
            row_key = struct("doc", "row_no")
            groups_df = write_scratch(
                digests_df.groupBy("digest").agg(
                    F.max(row_key).alias("best"), row_count().alias("group_size")
                )
            )

            new_digests_df = self.merge(groups_df, table, "left_anti")
            new_digests_df.select(
                "digest", "best.doc.doc_id", lit(batch_id)
            ).write.insertInto(table)

            matched_df = write_scratch(self.merge(groups_df, table, "inner"))
            joined_df = lookup_join(
                digests_df, matched_df, ["digest"], "inner", spread_by=["row_no"]
            )
            is_index_entry = (col("delivery") == batch_id) & col(
                "doc.doc_id"
            ).eqNullSafe(col("keep_id"))
            is_kept = (is_index_entry & (row_key == col("best"))).alias("kept")
            return materialize(
                joined_df.select(
                    "doc.doc_id", "keep_id", "group_size", is_kept, "digest", "doc"
                ),
                "copies",
            )

    def drop_copies(self, docs_df: DataFrame, batch_id: str) -> DataFrame:
        """Deduplicate a batch with ``add`` and return the kept rows with all their columns."""
        return filter_by_doc_keys(docs_df, self.add(docs_df, batch_id).filter("kept"))

    def compacted(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Compact the entries into a new index at ``path``, with one sorted file for each of its ``buckets``.

        Every batch adds a file to each bucket, and each bucket is read by a single task, so a growing index
        needs periodic compaction. This index is not modified, and a failed call is safe to retry.
        """
        new_index = DigestIndex(self._spark, path, buckets or self.buckets)
        with self.as_table() as source_table, new_index.as_table() as target_table:
            new_index.merge(
                self._spark.table(source_table), target_table, "left_anti"
            ).write.insertInto(target_table)
        return new_index

    def merge(self, df: DataFrame, table: str, how: str) -> DataFrame:
        """Sort-merge join ``df`` with the index on ``digest``.

        Runs one task per bucket, so appending the result adds one file to each bucket.
        """
        return df.repartition(self.buckets, "digest").join(
            self._spark.table(table).hint("merge"), "digest", how
        )

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark reads bucketing metadata only from the catalog.

        The table is external, so dropping it removes the catalog entry and leaves the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE EXTERNAL TABLE {table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")

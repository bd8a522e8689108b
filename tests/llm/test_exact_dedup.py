"""Tests for digest index deduplication within a batch, across batches and on retry."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from strata.llm import expected_sql, queries
from strata.llm.exact_dedup import DigestIndex
from tests.llm.corpus import edge_case_rows
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "it's an index"


def test_sample_duplicates_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_copies(spark, corpus_dir), corpus_dir, expected_sql.EXACT_COPIES
    )


def test_handles_nulls_ties_and_duplicate_rows(spark, documents, folder, no_broadcast):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (5, "A"),
        (None, "b"),
    ]
    result_df = DigestIndex(spark, str(folder)).add(
        documents([(*row, None) for row in rows]), "first"
    )
    expected_empty = [(1, 2, 2, False), (2, 2, 2, True)]
    expected_duplicates = [(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False)]
    assert_rows_equal(
        result_df.select(DEDUP_COLUMNS),
        [
            *expected_empty,
            *expected_duplicates,
            (3, 3, 1, True),
            (5, 5, 1, True),
            (None, None, 1, True),
        ],
    )


def test_keeps_one_unchanged_row_per_text(spark, odd_docs):
    deduped_df = DigestIndex.scratch(spark).drop_copies(odd_docs, "first")
    assert (
        deduped_df.dtypes == odd_docs.dtypes
        and get_physical_plan(deduped_df).count("Exchange") == 2
    )
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {text or "" for _, text, _ in edge_case_rows()}
    )


def test_index_persists_across_reopen_and_add_is_idempotent(spark, documents, folder):
    DigestIndex(spark, str(folder), buckets=3).add(
        documents([(1, "old", None)]), "first"
    )
    index = DigestIndex(spark, str(folder), buckets=5)
    second_batch_df = documents([(8, "old", None), (9, "new", None)])
    for _ in range(2):
        assert_rows_equal(
            index.add(second_batch_df, "second").select(DEDUP_COLUMNS),
            [(8, 1, 1, False), (9, 9, 1, True)],
        )
    assert index.add(second_batch_df, "third").filter("kept").isEmpty()
    assert index.buckets == 3 and spark.read.parquet(str(folder)).count() == 2


def test_bucketed_join_does_not_shuffle_index(spark, documents, folder):
    index = DigestIndex(spark, str(folder), buckets=4)
    digests_df = index.add(documents([(n, str(n), None) for n in range(100)]), "first")
    with index.as_table() as index_table:
        plan = get_physical_plan(index.merge(digests_df, index_table, "left_anti"))
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert len(list(folder.glob("*.parquet"))) == 4


@pytest.mark.parametrize(("buckets", "files"), [(None, 2), (5, 5)])
def test_compaction_writes_one_file_per_bucket_and_preserves_dedup_results(
    spark, documents, tmp_path, buckets, files
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start_id in (0, 50):
        index.add(
            documents([(n, str(n), None) for n in range(start_id, start_id + 50)]),
            f"from {start_id}",
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "new"), buckets)
    row_counts = [
        pq.read_metadata(path).num_rows for path in (tmp_path / "new").glob("*.parquet")
    ]
    assert (len(row_counts), sum(row_counts)) == (files, 100)
    result_df = compacted_index.add(
        documents([(100, "7", None), (101, "77", None), (102, "new", None)]), "later"
    )
    assert_rows_equal(
        result_df.select(DEDUP_COLUMNS),
        [(100, 7, 1, False), (101, 77, 1, False), (102, 102, 1, True)],
    )

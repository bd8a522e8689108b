"""Tests that sharding writes each row once to balanced shards with contiguous slots, in Fisher-Yates order."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from strata.llm import queries
from strata.llm.sharding import (
    compute_fisher_yates_positions,
    shuffle_into_shards,
    compute_swap_index,
    write_shards,
)
from tests.llm.corpus import edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan


def assert_balanced_and_contiguous(sharded_df, n_shards):
    positions = sorted(map(tuple, sharded_df.select("shard", "slot").collect()))
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )


def test_sample_documents_are_written_exactly_once(spark, corpus_dir, sample_rows):
    sharded_df = queries.shuffled_shards(spark, corpus_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, _ in sample_rows
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(sharded_df, 16)


def test_edge_case_rows_are_written_unchanged_in_slot_order(odd_docs, tmp_path):
    written_df = write_shards(odd_docs, str(tmp_path / "shards"), 4)
    assert_rows_equal(written_df.select("doc_id", "text", "source"), edge_case_rows())
    assert_balanced_and_contiguous(written_df, 4)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = np.concatenate(
            [
                pq.ParquetFile(path).read()["slot"]
                for path in sorted(shard_dir.glob("*.parquet"))
            ]
        )
        assert slots.tolist() == list(range(len(slots)))


def test_more_shards_than_rows(documents):
    assert_balanced_and_contiguous(
        shuffle_into_shards(documents([(1, "a", None), (2, "b", None)]), 16), 16
    )


def test_heavily_duplicated_row_is_distributed_across_all_shards(documents):
    sharded_df = shuffle_into_shards(
        documents([(n, "", None) for n in range(2000)] + [(None, "spam", None)] * 1000),
        8,
    )
    assert_balanced_and_contiguous(sharded_df, 8)
    duplicates_per_shard = dict(
        sharded_df.filter("text = 'spam'").groupBy("shard").count().collect()
    )
    assert len(duplicates_per_shard) == 8 and max(duplicates_per_shard.values()) < 200


def test_positions_match_sequential_fisher_yates(table):
    buckets_df = table(
        [(0, 1), (1, 2), (2, 3), (3, 64), (4, 2000)], "bucket bigint, rows bigint"
    )
    steps_df = buckets_df.selectExpr(
        "bucket", "explode(sequence(0, int(rows) - 1)) AS step"
    )
    permutations = {
        bucket: list(range(n_rows)) for bucket, n_rows in buckets_df.collect()
    }
    for bucket, step, swap_index in sorted(
        steps_df.withColumn("partner", compute_swap_index(7)).collect()
    ):
        permutation = permutations[bucket]
        permutation[step], permutation[swap_index] = (
            permutation[swap_index],
            permutation[step],
        )
    expected = {
        bucket: np.argsort(permutation).tolist()
        for bucket, permutation in permutations.items()
    }
    assert dict(compute_fisher_yates_positions(buckets_df, 7).collect()) == expected


def test_duplicate_texts_are_randomized_deterministically_in_one_shuffle(spark):
    docs_df = spark.range(3000).select(
        col("id").alias("doc_id"), lit("the same text").alias("text")
    )

    def get_shuffled_ids(df, seed):
        return [
            row.doc_id
            for row in shuffle_into_shards(df, 3, seed, 2**15)
            .orderBy("shard", "slot")
            .collect()
        ]

    assert (
        (baseline_ids := get_shuffled_ids(docs_df, 0))
        == get_shuffled_ids(docs_df.repartition(5), 0)
        != get_shuffled_ids(docs_df, 1)
    )
    assert abs(np.corrcoef(baseline_ids, range(3000))[0, 1]) < 0.06
    plan = get_physical_plan(shuffle_into_shards(docs_df, 3))
    assert plan.count("Exchange") == 2 and "Python" not in plan

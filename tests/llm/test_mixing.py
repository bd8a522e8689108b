"""Tests for source mixing: capped, weighted size targets and the resampling that approximates them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strata.llm import mixing, queries
from strata.llm.mixing import assign_buckets, mix, plan_mix, assign_cyclic_weights
from strata.plans.reuse import scratch_tables
from tests.llm.corpus import edge_case_rows, split_words
from tests.support import assert_rows_equal

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 2 * sizes[source]
            )
    return sizes, targets


def assert_meets_targets(plan_rows, input_rows):
    sizes, targets = expected_targets(input_rows)
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(
            sum(row.copies * row.size for row in source_rows) - targets[source]
        ) <= max(row.size for row in source_rows)


def test_sample_sources_meet_targets_within_tolerance(spark, corpus_dir, sample_rows):
    plan_rows = queries.source_mix(spark, corpus_dir).collect()
    assert_meets_targets(plan_rows, sample_rows)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan_rows)


def test_edge_case_rows_meet_targets_and_are_resampled_unchanged(
    odd_docs, no_broadcast
):
    weights_df = assign_cyclic_weights(odd_docs, (5, 2, 1))
    plan_rows = plan_mix(odd_docs, weights_df, 1.5, 2).collect()
    mixed_df = mix(odd_docs, weights_df, 1.5, 2)
    assert_meets_targets(plan_rows, edge_case_rows())
    assert mixed_df.dtypes == odd_docs.dtypes
    sampled_rows = mixed_df.select("doc_id", "text", "source", "size").collect()
    assert set(sampled_rows) <= {(*row, "size") for row in edge_case_rows()}
    expected = Counter(
        (row.doc_id, row.source, row.size)
        for row in plan_rows
        for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, row.source, len(split_words(row.text))) for row in sampled_rows
        )
        == expected
    )


def test_redistributes_excess_budget_from_capped_sources(documents, table):
    docs_df = documents(
        [
            (n, "w " * 10, source)
            for n, source in enumerate("a" + "b" * 4 + "c" * 14 + "d")
        ]
    )
    plan_df = plan_mix(
        docs_df, table([("a", 5.0), ("b", 2.0), ("c", 1.0)], WEIGHTS_SCHEMA), 1.5, 2
    )
    totals_df = plan_df.groupBy("source", "target").agg(F.sum("copies"))
    assert_rows_equal(
        totals_df, [("a", 20.0, 2), ("b", 80.0, 8), ("c", 200.0, 20), ("d", 0.0, 0)]
    )


def test_sampling_depends_on_seed_not_partitioning(documents, table):
    docs_df = documents([(n, "one text", "a") for n in range(200)])
    weights_df = table([("a", 1.0)], WEIGHTS_SCHEMA)

    def get_sampled_ids(df, seed):
        return sorted(row.doc_id for row in mix(df, weights_df, 0.5, 1, seed).collect())

    assert len(baseline_ids := get_sampled_ids(docs_df, 0)) == 100
    assert (
        baseline_ids
        == get_sampled_ids(docs_df.repartition(7), 0)
        != get_sampled_ids(docs_df, 1)
    )


def test_duplicate_weights_count_once(documents, table):
    docs_df = documents([(n, "w", source) for n, source in enumerate("aaaabbbb")])
    plan_df = plan_mix(
        docs_df,
        table([("a", 3.0), ("a", 3.0), ("a", None), ("b", 1.0)], WEIGHTS_SCHEMA),
        1.0,
        2,
    )
    assert_rows_equal(
        plan_df.groupBy("source").agg(count("doc_id"), F.sum("copies")),
        [("a", 4, 6), ("b", 4, 2)],
    )


@pytest.mark.parametrize("weights", [(1.0, 2.0), (-1.0,), (math.nan,)])
def test_rejects_invalid_weights(documents, table, weights):
    with pytest.raises(PySparkException, match="one finite weight"):
        mix(
            documents([(1, "w", "a")]),
            table([("a", weight) for weight in weights], WEIGHTS_SCHEMA),
            1.0,
            2,
        )


def test_hot_key_is_split_into_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_REPEATS_IN_LANE", 20)
    skewed_df = spark.range(3000).selectExpr(
        "'a' AS origin", "1 AS size", "if(id < 1000, 7, xxhash64(id)) AS draw"
    )
    with scratch_tables(spark, "test") as store:
        max_group_size, total_rows = (
            assign_buckets(skewed_df, store)[1]
            .agg(F.max("documents"), F.sum("documents"))
            .first()
        )
    assert max_group_size <= 20 and total_rows == 3000


def test_skewed_input_meets_targets_regardless_of_partitioning(documents, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_REPEATS_IN_LANE", 20)
    rows = [(None, "one text", "b")] * 101 + [
        (n, "one text", "ab"[n % 2]) for n in range(200)
    ]
    docs_df = documents(rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plans = [
        plan_mix(df, weights_df, 1.5, 2).collect()
        for df in (docs_df, docs_df.repartition(7))
    ]
    assert_meets_targets(plans[0], rows)
    baseline_counts, repartitioned_counts = (
        Counter((row.doc_id, row.copies) for row in plan) for plan in plans
    )
    assert baseline_counts == repartitioned_counts

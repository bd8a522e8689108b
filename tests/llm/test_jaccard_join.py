"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import expected_sql, queries
from strata.llm.components import connected_components
from strata.llm.jaccard_join import drop_near_duplicates, jaccard_join
from strata.llm.set_index import SetIndex
from strata.plans.reuse import scratch_tables
from tests.llm import brute_force
from tests.llm.corpus import apply_random_edits, numbered, edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_rows_equal


def assert_join_matches_brute_force(documents, rows, width=5, percent=80, **options):
    shingle_sets = [brute_force.shingle_set(text, width) for _, text, _ in rows]
    doc_ids = [row[0] for row in rows]
    edges = brute_force.links(shingle_sets, percent)
    min_ids = [
        min({doc_ids[node] for node in component} - {None}, default=None)
        for component in brute_force.classes(len(rows), edges)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    joined_df = jaccard_join(documents(rows), width, percent, **options).drop(
        "is_first", "doc"
    )
    assert_rows_equal(
        joined_df,
        zip(
            doc_ids,
            map(len, shingle_sets),
            min_ids,
            (degrees[node] for node in range(len(rows))),
        ),
    )


def test_sample_clusters_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.near_copies(spark, corpus_dir), corpus_dir, expected_sql.NEAR_COPIES
    )


def test_handles_edge_cases_and_threshold_boundary(documents, no_broadcast):
    boundary_texts = [
        generate_text(20, 8),
        generate_text(20, 9),
        generate_text(21, 7),
        generate_text(21, 8),
        generate_text(22, 84),
        generate_text(22, 104),
        "É",
        "é",
    ]
    assert_join_matches_brute_force(
        documents,
        edge_case_rows()
        + [(100 + n, text, None) for n, text in enumerate(boundary_texts)],
    )


def test_finds_all_pairs_in_large_clusters_with_outliers_and_chains(documents):
    article = generate_text(0, 120)
    chain = [apply_random_edits(article, 1000, 5)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], 2000 + step, 2))
    texts = (
        [apply_random_edits(article, seed, 1 + seed % 4) for seed in range(120)]
        + chain
        + chain[:5]
    )
    random.Random(0).shuffle(texts)
    assert_join_matches_brute_force(documents, numbered(texts), hand_shingles=1000)


def test_small_dense_sets_match_brute_force_at_lower_threshold(documents):
    rows = numbered(
        generate_text(seed, 3 + seed % 9, vocabulary=25) for seed in range(150)
    )
    assert_join_matches_brute_force(
        documents, rows, width=1, percent=50, hand_shingles=500
    )


def test_keeps_one_unchanged_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected_ids = [
        1,
        2,
        3,
        4,
        6,
        9,
        10,
        11,
        12,
        13,
        13,
        14,
        15,
        None,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert_rows_equal(deduped_df.select("doc_id"), zip(expected_ids))


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_set_index_matches_brute_force(percent):
    rng = random.Random(percent)
    shared_shingles = [
        sorted(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)
    ]
    shingle_sets = [
        {*shared, *((i, n) for n in range(i % 3))}
        for i, shared in enumerate(shared_shingles)
    ]
    sizes, shared_counts = np.array(
        [
            [len(shingles), len(shared)]
            for shingles, shared in zip(shingle_sets, shared_shingles)
        ]
    ).T
    results = SetIndex(
        sizes, shared_counts, np.concatenate(shared_shingles), percent
    ).answers(np.ones(len(shingle_sets), bool))
    actual = [
        (probe, *match)
        for probe, neighbors, first_shared in results
        for match in zip(neighbors, first_shared)
    ]
    pairs = [
        pair
        for a, b in brute_force.links(shingle_sets, percent)
        for pair in ((a, b), (b, a))
    ]
    assert sorted(actual) == sorted(
        (a, b, min(shingle_sets[a] & shingle_sets[b])) for a, b in pairs
    )


def test_long_path_and_star_graph_form_two_components(spark, table):
    edges_df = table(
        [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1500)],
        "a bigint, b bigint",
    )
    with scratch_tables(spark, "test") as store:
        sizes_df = connected_components(edges_df, store).groupBy("component").count()
        assert_rows_equal(sizes_df.select("count"), [(301,), (500,)])

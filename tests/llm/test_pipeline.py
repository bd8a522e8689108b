"""Tests that each pipeline stage consumes the previous stage's output and that every query handles empty input."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strata.llm import queries
from strata.plans.reuse import materialize
from tests.llm import brute_force

QUERIES = [
    queries.source_mix,
    queries.exact_copies,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.shuffled_shards,
    queries.repeated_passages,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.repeated_bytes,
    queries.near_copies,
    corpus_pipeline.run,
]


def run_stages(spark, docs_df, input_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        yield docs_df


def test_each_stage_produces_expected_output(spark, corpus_dir):
    stage_dfs = run_stages(spark, queries.read_documents(spark, corpus_dir), corpus_dir)
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )
    verdicts = queries.quality_verdicts(spark, corpus_dir).collect()
    assert {row.doc_id for row in filtered} == {
        row.doc_id for row in verdicts if row.kept
    }
    assert set(exact_deduped) == set(
        {row.text: row for row in sorted(filtered)}.values()
    )
    edges = brute_force.links(
        [brute_force.shingle_set(row.text) for row in exact_deduped]
    )
    assert set(near_deduped) == {
        min(exact_deduped[node] for node in component)
        for component in brute_force.classes(len(exact_deduped), edges)
    }
    assert (
        len(filtered) > len(exact_deduped) > len(near_deduped)
        and set(mixed) < set(near_deduped)
        and max(Counter(mixed).values()) == 2
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(encoded)


def test_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, odd_docs, corpus_dir
):
    *intermediate_dfs, encoded_df = run_stages(spark, odd_docs, corpus_dir)
    assert all(df.dtypes == odd_docs.dtypes for df in intermediate_dfs)
    assert (
        encoded_df.filter("n_tokens > 0 AND size = 'size'").count()
        == intermediate_dfs[-1].count()
        > 0
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_null_rows(spark, documents, corpus_dir, name, stage):
    expected_counts = {
        "quality_rules": 0,
        "exact_dedup": 1,
        "near_dedup": 2,
        "source_mix": 0,
        "bpe_encoding": 3,
    }
    assert (
        stage(
            spark, documents([(None, None, None)] * 2 + [(1, "", None)]), corpus_dir
        ).count()
        == expected_counts[name]
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, corpus_dir, tmp_path, query):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{filename}").empty_table(),
            tmp_path / filename,
        )
    assert query(spark, str(tmp_path)).collect() == []

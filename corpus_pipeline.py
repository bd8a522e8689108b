"""Build a tokenized training corpus from raw documents: quality filtering, exact and fuzzy dedup, mixing, encoding.

Every stage takes the session, the previous stage's output, and the raw data directory.
All stages but the last preserve their input columns, regardless of name. Null and empty texts fail the
quality rules; later stages, when run standalone, treat both as an empty string. Empty input yields empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from strata.llm import bpe, mixing, quality, queries
from strata.llm.exact_dedup import DigestIndex
from strata.llm.jaccard_join import drop_near_duplicates
from strata.plans.reuse import materialize, scratch_tables
from strata.session import build_session
from strata.sources.datasets import read_dataset


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are flagged as anomalies by a forest calibrated on ``labels``."""
    text_stats = quality.add_text_statistics(docs.select("doc_id", "text"))
    return quality.drop_low_quality(
        docs,
        quality.fit_quality_model(text_stats, read_dataset(spark, sf_dir, "labels")),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ID per text."""
    return DigestIndex.scratch(spark).drop_copies(docs, "documents")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (80% Jaccard similarity on 5-word shingles) and keep one lowest-ID row per cluster."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows with the same ID."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, queries.MIX_SCALE, queries.MAX_REPEATS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ``n_tokens`` and a SHA-256 hash of the decoded text."""
    decoded = bpe.round_trip(docs, queries.get_tokenizer_path(queries.BPE_TOKENIZER))
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = queries.read_documents(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark, "corpus") as write_scratch:
        for _, stage in intermediate_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)

"""Queries that run each operator with production settings on the full ``documents`` table in a data directory.

Texts, token ids and spans are reported as digests, so that runs can be compared without storing them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from strata.llm import bpe, mixing, quality, secret_scan
from strata.llm.documents import utf8
from strata.llm.exact_dedup import DigestIndex
from strata.llm.jaccard_join import cluster_near_duplicates
from strata.llm.sharding import write_shards
from strata.llm.substring_dedup import remove_repeated_passages
from strata.llm.suffix_dedup import remove_repeated_bytes
from strata.llm.token_counts import add_token_counts
from strata.plans.reuse import materialize
from strata.session import new_work_folder
from strata.sources.datasets import read_dataset

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2
SHARDS = 16
BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the file layout would leave most cores idle."""
    return read_dataset(spark, data_dir, "documents", spread_by=["doc_id"])


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a 150% mix, with sources weighted 5, 2, 1 and used at most twice."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_REPEATS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates, marking the document with the largest id for each text as kept."""
    flagged = DigestIndex.scratch(spark).add(
        read_documents(spark, data_dir), "documents"
    )
    return flagged.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and a model calibrated on ``labels``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    doc_stats = materialize(
        quality.add_text_statistics(docs).drop("text"), "statistics"
    )
    model = quality.fit_quality_model(
        doc_stats, read_dataset(spark, data_dir, "labels")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.add_quality_predictions(doc_stats, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly_score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, treating sources as owners and documents as repositories."""
    scanned = secret_scan.find_secrets(
        read_documents(spark, data_dir), owner="source", repository="doc_id"
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("findings")).alias("spans"),
        *(
            size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards and return each document's location. ``law`` is ``rows``: row counts differ by at most one."""
    sharded = write_shards(
        read_documents(spark, data_dir), new_work_folder(spark, "shards"), SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(utf8()).cast("bigint") + 1).alias("size"),
        crc32(utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once and summarize the result per document."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes, tokens under a 32,000-piece model, and tokens in its most likely segmentation."""
    counts = add_token_counts(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    n_bytes = octet_length(utf8()).cast("bigint").alias("n_bytes")
    return counts.select("doc_id", n_bytes, "n_tokens", "n_unigram_tokens")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    decoded = bpe.round_trip(
        read_documents(spark, data_dir), get_tokenizer_path(BPE_TOKENIZER)
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize the result per document."""
    cleaned = remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text"), window=400
    )
    n_spans = size("removed").cast("bigint").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 5-word shingles have a Jaccard similarity of at least 80%."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), width=5, percent=80
    )
    return clusters.select("doc_id", "n_shingles", "component_id")

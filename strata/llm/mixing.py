"""Mix sources to target weights using systematic sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from strata.functions.aggregates import row_count
from strata.functions.columns import computed_once
from strata.llm.documents import (
    doc_key,
    pack_rows,
    split_hot_duplicates,
    tie_break,
    unpack_rows,
    words,
)
from strata.operators.joins import lookup_join
from strata.operators.ranking import add_running_totals
from strata.plans.reuse import Materializer, materialize, scratch_tables

# Documents with the same source and size, such as duplicates, are ranked in this many separate buckets.
NUM_BUCKETS = 4096

# When more rows than this share an id and text, they are salted across dedicated buckets.
MAX_REPEATS_IN_LANE = 100_000

_BUCKET_KEYS = ["origin", "size", "lane"]


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("sources", lit(1))
    ranked = add_running_totals(sources, asc_nulls_last("source"), ["sources"])
    weight = lit([float(weight) for weight in pattern])[
        ((col("running_sources") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, scale: float, max_repeats: int, seed: int = 0
) -> DataFrame:
    """Replace the text with its ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    A budget of ``scale`` times the corpus word count is allocated by each ``source``'s ``weight`` in ``weights``.
    A source is capped at ``max_repeats`` times its own word count, and the excess is redistributed.
    Null is treated as a regular source, and a source with no weight or no words gets nothing. Duplicate
    weights count once. Conflicting, negative or non-finite weights fail the job.

    Each document has an expected ``target / source_size`` copies. These are cumulatively summed per source,
    starting from a random offset, and a document is sampled once for each integer that its increment
    crosses. Because the sum is ordered by size, a source misses its target by less than its largest
    document. Ties are broken by a seeded hash, so the result does not depend on partitioning.

    A null or empty text has size 0. Rows with a null or duplicate id are sampled individually like any
    others; row position only matters when more than ``MAX_REPEATS_IN_LANE`` rows share an id and text.
    Other columns are preserved unless an output column has the same name. Empty input gives an empty plan.
    """
    rows = materialize(
        _pack_with_word_counts(docs).withColumn("row", col("row").dropFields("text")),
        "sizes",
    )
    result_cols = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_rows(_sample(rows, weights, scale, max_repeats, seed), result_cols)


def mix(
    docs: DataFrame, weights: DataFrame, scale: float, max_repeats: int, seed: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as many times as ``plan_mix`` samples it."""
    sampled = _sample(_pack_with_word_counts(docs), weights, scale, max_repeats, seed)
    return unpack_rows(
        sampled.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def assign_buckets(rows: DataFrame, store: Materializer) -> tuple[DataFrame, DataFrame]:
    """Return the rows bucketed by ``draw`` into ``lane``, and ``documents`` counts per ``origin``, ``size`` and bucket.

    Heavily duplicated rows are salted across the bucket ids directly after their original one. They stay
    contiguous in the sort order, so the salting does not affect other rows.
    """

    def with_bucket_counts(bucketed: DataFrame) -> tuple[DataFrame, DataFrame]:
        return bucketed, store(
            bucketed.groupBy(*_BUCKET_KEYS).agg(row_count().alias("documents"))
        )

    rows, bucket_counts = with_bucket_counts(
        rows.withColumn("lane", pmod("draw", NUM_BUCKETS) * NUM_BUCKETS)
    )
    skewed_buckets = bucket_counts.filter(col("documents") > MAX_REPEATS_IN_LANE)
    if skewed_buckets.isEmpty():
        return rows, bucket_counts
    hot_rows, other_rows = split_hot_duplicates(
        rows, skewed_buckets, _BUCKET_KEYS, MAX_REPEATS_IN_LANE
    )
    salted_bucket = (
        col("lane") + 1 + pmod(xxhash64(monotonically_increasing_id()), NUM_BUCKETS - 1)
    )
    return with_bucket_counts(
        other_rows.unionByName(
            materialize(hot_rows.withColumn("lane", salted_bucket), "crowd")
        )
    )


def _pack_with_word_counts(docs: DataFrame) -> DataFrame:
    word_count = computed_once(size(words()).cast("bigint")).alias("size")
    return pack_rows(docs, _source_key(), word_count, doc_key(), tie_break(docs))


def _sample(
    rows: DataFrame, weights: DataFrame, scale: float, max_repeats: int, seed: int
) -> DataFrame:
    with scratch_tables(rows.sparkSession, "mix") as store:
        rows, buckets = assign_buckets(
            rows.withColumn("draw", xxhash64(lit(seed), "doc")), store
        )
        buckets = add_running_totals(buckets, struct(*_BUCKET_KEYS), ["documents"])
        buckets = store(
            buckets.selectExpr(
                *_BUCKET_KEYS,
                "size * documents AS words",
                "running_documents - documents AS earlier",
            )
        )
        sources = buckets.groupBy("origin").agg(
            F.sum("words").alias("source_size"), F.min("earlier").alias("first")
        )
        weighted = store(sources.join(_deduplicate_weights(weights), "origin", "left"))
        buckets = materialize(
            lookup_join(
                buckets, _with_targets(weighted, scale, max_repeats), ["origin"]
            ),
            "mix",
        )

    rank_in_bucket = row_number().over(
        Window.partitionBy(*_BUCKET_KEYS).orderBy("draw", "tie_break")
    )
    rows = rows.join(buckets.hint("merge"), _BUCKET_KEYS).withColumn(
        "rank", col("earlier") - col("first") + rank_in_bucket
    )
    sample_rate = zeroifnull(try_divide("target", "source_size"))
    offset = pmod(xxhash64(lit(seed), "origin"), 2**30) / 2**30
    n_copies = floor(offset + col("rank") * sample_rate) - floor(
        offset + (col("rank") - 1) * sample_rate
    )
    return rows.withColumn("copies", least(n_copies, lit(max_repeats)).cast("int"))


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _deduplicate_weights(weights: DataFrame) -> DataFrame:
    min_weight = F.min("weight")
    max_weight = F.max("weight")
    is_invalid = (
        (min_weight != max_weight) | (min_weight < 0) | (max_weight >= math.inf)
    )
    weight = when(
        is_invalid, raise_error("a source needs one finite weight of at least 0")
    ).otherwise(max_weight)
    return weights.groupBy(_source_key()).agg(weight.alias("weight"))


def _with_targets(sources: DataFrame, scale: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    weight = zeroifnull("weight").cast("double")
    max_words = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= max_words)
        remaining_budget = F.sum("source_size") * scale - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, max_words))
        level = next_level

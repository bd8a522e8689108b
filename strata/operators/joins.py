"""Skew-tolerant joins between large fact tables and lookup tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from strata.plans.sizing import fits_broadcast, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. Sampling affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01

# A key is hot if its rows would exceed this fraction of an average shuffle partition.
_HOT_KEY_SHARE = 0.25

# Key counts at or below this threshold may be sampling noise.
_MIN_SAMPLE_COUNT = 2


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join facts to a lookup table on non-null ``keys`` and an optional extra ``condition``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup within the session's
    broadcast threshold is broadcast, which avoids shuffling the facts. Otherwise, each hot key is
    salted across a number of buckets proportional to its frequency, and its lookup rows are
    replicated to every bucket. The salt is a hash of the ``spread_by`` columns and the input partition
    id, so even identical facts are distributed, and the salt is deterministic across task retries.

    Hot key detection scans the join keys an extra time. If they are expensive to compute, pass their
    stored source table as ``key_source``. Streams cannot be sampled, so join each micro-batch instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    if fits_broadcast(lookup):
        return _join(facts, broadcast(lookup), keys, how, condition)

    sample_source = facts if key_source is None else key_source
    salt_buckets = (
        {} if sample_source.isStreaming else estimate_salt_buckets(sample_source, keys)
    )
    if salt_buckets:
        fact_salt = pmod(
            F.hash(spark_partition_id(), *spread_by),
            _get_salt_bucket_count(salt_buckets, facts, sample_source, keys),
        )
        lookup_salts = sequence(
            lit(0),
            _get_salt_bucket_count(salt_buckets, lookup, sample_source, keys) - 1,
        )
        facts = facts.withColumn("_lane", fact_salt)
        lookup = lookup.withColumn("_lane", explode(lookup_salts))
        return _join(
            facts, lookup.hint("merge"), [*keys, "_lane"], how, condition
        ).drop("_lane")
    # Force a sort-merge join, or Spark might still broadcast based on its own size estimate.
    return _join(facts, lookup.hint("merge"), keys, how, condition)


def estimate_salt_buckets(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key, including null, to the number of salt buckets it needs.

    Each bucket holds a fixed fraction of all rows, so the bound on the bucket count depends on the
    number of shuffle partitions, not on data volume.
    """
    max_buckets = int(get_shuffle_partitions(facts.sparkSession) / _HOT_KEY_SHARE)
    sample = (
        facts.select(*keys)
        .sample(False, _SAMPLE_FRACTION, 0)
        .select(xxhash64(*keys).alias("key_hash"))
    )
    top_counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(max_buckets + 1)
        .collect()
    )
    bucket_size = max(top_counts.pop(None, 0) / max_buckets, _MIN_SAMPLE_COUNT)
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in top_counts.items()
        if count > bucket_size
    }


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics. Keep the left key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _get_salt_bucket_count(
    salt_buckets: dict[int, int],
    df: DataFrame,
    sample_source: DataFrame,
    keys: Sequence[str],
) -> Column:
    """Return the salt bucket count for each row's key, casting keys to the sampled types so the hashes match."""
    input_types = dict(df.dtypes)
    sample_types = dict(sample_source.dtypes)
    key_hash = xxhash64(
        *(
            (
                key
                if input_types[key] == sample_types[key]
                else col(key).try_cast(sample_types[key])
            )
            for key in keys
        )
    )
    bucket_counts = map_from_arrays(
        lit(list(salt_buckets)).cast("array<bigint>"), lit(list(salt_buckets.values()))
    )
    return when(key_hash.isin(*salt_buckets), bucket_counts[key_hash]).otherwise(1)


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())

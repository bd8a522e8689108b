"""Gap detection in numbered sequences, such as the offsets of a broker partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    greatest,
    lag,
    length,
    lit,
    shiftright,
    split,
)

from strata.functions.aggregates import row_count

_WORD_BITS = 6
_BLOCK_BITS = 26


def find_sequence_gaps(
    df: DataFrame, key: str, position_col: str, time_col: str
) -> DataFrame:
    """Return each sequence's ``row_count``, ``first`` and ``last`` position, and gap statistics.

    ``missing`` counts the positions without a row and ``largest_gap`` is their longest run.
    ``earliest`` and ``latest`` are the minimum and maximum of ``time_col``.

    To avoid sorting a whole sequence in one task, every 64 positions are packed into a bitmask before
    the shuffle, and adjacent masks are merged in blocks of a million. A sequence of a trillion
    positions reduces to about 15,000 blocks, which are then merged in the same way.
    """
    position = col(position_col).cast("bigint")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
    zero_runs = split(btrim(F.bin(bit_or(bit)), lit("0")), "1+")
    words = df.groupBy(key, shiftright(position, _WORD_BITS).alias("word")).agg(
        row_count().alias("row_count"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        (F.max(position) - F.min(position) + 1 - bit_count(bit_or(bit))).alias(
            "missing"
        ),
        length(array_max(zero_runs)).cast("bigint").alias("largest_gap"),
        F.min(time_col).alias("earliest"),
        F.max(time_col).alias("latest"),
    )
    blocks = _merge_ranges(
        words.withColumn("block", shiftright("first", _BLOCK_BITS)), key, "block"
    )
    return _merge_ranges(blocks, key)


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge the disjoint ranges of each group into one, counting the gaps between them."""
    gap = (
        col("first") - lag("last").over(Window.partitionBy(*keys).orderBy("first")) - 1
    )
    with_gaps = ranges.withColumn("gap_before", coalesce(gap, lit(0)))
    return with_gaps.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum(col("missing") + col("gap_before")).alias("missing"),
        F.max(greatest("largest_gap", "gap_before")).alias("largest_gap"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )

"""Randomly shuffle a corpus and split it into shards, using only DataFrame operations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lead,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from strata.functions.aggregates import row_count, sum_or_zero
from strata.functions.columns import let
from strata.llm.documents import (
    or_empty,
    pack_rows,
    split_hot_duplicates,
    tie_break,
    unpack_rows,
)
from strata.operators.ranking import add_running_totals
from strata.plans.reuse import Materializer, materialize, scratch_tables
from strata.plans.sizing import get_shuffle_partitions

# Estimated per-row overhead, excluding text. Also limits the rows per bucket when texts are short.
_ROW_BYTES = 256


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 16 * 2**20
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous index within the shard. Shard sizes differ by at most one row.

    The first pass uses a seeded hash to assign rows to buckets of about ``bucket_bytes``. The second
    applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform random
    permutation of the corpus, which is split into equal ranges. Text is shuffled over the network once.

    The hash covers both id and text, so duplicate texts and null ids are distributed like other rows, and
    the result is independent of partitioning. Rows are salted with a row number and rehashed only when
    duplicates make their bucket oversized. Rows with null or empty text are included, other columns are
    preserved unless an output column has the same name, and empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    total_rows, text_bytes = docs.agg(
        row_count(), sum_or_zero(octet_length("text"))
    ).first()
    bucket_count = max(
        num_shards, math.ceil((text_bytes + total_rows * _ROW_BYTES) / bucket_bytes)
    )
    rows = pack_rows(
        docs, xxhash64(lit(seed), "doc_id", or_empty()).alias("draw"), tie_break(docs)
    )
    with scratch_tables(docs.sparkSession, "buckets") as store:
        rows, sizes = _assign_buckets(rows, bucket_count, total_rows, store)
        starts = add_running_totals(sizes, col("bucket"), ["rows"])
        starts = starts.select(
            "bucket", (col("running_rows") - col("rows")).alias("start")
        )
        buckets = materialize(
            starts.join(compute_fisher_yates_positions(sizes, seed), "bucket"),
            "buckets",
        )

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        # Split consecutive buckets evenly across tasks so each covers a contiguous range of the permutation.
        num_partitions = min(bucket_count, get_shuffle_partitions(docs.sparkSession))
        partition_id = expr(f"bucket * {num_partitions} div {bucket_count}").cast("int")
        return df.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )

    bucket_row_number = row_number().over(
        Window.partitionBy("task", "bucket").orderBy("draw", "tie_break")
    )
    rows = repartition_by_bucket(rows).withColumn("arrival", bucket_row_number)
    position = col("start") + element_at("places", col("arrival"))
    rows = rows.join(
        repartition_by_bucket(buckets).hint("merge"), ["task", "bucket"]
    ).select("row", position.alias("position"))
    rows = rows.withColumn(
        "shard", expr(f"position * {num_shards} div {max(total_rows, 1)}")
    )
    slot = expr(
        f"position - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    return unpack_rows(rows, {"shard": col("shard").cast("int"), "slot": slot})


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the shuffled rows to ``shard=<n>`` partitions in a new ``output_dir`` and read them back.

    Reading a shard's files in filename order yields its rows in ``slot`` order.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(output_dir)


def compute_swap_index(seed: int) -> Column:
    """Return the Fisher-Yates swap index, from 0 to ``step`` inclusive, for each ``bucket`` and ``step``."""
    return pmod(xxhash64(lit(seed), "bucket", "step"), col("step") + 1).cast("int")


def compute_fisher_yates_positions(buckets: DataFrame, seed: int) -> DataFrame:
    """Return the final row positions, ``places``, for each ``bucket`` of size ``rows``.

    Step ``i`` swaps the row at index ``i`` with the row at ``compute_swap_index``. Spark arrays are
    immutable, so each row's moves are traced instead. A row's own step moves it to the swap index.
    The next step ``j`` that selects that index moves it to index ``j``, and so on until no later step
    selects it. Pointer doubling resolves all of these chains in ``n log n`` operations.
    """
    all_steps = explode(sequence(lit(0), col("rows").cast("int") - 1))
    repartitioned = buckets.repartition(
        get_shuffle_partitions(buckets.sparkSession), "bucket"
    )
    steps = repartitioned.select("bucket", all_steps.alias("step")).withColumn(
        "partner", compute_swap_index(seed)
    )
    swap_positions = steps.withColumn(
        "place", explode(array_distinct(array("step", "partner")))
    )
    next_step = lead("step").over(Window.partitionBy("bucket", "place").orderBy("step"))
    moves = swap_positions.withColumn("moves_to", coalesce(next_step, "place"))

    def collect_moves(source_col: str) -> Column:
        move = when(col("place") == col(source_col), struct("step", "moves_to"))
        return sort_array(collect_list(move))["moves_to"]

    chains = moves.groupBy("bucket").agg(
        collect_moves("step").alias("onward"), collect_moves("partner").alias("first")
    )
    doubling_rounds = sequence(lit(0), ceil(log2(size("onward"))).cast("int"))
    chain_ends = aggregate(
        doubling_rounds,
        col("onward"),
        lambda acc, _: transform(acc, lambda pos: acc[pos]),
    )

    def resolve_positions(ends: Column) -> Column:
        # A row stays at its swap index unless a later step selects that index.
        return transform(
            "first", lambda pos, step: when(pos > step, ends[pos]).otherwise(pos)
        )

    return chains.select("bucket", let(chain_ends, resolve_positions).alias("places"))


def _assign_buckets(
    rows: DataFrame, bucket_count: int, total_rows: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a ``bucket`` from its ``draw`` hash. Return the rows and the row count of each bucket."""

    def bucket_and_count(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        df = df.withColumn("bucket", pmod("draw", bucket_count))
        return df, store(df.groupBy("bucket").agg(row_count().alias("rows")))

    rows, sizes = bucket_and_count(rows)
    # The threshold is high enough that random variation alone will not exceed it.
    skewed_buckets = sizes.filter(col("rows") > 2 * total_rows / bucket_count + 100)
    if skewed_buckets.isEmpty():
        return rows, sizes
    hot_rows, other_rows = split_hot_duplicates(rows, skewed_buckets, ["bucket"])
    salted_rows = hot_rows.withColumn(
        "draw", xxhash64("draw", monotonically_increasing_id())
    )
    return bucket_and_count(other_rows.unionByName(materialize(salted_rows, "redrawn")))

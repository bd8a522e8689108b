"""Top-N queries, deduplication by key, shares of a total and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
)

from strata.functions.numbers import percent
from strata.plans.reuse import materialize


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a very large group shuffles
    only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``order_cols`` descending; later columns break ties."""
    return get_top_n_per_group(
        df, keys, [desc(name) for name in order_cols], 1, "_rank"
    ).drop("_rank")


def get_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows without a full sort, numbered from 1 in the leading column ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def add_share_of_total(df: DataFrame, measure: str, share_col: str) -> DataFrame:
    """Add each row's ``measure`` as a percentage of its sum over all rows.

    The input is materialized once and stays distributed; only the scalar total is sent to the tasks.
    """
    df = materialize(df, "groups")
    return df.withColumn(share_col, percent(measure, df.agg(F.sum(measure)).scalar()))


def add_running_totals(
    df: DataFrame, order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add ``running_<measure>``, the cumulative sum ordered by ``order_by``, and ``total_<measure>``.

    An unpartitioned window would run in a single task. Instead, the rows are range-partitioned, and
    each partition's cumulative sum is offset by the totals of the preceding partitions.
    Pre-aggregate rows with equal sort keys: they cannot be split across partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per shuffle partition.
    offsets = partitioned.groupBy("_range").agg(
        *(
            coalesce(F.sum(F.sum(name)).over(preceding_ranges), lit(0)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(
            F.sum(F.sum(name)).over(all_ranges).alias(f"total_{name}")
            for name in measures
        ),
    )
    within_range = Window.partitionBy("_range").orderBy(order_by)
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(within_range)
        for name in measures
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )

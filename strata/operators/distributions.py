"""Exact order statistics without collecting all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def summarize_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str
) -> DataFrame:
    """Compute ``row_count`` and the exact ``mean``, ``median``, ``minimum`` and ``maximum`` per group.

    ``histogram`` holds the frequency of each value in each group, so the cost depends only on the
    number of distinct values. Use it for low-cardinality values, such as days. Nulls are included
    in ``row_count`` but excluded from the statistics. For an even number of values, the median is
    the mean of the middle two.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_frequency = when(col(value_col).isNotNull(), col(frequency_col))
    cumulative = histogram.withColumns(
        {
            "_through": F.sum(non_null_frequency).over(window),
            "_known": F.sum(non_null_frequency).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    numeric_value = col(value_col).cast("double")
    lower_median = F.min(when(col("_through") * 2 >= col("_known"), numeric_value))
    upper_median = F.min(when(col("_through") * 2 > col("_known"), numeric_value))
    return cumulative.groupBy(*keys).agg(
        F.sum(frequency_col).alias("row_count"),
        try_divide(
            F.sum(numeric_value * non_null_frequency), F.sum(non_null_frequency)
        ).alias("mean"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
    )

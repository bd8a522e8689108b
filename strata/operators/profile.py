"""Column-level data profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    get,
    lit,
    posexplode,
    to_json,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StructField

from strata.functions.aggregates import row_count, sum_where
from strata.functions.columns import named
from strata.operators.conform import get_string_columns
from strata.sources.inline import inline_table


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Apply the same aggregate function to multiple columns.

    Returns one row per column with ``column_name``, ``column_position`` (1-based, within ``columns``),
    the table's ``row_count`` and the aggregate value in ``output_col``.
    """
    aggregates = df.agg(
        row_count().alias("row_count"),
        array(*(agg_func(named(c)) for c in columns)).alias("measures"),
    )
    return aggregates.select(
        "row_count", posexplode("measures").alias("index", output_col)
    ).select(
        get(lit(list(columns)).cast("array<string>"), "index").alias("column_name"),
        (col("index") + 1).alias("column_position"),
        "row_count",
        output_col,
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the table's row count."""
    data_types = lit([data_type for _, data_type in df.dtypes])
    return aggregate_columns(df, df.columns, count, "non_null_count").select(
        "column_name",
        "column_position",
        element_at(data_types, col("column_position")).alias("stored_type"),
        "row_count",
        "non_null_count",
    )


def count_sentinels(df: DataFrame, sentinel: str) -> DataFrame:
    """Count exact matches of ``sentinel`` in each string column, omitting columns with no matches."""
    counts = aggregate_columns(
        df,
        get_string_columns(df),
        lambda value: count_if(value == sentinel),
        "sentinel_rows",
    )
    return counts.filter(col("sentinel_rows") > 0).select(
        "column_name", "sentinel_rows"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute non-null and exact distinct counts per column, and flag all-null and constant columns.

    Grouping by column and value pre-aggregates skewed values before the shuffle and distributes
    high-cardinality columns across all tasks.
    """
    unpivoted = df.select(
        posexplode(array(*map(_to_canonical_string, df.schema))).alias("index", "value")
    )
    value_counts = unpivoted.groupBy("index", "value").agg(row_count().alias("rows"))
    placeholder_rows = [(index, None, 0) for index in range(len(df.columns))]
    zero_counts = inline_table(
        df.sparkSession, placeholder_rows, "index int, value string, rows long"
    )
    by_column = value_counts.unionByName(zero_counts).groupBy("index")
    return by_column.agg(
        F.sum("rows").alias("row_count"),
        sum_where(col("value").isNotNull(), "rows").alias("non_null_count"),
        count("value").alias("distinct_count"),
    ).select(
        get(lit(df.columns), "index").alias("column_name"),
        "row_count",
        "non_null_count",
        "distinct_count",
        (col("non_null_count") == 0).alias("is_all_null"),
        (col("distinct_count") == 1).alias("is_constant"),
    )


def _to_canonical_string(column: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the values are. Adding zero normalizes -0.0 to 0.0."""
    value = named(column.name)
    if isinstance(column.dataType, DoubleType | FloatType):
        return (value + 0.0).cast("string")
    return (
        value.cast("string")
        if isinstance(column.dataType, AtomicType)
        else to_json(value)
    )

"""Column type inference for text files with no declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bit_and, coalesce, col, lit, posexplode, when

from strata.functions.aggregates import row_count
from strata.functions.columns import computed_once, named
from strata.functions.dates import iso_date
from strata.operators.conform import union_all
from strata.sources.csv import CsvFeed
from strata.sources.inline import inline_table

# Candidate types, narrowest first, mapped to their bit in the type compatibility mask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_NUMBER_PATTERN = r"^(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN)\z"


def infer_feed_types(
    spark: SparkSession, landing_path: str, feeds: Iterable[CsvFeed]
) -> DataFrame:
    """Run ``infer_types`` on feeds with no declared columns, adding each feed's folder as ``source_table``."""
    return union_all(
        infer_types(feed.read(spark, landing_path)).select(
            lit(feed.folder).alias("source_table"), "*"
        )
        for feed in feeds
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value of each string column, in a single pass.

    Returns ``column_name``, ``column_position``, ``inferred_type`` and ``row_count``. Columns with
    no non-null values default to string. Spark's built-in inference is more lenient than the
    loaders: it treats ``1d`` as a number and ``2025-03`` as a timestamp.
    """
    cells = df.select(
        posexplode(array(*map(named, df.columns))).alias("index", "value")
    )
    cell_masks = cells.withColumn(
        "fits", computed_once(_compatible_type_mask(col("value")))
    )
    column_masks = cell_masks.groupBy("index").agg(
        bit_and("fits").alias("fits"), row_count().alias("rows")
    )
    columns = inline_table(
        df.sparkSession, enumerate(df.columns), "index int, column_name string"
    )
    candidate_types = [
        when(col("fits").bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return columns.join(column_masks, "index", "left").select(
        "column_name",
        (col("index") + 1).alias("column_position"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        coalesce("rows", lit(0)).alias("row_count"),
    )


def _compatible_type_mask(value: Column) -> Column:
    double_mask = _TYPE_BITS["double"]
    bigint_mask = double_mask | _TYPE_BITS["bigint"]
    integral_mask = (
        when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1),
            bigint_mask | _TYPE_BITS["int"],
        )
        .when(value.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    return (
        when(value.isNull(), None)
        .when(value.rlike(_INTEGER_PATTERN), integral_mask)
        .when(value.rlike(_NUMBER_PATTERN), double_mask)
        .when(iso_date(value).isNotNull(), _TYPE_BITS["date"])
        .otherwise(0)
    )

"""Operators that conform raw data to the schema expected downstream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StringType, StructType

from strata.functions.columns import named


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def sentinel_to_null(
    df: DataFrame, sentinel: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace a missing-value sentinel with null in ``columns`` (all string columns by default)."""
    columns = get_string_columns(df) if columns is None else columns
    return df.withColumns(
        {name: nullif(named(name), lit(sentinel)) for name in columns}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns in ``schema``. Missing columns and failed casts become null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (named(field.name) if field.name in existing_columns else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df

"""Cross-table audits: row counts, primary keys and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, get, lit

from strata.functions.aggregates import row_count, sum_where
from strata.functions.columns import ColumnOrName, named
from strata.functions.numbers import percent
from strata.operators.conform import union_all
from strata.sources.inline import inline_table


@dataclass(frozen=True)
class KeyConstraint:
    """A table and its expected primary key column."""

    rows: DataFrame
    key: str


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from the ``key`` column of ``children`` to the column of the same name in ``parents``."""

    children: DataFrame
    parents: DataFrame
    key: str


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), row_count().alias("row_count"))
        for name, df in tables.items()
    )


def compute_control_totals(
    tables: Mapping[str, tuple[DataFrame, ColumnOrName | None]], total_col: str
) -> DataFrame:
    """Return ``table_name``, ``row_count`` and the sum of the amount column, if any, for each table.

    Totals that reconcile from bronze to gold show that no layer dropped or duplicated rows.
    """
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            row_count().alias("row_count"),
            (lit(None) if amount_col is None else F.sum(amount_col)).alias(total_col),
        )
        for name, (df, amount_col) in tables.items()
    )


def audit_primary_keys(tables: Mapping[str, KeyConstraint]) -> DataFrame:
    """Count total rows, non-empty rows, non-null keys, distinct keys and duplicate keys per table."""
    spark = next(iter(tables.values())).rows.sparkSession
    key_rows = union_all(
        table.rows.select(
            lit(index).alias("index"),
            named(table.key).cast("string").alias("key"),
            reduce(
                or_, (named(column).isNotNull() for column in table.rows.columns)
            ).alias("is_filled"),
        )
        for index, table in enumerate(tables.values())
    )
    key_counts = key_rows.groupBy("index", "key").agg(
        row_count().alias("rows"), count_if("is_filled").alias("filled")
    )
    zero_counts = inline_table(
        spark,
        [(index, None, 0, 0) for index in range(len(tables))],
        key_counts.schema.toNullable(),
    )
    has_key = col("key").isNotNull()
    by_table = key_counts.unionByName(zero_counts).groupBy("index")
    return by_table.agg(
        get(lit(list(tables)), "index").alias("table_name"),
        get(lit([table.key for table in tables.values()]), "index").alias("key_column"),
        F.sum("rows").alias("row_count"),
        F.sum("filled").alias("non_empty_rows"),
        sum_where(has_key, "rows").alias("non_null_keys"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
    ).drop("index")


def audit_foreign_keys(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Count null-key, matched and orphaned child rows per foreign key.

    Uses a union and a single aggregation by key instead of a join. Partial aggregation reduces a hot
    key to one row per task before the shuffle, and duplicate parent keys cause no fan-out.
    """
    spark = next(iter(foreign_keys.values())).children.sparkSession
    key_rows = union_all(
        df.select(
            lit(index).alias("index"),
            named(fk.key).cast("string").alias("key"),
            lit(is_child).alias("is_child"),
        )
        for index, fk in enumerate(foreign_keys.values())
        for df, is_child in ((fk.children, True), (fk.parents, False))
    )
    key_counts = key_rows.groupBy("index", "key").agg(
        count_if("is_child").alias("rows"),
        bool_or(~col("is_child")).alias("has_parent"),
    )
    zero_counts = inline_table(
        spark,
        [(index, None, 0, False) for index in range(len(foreign_keys))],
        key_counts.schema.toNullable(),
    )
    is_matched = col("key").isNotNull() & col("has_parent")
    is_orphan = col("key").isNotNull() & ~col("has_parent")
    by_foreign_key = key_counts.unionByName(zero_counts).groupBy("index")
    return by_foreign_key.agg(
        get(lit(list(foreign_keys)), "index").alias("link_name"),
        F.sum("rows").alias("child_rows"),
        sum_where(col("key").isNull(), "rows").alias("null_key_rows"),
        sum_where(is_matched, "rows").alias("matched_rows"),
        sum_where(is_orphan, "rows").alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        percent(sum_where(is_matched, "rows"), F.sum("rows")).alias("pct_matched"),
    ).drop("index")

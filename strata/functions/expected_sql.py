"""Helpers for building the reference SQL (DuckDB dialect) that defines each query's expected result.

The reference SQL is written for clarity, not speed. It is only used by tests to validate query results.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-01'"


def parse_iso_date(text: str) -> str:
    return rf"(CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END)"


def utc_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    timestamp = f"try_cast({text} AS TIMESTAMPTZ)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN make_timestamp(epoch_us({timestamp})) END)"


def age(birth_date: str) -> str:
    return f"trunc(({AS_OF} - {birth_date}) / 365.25)::INT"


def month(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def rounded(value: str, scale: int) -> str:
    return f"round(({value})::DECIMAL(38, 9), {scale})::DOUBLE"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def percent_where(condition: str) -> str:
    return rounded(f"100.0 * {count_where(condition)} / count(*)", 1)


def unpivot_table(table: str) -> str:
    """Build SQL that unpivots a table into ``column_name``, ``column_position`` and a string ``value`` per cell."""
    return f"""
    SELECT column_name, column_position, value, is_cell
    FROM (SELECT column_name, (row_number() OVER ())::INT AS column_position FROM (DESCRIBE SELECT * FROM {table}))
    LEFT JOIN (
        SELECT *, true AS is_cell
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)"""


def table_totals(
    total_name: str, total_type: str, **tables: tuple[str, str | None]
) -> str:
    """Build SQL for one row of control totals per table, given each table's query and optional aggregate."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, ({total_expr or 'NULL'})::{total_type} AS {total_name} "
        f"FROM ({query})"
        for name, (query, total_expr) in tables.items()
    )


def empty_as_null_ctes(**string_columns: str) -> str:
    """Build a WITH clause that converts empty strings to null in the given columns, as a CSV round trip does."""
    ctes = [
        f"{table} AS (SELECT * REPLACE ({', '.join(map(_empty_as_null, column_names.split()))}) FROM {table})"
        for table, column_names in string_columns.items()
    ]
    return f"WITH {', '.join(ctes)} "


def _empty_as_null(column: str) -> str:
    return f"nullif({column}, '') AS {column}"

"""Helpers for referencing columns and reusing expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name. Use for column names read from files."""
    return col(quoted(name))


def computed_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream operations reuse its result instead of recomputing it.

    Spark inlines an expression into filters and aggregates once per reference, which multiplies
    the cost of expensive work such as parsing. It does not inline expressions out of a generator.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once instead of once per element that ``body`` iterates over."""
    return transform(array(expr), body)[0]

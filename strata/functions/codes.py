"""Helpers for decoding flags and code values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from strata.functions.columns import ColumnOrName, as_column


def is_code(column: ColumnOrName, code: object) -> Column:
    """Check whether ``column`` equals ``code`` using null-safe equality, so the result is never null."""
    return as_column(column).eqNullSafe(code)


def decode(
    column: ColumnOrName, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up each code in a small static mapping, returning ``default`` for unmapped codes and nulls."""
    code = as_column(column)
    cases = [when(code == key, value) for key, value in mapping.items()]
    return coalesce(*cases, lit(default))

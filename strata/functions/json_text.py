"""Strict JSON object parsing without loss of numeric precision.

Spark's parser ignores trailing content after the first value, and converts numbers through floating
point even when they are read as strings. To avoid both, numbers and booleans are first quoted and prefixed
with a marker, and the object is wrapped in a two-element array whose second element contains the marker.
The marker is randomly generated, so input data cannot spoof it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    when,
)

from strata.functions.columns import let

_MARKER = f"m{uuid.uuid4().hex[:15]}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false"
_NEXT_LITERAL = rf'\G((?:{_STRING}|[^"\dtf-]++)*+)({_LITERAL})(?=\s*+[,}}\]])'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_object(text: Column, field_names: Sequence[str] | None = None) -> Column:
    """Parse ``field_names`` into a struct, or all fields into a map; null unless the text is one complete JSON object.

    Extract the values with ``value_text`` and ``literal_text``.
    """
    schema = (
        "map<string, string>"
        if field_names is None
        else f"struct<{' string, '.join([*field_names, _MARKER])} string>"
    )
    quoted = regexp_replace(text, _NEXT_LITERAL, f'$1"{_MARKER}$2"')
    envelope = concat(lit(f'{{"{_MARKER}":['), quoted, lit(f',{{"{_MARKER}":""}}]}}'))

    def unwrap_envelope(parsed: Column) -> Column:
        is_complete = (size(parsed[_MARKER]) == 2) & get(parsed[_MARKER], 1)[
            _MARKER
        ].isNotNull()
        return when(parsed["rejected"].isNull() & is_complete, get(parsed[_MARKER], 0))

    return let(
        from_json(
            envelope,
            f"{_MARKER} array<{schema}>, rejected string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_envelope,
    )


def literal_text(value: Column) -> Column:
    """Return the original text of a parsed number or boolean, or null for any other value."""
    return when(value.startswith(_MARKER), substr(value, lit(len(_MARKER) + 1)))


def value_text(value: Column) -> Column:
    """Return the unescaped content of a parsed string, or the JSON text of any other value."""
    nested_json = when(
        value.contains(_MARKER), regexp_replace(value, f'"{_MARKER}([^"]*)"', "$1")
    )
    return coalesce(literal_text(value), nested_json, value)

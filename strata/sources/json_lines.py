"""JSON Lines sources with schema inference and schema evolution (new fields and type widening)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    ltrim,
    sort_array,
    split_part,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)

from strata.functions.columns import computed_once
from strata.functions.json_text import literal_text, parse_object
from strata.sources.landing import FILE_STREAM_OPTIONS, add_lineage

UNPARSED = "_unparsed"
OBJECT_FOLDER = "object"

# Preserve microseconds; the default JSON formats truncate timestamps to milliseconds.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_LONG_DIGITS, _DECIMAL_DIGITS = 18, 38


@dataclass(frozen=True)
class Field:
    """A top-level JSON field: its value ``kinds``, maximum integer and fractional digits, and target column."""

    name: str
    kinds: list[str]
    digits: int
    places: int
    column: str

    def kind(self) -> str:
        """Return the narrowest kind that fits all values: ``whole``, ``decimal``, ``boolean`` or ``text``."""
        if len(self.kinds) == 1:
            return self.kinds[0]
        return "decimal" if set(self.kinds) == {"whole", "decimal"} else "text"

    def data_type(self) -> DataType:
        """Return a lossless Spark type, falling back to string for numbers that exceed decimal precision."""
        if self.kind() == "boolean":
            return BooleanType()
        if self.kind() == "text" or self.digits + self.places > _DECIMAL_DIGITS:
            return StringType()
        is_long = self.kind() == "whole" and self.digits <= _LONG_DIGITS
        return LongType() if is_long else DecimalType(_DECIMAL_DIGITS, self.places)


def write_records(records: DataFrame, folder: str, object_column: str) -> None:
    """Write records to a new folder, partitioned by object as ``table=<lowercase name>/object=<name>``.

    Null fields are omitted and empty strings are written, so the two remain distinguishable.
    """
    partition_columns = {
        "table": lower(object_column),
        OBJECT_FOLDER: col(object_column),
    }
    writer = records.withColumns(partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.options(ignoreNullFields=True, **_TIME_FORMATS).json(folder)


def read_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Recursively read all JSON Lines files under ``folder``."""
    return (
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, **_TIME_FORMATS)
        .json(folder)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream non-blank lines from files under ``folder`` as a ``fields`` map with lineage columns.

    Lines that are not complete JSON objects have null ``fields`` and are preserved in ``_unparsed``.
    """
    lines = add_lineage(
        spark.readStream.options(
            recursiveFileLookup=True, lineSep="\n", **FILE_STREAM_OPTIONS
        ).text(folder)
    )
    parsed = lines.filter(col("value").rlike(r"\S")).withColumn(
        "fields", computed_once(parse_object(col("value")))
    )
    return parsed.withColumn(UNPARSED, when(col("fields").isNull(), col("value"))).drop(
        "value"
    )


def infer_fields(lines: DataFrame, group_column: str) -> dict[str, list[Field]]:
    """Infer the fields for each value of ``group_column`` in a single pass, skipping all-null fields."""
    values = lines.select(group_column, explode_outer("fields")).withColumn(
        "literal", literal_text(col("value"))
    )
    literal = lower("literal")
    mantissa = ltrim(substring_index(literal, "e", 1), lit("-"))
    integer_digits = F.length(substring_index(mantissa, ".", 1))
    exponent = zeroifnull(split_part(literal, lit("e"), lit(2)).try_cast("double"))
    kind = (
        when(literal.isNull(), "text")
        .when(literal.isin("true", "false"), "boolean")
        .when(literal.contains(".") | literal.contains("e"), "decimal")
        .otherwise("whole")
    )
    lengths = [
        integer_digits + exponent,
        F.length(split_part(mantissa, lit("."), lit(2))) - exponent,
    ]
    field_stats = values.groupBy(
        group_column, when(col("value").isNotNull(), col("key"))
    ).agg(
        sort_array(collect_set(kind)),
        *(
            least(greatest(F.max(length), lit(0)), lit(_DECIMAL_DIGITS + 1)).cast("int")
            for length in lengths
        ),
    )
    fields = defaultdict(list)
    for group, name, *stats in field_stats.collect():
        fields[group] += [] if name is None else [Field(name, *stats, column=name)]
    return {
        group: sorted(group_fields, key=lambda field: field.name)
        for group, group_fields in fields.items()
    }


def widen_fields(
    existing: Sequence[Field], inferred: Sequence[Field], reserved: Collection[str]
) -> list[Field]:
    """Merge inferred fields into the existing ones, widening types and appending new fields.

    Existing fields keep their position and column name. Column names are case-insensitive, and
    a new field whose name is already used or ``reserved`` gets a numeric suffix.
    """
    fields = {field.name: field for field in existing}
    for new in inferred:
        old = fields.get(new.name)
        if old is None:
            used_names = {
                "",
                *reserved,
                *(field.column.lower() for field in fields.values()),
            }
            candidates = chain(
                [new.name], (f"{new.name}_{suffix}" for suffix in count(2))
            )
            old = replace(
                new,
                column=next(
                    name for name in candidates if name.lower() not in used_names
                ),
            )
        kinds = sorted({*old.kinds, *new.kinds})
        fields[new.name] = Field(
            new.name,
            kinds,
            max(old.digits, new.digits),
            max(old.places, new.places),
            old.column,
        )
    return list(fields.values())

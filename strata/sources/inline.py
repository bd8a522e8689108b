"""Small tables defined inline, such as lookup tables and run summaries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from the given rows.

    Passing the rows as an Arrow table embeds them in the query plan, so Spark knows their size and
    can read them without starting a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

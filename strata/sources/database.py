"""Read tables directly from an external relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import named


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC source table, read with predicate pushdown and column pruning.

    If ``split_column`` (numeric, date or timestamp) is set, the read is range-partitioned on that
    column across ``connections`` parallel connections. ``options`` holds credentials and other
    JDBC options.
    """

    url: str = field(repr=False)
    table: str
    split_column: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        options = {
            "url": self.url,
            "dbtable": self.table,
            "fetchsize": "10000",
            **self.options,
        }
        df = spark.read.format("jdbc").options(**options).load()
        if self.split_column is None:
            return df
        column = named(self.split_column)
        lower_bound, upper_bound = df.agg(
            F.min(column).cast("string"), F.max(column).cast("string")
        ).first()
        if lower_bound is None:
            return df
        partition_options = {
            "partitionColumn": self.split_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return (
            spark.read.format("jdbc")
            .options(**options, **partition_options, numPartitions=self.connections)
            .load()
        )

"""Single-pass aggregation at multiple grains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from strata.sources.inline import inline_table


@dataclass(frozen=True)
class Grain:
    """A named grouping by one column, or the grand total if ``column`` is omitted."""

    name: str
    column: str | None = None


def explode_by_grain(df: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Emit each row once per grain, with the grain name in ``grain`` and the grouping value in ``member``.

    Grouping by these two columns emulates grouping sets, but also yields a grand total for empty
    input: each grand total gets an extra row of nulls, which sums and other column aggregates
    ignore. Pre-aggregate the input to limit the number of exploded rows.
    """
    labels = [
        struct(
            lit(grain.name).alias("grain"),
            (col(grain.column) if grain.column else lit(None))
            .cast("string")
            .alias("member"),
        )
        for grain in grains
    ]
    total_placeholders = inline_table(
        df.sparkSession,
        [[grain.name] for grain in grains if not grain.column],
        "grain string",
    )
    return df.select("*", inline(array(*labels))).unionByName(
        total_placeholders, allowMissingColumns=True
    )

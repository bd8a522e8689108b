"""Column expressions for documents, and the join key that links compact results back to their document."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from strata.functions.columns import ColumnOrName, named
from strata.operators.joins import lookup_join
from strata.operators.ranking import get_top_n_per_group
from strata.plans.reuse import materialize

WORD = r"[^\x20\x09-\x0D]+"
DOC_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: ColumnOrName = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def words(text: ColumnOrName = "text") -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def doc_key() -> Column:
    """Return the composite key column ``doc``, made of the id and a hash of the text.

    It distinguishes documents with null or duplicate ids. Unlike a digest of the text alone, it
    avoids skew by distributing a large group of duplicates across all tasks.
    """
    return struct("doc_id", xxhash64(or_empty())).cast(DOC_KEY).alias("doc")


def tie_break(docs_df: DataFrame) -> Column:
    """Return ``tie_break``, a hash of all columns but ``text``, of any type, for ordering rows with the same key."""
    other_columns = [
        named(name).cast("string") for name in docs_df.columns if name != "text"
    ]
    return xxhash64(*other_columns).alias("tie_break")


def pack_rows(docs_df: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and append ``columns``."""
    return docs_df.select(struct("*").alias("row"), *columns)


def unpack_rows(
    packed_df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns from the ``row`` struct, followed by ``result_columns``."""
    result_columns = result_columns or {}
    input_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    columns = {**{name: col("row")[name] for name in input_names}, **result_columns}
    # Rename last, or a lambda in a result could resolve an intermediate column to an input column of the same name.
    return packed_df.select(
        *(column.alias(f"_{i}") for i, column in enumerate(columns.values()))
    ).toDF(*columns)


def filter_by_doc_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df`` for each ``doc`` key in ``keys_df``. The texts are shuffled once."""
    deduped_df = get_top_n_per_group(
        pack_rows(docs_df, doc_key(), tie_break(docs_df)),
        ["doc"],
        [col("tie_break")],
        1,
        "rank",
    )
    return unpack_rows(
        deduped_df.join(keys_df.select("doc").hint("merge"), "doc", "left_semi")
    )


def split_hot_duplicates(
    df: DataFrame,
    oversized_groups_df: DataFrame,
    keys: Sequence[str],
    max_count: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``draw`` occurs more than ``max_count`` times in the oversized groups, and the rest.

    ``draw`` is a hash of id and text, so the duplicate rows can only be distributed by row number.
    """
    hash_counts_df = (
        lookup_join(df, oversized_groups_df, keys, "left_semi").groupBy("draw").count()
    )
    hot_hashes_df = materialize(
        hash_counts_df.filter(col("count") > max_count), "repeated"
    )
    return lookup_join(df, hot_hashes_df, ["draw"], "left_semi"), lookup_join(
        df, hot_hashes_df, ["draw"], "left_anti"
    )

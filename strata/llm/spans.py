"""Helpers for removing spans from documents. Spans are zero-based ``[start, end)`` ranges of words or bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    zip_with,
)

from strata.llm.documents import doc_key, pack_rows


def merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``removed`` array for each ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "is_first", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_run_ids = flagged.withColumn(
        "run", F.sum(col("is_first").cast("int")).over(doc_window)
    )
    runs = with_run_ids.groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def join_spans_to_documents(merged_spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Return every document as a ``row`` struct, with its ``removed`` spans and their total length ``n_removed``."""
    rows = pack_rows(docs, doc_key()).join(merged_spans.hint("merge"), "doc", "left")
    removed = coalesce("removed", array())
    n_removed = aggregate(
        removed,
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return rows.select("row", removed.alias("removed"), n_removed.alias("n_removed"))


def slice_remaining_segments(
    length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply the 1-based ``slice_fn(start, count)`` to each segment outside ``removed`` in a text of ``length`` units."""
    starts = array_prepend(col("removed.end"), 0)
    ends = array_append(col("removed.start"), length)
    return zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))

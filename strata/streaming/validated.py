"""Streaming appends validated against declarative data quality rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation

from strata.operators.rules import Rule, keep_valid, report_from_counters, rule_counters
from strata.sources.inline import inline_table
from strata.storage.catalog import Table
from strata.storage.warehouse import Warehouse
from strata.streaming.sinks import for_each_available_batch, is_batch_applied


def append_validated(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    rules: Sequence[Rule],
    conform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Conform and append the new rows that pass all drop rules; return the cumulative rule report.

    Rule metrics are collected in the same pass that writes a micro-batch and are committed
    atomically with its rows, so a restart can neither lose nor double-count them.
    """
    counters = rule_counters(rules)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(warehouse, table, batch_id):
            return
        observation = Observation()
        counts = warehouse.notes(table).get("rule_counts", {})
        draft = warehouse.draft_batch(
            table, conform(keep_valid(batch_df.observe(observation, *counters), rules))
        )
        totals = {
            name: counts.get(name, 0) + count for name, count in observation.get.items()
        }
        warehouse.append(draft, batch_id=batch_id, rule_counts=totals)

    for_each_available_batch(warehouse, table.name, stream_df, append_batch)
    warehouse.ensure(table, warehouse.schema(table) or conform(stream_df).schema)
    counts = warehouse.notes(table).get("rule_counts", {})
    counts_schema = stream_df.agg(*counters).schema
    totals = inline_table(
        warehouse.spark,
        [[counts.get(name, 0) for name in counts_schema.names]],
        counts_schema,
    )
    return report_from_counters(totals, rules)

"""Connected components by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from strata.operators.joins import lookup_join
from strata.plans.reuse import Materializer


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``node`` and its ``component`` label, given materialized edges from ``a`` to ``b``.

    Each iteration labels a node with whichever of itself and its neighbours has the smallest hash, then
    contracts nodes that share a label. The hash is reseeded every iteration, so even a long chain shrinks
    by a constant fraction each time. High-degree nodes are pre-aggregated before a shuffle or salted.
    """
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges_df.isEmpty():
        seed = lit(len(label_mappings))
        min_endpoint = least(
            *(
                struct(
                    xxhash64(seed, endpoint).alias("hash"), col(endpoint).alias("name")
                )
                for endpoint in ("a", "b")
            )
        )
        candidates_df = edges_df.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("best")
        )
        labels_df = materialize(
            candidates_df.groupBy("node").agg(F.min("best")["name"].alias("component"))
        )
        relabelled_df = edges_df
        for endpoint in ("a", "b"):
            relabelled_df = lookup_join(
                relabelled_df,
                labels_df.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
                key_source=edges_df,
            )
        contracted_df = relabelled_df.filter("new_a <> new_b").select(
            least("new_a", "new_b"), greatest("new_a", "new_b")
        )
        edges_df = materialize(contracted_df.toDF("a", "b").distinct())
        label_mappings.append(labels_df)

    components_df = label_mappings.pop()
    for labels_df in reversed(label_mappings):
        joined_df = lookup_join(
            labels_df,
            components_df.toDF("component", "final"),
            ["component"],
            spread_by=["node"],
        )
        components_df = materialize(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return components_df

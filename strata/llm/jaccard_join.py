"""Exact Jaccard similarity self-join of documents on their word shingles.

Each document is represented by its set of ``width``-word shingles, ASCII-lowercased and hashed to 64 bits.
A shorter document has a single shingle of all its words; one without words has an empty set and matches
nothing. Two documents match if the intersection of their sets is at least ``percent`` of the union.

Identical sets are deduplicated first. Candidates come from prefix filtering: matching sets share a shingle
in their prefixes, which hold their rarest shingles. The sets in that shingle's posting list are assigned to
the list's most typical set, the leader, so the many posting lists shared by near-duplicates collapse into
one candidate group. Groups are partitioned into tiles of bounded size, each joined with ``SetIndex``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from strata.functions.aggregates import row_count
from strata.llm import shingles
from strata.llm.components import connected_components
from strata.llm.documents import filter_by_doc_keys
from strata.llm.set_index import SetIndex
from strata.operators.joins import lookup_join
from strata.plans.reuse import Materializer, materialize, scratch_tables

# Groups are hashed into buckets of about this many shingles. The cost of a tile is quadratic in its size.
SHINGLES_PER_BUCKET = 2**15

# A grid replicates every set across a row or column of tiles, so each side of a grid tile takes this many buckets.
_GRID_BUCKETS = 4

# Minimum weight of a set when sizing buckets, which also bounds the number of sets per bucket.
_MIN_SET_WEIGHT = 256

_MEMBER_COLUMNS = ["leader", "set_id", "size", "copies", "shingles", "listed"]


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    hand_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    ``is_first`` flags the document with that id, and ``doc`` is the row's key. Null ids sort last, so a cluster
    with only null ids has a null ``component_id``. A null or blank text forms a singleton cluster.
    Duplicate rows each get a result, other columns are ignored, and empty input returns no rows.

    Large groups of near-duplicates avoid an all-pairs comparison. Each set is first compared only with its
    leader and two random buckets, which connects nearly all of them. Sets left outside the group's largest
    cluster are then compared with the whole group, so no edge between clusters is missed.
    """
    with scratch_tables(docs.sparkSession, "near_copies") as store:
        signatures, sets, members = _build_candidate_groups(
            docs, width, percent, hand_shingles, store
        )
        result = _join_results_to_documents(
            signatures, _find_cluster_representatives(sets, members, percent, store)
        )
        return materialize(result, "near_copies")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged. Each document without words is kept once."""
    return filter_by_doc_keys(
        docs, cluster_near_duplicates(docs, width, percent).filter("is_first")
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    hand_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return the output of ``cluster_near_duplicates`` plus ``n_links``, the number of other rows each row matches.

    This requires finding every match between distinct sets, so the cost is quadratic in the size of a
    near-duplicate group. The work is distributed across tiles, and the pairs are never materialized.
    """
    with scratch_tables(docs.sparkSession, "links") as store:
        signatures, sets, members = _build_candidate_groups(
            docs, width, percent, hand_shingles, store
        )
        link_counts = sets.join(_count_neighbors(members, percent), "set_id", "left")
        link_counts = link_counts.select(
            "digest", (zeroifnull("partners") + col("copies") - 1).alias("n_links")
        )
        by_digest = store(
            _find_cluster_representatives(sets, members, percent, store).join(
                link_counts, "digest"
            )
        )
        return materialize(
            _join_results_to_documents(
                signatures, by_digest, zeroifnull("n_links").alias("n_links")
            ),
            "links",
        )


def _build_candidate_groups(
    docs: DataFrame, width: int, percent: int, hand_shingles: int, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row signatures, the distinct sets, and the group members with their bucket count (``hands``)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    signatures = store(shingles.compute_signatures(docs, width, percent))
    sets = store(shingles.deduplicate_sets(signatures))
    ordered_sets = store(shingles.build_ordered_sets(docs, sets, width, percent, store))

    assignments = store(_assign_sets_to_leaders(ordered_sets, percent, store))
    weight = F.sum(least(greatest("size", lit(_MIN_SET_WEIGHT)), lit(hand_shingles)))
    groups = assignments.groupBy("leader").agg(
        ceil(weight / hand_shingles).alias("hands"), row_count().alias("sets")
    )
    members = lookup_join(
        assignments,
        store(groups.filter("sets > 1")),
        ["leader"],
        "inner",
        spread_by=["set_id"],
    )
    return (
        signatures,
        sets,
        store(
            members.drop("size")
            .join(ordered_sets, "set_id")
            .select(*_MEMBER_COLUMNS, "hands")
        ),
    )


def _find_cluster_representatives(
    sets: DataFrame, members: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Map each set's ``digest`` to ``first``, the representative document of its cluster."""
    edges = store(_find_spanning_edges(_assign_random_tiles(members), percent))
    multi_bucket_members = members.filter("hands > 1")
    if not multi_bucket_members.isEmpty():
        unresolved = _find_unresolved_groups(
            multi_bucket_members, connected_components(edges, store), store
        )
        edges = edges.unionByName(
            store(_find_spanning_edges(_assign_grid_tiles(unresolved), percent))
        )

    clustered = sets.join(
        connected_components(edges, store).toDF("set_id", "component"), "set_id", "left"
    )
    clustered = store(
        clustered.select(
            "digest", "doc", coalesce("component", "set_id").alias("component")
        )
    )
    representatives = store(
        clustered.groupBy("component").agg(shingles.first_document().alias("first"))
    )
    return store(
        lookup_join(
            clustered.drop("doc"), representatives, ["component"], spread_by=["digest"]
        ).drop("component")
    )


def _count_neighbors(members: DataFrame, percent: int) -> DataFrame:
    """For each ``set_id`` with matches, count the documents in the other sets it matches as ``partners``."""

    def count_tile_neighbors(tile: pa.Table) -> pa.Table:
        is_target = tile["is_target"].to_numpy()
        copies = tile["copies"].to_numpy()
        group_shingles = np.unique(tile["listed"].combine_chunks().flatten().to_numpy())
        neighbor_counts = np.zeros(len(tile), np.int64)
        for probe, matches, first_common in _probe_tile(tile, percent):
            # A pair can appear in several groups, so count it only in the group of its first common shingle.
            neighbor_counts[probe] = copies[
                matches[is_target[matches] & np.isin(first_common, group_shingles)]
            ].sum()
        return pa.table({"set_id": tile["set_id"], "partners": neighbor_counts}).filter(
            neighbor_counts > 0
        )

    tiles = _assign_grid_tiles(
        members.withColumns({"is_probe": lit(True), "probe_hands": col("hands")})
    )
    tile_counts = tiles.groupBy("leader", "tile").applyInArrow(
        count_tile_neighbors, "set_id bigint, partners bigint"
    )
    return tile_counts.groupBy("set_id").agg(F.sum("partners").alias("partners"))


def _join_results_to_documents(
    signatures: DataFrame, by_digest: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Join per-set results back to their documents. A document without a set is its own representative."""
    joined = lookup_join(
        signatures.drop("prefix"), by_digest, ["digest"], spread_by=["doc"]
    )
    first_doc = coalesce("first", "doc")
    result_cols = [
        first_doc["doc_id"].alias("component_id"),
        *extra_cols,
        (first_doc == col("doc")).alias("is_first"),
        "doc",
    ]
    return joined.select("doc.doc_id", col("size").alias("n_shingles"), *result_cols)


def _assign_sets_to_leaders(
    ordered_sets: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Pair each set with the ``leader`` of each of its posting lists, with those lists' shingles as ``listed``."""
    n_unshared = col("size") - size("shingles")
    prefix_length = greatest(
        size("shingles") - shingles.min_overlap(percent) + 1, lit(0)
    )
    postings = ordered_sets.select(
        "set_id",
        "size",
        size("shingles").alias("shared"),
        struct(n_unshared, -col("rarest"), "set_id").alias("oddness"),
        F.slice("shingles", 1, prefix_length.cast("int")).alias("prefix"),
    )
    postings = postings.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).drop("prefix")
    list_stats = postings.groupBy("shingle").agg(
        F.min("oddness")["set_id"].alias("leader"),
        F.min("size").alias("smallest"),
        row_count().alias("entries"),
    )
    # Positional filter: enough shingles must remain from this position to match the smallest set in the list.
    can_match = (100 + percent) * (col("shared") - col("place")) >= percent * (
        col("size") + col("smallest")
    )
    candidates = lookup_join(
        postings.drop("oddness"),
        store(list_stats.filter("entries > 1")),
        ["shingle"],
        "inner",
        can_match,
    )
    return candidates.groupBy("set_id", "size", "leader").agg(
        collect_list("shingle").alias("listed")
    )


def _hash_bucket(seed: int, bucket_count_col: str) -> Column:
    return pmod(xxhash64(lit(seed), "set_id"), col(bucket_count_col))


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Hash each set into up to two tiles and replicate the leader to all. A small group has a single tile."""
    is_leader = col("set_id") == col("leader")
    buckets = array_distinct(array(_hash_bucket(1, "hands"), _hash_bucket(2, "hands")))
    tiles = when(is_leader, sequence(lit(0), col("hands") - 1)).otherwise(buckets)
    return members.select(
        *_MEMBER_COLUMNS, explode(tiles).alias("tile"), lit(True).alias("is_probe")
    )


def _find_unresolved_groups(
    members: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Return groups with sets outside their largest cluster. Those sets are the probes, in ``probe_hands`` buckets."""
    clustered = members.join(components.toDF("set_id", "component"), "set_id", "left")
    clustered = store(
        clustered.withColumn("component", coalesce("component", "set_id"))
    )
    cluster_sizes = clustered.groupBy("leader", "hands", "component").agg(
        row_count().alias("sets")
    )
    probe_fraction = 1 - F.max("sets") / F.sum("sets")
    groups = cluster_sizes.groupBy("leader").agg(
        F.max(struct("sets", "component"))["component"].alias("main"),
        ceil(F.max("hands") * probe_fraction).alias("probe_hands"),
    )
    unresolved = lookup_join(
        clustered,
        store(groups.filter("probe_hands > 0")),
        ["leader"],
        "inner",
        spread_by=["set_id"],
    )
    return unresolved.withColumn("is_probe", col("component") != col("main"))


def _assign_grid_tiles(members: DataFrame) -> DataFrame:
    """Hash the probes into grid rows and all group members (the targets) into columns. Each cell is a tile."""
    members = members.withColumns(
        {name: ceil(col(name) / _GRID_BUCKETS) for name in ("probe_hands", "hands")}
    )
    row = _hash_bucket(3, "probe_hands")
    column = _hash_bucket(4, "hands")
    n_cols = col("hands")
    target_tiles = sequence(column, column + (col("probe_hands") - 1) * n_cols, n_cols)
    probe_tiles = when(
        col("is_probe"), sequence(row * n_cols, (row + 1) * n_cols - 1)
    ).otherwise(array())
    tiles = members.withColumn("tile", explode(array_union(target_tiles, probe_tiles)))
    is_probe = col("is_probe") & (expr("tile div hands") == row)
    is_target = col("tile") % n_cols == column
    return tiles.select(
        *_MEMBER_COLUMNS,
        "tile",
        is_probe.alias("is_probe"),
        is_target.alias("is_target"),
    )


def _find_spanning_edges(tiles: DataFrame, percent: int) -> DataFrame:
    """Return edges from ``a`` to ``b``, at most one per set in a tile, that preserve its connected components."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        # Sort the leader first so that all tiles of a group use the same root.
        ids = tile["set_id"].to_numpy()
        order = np.lexsort((ids, ids != tile["leader"].to_numpy()))
        ids, roots = ids[order], np.arange(len(tile))
        for probe, matches, _ in _probe_tile(tile.take(order), percent):
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        return pa.table({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])

    projected = tiles.select("leader", "tile", "set_id", "size", "shingles", "is_probe")
    return projected.groupBy("leader", "tile").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )


def _probe_tile(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    shingle_lists = tile["shingles"].combine_chunks()
    counts = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    index = SetIndex(
        tile["size"].to_numpy(), counts, shingle_lists.flatten().to_numpy(), percent
    )
    return index.answers(tile["is_probe"].to_numpy())

"""Semantic id collisions, the similarity graph and its connected components.

All functions take a table of ``gers_id`` and ``tokens``, and process each distinct id once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from placeweave.operators.components import connected_components, with_component
from placeweave.operators.ranking import with_row_number
from placeweave.operators.skew import balanced_join, lookup_join
from placeweave.semantic.crowds import count_intra_cluster_links, with_dense_clusters
from placeweave.semantic.quantizer import SUBSPACES
from placeweave.semantic.signatures import packed, similar_pairs
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

MIN_JACCARD = 0.5


def find_collisions(ids: DataFrame) -> DataFrame:
    """Return the places with identical semantic ids, numbered from 0 within each group."""
    collisions = (
        _CodeGroups(ids).members.filter("group_size > 1").select("gers_id", "group_id")
    )
    return with_row_number(collisions, ["group_id"], ["gers_id"]).selectExpr(
        "gers_id", "group_id", "group_size", "int(rank_no - 1) AS suffix_no"
    )


def similarity_graph(ids: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Return all place pairs whose token sets have at least the given Jaccard similarity."""
    groups = _CodeGroups(ids)
    self_pairs = groups.codes.filter("group_size > 1").select(
        "group_id", "group_id", lit(SUBSPACES)
    )
    codes = groups.codes.withColumn("crowd", lit(0))
    pairs = similar_pairs(
        codes, groups.count, _max_hamming_distance(min_jaccard)
    ).union(self_pairs)
    for side in ("one", "other"):
        members = groups.members.selectExpr(
            f"group_id AS {side}", f"gers_id AS {side}_id"
        )
        pairs = balanced_join(checkpoint(pairs), members, [side])
    return pairs.filter("one != other OR one_id < other_id").selectExpr(
        "least(one_id, other_id) AS left_id",
        "greatest(one_id, other_id) AS right_id",
        "shared_tokens",
        f"shared_tokens / ({2 * SUBSPACES} - shared_tokens) AS jaccard",
    )


def graph_components(ids: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Return each place's ``degree`` and connected component in the similarity graph."""
    groups = _CodeGroups(ids)
    max_distance = _max_hamming_distance(min_jaccard)
    codes = with_dense_clusters(groups.codes, groups.count, max_distance)
    edges = checkpoint(
        similar_pairs(codes, groups.count, max_distance).select("one", "other")
    )
    group_sizes = groups.codes.select("group_id", "group_size")
    symmetric_edges = edges.union(edges.select("other", "one"))
    degrees = (
        lookup_join(symmetric_edges, group_sizes.toDF("other", "links"), ["other"])
        .selectExpr("one AS group_id", "links")
        .union(group_sizes.selectExpr("group_id", "group_size - 1"))
        .union(count_intra_cluster_links(codes, max_distance))
        .groupBy("group_id")
        .agg(F.sum("links").alias("degree"))
    )
    centre_edges = codes.filter("crowd > 0").select("group_id", "centre")
    assignments = with_component(
        group_sizes, connected_components(edges.union(centre_edges)), "group_id"
    )
    components = assignments.groupBy("component").agg(
        F.min("group_id").alias("component_id"),
        F.sum("group_size").alias("component_size"),
    )
    group_stats = lookup_join(assignments, components, ["component"]).join(
        degrees, "group_id"
    )
    return lookup_join(
        groups.members.drop("group_size"), group_stats, ["group_id"]
    ).select("gers_id", "degree", "component_id", "component_size")


class _CodeGroups:
    """Distinct ``codes``, each keyed by its minimum ``gers_id``, and their ``members``."""

    def __init__(self, ids: DataFrame) -> None:
        ids = checkpoint(ids.select("gers_id", packed().alias("code")))
        group_size = count("*").alias("group_size")
        codes = ids.groupBy("code").agg(F.min("gers_id").alias("group_id"), group_size)
        self.codes, self.count = checkpoint_and_count(codes)
        self.members = checkpoint(lookup_join(ids, self.codes, ["code"]).drop("code"))


def _max_hamming_distance(min_jaccard: float) -> int:
    """Return the maximum number of subspaces two ids can differ in and meet ``min_jaccard``."""
    return SUBSPACES - math.ceil(2 * SUBSPACES * min_jaccard / (1 + min_jaccard) - 1e-9)

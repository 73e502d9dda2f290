"""Dense clusters of near-duplicate semantic ids, such as those of a chain's branches.

Most members of a cluster are linked to each other, so their links are counted, not materialised.
Input rows have a ``group_id``, a packed ``code`` and its number of places as ``group_size``.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    struct,
    xxhash64,
)

from placeweave.operators.ranking import top_n_per_group
from placeweave.operators.skew import balanced_join, lookup_join
from placeweave.semantic.quantizer import SUBSPACES
from placeweave.semantic.signatures import (
    CROWD_BITS,
    Signatures,
    shared_tokens,
    with_signatures,
)
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

# Oversized signature buckets reveal a dense cluster, even if it is a tiny fraction of all codes.
MIN_BUCKET = 250
# Cluster centres are chosen from a fixed-size sample of each of the largest buckets.
SAMPLED_BUCKETS = 2**CROWD_BITS - 1
SAMPLE_PER_BUCKET = 64
MIN_SAMPLED = 16


def with_dense_clusters(codes: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Add ``crowd`` (cluster id, 0 if none), ``centre`` and ``ring`` (distance to the centre).

    Every member is within Hamming distance ``max_distance`` of its centre, and so is linked to it.
    Which clusters are detected affects only performance, not results.
    """
    centres = [
        struct(
            lit(cluster_id).alias("crowd"),
            lit(row.group_id).alias("centre"),
            *(
                lit(word).cast("bigint").alias(name)
                for name, word in row.code.asDict().items()
            ),
        )
        for cluster_id, row in enumerate(
            _find_centres(codes, count, max_distance), start=1
        )
    ]
    if not centres:
        return codes.selectExpr("*", "0 AS crowd", "group_id AS centre", "0 AS ring")
    first_cluster = F.min(struct("near.crowd", "near.centre", "ring")).alias("first")
    members = (
        codes.withColumn("near", explode(array(*centres)))
        .withColumn("ring", SUBSPACES - shared_tokens("code", "near"))
        .filter(col("ring") <= max_distance)
        .groupBy("group_id")
        .agg(first_cluster)
    )
    assignments = codes.join(members.select("group_id", "first.*"), "group_id", "left")
    return checkpoint(assignments.fillna({"crowd": 0}))


def count_intra_cluster_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Return partial ``links`` counts that sum to each ``group_id``'s links within its cluster.

    By the triangle inequality, two members are always linked if their distances to the centre
    (``ring``) sum to at most ``max_distance``, so these links are counted from per-distance totals.
    Only the remaining, more distant members are compared pairwise.
    """
    members = codes.filter("crowd > 0")
    distance_totals = members.groupBy("crowd", "ring").agg(
        F.sum("group_size").alias("links")
    )
    probes = members.selectExpr(
        "group_id",
        "code AS own_code",
        "crowd",
        f"{max_distance} - ring AS last_certain",
        f"explode(sequence(0, {max_distance})) AS ring",
    )
    guaranteed_links = lookup_join(
        probes.filter("ring <= last_certain"),
        distance_totals,
        ["crowd", "ring"],
        "inner",
    )
    verified_links = balanced_join(
        probes.filter("ring > last_certain"),
        members.selectExpr("crowd", "ring", "code", "group_size AS links"),
        ["crowd", "ring"],
    ).filter(shared_tokens("own_code", "code") >= SUBSPACES - max_distance)
    self_link_offsets = members.selectExpr("group_id", "-group_size AS links")
    return self_link_offsets.union(
        guaranteed_links.select(*self_link_offsets.columns)
    ).union(verified_links.select(*self_link_offsets.columns))


def _find_centres(codes: DataFrame, count: int, max_distance: int) -> list[Row]:
    """Return the most central sampled code of each cluster, starting with the largest buckets."""
    signatures = Signatures.cheapest(max_distance, count)
    code_signatures = with_signatures(codes, signatures.one_set_per_block)
    bucket_sizes = (
        code_signatures.groupBy("signature").count().filter(col("count") >= MIN_BUCKET)
    )
    largest_buckets, num_buckets = checkpoint_and_count(
        bucket_sizes.orderBy(desc("count")).limit(SAMPLED_BUCKETS)
    )
    if not num_buckets:
        return []
    members = code_signatures.join(broadcast(largest_buckets), "signature")
    sample = top_n_per_group(
        members, ["signature"], [xxhash64("group_id")], SAMPLE_PER_BUCKET
    )
    buckets = sample.groupBy("count", "signature").agg(
        collect_list(struct("group_id", "code"))
    )

    centres = []
    for _, _, rows in buckets.orderBy(desc("count"), "signature").collect():
        is_unassigned = (_hamming_distances(rows, centres) > max_distance).all(axis=1)
        rows = list(itertools.compress(rows, is_unassigned))
        if len(rows) >= MIN_SAMPLED:
            similarity = np.maximum(
                max_distance + 1 - _hamming_distances(rows, rows), 0
            )
            best_index = similarity.sum(axis=1).argmax()
            if np.count_nonzero(similarity[best_index]) >= MIN_SAMPLED:
                centres.append(rows[best_index])
    return centres


def _hamming_distances(rows: list[Row], other_rows: list[Row]) -> np.ndarray:
    """Return the pairwise Hamming distances, in subspaces, between the codes of two row lists."""
    words = np.array([row.code for row in (*rows, *other_rows)], np.int64).view(
        np.uint64
    )
    diff_mask = np.bitwise_or.reduce(
        words[: len(rows), None] ^ words[len(rows) :], axis=2
    )
    return np.bitwise_count(diff_mask).astype(int)

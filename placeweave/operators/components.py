"""Connected components by iterative local contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from placeweave.operators.skew import lookup_join
from placeweave.session import register_pickle_by_value
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

register_pickle_by_value(__name__)

# A contracted graph with at most this many edges is finished in a single task.
LAST_PASS_EDGES = 250_000
EDGES_AT_ONCE = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a representative node as its ``component``.

    ``edges`` has two non-null columns of the same type. In each pass, every task contracts its own
    edges, and nodes shared between tasks link those tasks' roots into a smaller graph. Roots are
    chosen by hash, so a graph of any shape shrinks by a steady factor: the number of passes is
    logarithmic in the graph's size, regardless of its diameter. See Lacki, Mirrokni
    and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
    """
    pass_labels = []
    # The first pass keeps the input partitioning, since adjacent edges are usually co-located.
    edges = edges.toDF("node", "root").filter("node != root")
    while True:
        # A node has one root per local contraction it appears in, regardless of its degree.
        by_node = _local_roots(edges, len(pass_labels)).groupBy("node")
        roots = checkpoint(by_node.agg(sort_array(collect_set("root")).alias("roots")))
        pass_labels.append(roots.selectExpr("node", "roots[0] AS component"))
        root_edges = roots.selectExpr(
            "roots[0] AS node", "explode(roots) AS root"
        ).filter("node != root")
        edges, edge_count = checkpoint_and_count(root_edges.distinct())
        if edge_count <= LAST_PASS_EDGES:
            break
        edges = _partition_by_node(edges)
    if edge_count:
        pass_labels.append(
            _local_roots(edges.coalesce(1), len(pass_labels)).toDF("node", "component")
        )

    result = pass_labels.pop()
    while pass_labels:
        merged = lookup_join(
            pass_labels.pop(), result.toDF("component", "merged"), ["component"]
        )
        result = checkpoint(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return result


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = lookup_join(rows, components.toDF(node, "component"), [node])
    return labelled.withColumn("component", coalesce("component", node))


def _partition_by_node(edges: DataFrame) -> DataFrame:
    """Partition edges by node. The rebalance hint splits high-degree nodes across tasks."""
    both_directions = array(
        struct("node", "root"), expr("struct(root AS node, node AS root)")
    )
    return (
        edges.filter("node != root")
        .select(inline(both_directions))
        .hint("rebalance", "node")
    )


def _local_roots(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component within each partition-local edge batch.

    A retried task may batch its edges differently, so the result is checkpointed before the
    shuffle to avoid mixing the outputs of two attempts.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            endpoints = pa.chunked_array(
                table["node"].chunks + table["root"].chunks
            ).combine_chunks()
            encoded = endpoints.dictionary_encode()
            nodes = encoded.dictionary
            node_indices = encoded.indices.to_numpy()
            priority = np.empty(len(nodes), dtype=np.int64)
            priority[node_indices] = np.append(
                table["node_priority"], table["root_priority"]
            )
            order = np.argsort(priority)
            src, dst = np.argsort(order)[node_indices].reshape(2, -1)
            roots = order[min_reachable_nodes(src, dst, len(nodes))]
            yield pa.record_batch(
                {"node": nodes.take(order), "root": nodes.take(roots)}
            )

    priorities = {
        f"{endpoint}_priority": xxhash64(endpoint, lit(pass_no))
        for endpoint in edges.columns
    }
    return checkpoint(
        edges.withColumns(priorities).mapInArrow(find_roots, edges.schema.toNullable())
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= EDGES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def min_reachable_nodes(
    one: np.ndarray, other: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes indexed from 0."""
    root = np.arange(node_count)
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        roots_differ = root[one] != root[other]
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
    return root

"""Parallel greedy one-to-one matching that gives the same result as a sequential pass.

Entities with the same candidates at the same costs, such as places with identical coordinates, are
matched in id order. They are grouped into a queue and only queues are paired, so the work for such
a group is linear in its size rather than quadratic.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, rank, xxhash64

from placeweave.operators.components import connected_components
from placeweave.operators.ranking import top_n_per_group, with_row_number
from placeweave.operators.skew import anti_join, lookup_join, semi_join
from placeweave.session import register_pickle_by_value, choose_partition_count
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

register_pickle_by_value(__name__)

_SIDES = ["left", "right"]
_QUEUES = ["left_queue", "right_queue"]
_ORDER = ["cost", *_SIDES]


def greedy_matching(
    pairs: DataFrame,
    left: str,
    right: str,
    cost: Column,
    *,
    members: Sequence[DataFrame] | None = None,
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """Select pairs in order of cost and then ids, skipping any with an already matched side.

    If ``members`` provides (queue, id) rows for each side, each row of ``pairs`` references two
    queues and represents the cross product of their ids. The result contains ids in either case.

    Two exact steps alternate until no candidates remain. The first accepts mutual best pairs,
    which resolves most of the graph and splits up the rest. The second sequentially matches the
    best ``pairs_per_task`` pairs of each remaining component, which resolves the long chains and
    ties on which the first step converges slowly.
    """
    queue_pairs = checkpoint(
        pairs.withColumnsRenamed(dict(zip((left, right), _QUEUES)))
    )
    members = members or [
        queue_pairs.select(queue, queue).distinct() for queue in _QUEUES
    ]
    unmatched = [
        with_row_number(df.toDF("queue", "id"), ["queue"], ["id"]) for df in members
    ]
    unmatched = [checkpoint(df.drop("group_size")) for df in unmatched]
    candidates = queue_pairs.select(cost.alias("cost"), *_QUEUES)
    step_results = []
    for match_step in cycle(
        (_match_mutual_best, partial(_match_within_components, most=pairs_per_task))
    ):
        new_matches = checkpoint(match_step(candidates, unmatched))
        step_results.append(new_matches)
        matched_ids = (new_matches.select(col(side).alias("id")) for side in _SIDES)
        unmatched = [
            checkpoint(anti_join(df, ids, ["id"]))
            for df, ids in zip(unmatched, matched_ids)
        ]
        for queue, df in zip(_QUEUES, unmatched):
            candidates = semi_join(
                candidates, df.withColumnRenamed("queue", queue), [queue]
            )
        candidates, candidate_count = checkpoint_and_count(candidates)
        if not candidate_count:
            break
    matches = lookup_join(
        reduce(DataFrame.unionByName, step_results), queue_pairs, _QUEUES, "inner"
    )
    return matches.withColumnsRenamed({"left": left, "right": right}).select(
        *pairs.columns
    )


def _with_queue_heads(pairs: DataFrame, unmatched: Sequence[DataFrame]) -> DataFrame:
    """Add each side's head id, head rank and queue size, dropping pairs with an empty queue."""
    for side, df in zip(_SIDES, unmatched):
        heads = df.groupBy("queue").agg(F.min("id"), F.min("rank_no"), F.count("*"))
        heads = heads.toDF(f"{side}_queue", side, f"{side}_rank", f"{side}_size")
        pairs = lookup_join(pairs, heads, [f"{side}_queue"], "inner")
    return pairs


def _match_mutual_best(pairs: DataFrame, unmatched: Sequence[DataFrame]) -> DataFrame:
    """Match mutual best queues member by member, or only their heads if either has a cost tie."""
    left_best = _best_pairs_per_queue(pairs, "left", "right", unmatched[1])
    right_best = _best_pairs_per_queue(pairs, "right", "left", unmatched[0])
    mutual = checkpoint(left_best.join(right_best, _QUEUES))
    match_count = expr(
        "IF(left_ties + right_ties = 2, least(left_size, right_size), 1) AS turns"
    )
    best = checkpoint(
        _with_queue_heads(mutual, unmatched).select(
            *_QUEUES, "left_rank", "right_rank", match_count
        )
    )
    left_members, right_members = (
        lookup_join(
            df.toDF(f"{side}_queue", side, "rank_no"), best, [f"{side}_queue"], "inner"
        )
        .withColumn("turn", col("rank_no") - col(f"{side}_rank"))
        .filter("turn < turns")
        .select(*_QUEUES, "turn", side)
        for side, df in zip(_SIDES, unmatched)
    )
    return left_members.join(right_members, [*_QUEUES, "turn"]).drop("turn")


def _best_pairs_per_queue(
    pairs: DataFrame, side: str, other_side: str, other_members: DataFrame
) -> DataFrame:
    """Return the best pair and tie count for each queue on ``side``.

    Only the lowest-cost pairs are joined to the other side's queue heads.
    """
    queue_col = f"{side}_queue"
    partner_col = f"{other_side}_queue"
    cost_rank = rank().over(Window.partitionBy(queue_col).orderBy("cost"))
    min_cost_pairs = checkpoint(
        pairs.withColumn("place", cost_rank).filter("place = 1").select(*_QUEUES)
    )
    heads = other_members.groupBy("queue").agg(F.min("id")).toDF(partner_col, "head")
    aggs = min_by(partner_col, "head").alias(partner_col), F.count("*").alias(
        f"{side}_ties"
    )
    return (
        lookup_join(min_cost_pairs, heads, [partner_col], "inner")
        .groupBy(queue_col)
        .agg(*aggs)
    )


def _match_within_components(
    pairs: DataFrame, unmatched: Sequence[DataFrame], most: int
) -> DataFrame:
    """Match each component in one task, using up to ``most`` best pairs and ``most`` queued ids."""
    pairs = checkpoint(_with_queue_heads(pairs, unmatched))
    # Node ids are hashes. A collision is harmless: the two components are processed together.
    nodes = [xxhash64(lit(side), f"{side}_queue").alias("node") for side in _SIDES]
    components = connected_components(pairs.select(*nodes))

    def limit_per_component(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        labelled, count = checkpoint_and_count(
            lookup_join(df, components, ["node"], "inner")
        )
        return (
            top_n_per_group(labelled, ["component"], order_by, most)
            if count > most
            else labelled
        )

    def get_queue_tails(side: str, node: Column, df: DataFrame) -> DataFrame:
        heads = (
            pairs.select(f"{side}_queue", f"{side}_rank")
            .filter(f"{side}_size > 1")
            .distinct()
        )
        members = df.toDF(f"{side}_queue", side, "rank_no")
        queued = lookup_join(members, heads, [f"{side}_queue"], "inner")
        offset = expr(f"rank_no - {side}_rank AS turn")
        return queued.select(f"{side}_queue", side, node, offset).filter("turn > 0")

    def match_component(component_pairs: pa.Table, tails: pa.Table) -> pa.Table:
        return _match_sequentially(
            component_pairs, tails, is_whole=len(component_pairs) < most
        )

    left_tails, right_tails = map(get_queue_tails, _SIDES, nodes, unmatched)
    tails = limit_per_component(
        left_tails.unionByName(right_tails, True), ["turn", "node"]
    )
    best_pairs = limit_per_component(pairs.select("*", nodes[0]), _ORDER)
    num_partitions = choose_partition_count(pairs)
    best_pairs, tails = (
        df.repartition(num_partitions, "component") for df in (best_pairs, tails)
    )
    cogrouped = best_pairs.groupBy("component").cogroup(tails.groupBy("component"))
    return cogrouped.applyInArrow(
        match_component, pairs.select(*_SIDES, *_QUEUES).schema
    )


def _match_sequentially(pairs: pa.Table, tails: pa.Table, is_whole: bool) -> pa.Table:
    """Match greedily in order, stopping once an omitted pair or id could affect the result."""
    left_queues, right_queues = (_Queues(side, pairs, tails) for side in _SIDES)
    heap = sorted(zip(*pairs.select([*_ORDER, *_QUEUES]).to_pydict().values()))
    cutoff = None if is_whole else heap[-1]
    matches = []
    while heap and (is_whole or heap[0] <= cutoff):
        cost, *ids, left_key, right_key = heap[0]
        if not left_queues.sizes[left_key] or not right_queues.sizes[right_key]:
            heapq.heappop(heap)
        elif not left_queues.ids[left_key] or not right_queues.ids[right_key]:
            break
        elif ids != (
            heads := [left_queues.ids[left_key][-1], right_queues.ids[right_key][-1]]
        ):
            heapq.heapreplace(heap, (cost, *heads, left_key, right_key))
        else:
            matches.append(
                (
                    left_queues.take(left_key),
                    right_queues.take(right_key),
                    left_key,
                    right_key,
                )
            )
    schema = pairs.select([*_SIDES, *_QUEUES]).schema
    return (
        pa.table(list(zip(*matches)), schema=schema)
        if matches
        else schema.empty_table()
    )


class _Queues:
    """One side's queues in a task: their full ``sizes`` and the loaded ``ids``, stored head last."""

    def __init__(self, side: str, pairs: pa.Table, tails: pa.Table) -> None:
        self.sizes = Counter()
        self.ids = defaultdict(list)
        side_tails = tails.select([f"{side}_queue", side, "turn"]).drop_null()
        for queue, member, _ in zip(
            *side_tails.sort_by([("turn", "descending")]).to_pydict().values()
        ):
            self.ids[queue].append(member)
        heads = pairs.select([f"{side}_queue", side, f"{side}_size"]).to_pydict()
        for queue, head, size in set(zip(*heads.values())):
            self.ids[queue].append(head)
            self.sizes[queue] = size

    def take(self, queue: object) -> object:
        self.sizes[queue] -= 1
        return self.ids[queue].pop()

"""Tests that shard loads match a sequential greedy assignment of groups."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from placeweave.llm.sharding import (
    assign_shards,
    assign_to_least_loaded,
    text_digest,
    text_size,
    write_shards,
)
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def reference_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


def assign(docs, n_shards):
    return assign_shards(docs, n_shards, text_digest(), text_size(), col("doc_id"))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 300), st.integers(1, 60)), st.integers(1, 9))
def test_batched_assignment_matches_sequential_greedy(counts, n_shards):
    loads, assigned_counts = [0] * n_shards, Counter()
    heap = [(0, shard) for shard in range(n_shards)]
    for size, first, last, shard_cycle in assign_to_least_loaded(
        heap, sorted(counts.items(), reverse=True)
    ):
        assert first == assigned_counts[size] + 1
        assigned_counts[size] = last
        for n in range(last - first + 1):
            loads[shard_cycle[n % len(shard_cycle)]] += size
    assert assigned_counts == counts
    assert sorted(loads) == reference_shard_loads(Counter(counts).elements(), n_shards)


def test_assigns_a_trillion_equal_size_groups_in_two_batches():
    assert (
        len(
            list(
                assign_to_least_loaded(
                    [(0, shard) for shard in range(40)], [(100, 10**12 + 1)]
                )
            )
        )
        == 2
    )


def test_groups_are_colocated_and_slots_are_contiguous(
    frame, several_tasks, either_size
):
    rng = random.Random(0)
    texts = [prose(rng.randrange(20), rng.randrange(30)) for _ in range(600)] + [
        "hot"
    ] * 300
    rows = [*enumerate(texts), *make_edge_case_rows("hot")]
    result = assign(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA), "shard", "rank_no"), 7
    )
    assert_same_rows(result.select("doc_id", "text"), rows)
    assert_extra_columns_preserved(result)

    loads = Counter()
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in result.collect():
        text = row.text or ""
        loads[row.shard] += len(text.encode()) + 16
        group_sizes[text] += len(text.encode()) + 16
        shards_by_text[text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(loads.values()) == reference_shard_loads(group_sizes.values(), 7)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_writes_to_lowest_shard_ids_when_fewer_groups_than_shards(
    spark, documents, tmp_path
):
    write_shards(
        documents(["a", "a long text that outweighs two", "a"]), 5, tmp_path / "shards"
    )
    stored = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(stored, [(1, 0, 0), (0, 1, 0), (2, 1, 1)])


def test_handles_empty_input_and_rejects_zero_shards(documents):
    assert assign(documents([]), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign(documents([]), 0)

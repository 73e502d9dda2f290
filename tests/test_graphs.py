"""Test graph operators against sequential implementations on long chains, hubs and ties."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from placeweave.operators import components
from placeweave.operators.greedy_matching import greedy_matching
from tests.helpers import (
    assert_same_rows,
    greedy_match,
    connected_components,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("several_tasks")


def test_connected_components_handles_long_chain_hub_and_small_groups(
    frame, monkeypatch
):
    monkeypatch.setattr(components, "LAST_PASS_EDGES", 40)
    rng = random.Random(1)
    chain_edges = pairwise(rng.sample(range(2_000), 2_000))
    hub_edges = ((5_000, spoke) for spoke in range(4_000, 5_000))
    sparse_edges = (
        (rng.randrange(6_000, 7_000), rng.randrange(6_000, 7_000)) for _ in range(400)
    )
    edges = [*chain_edges, *hub_edges, *sparse_edges, (9_000, 9_000)]
    edges_df = frame(edges, "one long, other long").repartition(4)
    labels = to_tuples(components.connected_components(edges_df))
    assert connected_components(labels) == connected_components(edges)
    assert len(dict(labels)) == len(labels)
    assert len({label for _, label in labels}) == len(connected_components(edges))


@pytest.mark.parametrize("pairs_per_task", [150, 1_000_000])
def test_greedy_matching_equals_sequential_reference(frame, pairs_per_task):
    rng = random.Random(2)
    ascending_chain = [(step // 2, (step + 1) // 2, step) for step in range(200)]
    tied_pairs = [(a, b, 5) for a in range(500, 510) for b in range(500, 510)]
    random_pairs = {
        (rng.randrange(600, 640), rng.randrange(600, 640)) for _ in range(100)
    }
    pairs = (
        ascending_chain
        + tied_pairs
        + [(*pair, rng.randrange(5)) for pair in random_pairs]
    )
    pairs_df = frame(pairs, "a int, b int, price int")
    actual = greedy_matching(
        pairs_df, "a", "b", col("price"), pairs_per_task=pairs_per_task
    )
    assert_same_rows(
        actual, greedy_match(sorted(pairs, key=lambda pair: (pair[2], pair)))
    )


@pytest.mark.parametrize("pairs_per_task", [60, 1_000_000])
def test_matching_queues_equals_matching_expanded_member_pairs(frame, pairs_per_task):
    rng = random.Random(3)
    sides = [
        [(int(rng.expovariate(0.2)), member) for member in range(90)] for _ in "ab"
    ]
    pairs = [
        (a, b, rng.randrange(3))
        for a in range(20)
        for b in range(20)
        if rng.random() < 0.3
    ]
    members = [frame(side, "queue int, id int") for side in sides]
    pairs_df = frame(pairs, "a int, b int, price int")
    options = {"pairs_per_task": pairs_per_task}
    actual = greedy_matching(
        pairs_df, "a", "b", col("price"), members=members, **options
    )
    member_pairs = [
        (left_id, right_id, cost)
        for (a, b, cost), (left_queue, left_id), (right_queue, right_id) in product(
            pairs, *sides
        )
        if (a, b) == (left_queue, right_queue)
    ]
    assert_same_rows(
        actual, greedy_match(sorted(member_pairs, key=lambda pair: (pair[2], pair)))
    )

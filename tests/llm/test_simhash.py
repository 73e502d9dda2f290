"""Tests for SimHash fingerprints and near-duplicate clusters against an all-pairs reference."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, collect_set

from placeweave.llm.gray_index import gray_rank, key_masks
from placeweave.llm.gray_tree import find_component_roots
from placeweave.llm.simhash import (
    drop_near_duplicates,
    duplicate_classes,
    with_components,
)
from tests.helpers import assert_same_rows, connected_components, get_physical_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
    ngrams,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = split_on_whitespace(text)
    shingles = ngrams(words, min(4, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_groups(fingerprints, max_distance):
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    edges = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return connected_components((fingerprints[i], fingerprints[j]) for i, j in edges)


def generate_nearby_fingerprints(seed, count):
    """Generate fingerprints by flipping bits in earlier ones, so many pairs are near the Hamming threshold."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(map(signed, fingerprints)))


def test_duplicate_classes_match_brute_force(frame):
    texts = [f"{prose(n % 3, 400)} {prose(n, n // 3)}".swapcase() for n in range(60)]
    rows = [
        *enumerate([*texts, "one", "One  two", "one two", "a b c d"]),
        *make_edge_case_rows(prose(0, 400)),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = {
        member: members
        for members in reference_groups(fingerprints, 4)
        for member in members
    }
    pairs = [(doc_id, bits) for (doc_id, _), bits in zip(rows, fingerprints)]
    expected = [
        (
            doc_id,
            bits,
            min(
                n for n, b in pairs if n is not None and b in clusters.get(bits, {bits})
            ),
        )
        for doc_id, bits in pairs
    ]
    assert clusters
    assert_same_rows(
        duplicate_classes(with_conflicting_columns(frame(rows, DOCS_SCHEMA))), expected
    )


def test_splitting_buckets_into_runs_preserves_components(frame, several_tasks):
    fingerprints = generate_nearby_fingerprints(0, 1500)
    labelled = with_components(
        frame(zip(fingerprints), "fingerprint long"), 4, run_size=9
    )
    groups = labelled.groupBy("component").agg(collect_set("fingerprint")).collect()
    assert {
        frozenset(group) for _, group in groups if len(group) > 1
    } == reference_groups(fingerprints, 4)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_components_do_not_cross_run_boundaries(distance):
    fingerprints = generate_nearby_fingerprints(distance, 900)
    offsets = [0, 1, 3, 400, len(fingerprints)]
    roots = find_component_roots(np.array(fingerprints), np.array(offsets), distance)
    by_run = (
        reference_groups(fingerprints[a:b], distance)
        for a, b in itertools.pairwise(offsets)
    )
    assert connected_components(
        (bits, fingerprints[n]) for bits, n in zip(fingerprints, roots)
    ) == set().union(*by_run)


def test_connects_dense_cluster_without_enumerating_pairs():
    ranks = np.arange(2**15)
    assert not find_component_roots(
        ranks ^ ranks >> 1, np.array([0, len(ranks)]), 4
    ).any()


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**13])
def test_four_bit_flips_leave_at_least_one_blocking_key_unchanged(count):
    masks = key_masks(count, 4)
    rng = random.Random(count)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_gray_rank_inverts_gray_code(frame):
    ranks = [0, 1, 2, 3, 2**40 + 5, 2**63, 2**64 - 1]
    codes = frame([(signed(rank ^ rank >> 1),) for rank in ranks], "bits long")
    assert_same_rows(
        codes.select(gray_rank(col("bits"))), [(rank - 2**63,) for rank in ranks]
    )


def test_deduplication_keeps_one_row_per_cluster(frame, either_size):
    rows = [*make_edge_case_rows(prose(1)), (None, prose(2)), (None, prose(2))]
    rows += [(7, prose(3)), (7, prose(3) + " ")]
    docs = with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in (7, 900, 903, 904, 904, 905, None)],
    )
    assert_extra_columns_preserved(deduplicated)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(text|first)#", get_physical_plan(deduplicated)
            )
        )
        == 1
    )


def test_handles_empty_input(documents):
    assert duplicate_classes(documents([])).collect() == []

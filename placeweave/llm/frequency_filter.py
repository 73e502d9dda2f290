"""A log-frequency Bloom filter for storing approximate key counts.

Each count is quantized to its bit length, and the key is inserted once per level. A lookup probes
the levels in order until one is absent. The level is never underestimated, and the probability of
overestimating it by n falls exponentially in n. See Talbot and Osborne, "Smoothed Bloom
Filter Language Models: Tera-Scale LMs on the Cheap" (2007).

The filter is range-partitioned by 64-bit key into pages, each sized for the keys it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from placeweave.llm.ngrams import splitmix64_mix
from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Together these give a false positive rate of about 1 in 80 probes.
BITS_PER_ENTRY = 10
NUM_HASHES = 4
# Small enough for a batch's hashes to stay in the CPU cache.
PROBE_BATCH_SIZE = 2**15


def build_page(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter page sized for the given distinct keys and their positive counts."""
    _, levels = np.frexp(counts)
    bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 8 + 64) * 8, bool)
    for level in range(int(levels.max(initial=0))):
        keys = keys[levels > level]
        levels = levels[levels > level]
        for positions in _places(keys, level, len(bits)):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def get_page_index(keys: np.ndarray, page_count: int) -> np.ndarray:
    """Return the page index of each key. The index is non-decreasing in the key."""
    return ((keys >> 32) * page_count >> 32).view(np.int64)


def concat_pages(
    pages: Iterable[tuple[int, bytes]], page_count: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated pages with their bit offsets and sizes. Missing pages are empty."""
    buffer = bytearray(1)
    bit_offsets = np.zeros(page_count, np.int64)
    sizes = np.full(page_count, 8, np.uint64)
    for page_index, bits in pages:
        bit_offsets[page_index], sizes[page_index] = 8 * len(buffer), 8 * len(bits)
        buffer += bits
    return np.frombuffer(buffer, np.uint8), bit_offsets, sizes


def read_levels(bloom_filter: tuple[np.ndarray, ...], keys: np.ndarray) -> np.ndarray:
    """Return the quantized count of each key, or 0 if it is absent."""
    bits, bit_offsets, sizes = bloom_filter
    levels = np.zeros(len(keys), np.int8)
    page_indices = get_page_index(keys, len(sizes))
    for start in range(0, len(keys), PROBE_BATCH_SIZE):
        active = np.arange(start, min(start + PROBE_BATCH_SIZE, len(keys)))
        level = 0
        while len(active):
            present = np.ones(len(active), np.uint8)
            offsets = bit_offsets[page_indices[active]]
            for positions in _places(keys[active], level, sizes[page_indices[active]]):
                present &= bits[offsets + positions >> 3] >> (
                    positions.astype(np.uint8) & 7
                )
            active = active[present.view(bool)]
            level = level + 1
            levels[active] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, 0.75 * np.exp2(levels, dtype=float) - 0.5, 0.0)


def _places(
    keys: np.ndarray, level: int, num_bits: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield each key's bit positions at a level, by double hashing with the halves of one hash."""
    hashes = splitmix64_mix(keys + level)
    probe_hash = hashes & 0xFFFFFFFF
    step = hashes >> 32
    for _ in range(NUM_HASHES):
        yield (probe_hash * num_bits >> 32).view(np.int64)
        probe_hash = (probe_hash + step) & 0xFFFFFFFF

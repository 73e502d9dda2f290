"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding if and only if each token, and each pair of adjacent tokens,
is the encoding of its own bytes. All words are therefore tokenized by greedy longest match, all
adjacent pairs are verified at once, and only the words that fail fall back to step-by-step
merging. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from placeweave.llm.batches import to_list_array, to_byte_buffer
from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

LONG_WORD_BYTES = 128

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """A BPE vocabulary that maps bytes to token ids, and its merge rules in rank order."""

    def __init__(
        self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        # Reserve one extra id so the key of a pair ending in -1 cannot collide with another pair.
        self._size = max(ids.values()) + 2
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        left, right, self._made = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * self._size + right)
        self._merge_of = dict(zip(self._pairs.tolist(), enumerate(self._made.tolist())))

        # For each token: the rank of the merge that produces it (-1 for a byte) and its two inputs.
        ranks = np.arange(len(rules))
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        self._rank[self._made], self._left[self._made], self._right[self._made] = (
            ranks,
            left,
            right,
        )
        is_ordered = np.maximum(self._rank[left], self._rank[right]) < ranks
        if not (is_ordered & (self._rank[self._made] == ranks)).all():
            raise ValueError(
                "every token must be made by one merge, after those of its halves"
            )

        self._arises = np.zeros(self._size, bool)
        self._arises[self._byte_ids] = True
        for (left_id, right_id, token), is_valid in zip(
            rules, self._stay_apart(left, right, ranks)
        ):
            self._arises[token] = (
                is_valid and self._arises[left_id] and self._arises[right_id]
            )

        # Token trie: edge n, keyed by its parent node and a byte, leads to node n.
        prefixes = sorted(
            {token[:end] for token in ids for end in range(1, len(token) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        longest = {}
        for prefix in prefixes:
            longest[prefix] = (
                (ids[prefix], len(prefix)) if prefix in ids else longest[prefix[:-1]]
            )
        self._token_above, self._length_above = map(np.array, zip(*longest.values()))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        tokens, offsets = self.propose(words)
        failed = self.failures(tokens, offsets)
        is_long = pc.binary_length(words).to_numpy()[failed] > LONG_WORD_BYTES
        short_idx = failed[~is_long]
        long_idx = failed[is_long]
        encodings = (
            to_list_array(tokens, offsets),
            to_list_array(*self._merge_together(words.take(short_idx))),
            pa.array(
                map(self._merge_alone, words.take(long_idx).to_pylist()),
                pa.list_(pa.int64()),
            ),
        )
        encoding_idx = np.arange(len(words))
        encoding_idx[np.append(short_idx, long_idx)] = len(words) + np.arange(
            len(failed)
        )
        return pa.concat_arrays(encodings).take(encoding_idx).cast(pa.list_(pa.int32()))

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning the tokens and each word's offsets.

        Long words are split into chunks that are processed together, to bound the iteration count.
        """
        data, offsets = to_byte_buffer(words)
        long_idx = np.flatnonzero(np.diff(offsets) > LONG_WORD_BYTES)
        splits = (
            np.arange(offsets[n], offsets[n + 1], LONG_WORD_BYTES)[1:] for n in long_idx
        )
        boundaries = np.sort(np.concatenate([offsets, *splits]))
        start, limit = boundaries[:-1], boundaries[1:]
        token_at = np.full(len(data), -1)
        while len(start):
            token_at[start], end = self._longest_matches(data, start, limit)
            start = end[end < limit]
            limit = limit[end < limit]
        token_starts = np.flatnonzero(token_at >= 0)
        return token_at[token_starts], np.searchsorted(token_starts, offsets)

    def failures(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposed tokens differ from their BPE encoding."""
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_valid = self._arises[tokens]
        is_valid[pair_idx] &= self._stay_apart(
            tokens[pair_idx], tokens[pair_idx + 1], _NO_MERGE_RANK
        )
        return np.flatnonzero(np.bincount(word_idx[~is_valid]))

    def _merge_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE on a batch, merging each word's leftmost lowest-ranked pair per step."""
        data, offsets = to_byte_buffer(words)
        # Follow each word with a -1 separator that never merges. Removed tokens also become -1.
        tokens = np.insert(np.take(self._byte_ids, data), offsets[1:], -1)
        offsets = offsets + np.arange(len(offsets))
        positions = np.arange(len(tokens))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def get_priority(pos: np.ndarray) -> np.ndarray:
            return self._merge_rank(tokens[pos], tokens[next_pos[pos]]) << 32 | pos

        priority = get_priority(positions)
        spans = np.column_stack([offsets[:-1], offsets[1:] - 1])
        while len(spans):
            best = np.minimum.reduceat(priority, spans.ravel())[::2]
            can_merge = best >> 32 < _NO_MERGE_RANK
            best, spans = best[can_merge], spans[can_merge]
            pos = best & 0xFFFFFFFF
            removed = next_pos[pos]
            tokens[pos], tokens[removed], priority[removed] = (
                self._made[best >> 32],
                -1,
                _NO_MERGE_RANK << 32,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            priority[pos], priority[prev_pos[pos]] = get_priority(pos), get_priority(
                prev_pos[pos]
            )
        token_starts = np.flatnonzero(tokens >= 0)
        return tokens[token_starts], np.searchsorted(token_starts, offsets)

    def _merge_alone(self, word: bytes) -> list[int]:
        """Run exact BPE on a single long word, using a min-heap of candidate merges."""
        get_merge = self._merge_of.get
        size = self._size
        end = len(word)
        tokens = [self._byte_ids[byte] for byte in word]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        merges = [
            get_merge(left * size + right) for left, right in zip(tokens, tokens[1:])
        ] + [None]
        heap = sorted((merge, pos) for pos, merge in enumerate(merges) if merge)
        while heap:
            merge, pos = heapq.heappop(heap)
            if merges[pos] is not merge:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], merges[pos], merges[removed] = (
                merge[1],
                None,
                None,
                None,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    merges[left] = get_merge(
                        tokens[left] * size + tokens[next_pos[left]]
                    )
                    if merges[left]:
                        heapq.heappush(heap, (merges[left], left))
        return [token for token in tokens if token is not None]

    def _longest_matches(
        self, data: np.ndarray, start: np.ndarray, limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each ``start`` within its ``limit``, and its end offset."""
        deepest = node = np.full(len(start), -1)
        search_idx, pos = np.arange(len(start)), start
        while len(search_idx):
            child = self._edges.get_indexer(node * 256 + data[pos])
            deepest[search_idx] = np.maximum(child, node)
            active = np.flatnonzero((child >= 0) & (pos + 1 < limit))
            search_idx = search_idx[active]
            node = child[active]
            pos, limit = pos[active] + 1, limit[active]
        return self._token_above[deepest], start + self._length_above[deepest]

    def _merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._size + right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge below ``rank_limit`` crosses.

        The merges that produced the tokens are undone in reverse order. At each step, the two
        tokens at the boundary must not have a merge that would precede the one just undone.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses = self._merge_rank(left, right) < rank_limit
            is_valid[pair_idx[crosses]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~crosses & (np.maximum(left_rank, right_rank) >= 0))
            # Ties go to the leftmost pair, so a boundary merge precedes the right token's merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._right[left], left)[active]
            right = np.where(undo_left, right, self._left[right])[active]
            pair_idx = pair_idx[active]
        return is_valid

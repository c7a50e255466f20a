"""Apply byte-pair encoding (BPE) merges to a batch of words."""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tiffinhouse.llm.ragged import from_bytes, find_runs, to_lists

_NO_MERGE = -1
_WORD_BREAK = -1
_MERGED_AWAY = -2


class MergeTable:
    """A lookup table from token pairs to merged tokens. A token's id is also the rank of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pair_ranks[np.iinfo(np.int64).max] = _NO_MERGE
        self._pairs, self._ranks = np.array(sorted(pair_ranks.items())).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `_NO_MERGE` if it has none."""
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


class _PairIndex:
    """An inverted index from token pairs, keyed by merge rank, to their start positions."""

    def __init__(self, size: int) -> None:
        self._postings: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        self._current = np.full(size, _NO_MERGE)

    def __bool__(self) -> bool:
        return bool(self._queue)

    def post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs that now start at `positions`, invalidating earlier postings for those positions."""
        self._current[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_MERGE])
        distinct_ranks, offsets = find_runs(entries >> 32)
        positions = entries & 0xFFFFFFFF
        for rank, (start, stop) in zip(
            distinct_ranks.tolist(), pairwise(offsets.tolist()), strict=True
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._queue, rank)
            self._postings[rank].append(positions[start:stop])

    def withdraw(self, positions: np.ndarray) -> None:
        """Invalidate the pairs that start at `positions`."""
        self._current[positions] = _NO_MERGE

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest queued rank and return it with the sorted positions where its pair is still valid."""
        rank = heapq.heappop(self._queue)
        positions = np.concatenate(self._postings.pop(rank))
        return rank, find_runs(np.sort(positions[self._current[positions] == rank]))[0]


def apply_merges(words: pa.Array, merges: MergeTable) -> pa.ListArray:
    """Return the token ids of each word.

    The bytes of all words form one doubly linked list. Merges are applied in rank order. Each visits only the indexed
    positions of its pair, then reindexes the adjacent pairs on both sides.
    """
    word_bytes, offsets = from_bytes(words)
    tokens = np.insert(merges.byte_ids[word_bytes], offsets, _WORD_BREAK)
    prev_pos = np.arange(len(tokens)) - 1
    next_pos = np.arange(len(tokens)) + 1
    index = _PairIndex(len(tokens))
    index.post(np.arange(len(tokens) - 1), merges.rank(tokens[:-1], tokens[1:]))
    while index:
        rank, left = index.pop()
        if not len(left):
            continue
        left = _drop_overlapping_pairs(left, next_pos)
        right = next_pos[left]
        tokens[left], tokens[right] = rank, _MERGED_AWAY
        next_pos[left] = successors = next_pos[right]
        prev_pos[successors] = left
        affected = np.concatenate([prev_pos[left], left])
        index.withdraw(right)
        index.post(affected, merges.rank(tokens[affected], tokens[next_pos[affected]]))
    tokens = tokens[tokens != _MERGED_AWAY].astype(np.int32)
    word_breaks = np.flatnonzero(tokens == _WORD_BREAK)
    return to_lists(
        tokens[tokens != _WORD_BREAK], word_breaks - np.arange(len(word_breaks))
    )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in 'aaaa', starting from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]

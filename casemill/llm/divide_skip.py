"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip splits the lists into long and short ones. It merges the short lists with a heap,
skipping entries that cannot reach the threshold, then probes the long lists by binary search for
the remaining candidates (Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches", 2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from casemill.llm.batches import bounds_of, concat_ranges, run_start_mask

# The paper's cost ratio of a probe to a heap operation. Low here because probes are vectorised.
_PROBE_COST = 0.002
_BITS_PER_TOKEN = 3


class InvertedIndex:
    """Maps each token to a sorted posting list of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        _, self._list_of_token = np.unique(tokens, return_inverse=True)
        self._bounds = offsets
        # Store all posting lists in one sorted array, packed as ``list_id << 32 | set_id``.
        self._entries = np.sort(self._list_of_token << 32 | set_ids)
        self._starts = np.flatnonzero(run_start_mask(self._entries >> 32))
        self._lengths = np.diff(self._starts, append=len(tokens))
        is_shared = self._lengths[self._list_of_token] > 1
        self._shared_sizes = np.bincount(set_ids[is_shared], minlength=len(self.sizes))

        bitmap_words = 1 + _BITS_PER_TOKEN * len(tokens) // (64 * len(self.sizes))
        self._bitmaps = np.zeros((bitmap_words, len(self.sizes)), np.uint64)
        flat_indices = (tokens >> 6).astype(np.int64) % bitmap_words * len(
            self.sizes
        ) + set_ids
        np.bitwise_xor.at(
            self._bitmaps.ravel(), flat_indices, np.uint64(1) << (tokens & 63)
        )

    def overlap_bounds(self, query: int) -> np.ndarray:
        """Return an upper bound on each set's overlap with set ``query``, without scanning lists.

        Each token flips one bit of its set's bitmap, so the Hamming distance between two bitmaps
        is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
        "Bitmap filter", 2020).
        """
        bit_diffs = np.bitwise_count(self._bitmaps ^ self._bitmaps[:, query, None])
        bitmap_bound = (
            self.sizes + self.sizes[query] - bit_diffs.sum(axis=0, dtype=np.int32)
        ) >> 1
        return np.minimum(
            bitmap_bound, np.minimum(self._shared_sizes, self._shared_sizes[query])
        )

    def search(
        self, query: int, threshold: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each eligible set and its overlap with set ``query``, if at least ``threshold``."""
        list_ids = self._list_of_token[self._bounds[query] : self._bounds[query + 1]]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        max_length = self._lengths[list_ids[0]]
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(max_length) + 1))
        )
        long_lists = np.sort(list_ids[:n_long]) << 32
        short_lists = list_ids[n_long:]

        lengths = self._lengths[short_lists]
        set_ids = (
            self._entries[concat_ranges(self._starts[short_lists], lengths)]
            & 0xFFFFFFFF
        )
        eligible_idx = np.flatnonzero(eligible[set_ids])
        offsets = np.searchsorted(eligible_idx, bounds_of(lengths)).tolist()
        for candidate, overlap in merge_skip(
            memoryview(set_ids[eligible_idx]), offsets, threshold - n_long
        ):
            probe_keys = long_lists | candidate
            found_keys = self._entries.take(
                self._entries.searchsorted(probe_keys), mode="clip"
            )
            overlap += np.count_nonzero(found_keys == probe_keys)
            if overlap >= threshold:
                yield candidate, overlap


def merge_skip(
    entries: Sequence[int], offsets: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value that appears in at least ``threshold`` lists.

    ``entries`` holds the concatenated lists, each sorted ascending and delimited by ``offsets``.
    """
    heap = [
        (entries[start], start, stop)
        for start, stop in pairwise(offsets)
        if start < stop
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # Values below the minimum of the remaining lists cannot reach the threshold.
            while len(popped) < threshold - 1:
                popped.append(heappop(heap))
            target = heap[0][0]
        for _, pos, stop in popped:
            pos = bisect_left(entries, target, pos, stop)
            if pos < stop:
                heappush(heap, (entries[pos], pos, stop))

"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007). Runs on executors.

Suffixes are first bucketed by their leading q-gram. A suffix's *bucket pointer* is the position of its bucket in the
suffix array. The suffixes in a bucket share a prefix up to some offset, so the bucket is split by sorting on the
pointers of the suffixes at that offset. Pointers are updated immediately and buckets are refined depth first, so
later buckets reuse the results of earlier ones and need fewer refinement steps.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazecast.llm.words import run_starts

GRAM_BYTES = 8
# Adjacent buckets are refined in batches to amortise NumPy call overhead.
_SUFFIX_BATCH_SIZE = 16_384


def _grams(data: np.ndarray) -> np.ndarray:
    """Return the q-gram at each position as an integer that preserves lexicographic order, zero-padding the end."""
    padded = np.append(data, np.zeros(GRAM_BYTES, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


class SuffixArray:
    """Suffix array of a byte array. ``order`` holds the suffixes sorted by at least their first ``depth`` bytes."""

    def __init__(
        self, data: np.ndarray, depth: int, suffixes_at_once: int = _SUFFIX_BATCH_SIZE
    ):
        self._data = data
        self._depth = depth
        self._grams = _grams(data)
        self.order = np.argsort(self._grams)
        bucket_starts = run_starts(self._grams[self.order])
        bucket_sizes = np.diff(bucket_starts, append=len(data))
        # Pointers past the end are negative and decreasing, so the shorter of two exhausted suffixes sorts first.
        self._pointers = np.arange(len(data) - 1, -depth - 1, -1, dtype=np.int32)
        self._pointers[self.order] = np.repeat(bucket_starts, bucket_sizes)
        # Known common prefix length of each bucket in bytes, indexed by bucket pointer.
        self._offsets = np.full(len(data) + depth, GRAM_BYTES, np.int32)

        needs_refinement = np.repeat(
            (bucket_sizes > 1) & (GRAM_BYTES < depth), bucket_sizes
        )
        for start, stop in pairwise(
            [*bucket_starts[run_starts(bucket_starts // suffixes_at_once)], len(data)]
        ):
            positions = start + np.flatnonzero(needs_refinement[start:stop])
            while len(positions):
                positions = self._refine(positions)

    def _refine(self, positions: np.ndarray) -> np.ndarray:
        """Split the buckets at the given suffix array positions and return the positions that still need refinement."""
        suffixes = self.order[positions]
        buckets = self._pointers[suffixes].astype(np.int64)
        offsets = self._offsets[buckets]
        lookahead_pointers = self._pointers[suffixes + offsets]
        sort_keys = (buckets << 32) + lookahead_pointers
        sort_order = np.argsort(sort_keys)
        bucket_starts = run_starts(sort_keys[sort_order])
        bucket_sizes = np.diff(bucket_starts, append=len(positions))
        prefix_lengths = np.minimum(
            offsets[bucket_starts]
            + self._offsets[lookahead_pointers[sort_order[bucket_starts]]],
            self._depth,
        )

        self.order[positions] = suffixes = suffixes[sort_order]
        self._pointers[suffixes] = np.repeat(positions[bucket_starts], bucket_sizes)
        self._offsets[positions[bucket_starts]] = prefix_lengths
        return positions[
            np.repeat((bucket_sizes > 1) & (prefix_lengths < self._depth), bucket_sizes)
        ]

    def repeats(self, is_eligible: np.ndarray, copy_counts: np.ndarray) -> np.ndarray:
        """Return the eligible positions whose next ``depth`` bytes occur at least twice, in ascending order.

        Each occurrence is weighted by ``copy_counts``. Matching suffixes are adjacent in the suffix array, and
        adjacent substrings with the same trailing q-gram are compared byte by byte.
        """
        starts = self.order[is_eligible[self.order]]
        if not len(starts):
            return starts
        tail_bytes = min(self._depth, GRAM_BYTES)
        tail_grams = self._grams[starts + self._depth - tail_bytes] >> np.uint64(
            8 * (GRAM_BYTES - tail_bytes)
        )
        is_group_start = np.append(True, tail_grams[1:] != tail_grams[:-1])
        candidates = np.flatnonzero(~is_group_start)
        substrings = sliding_window_view(self._data, self._depth)
        for batch in np.array_split(
            candidates, len(candidates) * self._depth // len(self._data) + 1
        ):
            is_group_start[batch] = (
                substrings[starts[batch]] != substrings[starts[batch - 1]]
            ).any(axis=1)
        group_ids = np.cumsum(is_group_start)
        return np.sort(
            starts[np.bincount(group_ids, copy_counts[starts])[group_ids] > 1]
        )

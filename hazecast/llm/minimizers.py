"""Split texts into segments of consecutive windows that share a minimizer (Roberts et al., 2004). Runs on executors.

A window's *minimizer* is its q-gram with the smallest hash. It depends only on the window's bytes, so identical
windows have the same minimizer regardless of position, and it rarely changes between adjacent windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hazecast.llm.words import HASH_FACTOR, run_starts

# Number of windows per batch, chosen so that the working arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


class MinimizerSegments(NamedTuple):
    """Each segment's ``text`` index, ``start`` offset within that text, and number of ``windows``.

    ``bucket`` is the minimizer's hash, and ``hits`` is the number of its occurrences selected by the windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    hits: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class MinimizerScanner:
    """Finds minimizer segments for windows of ``length`` bytes and q-grams of ``gram`` bytes."""

    def __init__(self, length: int, gram: int):
        self._length, self._gram = length, gram
        buffer_size = _WINDOW_BATCH_SIZE + length
        self._powers = np.cumprod(np.full(buffer_size, HASH_FACTOR))
        self._inverse_powers = (
            np.cumprod(
                np.full(buffer_size, pow(int(HASH_FACTOR), -1, 2**64), np.uint64)
            )
            * HASH_FACTOR
        )
        self._places = np.arange(buffer_size, dtype=np.uint64)
        self._place_bits = np.uint64((1 << buffer_size.bit_length()) - 1)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute each q-gram's polynomial hash as a difference of prefix sums."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (
            prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        ) * self._inverse_powers[: len(prefix_sums) - self._gram]

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[MinimizerSegments]:
        """Yield segments that cover every window of the texts ``data[offsets[i]:offsets[i + 1]]`` exactly once.

        Periodic text has the same minimizer throughout. It is split where the minimizer's position advances, into
        segments of at most twice as many windows as there are q-grams per window, so interior segments are identical.
        """
        grams_per_window = self._length - self._gram + 1
        window_stops = np.maximum(offsets[1:] - self._length + 1, offsets[:-1])
        boundaries = np.union1d(offsets, window_stops)
        for batch_start in range(0, len(data) - self._length + 1, _WINDOW_BATCH_SIZE):
            hashes = self._hashes(
                data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self._length - 1]
            )
            packed_hashes = hashes & ~self._place_bits | self._places[: len(hashes)]
            minimizers = _sliding_minimum(packed_hashes, grams_per_window)
            batch_boundaries = (
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [batch_start, batch_start + len(minimizers)]
                        )
                    )
                ]
                - batch_start
            )
            change_points = np.union1d(run_starts(minimizers), batch_boundaries)
            buckets = hashes[minimizers[change_points] & self._place_bits].view(
                np.int64
            )
            splits = [
                run_starts(buckets),
                run_starts(change_points // grams_per_window),
                np.searchsorted(change_points, batch_boundaries),
            ]
            split_indices = np.unique(np.concatenate(splits))

            starts = batch_start + change_points[split_indices]
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            window_counts = np.diff(starts, append=batch_start + len(minimizers))
            hit_counts = np.diff(split_indices, append=len(change_points))
            columns = (
                text_indices,
                starts - offsets[text_indices],
                window_counts,
                buckets[split_indices],
                hit_counts,
            )
            yield MinimizerSegments(
                *(column[starts < window_stops[text_indices]] for column in columns)
            )

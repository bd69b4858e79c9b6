"""The words of many texts at once, as Arrow and NumPy arrays. This code runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 * 1024 * 1024
# What a row weighs besides its text. This keeps a chunk below 2^15 rows, however short they are.
ROW_OVERHEAD_BYTES = 256
# The odd number nearest to 2^64 over the golden ratio, the usual factor of multiplicative hashing.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into even parts that weigh at most ``limit`` bytes plus one row. No text is ever cut."""
    for batch in batches:
        if batch.num_rows:
            before = counts_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
            )
            parts = -(-before[-1] // limit)
            cuts = run_starts(before[:-1] * parts // before[-1])
            yield from (
                batch[start:stop] for start, stop in pairwise([*cuts, batch.num_rows])
            )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + count)`` for each pair, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def string_hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` words from each start, given every word's hash."""
    combined = np.zeros(len(starts), np.uint64)
    for step in range(length):
        combined += hashes[step:][starts]
        combined *= HASH_FACTOR
        combined ^= combined >> np.uint64(32)
    return combined


class EncodedTexts(NamedTuple):
    """Texts as numbers into a vocabulary: text ``i`` consists of ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return string_hashes(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """The words from which ``width`` words of the same text follow, themselves included."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def total_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one whole number or flag per word."""
        return np.diff(counts_to_offsets(values)[self.offsets])

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Strings of ``counts`` words each, taken in turn from ``positions`` and separated by one space."""
        return pc.binary_join(
            to_list_array(
                counts_to_offsets(counts), self.vocabulary.take(self.ids[positions])
            ),
            " ",
        )

    def expanded(
        self, offsets: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace vocabulary entry ``i`` by ``values[offsets[i]:offsets[i + 1]]``: the values and their offsets."""
        counts = np.diff(offsets)[self.ids]
        return (
            values[ranges(offsets[self.ids], counts)],
            counts_to_offsets(counts)[self.offsets],
        )


def numbered(parts: pa.ListArray) -> EncodedTexts:
    """Number the distinct strings of some lists."""
    encoded = parts.flatten().dictionary_encode()
    offsets = counts_to_offsets(parts.value_lengths().fill_null(0).to_numpy())
    return EncodedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> EncodedTexts:
    """A word is a longest run of characters other than space and U+0009 to U+000D."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return numbered(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )

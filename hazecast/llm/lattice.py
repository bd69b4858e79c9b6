"""Lattices for marginalizing over all segmentations of words into vocabulary pieces. Runs on executors."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.words import counts_to_offsets, ranges, run_starts

# Pads the positions after the end of a word. It is outside the byte range, so no piece matches it.
_PADDING = 256
_ALPHABET_SIZE = _PADDING + 1
_BYTES_PER_LATTICE = 200_000
_PART_BYTES = 64


class PieceTrie:
    """A trie for vectorized piece matching. Every single byte must be a piece, so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        piece_id_by_node = {}
        for piece_id, piece in enumerate(pieces):
            node = -1
            for byte in piece:
                node = children.setdefault(node * _ALPHABET_SIZE + byte, len(children))
            piece_id_by_node[node] = piece_id
        self.no_piece = len(pieces)
        self._edges = pd.Index(list(children), dtype=np.int64)
        self._piece_at = np.full(len(children), self.no_piece, np.int32)
        self._piece_at[list(piece_id_by_node)] = list(piece_id_by_node.values())
        self._are_joined = np.zeros((_PADDING, _PADDING), bool)
        for bigram in {pair for piece in pieces for pair in pairwise(piece)}:
            self._are_joined[bigram] = True

    def part_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word ``offsets`` in ``data``, adding a split point about every ``_PART_BYTES`` in long words.

        Words are only split between two bytes that are not adjacent in any piece. Every segmentation has a boundary
        there, so the word's probability is the product of its parts' probabilities.
        """
        excess_lengths = np.maximum(np.diff(offsets) - _PART_BYTES, 0)
        word_positions = ranges(
            np.full(len(excess_lengths), _PART_BYTES), excess_lengths
        )
        positions = np.repeat(offsets[:-1], excess_lengths) + word_positions
        is_boundary = ~self._are_joined[data[positions - 1], data[positions]]
        positions = positions[is_boundary]
        word_positions = word_positions[is_boundary]
        return np.sort(
            np.append(
                offsets, positions[run_starts(positions - word_positions % _PART_BYTES)]
            )
        )

    def arcs(self, symbols: np.ndarray) -> np.ndarray:
        """Match pieces in ``symbols[position, word]`` and return their IDs at ``[end_position, length - 1, word]``."""
        num_positions, num_words = symbols.shape
        flat_symbols = np.append(symbols, np.full(num_words, _PADDING))
        indices = np.arange(num_positions * num_words)
        nodes = np.full(num_positions * num_words, -1)
        layers = []
        while True:
            nodes = self._edges.get_indexer(
                nodes * _ALPHABET_SIZE + flat_symbols[indices]
            )
            indices = indices[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if not len(indices):
                return np.stack(layers, axis=1)
            layers.append(np.full((num_positions, num_words), self.no_piece, np.int32))
            layers[-1].ravel()[indices] = self._piece_at[nodes]
            indices = indices + num_words


class Lattice:
    """A segmentation lattice for words of similar length, weighted by the natural log-probabilities in ``scores``."""

    def __init__(self, arcs: np.ndarray, lengths: np.ndarray, scores: np.ndarray):
        self._arcs = arcs
        self._scores = np.append(scores, -np.inf)
        self._ends = (lengths, np.arange(len(lengths)))
        # _forward[position] is the log marginal probability of the bytes before that position.
        self._forward = np.zeros((len(arcs) + 1, len(lengths)))
        for position in range(len(arcs)):
            path_scores = self._paths_through(position)
            max_scores = np.where(position < lengths, path_scores.max(axis=0), 0)
            self._forward[position + 1] = max_scores + np.log(
                np.maximum(np.exp(path_scores - max_scores).sum(axis=0), 1)
            )

    def _paths_through(self, position: int) -> np.ndarray:
        """Return the log-probability of segmentations up to and including ``position``, by last piece length."""
        piece_ids = self._arcs[position, : position + 1]
        return self._forward[position::-1][: len(piece_ids)] + self._scores[piece_ids]

    def log_marginals(self) -> np.ndarray:
        return self._forward[self._ends]

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given the word ``counts``, weighting segmentations by their posterior."""
        flow = np.zeros_like(self._forward)
        expected_counts = np.zeros(len(self._scores))
        flow[self._ends] = counts
        for position in reversed(range(len(self._arcs))):
            arc_counts = (
                np.exp(self._paths_through(position) - self._forward[position + 1])
                * flow[position + 1]
            )
            flow[position::-1][: len(arc_counts)] += arc_counts
            np.add.at(
                expected_counts,
                self._arcs[position, : len(arc_counts)].ravel(),
                arc_counts.ravel(),
            )
        return expected_counts[:-1]


def build_lattices(
    trie: PieceTrie, words: pa.Array, scores: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Split non-empty words into parts and yield, per batch, each part's word index and the batch's lattice."""
    data = np.frombuffer(
        b"".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8
    )
    word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
    offsets = trie.part_offsets(data, word_offsets)
    word_indices = np.searchsorted(word_offsets, offsets[:-1], "right") - 1
    lengths = np.diff(offsets)
    length_buckets = np.floor(4 * np.log2(lengths))
    for length_bucket in np.unique(length_buckets):
        part_indices = np.flatnonzero(length_buckets == length_bucket)
        batch_size = max(_BYTES_PER_LATTICE // lengths[part_indices].max(), 1)
        for batch in np.split(
            part_indices, np.arange(batch_size, len(part_indices), batch_size)
        ):
            symbols = np.full((len(batch), lengths[batch].max()), _PADDING)
            data_mask = np.arange(symbols.shape[1]) < lengths[batch, None]
            symbols[data_mask] = data[ranges(offsets[batch], lengths[batch])]
            yield word_indices[batch], Lattice(
                trie.arcs(symbols.T), lengths[batch], scores
            )

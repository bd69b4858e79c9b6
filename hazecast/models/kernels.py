"""The array arithmetic that runs inside tasks, on one Arrow batch at a time.

This module imports nothing from the package and travels with each task, so executors need only NumPy and pandas.
"""

import math
import sys
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
# Rows are scored in blocks whose intermediate arrays fit the processor's cache.
_WORDS_PER_BLOCK = 15_000
# Leaves share a table of attributions while they depend on at most this many comparisons.
_COMPARISONS_PER_TABLE = 10


class SplitInterval(NamedTuple):
    """The values in ``(low, high]`` that a path lets through, and the share of training rows that it kept by them."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's value and, by column number, the interval of every feature on its path."""

    value: float
    box: dict[int, SplitInterval]


class TreeEnsemble:
    """Regression trees, each given as its leaves, applied without walking them (Lucchese et al., QuickScorer, 2015).

    Between two neighbouring thresholds a feature admits a fixed set of leaves, kept as bits. The leaf that a row
    reaches is the one that all its features admit.
    """

    def __init__(self, trees: list[list[Leaf]], features: int):
        self.count = len(trees)
        words = [
            (number, word)
            for number, leaves in enumerate(trees)
            for word in batched(leaves, _WORD_BITS)
        ]
        self._first_words = np.searchsorted(
            [number for number, _ in words], np.arange(self.count)
        )
        self._values = np.zeros((len(words), _WORD_BITS + 1))
        lows, highs = np.full((2, features, len(words), _WORD_BITS), np.inf)
        for index, (_, word) in enumerate(words):
            lows[:, index, : len(word)] = -np.inf
            for bit, leaf in enumerate(word):
                self._values[index, bit] = leaf.value
                for feature, interval in leaf.box.items():
                    lows[feature, index, bit], highs[feature, index, bit] = (
                        interval.low,
                        interval.high,
                    )
        self._tops = [np.union1d(high, [np.inf]) for high in highs]
        self._admitted = [
            np.packbits(
                (tops[:, None, None] > low) & (tops[:, None, None] <= high),
                -1,
                "little",
            ).view("<u8")[..., 0]
            for tops, low, high in zip(self._tops, lows, highs, strict=True)
        ]

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        """The value of the leaf that each row reaches in each tree."""
        blocks = np.array_split(
            rows, 1 + len(rows) * len(self._values) // _WORDS_PER_BLOCK
        )
        return np.concatenate([self._block_outputs(block) for block in blocks])

    def _block_outputs(self, rows: np.ndarray) -> np.ndarray:
        admitted = (
            sets.take(np.searchsorted(tops, column), axis=0)
            for tops, sets, column in zip(
                self._tops, self._admitted, rows.T, strict=True
            )
        )
        # The bits below the only one set give its number. A word with none set gives 64, whose value is 0.
        bits = np.bitwise_count(reduce(np.bitwise_and, admitted) - np.uint64(1))
        values = self._values.take(
            bits + np.arange(len(self._values)) * (_WORD_BITS + 1)
        )
        return (
            values
            if values.shape[1] == self.count
            else np.add.reduceat(values, self._first_words, axis=1)
        )

    def staged_squared_errors(
        self, rows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """The summed squared error with no tree, one tree, and so on up to all of them."""
        return np.square(
            np.column_stack([-targets, self.outputs(rows)]).cumsum(axis=1)
        ).sum(axis=0)


class TreeShapley:
    """Exact path-dependent Shapley values (Lundberg, Erion and Lee, 2018).

    The game is a sum over leaves, and a leaf sees of a row only which of its intervals the row lies in. Neighbouring
    leaves depend on the same few comparisons, so each task tabulates their attributions for every outcome of those.
    Explaining a row then takes a few lookups per tree.
    """

    def __init__(self, trees: list[list[Leaf]], features: int):
        self._features = features
        self._leaves = [leaf for leaves in trees for leaf in leaves]
        self.expected_value = sum(
            value * math.prod(side.share for side in box.values())
            for value, box in self._leaves
        )

    def explain(self, rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        attributions = np.zeros((len(rows), self._features))
        for comparisons, table in self._tables:
            outcome = np.zeros(len(rows), np.uint16)
            for feature, threshold in reversed(comparisons):
                outcome = 2 * outcome + (columns[feature] > threshold)
            attributions += table.take(outcome, axis=0)
        return attributions

    @cached_property
    def _tables(self) -> list[tuple[list[tuple[int, float]], np.ndarray]]:
        return [
            (comparisons, self._tabulate(comparisons, leaves))
            for comparisons, leaves in self._neighbourhoods()
        ]

    def _neighbourhoods(self) -> Iterator[tuple[list[tuple[int, float]], list[Leaf]]]:
        shared, members = set(), []
        for leaf in self._leaves:
            own = {
                (feature, end)
                for feature, side in leaf.box.items()
                for end in side[:2]
                if math.isfinite(end)
            }
            if len(shared | own) > _COMPARISONS_PER_TABLE:
                yield sorted(shared), members
                shared, members = set(), []
            shared |= own
            members.append(leaf)
        yield sorted(shared), members

    def _tabulate(
        self, comparisons: list[tuple[int, float]], leaves: list[Leaf]
    ) -> np.ndarray:
        outcomes = np.arange(2 ** len(comparisons))
        is_above = {
            comparison: (outcomes >> bit) & 1
            for bit, comparison in enumerate(comparisons)
        }
        table = np.zeros((len(outcomes), self._features))
        for value, box in leaves:
            inside = [
                is_above.get((key, side.low), 1) & ~is_above.get((key, side.high), 0)
                for key, side in box.items()
            ]
            by_pattern = np.zeros((2 ** len(box), self._features))
            by_pattern[:, list(box)] = value * _product_game_shapley_values(
                np.array([side.share for side in box.values()])
            )
            table += by_pattern[sum(flags << bit for bit, flags in enumerate(inside))]
        return table


# Four Gauss-Legendre points integrate polynomials up to degree 7 exactly, enough for eight players.
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(4)


def _product_game_shapley_values(shares: np.ndarray) -> np.ndarray:
    """Shapley values, per bit pattern, of a product whose factors are a player's bit if present, else their share.

    They are the integrals of the game's partial derivatives along its diagonal (Owen, 1972).
    """
    bits = (np.arange(2 ** len(shares))[:, None] >> np.arange(len(shares))) & 1
    factors = shares + (_POINTS[:, None, None] + 1) / 2 * (bits - shares)
    others = factors.prod(axis=2, keepdims=True) / factors
    return (bits - shares) * np.tensordot(_WEIGHTS / 2, others, axes=1)


class Moments:
    """Count, means and centred cross-products of features followed by labels; leading axes stack several sets.

    Built from the upper triangle of the summed outer products of ``(1, features, labels)``, which adds up over rows.
    """

    def __init__(self, triangle: np.ndarray, features: int):
        size = int(np.sqrt(2 * triangle.shape[-1]))
        sums = np.zeros((*triangle.shape[:-1], size, size))
        upper, lower = np.triu_indices(size)
        sums[..., upper, lower] = sums[..., lower, upper] = triangle
        self.count = sums[..., 0, 0]
        means = sums[..., 0, 1:] / self.count[..., None]
        scatter = sums[..., 1:, 1:] - sums[..., 1:, :1] * means[..., None, :]
        self.feature_means = means[..., :features]
        self.label_means = means[..., features:]
        self.feature_scatter = scatter[..., :features, :features]
        self.cross_scatter = scatter[..., :features, features:]
        self.label_scatter = np.diagonal(scatter, axis1=-2, axis2=-1)[..., features:]

    def mean_model(self) -> tuple[np.ndarray, np.ndarray]:
        """Intercepts and weights that always predict each label's mean."""
        return self.label_means, np.zeros_like(self.cross_scatter)

    def ridge(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Per label, a free intercept and the weights that minimise squared error plus ``penalty`` times their norm."""
        identity = np.eye(self.feature_means.shape[-1])
        weights = np.linalg.solve(
            self.feature_scatter + penalty * identity, self.cross_scatter
        )
        return (
            self.label_means - (self.feature_means[..., None] * weights).sum(axis=-2),
            weights,
        )

    def mean_squared_error(
        self, intercepts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Per label, the error of a linear model on the rows behind these moments."""
        bias = (
            self.label_means
            - intercepts
            - (self.feature_means[..., None] * weights).sum(axis=-2)
        )
        spread = self.label_scatter + (
            weights * (self.feature_scatter @ weights - 2 * self.cross_scatter)
        ).sum(axis=-2)
        return np.maximum(spread, 0) / self.count[..., None] + bias**2

"""Prefix signatures over token combinations (Wang et al., 2016) and parity sketches. This code runs on executors.

All sets are sorted in one global token order, rarest first. A standard prefix filter indexes each of a set's leading
tokens, one more than a similar set is allowed to be missing. It stops being selective when even those tokens are
frequent, so frequent tokens are only indexed in combination: tokens of class ``k`` are hashed into buckets, and any
``k`` tokens from one bucket form a signature. A set that shares no signature can contain at most ``k - 1`` of a
bucket's tokens. The prefix is extended until such a set would be missing too many tokens to be similar, so there are
no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np

SKETCH_WORDS = 16
# Frequency level of a token that occurs in only one document.
UNIQUE_TOKEN_LEVEL = 0


def frequency_levels(doc_frequencies: np.ndarray) -> np.ndarray:
    """Map document frequencies to log2 levels, where level ``n`` covers the range (2^(n - 1), 2^n]."""
    return np.ceil(np.log2(doc_frequencies)).astype(np.int8)


def min_overlap(size, percent: int):
    """Return the minimum number of tokens that a set of this size must share with any similar set."""
    return -(-size * percent // 100)


def _iter_prefix_signatures(
    tokens: list[int],
    classes: list[int],
    start: int,
    required_overlap: int,
    n_buckets: int,
) -> Iterator[tuple[int, int]]:
    buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
    max_overlap = len(tokens) - start
    for token, arity in zip(tokens[start:], classes[start:], strict=True):
        if max_overlap < required_overlap:
            return
        if arity == 1 or not n_buckets:
            yield token, max_overlap
            max_overlap -= 1
            continue
        bucket = buckets[arity, token % n_buckets]
        for other_tokens in combinations(bucket, arity - 1):
            yield (sum(other_tokens, token) + 2**63) % 2**64 - 2**63, max_overlap
        bucket.append(token)
        max_overlap -= len(bucket) >= arity


def prefix_signatures(
    tokens: np.ndarray, levels: np.ndarray, percent: int, class_limits: tuple[int, ...]
) -> dict:
    """Map each prefix signature of a set to its *reach*, the maximum overlap with a set sharing no earlier signature.

    ``tokens`` are hashes sorted by level, then value. A token's class is one plus the number of ``class_limits`` that
    its frequency exceeds. Unique tokens count towards the prefix but cannot match, so they produce no signatures.

    To keep buckets small, the bucket count is derived from the size of the larger set in a pair, rounded down to a
    power of two. A set whose matches may reach the next power of two gets signatures for both bucket counts.
    """
    classes = 1 + np.searchsorted(frequency_levels(np.array(class_limits)), levels)
    # In the worst case, every bucket of every class is one token short of forming a signature.
    max_pending = max(sum(range(len(class_limits) + 1)), 1)
    size = len(tokens)
    n_unique = int(np.count_nonzero(levels == UNIQUE_TOKEN_LEVEL))
    signatures: dict[int, int] = {}
    for n_bits in range(size.bit_length(), (size * 100 // percent).bit_length() + 1):
        size_floor = 1 << n_bits - 1
        n_buckets = min(
            size_floor - min_overlap(size_floor, percent) + 1,
            (min_overlap(size_floor, percent) - 1) // max_pending,
        )
        required_overlap = min_overlap(max(size, size_floor), percent)
        for signature, max_overlap in _iter_prefix_signatures(
            tokens.tolist(), classes.tolist(), n_unique, required_overlap, n_buckets
        ):
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
    return signatures


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each token toggles one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * SKETCH_WORDS
    return np.packbits(np.bincount(tokens % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )

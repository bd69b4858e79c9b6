"""Word-level generalised suffix tree for one group of suffixes. Runs on executors."""

from collections.abc import Sequence
from itertools import pairwise


def _common_prefix_words(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return left.count(b" ", 0, length - (diff_bits.bit_length() + 7) // 8)


class SuffixTree:
    """Suffix tree built in a single pass over sorted, distinct suffixes in which every word is followed by a space.

    Nodes ``0`` to ``n - 1`` are the leaves and node ``n`` is the root. ``depth`` is the number of words from the root
    to each node. ``edges`` lists (child, parent) pairs in post-order, so a node appears as a child only after all of
    its own children.
    """

    def __init__(self, suffixes: Sequence[bytes]):
        self.leaves = len(suffixes)
        self.depth = [*(suffix.count(b" ") for suffix in suffixes), 0]
        self.edges: list[tuple[int, int]] = []
        stack = [self.leaves]
        for child, (suffix, next_suffix) in enumerate(pairwise([*suffixes, b""])):
            prefix_length = _common_prefix_words(suffix, next_suffix)
            while self.depth[stack[-1]] > prefix_length:
                self.edges.append((child, stack[-1]))
                child = stack.pop()
            if self.depth[stack[-1]] < prefix_length:
                stack.append(len(self.depth))
                self.depth.append(prefix_length)
            self.edges.append((child, stack[-1]))

    def longest_earlier_repeats(self, doc_ids: Sequence[int]) -> list[int]:
        """Return, for each leaf, the depth of its deepest ancestor with a leaf from an earlier document, or 0 if none.

        That ancestor represents the longest prefix of the leaf's suffix that also occurs in an earlier document.
        """
        min_doc_ids = [*doc_ids, *[float("inf")] * (len(self.depth) - self.leaves)]
        for child, parent in self.edges:
            min_doc_ids[parent] = min(min_doc_ids[parent], min_doc_ids[child])
        repeat_lengths = [0] * len(self.depth)
        for child, parent in reversed(self.edges):
            repeat_lengths[child] = (
                self.depth[parent]
                if min_doc_ids[parent] < min_doc_ids[child]
                else repeat_lengths[parent]
            )
        return repeat_lengths[: self.leaves]

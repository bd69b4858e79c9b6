"""Bin packing by bin completion (Korf, 2002 and 2003), seeded with best-fit decreasing. This code runs on executors.

Items of equal size are interchangeable, so a bin is a tuple of sizes. Sets of sizes or sums are integer bitsets.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

Bin = tuple[int, ...]
# Subset sums cached for a superset of the items are still safe for pruning. They are recomputed once a bin takes more
# than this many steps.
_STEPS_BEFORE_RESET = 200


def _bitset_up_to(limit: int) -> int:
    """Return a bitset with bits 0 through ``limit`` set."""
    return (2 << limit) - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_space[free_space - size].append(target_bin)
        space_mask |= 1 << free_space - size
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Free space next to large items counts as waste when the items small enough to fit there cannot fill it.
    """
    balance = [0] * (capacity + 1)
    for size in sizes:
        if 2 * size > capacity:
            balance[capacity - size] -= capacity - size
        else:
            balance[size] += size
    waste = carry = 0
    for delta in balance:
        waste += max(-(carry + delta), 0)
        carry = max(carry + delta, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _SearchState:
    """The unpacked items and the remaining step budget of a search."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity, self.steps = capacity, max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        for size in sizes:
            self._put_back(size)
        self._sums, self._steps_at_last_bin = 0, max_steps

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.present ^= 1 << size

    def _put_back(self, size: int) -> None:
        self.counts[size] += 1
        self.present |= 1 << size

    def _largest(self, limit: int) -> int:
        """Return the largest unpacked size up to ``limit``, or -1 if there is none."""
        return (self.present & _bitset_up_to(limit)).bit_length() - 1

    def unpacked(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def _reachable_sums(self, limit: int) -> int:
        """Return a bitset of the subset sums of the unpacked items, up to ``limit``."""
        sums, mask = 1, _bitset_up_to(limit)
        for size in compress(range(limit + 1), self.counts):
            if sums >> size == mask >> size:
                break
            self.steps -= 1
            for _ in range(min(self.counts[size], limit // size)):
                sums |= (sums << size) & mask
        return sums

    def _is_dominated(self, subset: Sequence[int], waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace items of ``subset`` with no larger total size."""
        sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= sums << size
            sums |= (sums | 1) << size
        dominating_sizes = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_sizes |= (sums | 1) << gain
        return bool(dominating_sizes & self.present)

    def _subsets(self, total: int, reachable: int) -> Iterator[list[int]]:
        """Yield lists of descending sizes that sum to ``total``. Each stays packed until the generator resumes."""
        subset: list[int] = []
        remaining = limit = total
        while True:
            if not remaining:
                yield subset
            size = self._largest(min(limit, remaining))
            self.steps -= 1
            if size > 0 and self.steps > 0:
                limit = size - 1
                if reachable >> remaining - size & 1:
                    self._take(size)
                    subset.append(size)
                    remaining, limit = remaining - size, size
            elif subset:
                self._put_back(size := subset.pop())
                remaining, limit = remaining + size, size - 1
            else:
                return

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item, fullest first.

        The items of each bin stay packed until the generator resumes.
        """
        self._take(largest := self._largest(self.capacity))
        free_space = self.capacity - largest
        if self._steps_at_last_bin - self.steps > _STEPS_BEFORE_RESET:
            self._sums = 0
        if self.counts[free_space]:
            # An item that fills the free space exactly dominates every other completion.
            totals, reachable = [free_space], 1
        else:
            reachable = self._sums = self._sums or self._reachable_sums(self.capacity)
            min_total = max(free_space - max_waste, self._largest(free_space), 0)
            totals = (
                total
                for total in range(free_space, min_total - 1, -1)
                if reachable >> total & 1
            )
        self._steps_at_last_bin = self.steps
        for total in totals:
            for subset in self._subsets(total, reachable):
                if not self._is_dominated(subset, free_space - total):
                    yield largest, *subset
        self._put_back(largest)
        # Invalidate the cached sums: backtracking restores items, so more sums may become reachable.
        self._sums = 0


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    Best-fit decreasing provides the initial incumbent. A depth-first search then completes one bin at a time and prunes
    a branch as soon as it wastes too much space to save a bin. The deepest partial solution is finished with best-fit
    decreasing and may also become the incumbent. The result is optimal if the step budget is not exhausted.
    """
    best = best_fit_decreasing(sizes, capacity)
    bound = lower_bound(sizes, capacity)
    total = sum(sizes)
    search = _SearchState(sizes, capacity, max_steps)
    bins: list[Bin] = []
    branches: list[Iterator[Bin]] = []
    deepest: tuple[list[Bin], list[int]] = ([], [])
    waste, descend = 0, True
    while len(best) > bound and (descend or branches):
        max_waste = (len(best) - 1) * capacity - total
        if descend:
            branches.append(search.completions(max_waste - waste))
        else:
            waste -= capacity - sum(bins.pop())
        completion = next(branches[-1], None)
        if completion is None:
            branches.pop()
            if len(bins) > len(deepest[0]):
                deepest = (bins.copy(), search.unpacked())
            if search.steps <= 0:
                break
            descend = False
            continue
        bins.append(completion)
        waste += capacity - sum(completion)
        if not search.present and len(bins) < len(best):
            best = bins.copy()
        descend = bool(search.present) and waste <= max_waste
    packed_bins, unpacked_sizes = deepest
    return (
        min(best, packed_bins + best_fit_decreasing(unpacked_sizes, capacity), key=len)
        if packed_bins
        else best
    )

"""Bin packing for a single shard using bin completion (Korf, AAAI 2002 and IJCAI 2003).

Best-fit decreasing gives the initial incumbent. A depth-first search then fills one bin at a time,
starting with the largest remaining item and trying undominated completions, least waste first.
A branch is pruned as soon as its waste rules out using fewer bins than the incumbent.

Item lengths are stored as a histogram, and sets of lengths or subset sums as integer bitsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

Bin = tuple[int, ...]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _mask_up_to(limit: int) -> int:
    return (2 << limit) - 1


def _smear_bits_left(bits: int, max_shift: int) -> int:
    """Return the bitwise OR of `bits << k` for k from 1 to `max_shift`, using doubling shifts."""
    smeared, span = bits << 1 if max_shift else 0, 1
    while span < max_shift:
        smeared |= smeared << min(span, max_shift - span)
        span *= 2
    return smeared


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that can hold it."""
    bins_by_free_space: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    free_space_bits = 0
    for length in sorted(lengths, reverse=True):
        free_space, items = capacity, ()
        if free_space_bits >> length:
            free_space = length + _lowest_set_bit(free_space_bits >> length)
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bits ^= 1 << free_space
        bins_by_free_space[free_space - length].append((*items, length))
        free_space_bits |= 1 << free_space - length
    return [items for bins in bins_by_free_space for items in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on wasted space, given the count of each length up to the capacity.

    Items longer than half the capacity each need their own bin. Remaining gaps of size at most `g`
    can only hold items of length at most `g`, so any space those items cannot fill is wasted.
    """
    gaps = np.arange(len(counts) // 2)
    return int(
        np.cumsum(gaps * (counts[::-1][: len(gaps)] - counts[: len(gaps)])).max(
            initial=0
        )
    )


class _RemainingItems:
    """Multiset of unpacked item lengths, with cached subset sums."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity, self.steps = capacity, steps
        self.histogram = np.bincount(lengths, minlength=capacity + 1)
        self.present = sum(
            1 << int(length) for length in np.flatnonzero(self.histogram)
        )
        self._counts = self.histogram.tolist()
        # Entry n caches the subset sums of lengths up to n. Stale entries are evicted by `change`.
        self._sums = [1]

    def change(self, items: Bin, delta: int) -> None:
        """Remove a bin's items (`delta` = -1) or restore them (`delta` = +1)."""
        for length in items:
            old_count = self._counts[length]
            self._counts[length] = self.histogram[length] = old_count + delta
            if not old_count or not old_count + delta:
                self.present ^= 1 << length
            if min(old_count, old_count + delta) < self.capacity // length:
                del self._sums[length:]

    def lengths(self) -> list[int]:
        """Return the remaining item lengths in ascending order."""
        return np.repeat(np.arange(self.capacity + 1), self.histogram).tolist()

    def _sums_up_to(self, max_length: int) -> int:
        sums = self._sums[-1]
        mask = _mask_up_to(self.capacity)
        for length in range(len(self._sums), max_length + 1):
            copies = min(self._counts[length], self.capacity // length)
            group_size = 1
            while copies:
                group_size = min(group_size, copies)
                sums = (sums | sums << group_size * length) & mask
                copies = copies - group_size
                group_size = 2 * group_size
            self._sums.append(sums)
        return self._sums[max_length]

    def _subsets(self, total: int, max_length: int) -> Iterator[Bin]:
        """Yield multisets of lengths up to `max_length` that sum to `total`, longest items first."""
        if not total:
            yield ()
        candidates = self.present & _mask_up_to(min(total, max_length))
        while candidates and self.steps > 0:
            length = candidates.bit_length() - 1
            candidates ^= 1 << length
            if not self._sums_up_to(length) >> total & 1:
                return
            shorter_sums = self._sums_up_to(length - 1)
            for copies in range(min(self._counts[length], total // length), 0, -1):
                if shorter_sums >> total - copies * length & 1:
                    self.steps -= 1
                    for rest in self._subsets(total - copies * length, length - 1):
                        yield (length,) * copies + rest

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an excluded item could extend `completion` or replace a subset of it."""
        excluded = self.present
        single_item_sums = 0
        multi_item_sums = 0
        for length in set(completion):
            if completion.count(length) == self._counts[length]:
                excluded ^= 1 << length
        for length in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        return bool(
            (
                multi_item_sums
                | _smear_bits_left(1 | single_item_sums | multi_item_sums, waste)
            )
            & excluded
        )

    def fillings(self, free_space: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions that fit in `free_space`, in order of increasing waste."""
        subset_sums = self._sums_up_to(free_space) & _mask_up_to(free_space)
        while (
            subset_sums
            and free_space - (total := subset_sums.bit_length() - 1) <= max_waste
        ):
            subset_sums ^= 1 << total
            for completion in self._subsets(total, free_space):
                if not self._is_dominated(completion, free_space - total):
                    yield completion


@dataclass
class _SearchFrame:
    """Search state for one bin: its largest item, untried completions and current completion."""

    largest: int
    waste_before: int
    untried: Iterator[Bin]
    filling: Bin = ()


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack `lengths`, each from 1 to `capacity`, using no more bins than best-fit decreasing.

    The packing is optimal if the search finishes within `max_steps`, and otherwise the best found.
    Partial packings are periodically completed with best fit in case the step limit is reached.
    """
    best, total_length = best_fit_decreasing(lengths, capacity), sum(lengths)
    if not best:
        return best
    remaining = _RemainingItems(lengths, capacity, max_steps)
    min_bins = -(-(total_length + waste_lower_bound(remaining.histogram)) // capacity)
    stack: list[_SearchFrame] = []
    best_fit_interval = next_best_fit_depth = len(best) // 16 + 1

    def get_max_waste() -> int:
        return (len(best) - 1) * capacity - total_length

    def open_bin(waste: int) -> None:
        largest = remaining.present.bit_length() - 1
        remaining.change((largest,), -1)
        completions = remaining.fillings(capacity - largest, get_max_waste() - waste)
        stack.append(_SearchFrame(largest, waste, completions))

    open_bin(0)
    while stack and len(best) > min_bins and remaining.steps > 0:
        remaining.steps -= 1
        frame = stack[-1]
        remaining.change(frame.filling, +1)
        if (completion := next(frame.untried, None)) is None:
            remaining.change((stack.pop().largest,), +1)
            continue
        frame.filling = completion
        remaining.change(completion, -1)
        waste = frame.waste_before + capacity - frame.largest - sum(completion)
        if waste + waste_lower_bound(remaining.histogram) > get_max_waste():
            continue
        if not remaining.present or len(stack) >= next_best_fit_depth:
            next_best_fit_depth += best_fit_interval
            best_fit_bins = best_fit_decreasing(remaining.lengths(), capacity)
            best = min(
                best, [(f.largest, *f.filling) for f in stack] + best_fit_bins, key=len
            )
        if remaining.present:
            open_bin(waste)
    return best

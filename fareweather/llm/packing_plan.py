"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

The planner uses only one count per length and handles runs of identically filled sequences
together, so its cost depends on the sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Slot(NamedTuple):
    """Placement of the pieces of one length with ranks in ``[first_rank, end_rank)``.

    They fill consecutive sequences, ``copies`` adjacent pieces each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


class SumIndex:
    """Remaining piece counts, with lookup tables for sums of one, two and three lengths.

    Each table is indexed by sum and counts the ordered tuples of lengths that add up to it, so it
    can be updated incrementally when a length is exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        singles = (self.left > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._sums = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def take(self, length: int, count: int) -> None:
        """Consume ``count`` pieces of a length, updating the sum tables if none remain."""
        self.left[length] -= count
        if not self.left[length]:
            singles, pairs, triples = self._sums.values()
            singles[length] = 0
            pairs[length:] -= 2 * singles[:-length]
            pairs[2 * length : 2 * length + 1] -= 1
            triples[length:] -= 3 * pairs[:-length]
            triples[2 * length :] -= 3 * singles[: -2 * length]
            triples[3 * length : 3 * length + 1] -= 1

    def complete(self, pattern: Counter, gap: int) -> Counter | None:
        """Add the fewest available pieces (up to three) to fill the gap exactly, or return None."""
        if not gap:
            return pattern
        return next(
            filter(None, (self._with(pattern, gap, n) for n in self._sums)), None
        )

    def _with(self, pattern: Counter, gap: int, n_pieces: int) -> Counter | None:
        """Extend ``pattern`` with ``n_pieces`` pieces whose lengths sum to ``gap``, if possible.

        Tries even splits first, which saves the shortest pieces for the smallest gaps.
        """
        if not self._sums[n_pieces][gap]:
            return None
        if n_pieces == 1:
            return pattern + Counter([gap]) if self.left[gap] > pattern[gap] else None
        candidates = np.flatnonzero(self._sums[1][: gap // n_pieces + 1])[::-1]
        for length in candidates[
            self._sums[n_pieces - 1][gap - candidates] > 0
        ].tolist():
            if self.left[length] > pattern[length]:
                if exact_fit := self._with(
                    pattern + Counter([length]), gap - length, n_pieces - 1
                ):
                    return exact_fit
        return None


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slot]:
    """Assign all pieces, given as counts per length, to sequences numbered from 0.

    The longest remaining piece goes into the smallest gap that fits it, or starts a new sequence.
    If the index has a single, pair or triple that exactly fills the rest, that pattern is repeated
    as often as its scarcest length allows. Otherwise the piece is placed by best fit, and the rest
    of the gap stays available for later pieces.
    """
    index = SumIndex(counts, capacity)
    slots = []
    next_rank = Counter()
    n_sequences = 0
    open_runs: list[tuple[int, int, int]] = []
    for longest in sorted(counts, reverse=True):
        while available := int(index.left[longest]):
            best_fit = bisect_left(open_runs, (longest,))
            is_new = best_fit == len(open_runs)
            gap, run_start, run_size = (
                (capacity, n_sequences, available)
                if is_new
                else open_runs.pop(best_fit)
            )
            pattern = _choose_packing_pattern(
                index, longest, min(available, gap // longest), gap
            )
            repeats = min(
                run_size, *(int(index.left[size]) // n for size, n in pattern.items())
            )
            if is_new:
                n_sequences += repeats
            elif repeats < run_size:
                insort(open_runs, (gap, run_start + repeats, run_size - repeats))
            for length, copies in pattern.items():
                end_rank = next_rank[length] + copies * repeats
                slots.append(
                    Slot(
                        length,
                        next_rank[length],
                        end_rank,
                        copies,
                        run_start,
                        capacity - gap,
                    )
                )
                index.take(length, copies * repeats)
                next_rank[length], gap = end_rank, gap - copies * length
            if gap:
                insort(open_runs, (gap, run_start, repeats))
    return slots


def _choose_packing_pattern(
    index: SumIndex, length: int, max_copies: int, gap: int
) -> Counter:
    """Return a pattern with ``length`` that fills the gap exactly, or as many copies as fit."""
    for copies in range(max_copies, max(max_copies - 3, 0), -1):
        if exact_fit := index.complete(
            Counter({length: copies}), gap - copies * length
        ):
            return exact_fit
    return Counter({length: max_copies})

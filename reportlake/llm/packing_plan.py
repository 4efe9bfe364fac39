"""Bin packing of piece lengths into sequences: exact complements first, then best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is built from a histogram of piece lengths.
Its size and cost depend on the sequence capacity, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


class ComplementIndex:
    """An index of unassigned pieces by the sums of one, two and three of their lengths.

    For each combination size, an array maps a sum to the number of ways to form it.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(counts)] = list(counts.values())
        singles = (self.available > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Allocate as many sequences with these lengths as the available pieces allow."""
        n_sequences = int(
            min(self.available[length] // lengths.count(length) for length in lengths)
        )
        for length in lengths:
            self.available[length] -= n_sequences
            if not self.available[length]:
                self._drop(length)
        return PackingPattern(lengths, n_sequences)

    def _drop(self, length: int) -> None:
        singles, pairs, triples = self._ways.values()
        singles[length] = 0
        # Subtract combinations that use this length once, twice or three times (binomial theorem).
        pairs[length:] -= 2 * singles[:-length]
        pairs[2 * length : 2 * length + 1] -= 1
        triples[length:] -= 3 * pairs[:-length]
        triples[2 * length :] -= 3 * singles[: -2 * length]
        triples[3 * length : 3 * length + 1] -= 1

    def complete(
        self, selected: tuple[int, ...], gap: int, size: int
    ) -> tuple[int, ...] | None:
        """Extend ``selected`` with ``size`` available pieces summing to ``gap``, or return ``None``.

        The most frequent lengths are tried first, which leaves more options for later gaps.
        """
        if size == 0:
            return selected if gap == 0 else None
        if not self._ways[size][gap]:
            return None
        for length in [gap] if size == 1 else self._shortest_members(gap, size):
            if self.available[length] > selected.count(length):
                if combination := self.complete(
                    (*selected, length), gap - length, size - 1
                ):
                    return combination
        return None

    def _shortest_members(self, gap: int, size: int) -> list[int]:
        lengths = np.arange(gap // size, 0, -1)
        lengths = lengths[
            self._ways[1][lengths] * self._ways[size - 1][gap - lengths] > 0
        ]
        counts = self.available[lengths]
        if size == 2:
            counts = np.minimum(counts, self.available[gap - lengths])
        return lengths[np.argsort(-counts, kind="stable")].tolist()

    def with_closest_fit(self, length: int) -> tuple[int, ...]:
        """Pair a piece with the longest other piece that fits in the same sequence, if any."""
        lengths = np.arange(len(self.available) - length)
        candidates = np.flatnonzero(self.available[lengths] > (lengths == length))
        return (length, *candidates[-1:].tolist())


def find_exact_fit_patterns(
    counts: Mapping[int, int], capacity: int, max_complement_size: int = 3
) -> tuple[list[PackingPattern], Counter]:
    """Return patterns that fill a sequence exactly, and the counts of the leftover pieces.

    Each piece, longest first, is combined with up to ``max_complement_size`` others. The first pass
    uses only single-piece complements, which never increase the number of sequences needed. In the
    second pass, a piece with no complement is moved to the leftovers along with its closest fit.
    Otherwise that fit could be packed with short pieces, leaving the long piece's gap unfilled.
    """
    index = ComplementIndex(counts, capacity)
    patterns = []
    leftovers = Counter()
    for is_first_pass, length in product((True, False), range(capacity, 0, -1)):
        sizes = range(2 if is_first_pass else max_complement_size + 1)
        while index.available[length]:
            candidates = (
                index.complete((length,), capacity - length, size) for size in sizes
            )
            if lengths := next(filter(None, candidates), None):
                patterns.append(index.take(lengths))
            elif is_first_pass:
                break
            else:
                lengths, n_sequences = index.take(index.with_closest_fit(length))
                leftovers.update(
                    {
                        piece_len: n_sequences * lengths.count(piece_len)
                        for piece_len in lengths
                    }
                )
    return patterns, leftovers


def find_best_fit_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits (best-fit decreasing)."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=lambda entry: entry[0])
            gap, pattern = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, PackingPattern((), remaining))
            )
            repeats = min(gap // length, remaining)
            n_filled = min(pattern.sequences, remaining // repeats)
            extended = PackingPattern(pattern.lengths + (length,) * repeats, n_filled)
            insort(bins, (gap - repeats * length, extended))
            if pattern.lengths and n_filled < pattern.sequences:
                insort(
                    bins,
                    (
                        gap,
                        PackingPattern(pattern.lengths, pattern.sequences - n_filled),
                    ),
                )
            remaining -= repeats * n_filled
    return [pattern for _, pattern in bins]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan patterns with exactly ``counts[length]`` pieces of each length from 1 to ``capacity``.

    When short pieces are scarce, using two or three of them to fill one gap worsens the packing.
    So a plan is built for each maximum complement size, and the one with the fewest sequences is
    returned.
    """
    exact_fits = (
        find_exact_fit_patterns(counts, capacity, max_size) for max_size in (3, 2, 1)
    )
    plans = (
        patterns + find_best_fit_patterns(leftovers, capacity)
        for patterns, leftovers in exact_fits
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))

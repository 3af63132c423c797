"""Compute sequence packing patterns and their repeat counts from a histogram of piece lengths.

This follows Krell, Kosec, Perez and Fitzgibbon (2021). The problem size depends on the window
rather than the corpus, because the histogram has at most one entry per length.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_PACKING_DEPTH = 3
LENGTH_BINS = 256

_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``copies[length]`` pieces of each length."""

    copies: Mapping[int, int]
    repeats: int
    greedy: bool


def plan_packing(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = MAX_PACKING_DEPTH,
    bins: int = LENGTH_BINS,
) -> list[PackingPattern]:
    """Return patterns that fit the window and together use every piece exactly once.

    Lengths are rounded up into ``bins`` bins. Non-negative least squares then finds a repeat count
    for each combination of at most ``max_depth`` pieces that fills the window. The rounded counts
    are applied while pieces remain, and leftover pieces are packed by first-fit decreasing.
    """
    bin_width = -(-window // bins)
    capacity = window // bin_width
    remaining = Counter(histogram)
    lengths_by_bin = defaultdict(list)
    for length in sorted(remaining):
        lengths_by_bin[-(-length // bin_width)].append(length)
    bin_counts = [
        sum(remaining[length] for length in lengths_by_bin[size])
        for size in range(capacity + 1)
    ]

    combinations = np.array(
        list(_enumerate_size_combinations(capacity, max_depth, capacity))
    )
    # Weight residuals by length, since leftover short pieces are easier to pack afterwards.
    repeat_counts = solve_repeat_counts(
        combinations, np.array(bin_counts, float), np.arange(capacity + 1.0)
    )
    patterns = []
    for combination, count in zip(
        combinations[repeat_counts > 0], np.rint(repeat_counts[repeat_counts > 0])
    ):
        patterns += _fill_slots(
            [lengths_by_bin[size] for size in combination if size],
            int(count),
            remaining,
        )
    return patterns + list(_first_fit_decreasing(remaining, window))


def solve_repeat_counts(
    combinations: np.ndarray, bin_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a repeat count per combination to ``bin_counts`` by weighted non-negative least squares.

    The active-set method (Lawson and Hanson, 1974) selects no more combinations than there are
    bins, so rounding the repeat counts introduces little error.
    """
    scale = np.sqrt(weights)
    max_count = max(bin_counts.max(), 1)
    target = scale * bin_counts / max_count
    selected = np.empty(0, int)
    repeats = np.empty(0)
    columns = np.empty((len(bin_counts), 0))
    for _ in range(10 * len(bin_counts)):
        gains = (scale * (target - columns @ repeats))[combinations].sum(axis=1)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE * weights.max():
            break
        column = scale * np.bincount(combinations[best], minlength=len(bin_counts))
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        columns = np.column_stack([columns, column])
        while (
            (unconstrained := np.linalg.solve(columns.T @ columns, columns.T @ target))
            < 0
        ).any():
            step_limits = np.where(unconstrained < 0, repeats, np.inf) / np.where(
                unconstrained < 0, repeats - unconstrained, 1
            )
            keep_mask = np.arange(len(selected)) != step_limits.argmin()
            repeats = (repeats + step_limits.min() * (unconstrained - repeats)).clip(0)[
                keep_mask
            ]
            selected = selected[keep_mask]
            columns = columns[:, keep_mask]
        repeats = unconstrained
    return np.bincount(selected, repeats * max_count, len(combinations))


def _enumerate_size_combinations(
    capacity: int, n_slots: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing tuples of sizes that sum to ``capacity``; 0 marks an empty slot."""
    if n_slots == 0:
        yield ()
        return
    for size in range(min(capacity, max_size), -(-capacity // n_slots) - 1, -1):
        for rest in _enumerate_size_combinations(capacity - size, n_slots - 1, size):
            yield size, *rest


def _fill_slots(
    slots: list[list[int]], count: int, remaining: Counter
) -> Iterator[PackingPattern]:
    """Fill each slot with its longest available piece, ``count`` times or until one runs out."""
    while count:
        copies = Counter()
        for lengths in slots:
            available = [
                length for length in lengths if remaining[length] > copies[length]
            ]
            if not available:
                return
            copies[available[-1]] += 1
        repeats = _consume_pieces(copies, remaining, count)
        count -= repeats
        yield PackingPattern(copies, repeats, greedy=False)


def _first_fit_decreasing(remaining: Counter, window: int) -> Iterator[PackingPattern]:
    """Pack by first-fit decreasing, yielding one pattern per run of identical sequences."""
    lengths = sorted(+remaining)
    while lengths:
        copies, free_space, end = {}, window, len(lengths)
        while end := bisect.bisect_right(lengths, free_space, hi=end):
            end -= 1
            length = lengths[end]
            copies[length] = min(free_space // length, remaining[length])
            free_space -= length * copies[length]
        yield PackingPattern(
            copies,
            _consume_pieces(copies, remaining, remaining[lengths[-1]]),
            greedy=True,
        )
        for length in copies:
            if not remaining[length]:
                del lengths[bisect.bisect_left(lengths, length)]


def _consume_pieces(
    copies: Mapping[int, int], remaining: Counter, max_repeats: int
) -> int:
    repeats = min(
        max_repeats, *(remaining[length] // n for length, n in copies.items())
    )
    remaining.subtract({length: n * repeats for length, n in copies.items()})
    return repeats

"""Plan sequence packing from the histogram of segment lengths alone (Krell et al., 2021).

The plan's size depends on the sequence length and not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_ITERATIONS = 100
# Scale factors to try on the fitted repeat counts. Scaling down leaves short segments for best fit to fill gaps with.
_SHARES = (1.0, 0.9, 0.8)


class Pattern(NamedTuple):
    """A packing layout shared by ``repeats`` sequences. ``parts`` holds ordered (segment length, count) pairs."""

    repeats: int
    parts: tuple[tuple[int, int], ...]


def plan_packing(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[length]`` segments of each length.

    The last index of the histogram is the sequence length.
    """
    candidates = _exact_fits(histogram)
    fitted_repeats = _fit_repeats(candidates, histogram)
    plans = (
        _round_solution(candidates, scale * fitted_repeats, histogram)
        for scale in _SHARES
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _round_solution(
    candidates: np.ndarray, fitted_repeats: np.ndarray, histogram: np.ndarray
) -> list[Pattern]:
    """Round the repeat counts, cap them by the available segments, and pack the rest with best-fit decreasing."""
    # Round the cumulative sum so that the many small fractions do not all round to zero.
    rounded = np.diff(np.round(np.cumsum(fitted_repeats)), prepend=0).astype(np.int64)
    remaining, patterns = histogram.tolist(), []
    for lengths, target in zip(
        candidates[:, rounded > 0].T.tolist(),
        rounded[rounded > 0].tolist(),
        strict=True,
    ):
        parts = tuple(Counter(length for length in lengths if length).items())
        if repeats := min(
            target, *(remaining[length] // copies for length, copies in parts)
        ):
            patterns.append(Pattern(repeats, parts))
            for length, copies in parts:
                remaining[length] -= repeats * copies
    return patterns + _best_fit_decreasing(remaining)


def _exact_fits(histogram: np.ndarray) -> np.ndarray:
    """Enumerate all combinations of up to three observed lengths that exactly fill a sequence.

    The result has shape (3, n), with 0 marking an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    candidates = [np.zeros((3, 0), np.int64)]
    for longest in np.flatnonzero(histogram)[::-1].tolist():
        free_space = capacity - longest
        middle = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle = middle[is_present[middle] & is_present[free_space - middle]]
        candidates.append(
            np.stack([np.full_like(middle, longest), middle, free_space - middle])
        )
    return np.concatenate(candidates, axis=1)


def _fit_repeats(candidates: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each candidate's repeat count by non-negative least squares.

    Uses multiplicative updates (Daube-Witherspoon and Muehllehner, 1986). Each length's squared error is weighted by
    the inverse of its count.
    """
    weights = (histogram > 0) / np.maximum(histogram, 1)
    target = (weights * histogram)[candidates].sum(axis=0)
    repeats = np.ones(candidates.shape[1])
    for _ in range(_ITERATIONS):
        predicted = weights * sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in candidates
        )
        repeats *= target / sum(predicted[lengths] for lengths in candidates)
    return repeats


def _best_fit_decreasing(counts: list[int]) -> list[Pattern]:
    """Run best-fit decreasing bin packing, updating identical sequences in bulk."""
    capacity = len(counts) - 1
    patterns_by_space: dict[int, list[Pattern]] = {capacity: [Pattern(sum(counts), ())]}
    free_spaces = [capacity]

    def add_pattern(free_space: int, pattern: Pattern) -> None:
        if pattern.repeats:
            if free_space not in patterns_by_space:
                insort(free_spaces, free_space)
            patterns_by_space.setdefault(free_space, []).append(pattern)

    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            available, parts = patterns_by_space[free_space].pop()
            if not patterns_by_space[free_space]:
                del patterns_by_space[free_space], free_spaces[index]
            copies = min(free_space // length, remaining)
            repeats = min(available, remaining // copies)
            add_pattern(free_space, Pattern(available - repeats, parts))
            add_pattern(
                free_space - copies * length,
                Pattern(repeats, (*parts, (length, copies))),
            )
            remaining -= repeats * copies
    return [
        pattern
        for patterns in patterns_by_space.values()
        for pattern in patterns
        if pattern.parts
    ]

"""Plan which piece lengths share a sequence, using only the length histogram.

Based on non-negative least squares histogram packing (Krell et al., 2021). Running time and plan
size are bounded by the sequence length, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

PRICING_PASSES = 40
DESCENT_STEPS = 150
# Round to nearest, floor, or floor minus one. With small counts, best fit needs the extra slack.
ROUNDING_SHIFTS = (0.5, 0.0, -1.0)


class PackingPattern(NamedTuple):
    """A sequence layout of (length, piece count) runs, shared by `repeats` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[n]` pieces of each length n.

    The last index of the histogram is the sequence capacity.
    """
    capacity = len(histogram) - 1
    candidates = enumerate_full_patterns(np.flatnonzero(histogram[:capacity]), capacity)
    fitted_repeats = fit_repeats(candidates, histogram)
    plans = [
        _build_rounded_plan(candidates, fitted_repeats + shift, histogram)
        for shift in ROUNDING_SHIFTS
    ]
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def enumerate_full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return all combinations of two or three lengths that sum to `capacity`, longest first.

    Pairs are padded with a third length of 0. There are at most about capacity^2 / 12 patterns.
    """
    is_usable = np.zeros(capacity + 1, bool)
    is_usable[[0, *lengths]] = True
    patterns = [np.empty((0, 3), np.int32)]
    for first in lengths:
        second = np.arange(
            (capacity - first + 1) // 2, min(first, capacity - first) + 1
        )
        candidates = np.stack(
            [np.full_like(second, first), second, capacity - first - second], axis=1
        )
        patterns.append(candidates[is_usable[candidates].all(axis=1)].astype(np.int32))
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    The solver uses a small active set, initialized with the two-piece patterns. Each pass groups
    patterns by their longest piece and adds the one in each group that reduces the error fastest.
    This keeps the solution sparse, so little is lost to rounding.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    active_set = np.flatnonzero(patterns[:, 2] == 0)
    group_starts = np.flatnonzero(np.diff(patterns[:, 0], prepend=0))
    for _ in range(PRICING_PASSES):
        repeats[active_set] = _run_gradient_descent(
            patterns[active_set], repeats[active_set], histogram
        )
        residuals = _compute_residuals(
            patterns[active_set], repeats[active_set], histogram
        )
        gains = _sum_per_pattern(patterns, residuals)
        best_indices = group_starts + [
            group.argmax() for group in np.split(gains, group_starts[1:])
        ]
        if not len(best_indices := best_indices[gains[best_indices] > 0.1]):
            break
        active_set = np.union1d(np.flatnonzero(repeats), best_indices)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as a group."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins, (length,))
            fits_open_bin = index < len(bins)
            free_space, (runs, repeats) = (
                bins.pop(index) if fits_open_bin else (capacity, ((), remaining))
            )
            num_pieces = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // num_pieces)
            insort(
                bins,
                (
                    free_space - num_pieces * length,
                    PackingPattern((*runs, (length, num_pieces)), num_filled),
                ),
            )
            if fits_open_bin and num_filled < repeats:
                insort(bins, (free_space, PackingPattern(runs, repeats - num_filled)))
            remaining -= num_pieces * num_filled
    return [pattern for _, pattern in bins]


def _build_rounded_plan(
    patterns: np.ndarray, fitted_repeats: np.ndarray, histogram: np.ndarray
) -> list[PackingPattern]:
    """Floor the repeat counts, cap them by the available pieces, and pack the rest by best fit."""
    remaining, plan = histogram.astype(np.int64), []
    for index in sorted(
        np.flatnonzero(fitted_repeats >= 1), key=lambda i: -fitted_repeats[i]
    ):
        runs = tuple(
            Counter(length for length in patterns[index].tolist() if length).items()
        )
        repeats = min(
            int(fitted_repeats[index]),
            *(remaining[length] // num_pieces for length, num_pieces in runs),
        )
        for length, num_pieces in runs:
            remaining[length] -= num_pieces * repeats
        if repeats:
            plan.append(PackingPattern(runs, int(repeats)))
    return plan + best_fit_decreasing(remaining)


def _sum_per_pattern(patterns: np.ndarray, values_by_length: np.ndarray) -> np.ndarray:
    return sum(values_by_length.take(lengths) for lengths in patterns.T)


def _compute_residuals(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the unassigned piece count per length, negative where the patterns use too many."""
    residuals = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residuals[0] = 0
    return residuals


def _run_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent with a stable step size for each pattern."""
    usage_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    usage_counts[0] = 0
    step_sizes = 1 / _sum_per_pattern(patterns, usage_counts)
    lookahead = repeats
    for step in range(DESCENT_STEPS):
        gains = _sum_per_pattern(
            patterns, _compute_residuals(patterns, lookahead, histogram)
        )
        projected = np.maximum(lookahead + step_sizes * gains, 0)
        repeats, lookahead = projected, projected + step / (step + 3) * (
            projected - repeats
        )
    return repeats

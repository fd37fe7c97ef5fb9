"""Compute sequence packing patterns and their repeat counts from a histogram of piece lengths.

Implements non-negative least squares histogram packing (Krell et al., 2021). The cost depends on
the window size, not on the number of documents.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many buckets for the solver. This reduces the candidate
# combinations from hundreds of thousands to thousands, at the cost of up to about 1% padding.
LENGTH_CLASSES = 256


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences with that layout."""

    pieces: Counter[int]
    repeats: int

    @property
    def tokens(self) -> int:
        """Number of tokens in one sequence with this pattern, excluding padding."""
        return sum(length * count for length, count in self.pieces.items())


def plan_patterns(
    histogram: Mapping[int, int], window: int, depth: int = 3
) -> list[PackingPattern]:
    """Return patterns that fit in ``window`` and use each piece in ``histogram`` exactly once."""
    remaining = +Counter(histogram)
    return [
        *_solve_patterns(remaining, window, depth),
        *_build_greedy_patterns(remaining, window),
    ]


def generate_integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` as descending tuples.

    Each has at most ``depth`` parts, none larger than ``max_part``.
    """
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, max_part), (total - 1) // depth, -1):
            for rest in generate_integer_partitions(total - first, depth - 1, first):
                yield (first, *rest)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||`` (Lawson and Hanson, 1974).

    The solution has at most as many positive entries as the matrix has rows, so the error from
    rounding it is small.
    """
    solution = np.zeros(matrix.shape[1])
    tolerance = 1e-10 * np.abs(target @ matrix).max()
    for _ in range(3 * len(solution)):
        free = np.flatnonzero(solution)
        gradient = (target - matrix[:, free] @ solution[free]) @ matrix
        gradient[free] = 0
        if gradient.max() <= tolerance:
            break
        free = np.append(free, gradient.argmax())
        while True:
            columns = matrix[:, free]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            if (trial >= 0).all():
                break
            # Step towards the trial solution until a variable reaches zero, then remove that
            # variable from the free set.
            infeasible = np.flatnonzero(trial < 0)
            steps = solution[free[infeasible]] / (
                solution[free[infeasible]] - trial[infeasible]
            )
            solution[free] = np.maximum(
                solution[free] + steps.min() * (trial - solution[free]), 0
            )
            solution[free[infeasible[steps.argmin()]]] = 0
            free = np.flatnonzero(solution)
        solution[free] = trial
    return solution


def _solve_patterns(
    remaining: Counter[int], window: int, depth: int
) -> Iterator[PackingPattern]:
    """Solve for each bucket combination's repeats and yield patterns, consuming ``remaining``."""
    width = -(-window // LENGTH_CLASSES)
    n_buckets = window // width
    combinations = list(generate_integer_partitions(n_buckets, depth, n_buckets))
    buckets = {
        size: range(size * width, (size - 1) * width, -1)
        for size in range(1, n_buckets + 1)
    }

    # Weight both sides by tokens rather than pieces, since short leftovers are easy to pack.
    matrix = np.zeros((n_buckets, len(combinations)), order="F")
    for column, sizes in enumerate(combinations):
        for size in sizes:
            matrix[size - 1, column] += size
    target = [
        size * sum(remaining[length] for length in buckets[size]) for size in buckets
    ]
    solution = non_negative_least_squares(matrix, np.array(target, float))

    for sizes, repeats_left in zip(
        combinations, np.rint(solution).astype(int).tolist()
    ):
        while repeats_left:
            pieces = Counter()
            for size in sizes:
                pieces.update(
                    [n for n in buckets[size] if remaining[n] > pieces[n]][:1]
                )
            if pieces.total() < len(sizes):
                break
            pattern = _allocate_pattern(remaining, pieces, repeats_left)
            repeats_left -= pattern.repeats
            yield pattern


def _build_greedy_patterns(
    remaining: Counter[int], window: int
) -> Iterator[PackingPattern]:
    """Yield patterns until ``remaining`` is empty, always adding the longest piece that fits."""
    while remaining:
        lengths = sorted(remaining)
        pieces = Counter()
        capacity = window
        idx = len(lengths)
        while idx := bisect_right(lengths, capacity, hi=idx):
            idx -= 1
            length = lengths[idx]
            pieces[length] = min(remaining[length], capacity // length)
            capacity -= pieces[length] * length
        yield _allocate_pattern(remaining, pieces, remaining[lengths[-1]])


def _allocate_pattern(
    remaining: Counter[int], pieces: Counter[int], limit: int
) -> PackingPattern:
    repeats = min(
        limit, *(remaining[length] // count for length, count in pieces.items())
    )
    for length, count in pieces.items():
        remaining[length] -= repeats * count
        if not remaining[length]:
            del remaining[length]
    return PackingPattern(pieces, repeats)

"""Bin packing by linear grouping (de la Vega and Lueker, 1981), planned on a length histogram.

Sequences with the same layout are planned together as a block. A plan's size therefore depends on
the capacity and the number of groups, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from typing import NamedTuple

import numpy as np

PIVOTS_PER_SIZE = 12
TOLERANCE = 1e-9


class PlacementRun(NamedTuple):
    """Equal-length pieces assigned to consecutive sequences, `per_sequence` each, from `offset`."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


class SequenceBlock(NamedTuple):
    """Consecutive sequences with the same remaining capacity (`room`)."""

    room: int
    first_sequence: int
    n_sequences: int


def plan_packing(
    histogram: dict[int, int], capacity: int, n_groups: int, small_share: float
) -> list[PlacementRun]:
    """Assign every piece in the length histogram to a sequence, numbering sequences from 0.

    Pieces over `small_share` of the capacity are split into groups of equal cardinality and rounded
    up to their group's maximum length. The configuration LP is solved for those sizes, and its
    solution is rounded down and filled with the actual pieces. Remaining pieces, including the
    small ones, are packed by best-fit decreasing.
    """
    large_counts = {
        size: n
        for size, n in histogram.items()
        if small_share * capacity < size < capacity
    }
    groups = _split_into_equal_groups(large_counts, n_groups)
    sizes = np.array([group[0][0] for group in groups], int)
    demands = np.array([sum(n for _, n in group) for group in groups], float)

    runs, blocks, n_sequences = [], [], 0
    for configuration, n_uses in solve_configuration_lp(sizes, demands, capacity):
        current_blocks = [SequenceBlock(capacity, n_sequences, n_uses)]
        for group_idx in np.repeat(np.arange(len(groups)), configuration):
            new_runs = _assign_group_to_blocks(
                current_blocks, groups[group_idx], capacity
            )
            current_blocks = [_block_after_run(run, capacity) for run in new_runs]
            runs += new_runs
        blocks += current_blocks
        n_sequences += n_uses

    remaining = Counter(histogram)
    for run in runs:
        remaining[run.length] -= run.n_sequences
    empty_block = SequenceBlock(capacity, n_sequences, remaining.total())
    return runs + _best_fit_decreasing(
        remaining, sorted([*blocks, empty_block]), capacity
    )


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (counts per size that fit a sequence) with rounded-down usage counts.

    Uses column generation (Gilmore and Gomory, 1961): the simplex method minimises the number of
    sequences, and a knapsack over the dual prices selects each entering configuration. Every
    iteration is feasible, so the result is valid even if the pivot limit is reached.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + TOLERANCE:
            break
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            np.argmin((inverse[eligible_rows] @ demands) / direction[eligible_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering

    solution, remaining = [], demands.astype(int)
    for configuration, fractional_uses in zip(basis.T, inverse @ demands):
        is_used = configuration > 0
        n_uses = min(
            int(fractional_uses + 1e-6),
            int((remaining[is_used] // configuration[is_used]).min()),
        )
        if n_uses > 0:
            solution.append((configuration, n_uses))
            remaining -= n_uses * configuration
    return solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack, vectorised over capacities less than the minimum size apart."""
    padded = np.concatenate([np.full(capacity, -np.inf), np.zeros(2 * capacity + 1)])
    best_values = padded[capacity:]
    min_size = sizes.min()
    windows = np.lib.stride_tricks.sliding_window_view(padded, min_size)
    for free_space in range(min_size, capacity + 1, min_size):
        candidates = windows[capacity + free_space - sizes] + prices[:, None]
        best_values[free_space : free_space + min_size] = candidates.max(
            axis=0, initial=0
        )
    counts = np.zeros(len(sizes), int)
    free_space = capacity
    while best_values[free_space] > 0:
        best_idx = np.argmax(padded[capacity + free_space - sizes] + prices)
        counts[best_idx] += 1
        free_space -= sizes[best_idx]
    return counts


def _split_into_equal_groups(histogram: dict[int, int], n_groups: int) -> list[deque]:
    """Return equal-count (length, count) groups, longest first, merging those with equal maxima."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots and not (groups and groups[-1][0][0] == length):
                groups.append(deque())
            free_slots = free_slots or cardinality
            n_assigned = min(count, free_slots)
            groups[-1].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _assign_group_to_blocks(
    blocks: list[SequenceBlock], group: deque, capacity: int
) -> list[PlacementRun]:
    """Assign one piece to every sequence in `blocks`, removing those pieces from `group`."""
    runs = []
    for free_space, first_sequence, n_needed in blocks:
        while n_needed:
            length, count = group.popleft()
            n_assigned = min(count, n_needed)
            if n_assigned < count:
                group.appendleft((length, count - n_assigned))
            runs.append(
                PlacementRun(
                    length, first_sequence, n_assigned, 1, capacity - free_space
                )
            )
            first_sequence = first_sequence + n_assigned
            n_needed = n_needed - n_assigned
    return runs


def _best_fit_decreasing(
    histogram: dict[int, int], blocks: list[SequenceBlock], capacity: int
) -> list[PlacementRun]:
    """Assign each piece, longest first, to the fullest sequence that can fit it."""
    runs = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, first_sequence, n_available = blocks.pop(
                bisect_left(blocks, (length,))
            )
            per_sequence = min(free_space // length, count)
            n_used = min(n_available, count // per_sequence)
            runs.append(
                PlacementRun(
                    length, first_sequence, n_used, per_sequence, capacity - free_space
                )
            )
            insort(blocks, _block_after_run(runs[-1], capacity))
            if n_used < n_available:
                insort(
                    blocks,
                    SequenceBlock(
                        free_space, first_sequence + n_used, n_available - n_used
                    ),
                )
            count -= n_used * per_sequence
    return runs


def _block_after_run(run: PlacementRun, capacity: int) -> SequenceBlock:
    free_space = capacity - run.offset - run.per_sequence * run.length
    return SequenceBlock(free_space, run.first_sequence, run.n_sequences)

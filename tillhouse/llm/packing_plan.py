"""Compute a bin packing plan from a length histogram using linear grouping.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear time" (1981).
Sequences with the same layout are processed together, so runtime and plan size depend on the
sequence length and the number of groups, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Stop once the LP solution is guaranteed to be within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-3


class SequenceRun(NamedTuple):
    """A run of sequences with one layout, given as ``(length, copies)`` pairs in ``content``."""

    sequences: int
    content: tuple[tuple[int, int], ...]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_small_length: int, n_groups: int
) -> list[SequenceRun]:
    """Pack ``histogram[length]`` chunks of each length into sequences of size ``capacity``.

    Chunks longer than ``max_small_length`` are sorted into ``n_groups`` equal-count groups and
    rounded up to the maximum length in their group. The configuration LP is solved for these few
    sizes, and its slots are filled with the actual chunks. All remaining chunks are packed with
    best-fit decreasing.
    """
    remaining = Counter(histogram)
    large_counts = {
        length: n
        for length, n in remaining.items()
        if max_small_length < length < capacity
    }
    groups = _build_equal_count_groups(large_counts, n_groups)
    sizes = np.array(list(groups), np.int64)
    demand = np.array(
        [sum(count for _, count in group) for group in groups.values()], float
    )
    runs = [
        run
        for n_sequences, configuration in _solve_configuration_lp(
            sizes, demand, capacity
        )
        for run in _fill_configurations(
            n_sequences, [groups[size] for size in np.repeat(sizes, configuration)]
        )
    ]
    for run in runs:
        for length, copies in run.content:
            remaining[length] -= copies * run.sequences
    return _pack_best_fit_decreasing(runs, +remaining, capacity)


def _build_equal_count_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to its actual ``[length, count]`` pairs, merging same-size groups."""
    chunks_per_group = -(-sum(histogram.values()) // n_groups)
    groups: dict[int, deque[list[int]]] = {}
    free_slots = rounded_size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots = chunks_per_group
                rounded_size = length
            n_assigned = min(free_slots, count)
            groups.setdefault(rounded_size, deque()).append([length, n_assigned])
            free_slots = free_slots - n_assigned
            count = count - n_assigned
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Solve the configuration LP and return ``(count, configuration)`` pairs, rounding counts down.

    Uses Gilmore-Gomory column generation. Starts with one size per sequence and pivots in new
    configurations as long as one has a value above 1 (a sequence) at the current dual prices.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands to break ties, which could make the simplex method cycle.
    solution = basis_inv @ (
        demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    while True:
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        rows, cols = np.nonzero(candidates)
        n_pivots = 0
        while n_pivots < len(sizes):
            values = np.bincount(rows, candidates[rows, cols] * dual_prices[cols])
            if values.max() <= 1 + _OPTIMALITY_GAP:
                break
            entering = candidates[values.argmax()]
            support = np.flatnonzero(entering)
            direction = basis_inv[:, support] @ entering[support]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (solution[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution -= step * direction
            dual_prices -= (values.max() - 1) * pivot_row
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
            n_pivots += 1
        if not n_pivots:
            counts = np.floor(basis_inv @ demand + _TOLERANCE)
            return [
                (int(n), configuration)
                for n, configuration in zip(counts, basis, strict=True)
                if n > 0
            ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + dual_prices, 0)
        best_value[capacities] = values.max(axis=1).clip(0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[active]]
        configurations[active, items] += 1
        capacities[active] -= sizes[items]
    return configurations


def _fill_configurations(
    n_sequences: int, slot_groups: list[deque[list[int]]]
) -> Iterator[SequenceRun]:
    """Fill each slot of a configuration with actual chunks from its size group."""
    queues = [deque(_take_chunks(group, n_sequences)) for group in slot_groups]
    while queues := [queue for queue in queues if queue]:
        run_size = min(queue[0][1] for queue in queues)
        lengths = [
            length for queue in queues for length, _ in _take_chunks(queue, run_size)
        ]
        yield SequenceRun(run_size, tuple(Counter(lengths).items()))


def _take_chunks(queue: deque[list[int]], n_chunks: int) -> Iterator[list[int]]:
    while n_chunks and queue:
        length, count = queue.popleft()
        if count > n_chunks:
            queue.appendleft([length, count - n_chunks])
        yield [length, min(count, n_chunks)]
        n_chunks -= min(count, n_chunks)


def _pack_best_fit_decreasing(
    runs: Iterable[SequenceRun], histogram: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Pack chunks using best-fit decreasing.

    Equal-length chunks are placed in bulk, since a sequence that takes one remains the best fit
    for the next as long as it has space.
    """
    by_free_space = sorted(
        (capacity - sum(n * k for n, k in run.content), run) for run in runs
    )
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, (length,))
            is_new = index == len(by_free_space)
            free_space, run = (
                (capacity, SequenceRun(count, ()))
                if is_new
                else by_free_space.pop(index)
            )
            copies = min(free_space // length, count)
            n_filled = min(run.sequences, count // copies)
            insort(
                by_free_space,
                (
                    free_space - copies * length,
                    SequenceRun(n_filled, (*run.content, (length, copies))),
                ),
            )
            if n_filled < run.sequences and not is_new:
                insort(
                    by_free_space,
                    (free_space, SequenceRun(run.sequences - n_filled, run.content)),
                )
            count -= n_filled * copies
    return [run for _, run in by_free_space]

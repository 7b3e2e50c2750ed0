"""Compute a bin packing plan from a length histogram using linear grouping.

Implements the Fernandez de la Vega-Lueker scheme, solving the configuration LP with Gilmore-Gomory
column generation. A plan maps each pattern to the number of sequences (bins) that use it, so its
size depends on the capacity and not on the number of documents.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]
"""The item lengths packed into one sequence."""

Group = deque[list[int]]
"""Runs of ``[length, count]`` in descending order of length."""

_TOLERANCE = 1e-9
# Relative optimality gap, in number of sequences, at which the LP solver stops.
_ACCEPTED_GAP = 1e-4
_PIVOTS_PER_SIZE = 60


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 256,
    small_share: float = 1 / 4,
) -> Counter[Pattern]:
    """Return patterns and their bin counts, covering every item of ``histogram`` exactly once.

    Args:
        histogram: The number of items of each length from 1 to ``capacity``.
        groups: The number of equal-frequency groups, and thus rounded sizes, for the large items.
        small_share: Items up to this fraction of the capacity skip the LP and fill the gaps.
    """
    unplaced = Counter(histogram)
    large_items = {
        size: n
        for size, n in unplaced.items()
        if small_share * capacity < size < capacity
    }
    plan: Counter[Pattern] = Counter()
    if large_items:
        size_groups = _equal_frequency_groups(large_items, groups)
        sizes = np.array([group[0][0] for group in size_groups])
        demand = np.array(
            [sum(count for _, count in group) for group in size_groups], float
        )
        for configuration, n_bins in _solve_configuration_lp(sizes, demand, capacity):
            slots = [
                size_groups[i] for i in np.repeat(np.arange(len(sizes)), configuration)
            ]
            plan.update(_fill_slots(slots, n_bins))
    for pattern, n_bins in plan.items():
        for length in pattern:
            unplaced[length] -= n_bins
    return best_fit(plan, +unplaced, capacity)


def best_fit(
    plan: Counter[Pattern], items: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return the plan extended with ``items`` using best-fit decreasing."""
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for pattern, n_bins in sorted(plan.items()):
        by_free_space[capacity - sum(pattern)].append((pattern, n_bins))
    by_free_space[capacity] = [((), sum(items.values()))]
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, n_bins = by_free_space[space].pop()
            # The best-fit bin remains the best fit until this length no longer fits in it.
            per_bin = min(space // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            if n_filled < n_bins:
                by_free_space[space].append((pattern, n_bins - n_filled))
            by_free_space[space - per_bin * length].append(
                (pattern + (length,) * per_bin, n_filled)
            )
            remaining -= per_bin * n_filled
    final_plan: Counter[Pattern] = Counter()
    for patterns in by_free_space[:capacity]:
        for pattern, n_bins in patterns:
            final_plan[pattern] += n_bins
    return final_plan


def _equal_frequency_groups(histogram: Mapping[int, int], groups: int) -> list[Group]:
    """Split sorted items into equal-count groups, merging those with the same maximum length."""
    items: Group = deque(
        [length, n] for length, n in sorted(histogram.items(), reverse=True)
    )
    group_size = -(-sum(histogram.values()) // groups)
    by_max_length: dict[int, Group] = {}
    while items:
        by_max_length.setdefault(items[0][0], deque()).extend(
            _pop_longest(items, group_size)
        )
    return list(by_max_length.values())


def _pop_longest(group: Group, n_items: int) -> list[list[int]]:
    """Remove up to ``n_items`` of a group's longest items, and return them as runs."""
    runs = []
    while group and n_items:
        length, count = group.popleft()
        if count > n_items:
            group.appendleft([length, count - n_items])
        runs.append([length, min(count, n_items)])
        n_items -= runs[-1][1]
    return runs


def _fill_slots(slots: list[Group], n_bins: int) -> Counter[Pattern]:
    """Fill the slots of ``n_bins`` bins with actual lengths, removing them from their groups."""
    patterns = Counter({(): n_bins})
    for group in slots:
        extended: Counter[Pattern] = Counter()
        for pattern, count in patterns.items():
            runs = _pop_longest(group, count)
            for length, n_items in runs:
                extended[(*pattern, length)] += n_items
            extended[pattern] += count - sum(n_items for _, n_items in runs)
        patterns = +extended
    return patterns


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the LP by revised simplex, returning (item counts per size, bin count) pairs.

    Every iterate is feasible. Fractional bin counts are rounded down, leaving some items unplaced.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inverse @ demand
    candidates = np.zeros((1, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        duals = basis_inverse.sum(axis=0)
        if (candidates @ duals).max() <= 1 + _ACCEPTED_GAP:
            candidates = _solve_pricing_knapsack(sizes, duals, capacity)
            max_value = (candidates @ duals).max()
            lower_bound = max(bin_counts.sum() / max_value, sizes @ demand / capacity)
            if bin_counts.sum() <= lower_bound * (1 + _ACCEPTED_GAP):
                break
        entering = candidates[(candidates @ duals).argmax()]
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE**0.5)
        leaving = eligible_rows[
            (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering
        bin_counts = np.maximum(basis_inverse @ demand, 0)
    return zip(basis, np.floor(bin_counts + _TOLERANCE).astype(np.int64).tolist())


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(duals > 0):
        size, value = sizes[item], duals[item]
        while size <= capacity:
            value_with_item = best_value[:-size] + value
            last_item[size:][value_with_item > best_value[size:]] = item
            np.maximum(best_value[size:], value_with_item, out=best_value[size:])
            size, value = 2 * size, 2 * value
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        configurations[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return configurations

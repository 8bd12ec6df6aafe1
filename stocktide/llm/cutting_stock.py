"""Sequence packing as a cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).

A linear program (LP) decides how often to use each pattern of lengths. A pattern costs one sequence. Pieces may also
stay unpacked, to be concatenated and split at sequence boundaries; each costs its tokens plus the expected cut penalty.
The LP starts with all pieces unpacked. Its dual prices give the value of each length, and a pricing knapsack generates
patterns with negative reduced cost until none remain.

The input is only a length histogram, so time and memory depend on the capacity rather than on the corpus size.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

LENGTHS_PER_LP = 80
_KEPT_COLUMNS_PER_LENGTH = 3
_TOLERANCE = 1e-7


def solve_integer_patterns(
    histogram: Mapping[int, int], capacity: int, cut_cost: float
) -> Counter[Pattern]:
    """Return how often to use each pattern without exceeding the counts in `histogram`. Other pieces stay unpacked.

    The simplex method scales poorly with the number of lengths, so they are partitioned across several LPs, each with
    both short and long lengths. Each solution is rounded down, then up where enough pieces remain. The residual demand
    is partitioned and solved again until no pattern is worth using.
    """
    remaining = +Counter(histogram)
    selected = Counter()
    while True:
        previous_total = selected.total()
        for lengths in _partition_lengths(sorted(+remaining), capacity):
            solution = solve_lp_relaxation(
                {length: remaining[length] for length in lengths}, capacity, cut_cost
            )
            round_up_order = sorted(
                solution, key=lambda pattern: -(solution[pattern] % 1)
            )
            for pattern, usage in [
                *solution.items(),
                *dict.fromkeys(round_up_order, 1).items(),
            ]:
                required = Counter(pattern)
                usage = min(
                    int(usage),
                    *(remaining[length] // count for length, count in required.items()),
                )
                selected[pattern] += usage
                remaining.subtract(
                    {length: usage * count for length, count in required.items()}
                )
        if selected.total() == previous_total:
            return +selected


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int, cut_cost: float
) -> dict[Pattern, float]:
    """Return the minimum-cost fractional pattern counts. `cut_cost` is the cost of one cut, in padding tokens."""
    lengths, demand = np.array(sorted(histogram.items())).T
    unpacked = np.eye(len(lengths))
    unpacked_costs = lengths / capacity * (1 + cut_cost / capacity)
    basis = _SimplexBasis(unpacked_costs, demand)
    patterns = unpacked[:0]
    while True:
        top_indices = np.argsort(-patterns @ basis.prices, kind="stable")[
            : _KEPT_COLUMNS_PER_LENGTH * len(lengths)
        ]
        patterns = np.vstack(
            [
                patterns[top_indices],
                solve_pricing_knapsack(lengths, demand, basis.prices, capacity),
            ]
        )
        if not basis.improve(
            np.vstack([unpacked, patterns]),
            np.append(unpacked_costs, np.ones(len(patterns))),
        ):
            break
    basic_values = (basis.inverse @ demand).round(4)
    is_used = (basis.costs == 1) & (basic_values > 0)
    solution = zip(basis.columns[is_used].astype(int), basic_values[is_used].tolist())
    return {
        tuple(lengths.repeat(counts)[::-1].tolist()): usage
        for counts, usage in solution
    }


def solve_pricing_knapsack(
    lengths: np.ndarray, demand: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each knapsack item, return the highest-value pattern that ends with it, as a row of counts per length.

    Each length is split into items of 1, 2, 4, ... pieces (binary decomposition), so any available count can be formed.
    """
    max_counts = np.minimum(demand, capacity // lengths)
    powers = 1 << np.arange(int(max_counts.max()).bit_length())
    splits = np.clip(max_counts[:, None] - (powers - 1), 0, powers)
    # Item 0 is an empty sentinel meaning that no further item fits.
    length_idx = np.append(0, np.nonzero(splits)[0])
    counts = np.append(0, splits[splits > 0])
    sizes = lengths[length_idx] * counts
    values = prices[length_idx] * counts
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(
        (len(length_idx), capacity + 1), np.min_scalar_type(len(length_idx))
    )
    for item, (size, value) in enumerate(zip(sizes.tolist(), values.tolist())):
        last_item[item] = last_item[item - 1]
        if value > 0:
            with_item = best_value[:-size] + value
            last_item[item, size:][with_item > best_value[size:]] = item
            np.maximum(best_value[size:], with_item, out=best_value[size:])
    items = np.arange(1, len(length_idx))
    free_capacity = capacity
    patterns = np.zeros((len(length_idx) - 1, len(lengths)))
    while items.any():
        patterns[np.arange(len(items)), length_idx[items]] += counts[items]
        free_capacity = free_capacity - sizes[items]
        items = last_item[np.maximum(items, 1) - 1, free_capacity]
    return patterns


class _SimplexBasis:
    """Revised simplex state: the basis `columns` (one per length), their `inverse` and the dual `prices`."""

    def __init__(self, unpacked_costs: np.ndarray, demand: np.ndarray):
        self.columns = np.eye(len(demand))
        self.inverse = np.eye(len(demand))
        self.costs = unpacked_costs.copy()
        self.prices = unpacked_costs.copy()
        # Perturb the demand slightly to break ties, which could make the simplex method cycle.
        self._times = demand * (
            1 + np.random.default_rng(0).uniform(1, 2, len(demand)) * _TOLERANCE
        )

    def improve(self, columns: np.ndarray, costs: np.ndarray) -> bool:
        """Pivot until no column has a negative reduced cost; return whether any pivot was made."""
        improved = False
        while (gains := columns @ self.prices - costs).max() > _TOLERANCE:
            entering, improved = gains.argmax(), True
            direction = self.inverse @ columns[entering]
            eligible = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible[(self._times[eligible] / direction[eligible]).argmin()]
            pivot_row = self.inverse[leaving] / direction[leaving]
            step = self._times[leaving] / direction[leaving]
            direction[leaving] -= 1
            self.inverse -= np.outer(direction, pivot_row)
            self._times, self.prices = (
                np.maximum(self._times - step * direction, 0),
                self.prices - gains[entering] * pivot_row,
            )
            self.columns[leaving], self.costs[leaving] = (
                columns[entering],
                costs[entering],
            )
        return improved


def _partition_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Partition lengths round-robin, keeping together any two that sum to `capacity`.

    The partition order is randomized in each round, since evenly spaced lengths would rarely sum to the capacity.
    """
    num_partitions = -(-len(lengths) // LENGTHS_PER_LP)
    length_array = np.array(lengths, int)
    pairs, pair_idx = np.unique(
        np.minimum(length_array, capacity - length_array), return_inverse=True
    )
    sort_keys = np.arange(len(pairs)) // num_partitions + np.random.default_rng(
        0
    ).random(len(pairs))
    partition_ids = (sort_keys.argsort().argsort() % num_partitions)[pair_idx]
    return [
        length_array[partition_ids == partition_id].tolist()
        for partition_id in range(num_partitions)
    ]

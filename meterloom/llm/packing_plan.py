"""Plan how to bin-pack pieces into sequences using only the length histogram.

A pattern is a multiset of lengths that fits in one sequence. The configuration linear program (LP) minimizes the
total fractional pattern count needed to cover every piece. It is solved with multiplicative weights, starting from
a greedy solution. Each length has a weight, and each step multiplies a pattern's count by the weights of its
lengths. Weights increase where demand (pieces) exceeds supply (slots) and decrease where supply exceeds demand.
The log weights are the LP's dual prices, which a knapsack pricing step uses to generate better patterns. Runtime
depends on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain

import numpy as np

from meterloom.llm.batches import sizes_to_offsets

Pattern = tuple[int, ...]

_PRICING_STEPS = 12
_REFINEMENT_STEPS = 6
_UPDATES_PER_STEP = 30
_SHARPNESS = 40.0
_PRICE_NOISE = 1e-3
_TRIAL_FRACTION = 0.1
_PATTERN_COUNT_TOLERANCE = 1e-4
_ROUNDING_THRESHOLDS = (0.0, 0.3, 0.5, 0.7)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern. The resulting slots match the histogram exactly."""
    if not histogram:
        return Counter()
    solution = solve_configuration_program(histogram, capacity)
    return min(
        (
            _round_solution(solution, offset, histogram, capacity)
            for offset in _ROUNDING_THRESHOLDS
        ),
        key=Counter.total,
    )


def solve_configuration_program(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Return fractional pattern counts that cover the histogram with a near-minimal total."""
    lengths = np.array(sorted(histogram))
    demand = np.zeros(capacity + 1)
    demand[lengths] = [histogram[length] for length in lengths]
    prices = np.arange(capacity + 1) / capacity
    feasible = pack_best_fit(histogram, capacity, {})
    active, rng = dict(feasible), np.random.default_rng(0)
    for step in range(_PRICING_STEPS + _REFINEMENT_STEPS):
        # Many patterns have nearly equal value. Perturb the prices so the knapsack does not always pick the same ones.
        noisy_prices = prices * (1 + _PRICE_NOISE * rng.standard_normal(len(prices)))
        candidates = (
            _find_best_patterns(noisy_prices, lengths, demand)
            if step < _PRICING_STEPS
            else []
        )
        entering = [
            pattern
            for pattern in candidates
            if pattern not in active and prices[list(pattern)].sum() > 1
        ]
        trial = (
            dict.fromkeys(feasible, _PATTERN_COUNT_TOLERANCE)
            | _initial_pattern_counts(entering, demand)
            | active
        )
        counts, prices = _update_weights(trial, demand, prices)
        active = {
            pattern: count
            for pattern, count in zip(trial, counts)
            if count > _PATTERN_COUNT_TOLERANCE
        }
    return active


def _initial_pattern_counts(
    new_patterns: list[Pattern], demand: np.ndarray
) -> dict[Pattern, float]:
    """Return initial counts for new patterns, which together cover only a small fraction of any length's demand."""
    slot_counts = Counter(length for pattern in new_patterns for length in pattern)
    max_counts = {
        length: _TRIAL_FRACTION * demand[length] / count
        for length, count in slot_counts.items()
    }
    return {pattern: min(map(max_counts.get, pattern)) for pattern in new_patterns}


def _update_weights(
    trial: Mapping[Pattern, float], demand: np.ndarray, prices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run multiplicative-weights updates over a fixed set of patterns and return their counts and the new prices."""
    slots = np.fromiter(chain.from_iterable(trial), np.int64)
    sizes = np.fromiter(map(len, trial), np.int64)
    starts = sizes_to_offsets(sizes)[:-1]
    slot_pattern_sizes = np.repeat(sizes, sizes)
    has_demand = demand > 0
    initial_counts = np.fromiter(trial.values(), float)
    log_weights = _SHARPNESS * prices
    # Each pattern costs 1. Its count grows with its slots' value above that cost, by a bounded factor per step.
    cost = np.maximum(_SHARPNESS, np.add.reduceat(log_weights[slots], starts) - 1)
    for _ in range(_UPDATES_PER_STEP):
        counts = initial_counts * np.exp(
            np.clip(np.add.reduceat(log_weights[slots], starts) - cost, -100, 100)
        )
        slot_supply = np.repeat(counts, sizes)
        supply = np.bincount(slots, slot_supply, len(demand))[has_demand]
        # All lengths in a pattern update its count at once, so damp each correction by the mean pattern size.
        damping = (
            np.bincount(slots, slot_supply * slot_pattern_sizes, len(demand))[
                has_demand
            ]
            / supply
        )
        log_weights[has_demand] += np.log(demand[has_demand] / supply) / damping
    return counts, log_weights / _SHARPNESS


def _find_best_patterns(
    values: np.ndarray, lengths: np.ndarray, demand: np.ndarray
) -> list[Pattern]:
    """For each length, fill the remaining capacity with the highest-value pieces, using one bounded knapsack table."""
    capacity = len(values) - 1
    items = [
        (length, count)
        for length in lengths[values[lengths] > 0].tolist()
        for count in _binary_decompose(int(min(demand[length], capacity // length)))
    ]
    best_values = np.zeros(capacity + 1)
    decisions = []
    for length, count in items:
        size = length * count
        with_item = best_values[: capacity + 1 - size] + count * values[length]
        decisions.append(
            np.packbits(
                np.concatenate([np.zeros(size, bool), with_item > best_values[size:]])
            )
        )
        np.maximum(best_values[size:], with_item, out=best_values[size:])

    patterns = [[length] for length in lengths.tolist()]
    free_space = capacity - lengths
    for (length, count), decision_bits in zip(reversed(items), reversed(decisions)):
        pattern_indices = np.flatnonzero(np.unpackbits(decision_bits)[free_space])
        free_space[pattern_indices] -= length * count
        for pattern_idx in pattern_indices:
            patterns[pattern_idx] += [length] * count
    return [tuple(sorted(pattern, reverse=True)) for pattern in patterns]


def _binary_decompose(count: int) -> list[int]:
    """Split `count` into powers of two and a remainder, whose subset sums cover every integer from 0 to `count`."""
    parts = [2**power for power in range(count.bit_length() - 1)]
    return [*parts, count - sum(parts)]


def _round_solution(
    solution: Mapping[Pattern, float],
    offset: float,
    histogram: Mapping[int, int],
    capacity: int,
) -> Counter[Pattern]:
    """Round pattern counts, largest first and capped by the available pieces, then pack the remainder by best fit."""
    remaining, plan = dict(histogram), Counter()
    for pattern in sorted(solution, key=solution.get, reverse=True):
        count = min(
            int(solution[pattern] + offset),
            *(remaining[length] // pattern.count(length) for length in pattern)
        )
        if count:
            plan[pattern] = count
            for length in pattern:
                remaining[length] -= count
    return pack_best_fit(remaining, capacity, plan)


def pack_best_fit(
    histogram: Mapping[int, int], capacity: int, initial_plan: Mapping[Pattern, int]
) -> Counter[Pattern]:
    """Add pieces to `initial_plan` using best-fit decreasing. Sequences with the same pattern are filled in bulk."""
    groups = sorted(
        (capacity - sum(pattern), pattern, count)
        for pattern, count in initial_plan.items()
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(groups, (length,))
            free_space, pattern, count = (
                groups.pop(best_idx)
                if best_idx < len(groups)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if pattern and num_filled < count:
                insort(groups, (free_space, pattern, count - num_filled))
            remaining -= num_filled * per_sequence
    plan = Counter()
    for _, pattern, count in groups:
        plan[tuple(sorted(pattern, reverse=True))] += count
    return plan

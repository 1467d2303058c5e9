"""Detect change points: sustained level shifts in a meter's daily usage that make earlier history unrepresentative."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.models.arrays import fit_per_meter
from meterloom.models.degree_days import MIN_DAYS
from meterloom.operators.readings import METER_DAY, complete_days

# Prevents floating-point error from splitting a constant segment.
_COST_TOLERANCE = 1e-9


def level_segments(
    daily: DataFrame, min_segment_days: int = 7, penalty: float = 5.0
) -> DataFrame:
    """Return each complete day with its segment's start date and median usage, for meters with enough such days.

    The segmentation is optimal: it minimises the absolute error around the segment medians, where each additional
    segment costs `penalty` times the median absolute daily change. Segments have at least `min_segment_days` days.
    """

    def fit_segments(dates: np.ndarray, usage: np.ndarray) -> tuple:
        starts = _find_change_points(
            usage, min_segment_days, penalty * np.median(np.abs(np.diff(usage)))
        )
        lengths = np.diff(starts, append=len(usage))
        levels = [np.median(segment) for segment in np.split(usage, starts[1:])]
        return (
            dates,
            usage,
            np.repeat(dates[starts], lengths),
            np.repeat(levels, lengths),
        )

    days = complete_days(daily).select(*METER_DAY, F.col("usage_kwh").cast("double"))
    dtypes = {
        "usage_date": "date",
        "usage_kwh": "double",
        "segment_start": "date",
        "level_kwh": "double",
    }
    meters = fit_per_meter(
        days,
        fit_segments,
        ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items()),
        MIN_DAYS,
    )
    return meters.select("meter_id", F.inline(F.arrays_zip(*dtypes)))


def _find_change_points(
    usage: np.ndarray, min_segment_days: int, penalty: float
) -> list[int]:
    """Return the start indices of the minimum-cost segmentation, using functional pruning (Maidstone et al., 2017).

    Some observed value in a segment always gives the same error as its median. Each observed value is therefore a
    candidate level for the last segment, and only its lowest-cost start so far is tracked. Each day then takes a few
    vectorised operations over the levels.
    """
    levels = np.unique(usage)
    cost = np.full(len(usage) + 1, np.inf)
    last_start = np.zeros(len(usage) + 1, int)
    cost[0] = -penalty
    # Cumulative absolute error per level, over the days before `start` and before `end` respectively.
    start_error = np.zeros(len(levels))
    end_error = np.abs(usage[: min_segment_days - 1, None] - levels).sum(axis=0)
    best_start_cost = np.full(len(levels), np.inf)
    best_start = np.zeros(len(levels), int)
    for start, end in enumerate(range(min_segment_days, len(usage) + 1)):
        start_cost = cost[start] + penalty - start_error
        is_better = start_cost < best_start_cost - _COST_TOLERANCE
        best_start_cost[is_better], best_start[is_better] = start_cost[is_better], start
        start_error += np.abs(usage[start] - levels)
        end_error += np.abs(usage[end - 1] - levels)
        total_costs = best_start_cost + end_error
        cost[end] = total_costs.min()
        last_start[end] = best_start[total_costs <= cost[end] + _COST_TOLERANCE].min()
    starts = [last_start[-1]]
    while starts[-1]:
        starts.append(last_start[starts[-1]])
    return starts[::-1]

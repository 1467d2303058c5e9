"""Identify meters with a statistically significant response to curtailment.

Each meter's load on complete weekdays is modelled as date and daypart fixed effects, minus an impact during
curtailment. The date effects control for extreme weather, and the daypart effects for the meter's usual load profile.
Readings within a day are correlated, so the standard error comes from a leave-one-day-out jackknife.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPARTS, DAYPARTS_PER_HOUR, day_type, daypart
from meterloom.models.arrays import fit_per_meter
from meterloom.operators.curtailment import event_intervals
from meterloom.operators.readings import complete_curves

_NEGLIGIBLE_KW = 1e-6


def load_impacts(
    readings: DataFrame,
    events: DataFrame,
    min_event_days: int = 3,
    min_non_event_days: int = 10,
    min_impact_kw: float = 0.001,
) -> DataFrame:
    """Estimate each meter's `impact_kw` over all events, its `std_error_kw`, and whether it `responds`.

    A meter responds if its impact minus two standard errors exceeds `min_impact_kw`. Meters with too few `event_days`
    (some but not all intervals curtailed) or too few non-event days are dropped. Overlapping events count once.
    """
    if min(min_event_days, min_non_event_days) < 2:
        raise ValueError(
            "A fit that leaves out a day needs at least two days of each kind."
        )
    # There is only one row per date, so this is small enough to broadcast.
    event_dayparts = (
        event_intervals(events, weeks=0)
        .groupBy("usage_date")
        .agg(F.collect_set(daypart()).alias("dayparts"))
    )
    curtailed = F.transform(
        "curve", lambda _, i: F.array_contains("dayparts", i).eqNullSafe(True)
    )
    days = (
        complete_curves(readings.filter(day_type("usage_date") == "weekday"))
        .join(F.broadcast(event_dayparts), "usage_date", "left")
        .select("meter_id", "usage_date", "curve", curtailed.alias("curtailed"))
    )

    def fit_impact(dates: np.ndarray, kwh: np.ndarray, curtailed: np.ndarray) -> tuple:
        curtailed_counts = curtailed.sum(axis=1)
        event_days = int(((curtailed_counts > 0) & (curtailed_counts < DAYPARTS)).sum())
        if (
            event_days < min_event_days
            or (curtailed_counts == 0).sum() < min_non_event_days
        ):
            return len(dates), event_days, None, None
        impact, jackknife_estimates = _jackknife_impacts(
            kwh * DAYPARTS_PER_HOUR, curtailed
        )
        return (
            len(dates),
            event_days,
            impact,
            jackknife_estimates.std() * np.sqrt(len(dates) - 1),
        )

    fits = fit_per_meter(
        days,
        fit_impact,
        "day_count int, event_days int, impact_kw double, std_error_kw double",
    ).dropna()
    responds = F.col("impact_kw") - 2 * F.col("std_error_kw") > min_impact_kw
    return fits.withColumns(
        {
            "responds": responds,
            **{
                name: _zero_if_negligible(name)
                for name in ("impact_kw", "std_error_kw")
            },
        }
    )


def _jackknife_impacts(
    load: np.ndarray, curtailed: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the least-squares impact over all days (rows) and the leave-one-day-out estimates.

    Every day has every daypart, so subtracting row and column means removes both fixed effects. Leaving out one of
    n rows then reduces a sum of products by n / (n - 1) times that row's contribution, so no refitting is needed.
    """
    load = _centred(load)
    curtailed = _centred(curtailed)
    products = (load * curtailed).sum(axis=1)
    squares = np.square(curtailed).sum(axis=1)
    weight = len(load) / (len(load) - 1)
    return -products.sum() / squares.sum(), -(products.sum() - weight * products) / (
        squares.sum() - weight * squares
    )


def _centred(matrix: np.ndarray) -> np.ndarray:
    row_centred = matrix - matrix.mean(axis=1, keepdims=True)
    return row_centred - row_centred.mean(axis=0)


def _zero_if_negligible(name: str) -> Column:
    return F.when(F.abs(name) < _NEGLIGIBLE_KW, 0.0).otherwise(F.col(name))

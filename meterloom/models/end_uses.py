"""Disaggregate metered usage into end uses to estimate the curtailable heating and cooling load."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.models.arrays import fit_per_meter
from meterloom.models.degree_days import MIN_DAYS
from meterloom.models.response import (
    COOLING_INDICES,
    HEATING_INDICES,
    response_weights,
    with_regression_terms,
)
from meterloom.operators.readings import METER_DAY, day_curves

_ALWAYS_ON_QUANTILE = 0.05
_CURVES = ("kwh", "heating", "cooling")


def disaggregate_end_uses(readings: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Split each reading into always-on, heating, cooling and other loads that sum to the reading.

    Always-on load is a low quantile of the meter's positive readings. Heating and cooling are predicted by the meter's
    fitted response for the daypart and the day's temperature, capped at the consumption above the always-on load.
    Other load is the remainder, and the only component that can be negative (when the meter exports). Meters with too
    few complete days to fit have no heating or cooling load.
    """
    curves_schema = ", ".join(f"{name} array<array<double>>" for name in _CURVES)
    days = with_regression_terms(day_curves(readings), temperatures)
    meters = fit_per_meter(
        days, _expected_loads, f"floor double, usage_date array<date>, {curves_schema}"
    )
    expected = meters.select(
        "meter_id", "floor", F.inline(F.arrays_zip("usage_date", *_CURVES))
    )
    daypart, kwh = F.col("daypart"), F.col("reading")
    heating = F.col("heating")[daypart]
    cooling = F.col("cooling")[daypart]
    consumed = F.greatest(kwh, F.lit(0.0))
    always_on = F.least(consumed, F.col("floor"))
    hvac_scale = F.least(
        F.try_divide(consumed - always_on, heating + cooling), F.lit(1.0)
    )
    return (
        expected.select("*", F.posexplode("kwh").alias("daypart", "reading"))
        .filter(~F.isnan(kwh))
        .select(
            *METER_DAY,
            daypart,
            kwh.alias("kwh"),
            always_on.alias("always_on_kwh"),
            (heating * hvac_scale).alias("heating_kwh"),
            (cooling * hvac_scale).alias("cooling_kwh"),
            (kwh - always_on - F.least(heating + cooling, consumed - always_on)).alias(
                "other_kwh"
            ),
        )
    )


def _expected_loads(dates: np.ndarray, curves: np.ndarray, terms: np.ndarray) -> tuple:
    is_complete = ~np.isnan(curves).any(axis=1)
    slopes = np.zeros((terms.shape[1], curves.shape[1]))
    if is_complete.sum() >= MIN_DAYS:
        slopes = (
            response_weights(terms[is_complete], curves[is_complete].sum(axis=1))
            @ curves[is_complete]
        )
    # Noise makes some daypart slopes negative. Clip them to zero, then rescale so the daily slope isn't inflated.
    clipped_slopes = slopes.clip(0)
    slopes = (
        clipped_slopes
        * (slopes.sum(axis=1).clip(0) / (clipped_slopes.sum(axis=1) + 1e-12))[:, None]
    )
    positive_readings = curves[curves > 0]
    always_on = (
        np.quantile(positive_readings, _ALWAYS_ON_QUANTILE)
        if positive_readings.size
        else 0.0
    )
    return (
        always_on,
        dates,
        list(curves),
        *(
            list(terms[:, indices] @ slopes[indices])
            for indices in (HEATING_INDICES, COOLING_INDICES)
        ),
    )

"""Per-meter usage forecasts from weekday and temperature, trained on complete days before an as-of date.

Training produces one row of coefficients per meter; prediction is a join with the weather data and a dot product.
Each forecast includes `naive_kwh`, the mean over the training days, as a baseline.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import date_array, dates_between, is_in_dates
from meterloom.models.arrays import fit_per_meter
from meterloom.models.degree_days import MIN_DAYS
from meterloom.models.response import (
    BASE,
    WEEKEND,
    predict_usage,
    response_weights,
    with_regression_terms,
)
from meterloom.operators.readings import (
    METER_DAY,
    complete_curves,
    complete_days,
    day_arrays,
)

_DAY_MODEL_SCHEMA = "coefficients array<double>, lowest_kwh double"

# Each daypart's fixed offset and share of the daily total, stored separately for weekdays and weekends.
_CURVE_MODEL_SCHEMA = "fixed array<array<double>>, shares array<array<double>>"

_SMOOTHING_KERNEL = np.array([1, 2, 3, 2, 1]) / 9


def horizon_dates(as_of: date, days: int) -> list[date]:
    """Return the dates in the forecast horizon, starting with the as-of date."""
    return dates_between(as_of, as_of + timedelta(days - 1))


def daily_forecast(
    daily: DataFrame, temperatures: DataFrame, as_of: date, days: int = 14
) -> DataFrame:
    """Forecast daily usage over the horizon for every meter with enough history."""
    history = complete_days(daily).filter(F.col("usage_date") < as_of)
    history = history.select(*METER_DAY, F.col("usage_kwh").cast("double"))

    def fit(dates: np.ndarray, usage: np.ndarray, terms: np.ndarray) -> tuple:
        return response_weights(terms, usage) @ usage, usage.min(), usage.mean()

    models = fit_per_meter(
        with_regression_terms(history, temperatures),
        fit,
        f"{_DAY_MODEL_SCHEMA}, naive_kwh double",
        MIN_DAYS,
    )
    return _forecast_days(models, temperatures, as_of, days).select(
        "meter_id",
        "forecast_date",
        F.col("day_kwh").alias("predicted_kwh"),
        "naive_kwh",
    )


def interval_forecast(
    readings: DataFrame, temperatures: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Forecast 15-minute usage over the horizon for every meter with enough history.

    Uses the meter's typical weekday or weekend load curve, scaling its positive dayparts to match the daily forecast.
    """
    history = complete_curves(readings.filter(F.col("usage_date") < as_of))

    def fit(dates: np.ndarray, curves: np.ndarray, terms: np.ndarray) -> tuple:
        usage = curves.sum(axis=1)
        median_curve = np.median(curves, axis=0)
        coefficients = response_weights(terms, usage) @ usage
        # Exclude short spikes from the base load: they add to every daily total but are unlikely in any one interval.
        coefficients[BASE] -= np.median(usage) - median_curve.sum()
        typical_curves = [
            _typical_curve(
                np.vstack([curves[terms[:, WEEKEND] == day_type], median_curve])
            )
            for day_type in (0, 1)
        ]
        shares = [
            (curve.clip(0) + 1e-9) / (curve.clip(0) + 1e-9).sum()
            for curve in typical_curves
        ]
        fixed = [
            curve - curve.sum() * share for curve, share in zip(typical_curves, shares)
        ]
        return coefficients, usage.min(), fixed, shares, curves.mean(axis=0)

    model_schema = f"{_DAY_MODEL_SCHEMA}, {_CURVE_MODEL_SCHEMA}, naive array<double>"
    models = fit_per_meter(
        with_regression_terms(history, temperatures), fit, model_schema, MIN_DAYS
    )
    day_type = F.col("terms")[WEEKEND].cast("int")
    daypart = F.col("daypart")
    predicted = F.col("fixed")[day_type][daypart] + F.col("shares")[day_type][
        daypart
    ] * F.col("day_kwh")
    return (
        _forecast_days(models, temperatures, as_of, days)
        .select("*", F.posexplode("naive").alias("daypart", "naive_kwh"))
        .select(
            "meter_id",
            "forecast_date",
            daypart,
            predicted.alias("predicted_kwh"),
            "naive_kwh",
        )
    )


def with_daily_actuals(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Add `actual_kwh` to a daily forecast: the day's total if it is complete, else null."""
    actual = (
        complete_days(daily)
        .select(*METER_DAY, "usage_kwh")
        .toDF("meter_id", "forecast_date", "actual_kwh")
    )
    return forecast.join(actual, ["meter_id", "forecast_date"], "left")


def with_interval_actuals(forecast: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `actual_kwh` to an interval forecast, null where missing. Pass `readings` filtered to the forecast horizon.

    Readings are joined as one row per meter, so a forecast already partitioned by meter needs no shuffle or sort.
    """
    by_date = F.map_from_entries(F.collect_list(F.struct("usage_date", "kwh")))
    meters = (
        day_arrays(readings, kwh=F.col("kwh"))
        .groupBy("meter_id")
        .agg(by_date.alias("actual_kwh"))
    )
    joined = forecast.join(meters.hint("shuffle_hash"), "meter_id", "left")
    return joined.withColumn(
        "actual_kwh", F.try_element_at("actual_kwh", "forecast_date")[F.col("daypart")]
    )


def _typical_curve(curves: np.ndarray) -> np.ndarray:
    padded_curve = np.pad(
        np.median(curves, axis=0), len(_SMOOTHING_KERNEL) // 2, mode="wrap"
    )
    return np.convolve(padded_curve, _SMOOTHING_KERNEL, mode="valid")


def _forecast_days(
    models: DataFrame, temperatures: DataFrame, as_of: date, days: int
) -> DataFrame:
    dates = horizon_dates(as_of, days)
    horizon = models.withColumn("usage_date", F.explode(date_array(dates)))
    # Cap predicted exports at the meter's historical maximum, even for weather far outside the training range.
    lower_bound = F.least("lowest_kwh", F.lit(0.0))
    return (
        with_regression_terms(
            horizon, temperatures.filter(is_in_dates("period_date", dates))
        )
        .withColumn(
            "day_kwh",
            F.greatest(
                predict_usage(F.col("terms"), F.col("coefficients")), lower_bound
            ),
        )
        .withColumnRenamed("usage_date", "forecast_date")
    )

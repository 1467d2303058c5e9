"""Per-meter regression of daily usage on temperature and weekends, shared by forecast, end-use and inspection models.

The model has a base load, a weekend effect, and heating and cooling slopes on either side of a balance point.
Outlier days, such as holidays away and spikes, are down-weighted. The balance point is unknown, so several are tried
and the fits are averaged, weighted by goodness of fit.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import safe_divide
from meterloom.models.degree_days import cooling_degrees, heating_degrees
from meterloom.operators.weather import with_temperature_by_meter

BALANCE_POINTS = (55, 60, 65)

# Indices into a day's `terms`: intercept, weekend flag, then heating and cooling degrees for each balance point.
BASE, WEEKEND = 0, 1
HEATING_INDICES = [2 + 2 * i for i in range(len(BALANCE_POINTS))]
COOLING_INDICES = [i + 1 for i in HEATING_INDICES]

# Ridge penalties for base, weekend, heating and cooling. They matter only for terms with little support in the data.
_RIDGE_PENALTY = np.diag([1e-9, 1.0, 5.0, 5.0])
_IRLS_ITERATIONS = 8
_OUTLIER_DEVIATIONS = 3


def with_regression_terms(days: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Add the `terms` array of regression features to rows with a meter_id and a usage_date.

    Missing temperatures are imputed with that date's mean over all meters, falling back to the mean balance point.
    """
    mean_temp = safe_divide(F.sum("avg_temp"), F.count("*")).alias("mean_temp")
    date_means = temperatures.groupBy(F.col("period_date").alias("usage_date")).agg(
        mean_temp
    )
    degrees = [
        degree_fn(point)
        for point in BALANCE_POINTS
        for degree_fn in (heating_degrees, cooling_degrees)
    ]
    terms = F.array(F.lit(1.0), (F.weekday("usage_date") >= 5).cast("double"), *degrees)
    # There is only one mean per date, so the table is small enough to broadcast.
    return (
        with_temperature_by_meter(days, temperatures)
        .join(F.broadcast(date_means), "usage_date", "left")
        .withColumn(
            "avg_temp",
            F.coalesce("avg_temp", "mean_temp", F.lit(float(np.mean(BALANCE_POINTS)))),
        )
        .select(*days.columns, terms.alias("terms"))
    )


def predict_usage(terms: Column, coefficients: Column) -> Column:
    """Predict a day's usage from its regression terms and the fitted coefficients."""
    return sum(terms[i] * coefficients[i] for i in range(COOLING_INDICES[-1] + 1))


def response_weights(terms: np.ndarray, usage: np.ndarray) -> np.ndarray:
    """Fit one meter's history and return the matrix that maps daily usage to one coefficient per term.

    Multiplying the matrix by the daily curves instead breaks each coefficient down by daypart.
    """
    fits = np.zeros((len(BALANCE_POINTS), *terms.T.shape))
    errors = []
    for fit, heating_idx, cooling_idx in zip(fits, HEATING_INDICES, COOLING_INDICES):
        term_indices = [BASE, WEEKEND, heating_idx, cooling_idx]
        design = terms[:, term_indices]
        residuals = usage - np.median(usage)
        for _ in range(_IRLS_ITERATIONS):
            scale = (
                _OUTLIER_DEVIATIONS * np.median(np.abs(residuals))
                + 1e-3 * np.abs(usage).mean()
                + 1e-9
            )
            weighted_design = design.T / (1 + np.square(residuals / scale))
            fit[term_indices] = np.linalg.solve(
                weighted_design @ design + _RIDGE_PENALTY, weighted_design
            )
            residuals = usage - design @ (fit[term_indices] @ usage)
        errors.append(np.abs(residuals).mean() + 1e-9)
    return np.average(
        fits, axis=0, weights=(min(errors) / np.array(errors)) ** (len(usage) / 2)
    )

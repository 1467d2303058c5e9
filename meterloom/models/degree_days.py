"""Degree-day regressions that model each meter's daily usage as a base load plus a temperature response."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.models.arrays import to_matrix
from meterloom.operators.readings import complete_days
from meterloom.operators.weather import with_temperature

# The standard temperature, in degrees Fahrenheit, at which a building needs neither heating nor cooling.
BALANCE_POINT = 65
MIN_DAYS = 14

_FIT_TOLERANCE = 1e-6
_BISECTION_ITERATIONS = 80


def weather_days(daily: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Return the regression training data: complete meter-days that have a temperature."""
    return with_temperature(complete_days(daily), temperatures, "inner")


def heating_degrees(balance_point: Column | int = BALANCE_POINT) -> Column:
    """Return the degrees by which avg_temp is below the balance point, floored at zero."""
    return F.greatest(balance_point - F.col("avg_temp"), F.lit(0)).cast("double")


def cooling_degrees(balance_point: Column | int = BALANCE_POINT) -> Column:
    """Return the degrees by which avg_temp is above the balance point, floored at zero."""
    return F.greatest(F.col("avg_temp") - balance_point, F.lit(0)).cast("double")


def weather_regression(days: DataFrame) -> DataFrame:
    """Fit base load, heating slope and cooling slope per meter by least squares, solved from the covariances.

    A meter needs at least three distinct temperatures. A slope is null if its degrees are 0 on all the meter's days.
    """
    terms = {
        "h": heating_degrees(),
        "c": cooling_degrees(),
        "y": F.col("usage_kwh").cast("double"),
    }
    pairs = ("hh", "cc", "hc", "hy", "cy", "yy")
    meters = days.groupBy("meter_id").agg(
        F.count("*").cast("int").alias("day_count"),
        F.size(F.collect_set("avg_temp")).alias("temperatures"),
        (F.min("usage_kwh") < F.max("usage_kwh")).alias("usage_varies"),
        *(F.avg(term).alias(name) for name, term in terms.items()),
        *(F.covar_pop(terms[a], terms[b]).alias(a + b) for a, b in pairs),
    )
    h, c, y, hh, cc, hc, hy, cy, yy = (F.col(name) for name in (*terms, *pairs))
    # An all-zero term has zero covariances. Setting its variance to 1 makes its slope 0 without affecting the other.
    hh = F.when(h > 0, hh).otherwise(1)
    cc = F.when(c > 0, cc).otherwise(1)
    heating = F.try_divide(hy * cc - cy * hc, hh * cc - hc * hc)
    cooling = F.try_divide(cy * hh - hy * hc, hh * cc - hc * hc)
    return meters.filter(
        (F.col("day_count") >= MIN_DAYS) & (F.col("temperatures") >= 3)
    ).select(
        "meter_id",
        "day_count",
        (y - heating * h - cooling * c).alias("base_kwh"),
        F.when(h > 0, heating).alias("heating_slope"),
        F.when(c > 0, cooling).alias("cooling_slope"),
        F.when(
            F.col("usage_varies"), F.try_divide(heating * hy + cooling * cy, yy)
        ).alias("r_squared"),
    )


def balance_point_fit(
    days: DataFrame, min_temp: int = 50, max_temp: int = 70
) -> DataFrame:
    """Grid-search integer heating balance points for each meter's best fit. Ties go to the lowest temperature."""
    usage = F.col("usage_kwh").cast("double")
    degrees = heating_degrees(F.col("balance_point"))
    slope = F.try_divide(F.covar_pop(degrees, usage), F.var_pop(degrees))
    residual_variance = F.greatest(
        F.var_pop(usage) - slope * F.covar_pop(degrees, usage), F.lit(0)
    )
    fits = (
        days.repartition("meter_id")
        .withColumn(
            "balance_point", F.explode(F.sequence(F.lit(min_temp), F.lit(max_temp)))
        )
        .groupBy("meter_id", "balance_point")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            (F.min(degrees) < F.max(degrees)).alias("usable"),
            (F.avg(usage) - slope * F.avg(degrees)).alias("base_kwh"),
            slope.alias("heating_slope"),
            F.sqrt(residual_variance).alias("rmse_kwh"),
            (residual_variance * F.count("*")).alias("squared_error"),
        )
        .filter(F.col("usable") & (F.col("day_count") >= MIN_DAYS))
    )
    return (
        fits.withColumn(
            "least_error", F.min("squared_error").over(Window.partitionBy("meter_id"))
        )
        .filter(
            F.col("squared_error")
            <= F.col("least_error") * (1 + _FIT_TOLERANCE) + _FIT_TOLERANCE
        )
        .groupBy("meter_id", "day_count")
        .agg(
            F.min(
                F.struct("balance_point", "base_kwh", "heating_slope", "rmse_kwh")
            ).alias("fit")
        )
        .select("meter_id", "day_count", "fit.*")
    )


def robust_weather_fit(days: DataFrame) -> DataFrame:
    """Fit base load and heating slope per meter by least absolute deviations, which is robust to outlier days."""
    point = F.struct(
        heating_degrees().alias("degrees"),
        F.col("usage_kwh").cast("double").alias("kwh"),
    )
    meters = days.groupBy("meter_id").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    degrees = F.col("points.degrees")

    @F.arrow_udf("base_kwh double, heating_slope double, mae_kwh double")
    def fit(xs: pa.Array, ys: pa.Array) -> pa.Array:
        day_counts = xs.value_lengths().to_numpy()
        fits = np.empty((3, len(xs)))
        for count in np.unique(day_counts):
            mask = day_counts == count
            fits[:, mask] = _fit_lad_regression(
                *(to_matrix(column.filter(mask), count) for column in (xs, ys))
            )
        return pa.StructArray.from_arrays(
            list(fits), ["base_kwh", "heating_slope", "mae_kwh"]
        )

    return (
        meters.filter(
            (F.size(degrees) >= MIN_DAYS)
            & (F.array_min(degrees) < F.array_max(degrees))
        )
        .select(
            "meter_id",
            F.size(degrees).alias("day_count"),
            fit(degrees, "points.kwh").alias("fit"),
        )
        .select("meter_id", "day_count", "fit.*")
    )


def _fit_lad_regression(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the intercept, slope and mean absolute error of a least absolute deviations fit to each row.

    For a given slope, the optimal intercept is the median residual, and the loss is the sum of the upper half of the
    residuals minus that of the lower half. The loss is convex in the slope, so we bisect on the sign of its derivative.
    """
    half = x.shape[1] // 2
    x_gaps = np.diff(np.sort(x))
    high = np.ptp(y, axis=1) / x_gaps.min(axis=1, where=x_gaps > 0, initial=np.inf)
    low = -high
    for _ in range(_BISECTION_ITERATIONS):
        slope = (low + high) / 2
        residuals = y - slope[:, None] * x
        x_by_residual = np.take_along_axis(x, np.argsort(residuals), axis=1)
        slope_too_low = x_by_residual[:, -half:].sum(axis=1) > x_by_residual[
            :, :half
        ].sum(axis=1)
        low = np.where(slope_too_low, slope, low)
        high = np.where(slope_too_low, high, slope)
    intercept = np.median(residuals, axis=1)
    return intercept, slope, np.abs(residuals - intercept[:, None]).mean(axis=1)

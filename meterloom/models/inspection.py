"""Rank meters for field inspection by how anomalous their fault and tampering indicators are across the fleet."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPARTS
from meterloom.models.arrays import fit_per_meter
from meterloom.models.degree_days import MIN_DAYS
from meterloom.models.response import response_weights, with_regression_terms
from meterloom.operators.ordering import with_rank
from meterloom.operators.readings import ACTUAL, daypart_matrix
from meterloom.workspace import checkpoint

# Each indicator is 0 for a healthy meter and increases with severity.
FAULT_INDICATORS = {
    "unread_share": "readings that are not flagged as actual",
    "missing_share": "intervals missing between the meter's first and last day, whole days included",
    "silent_share": "days since the meter's last one, up to the fleet's last regular date",
    "stuck_share": "readings that end two hours without any change",
    "night_export_share": "readings that run backwards while the sun is down",
    "level_drop": "largest lasting fall in usage beyond weather and chance, as a share of the usual level",
    "unexplained_share": "typical daily usage that neither weather nor weekday explains",
}

_NIGHT_DAYPARTS = np.r_[0:16, 88:96]
_MIN_STUCK_READINGS = 8
_MIN_SUSTAINED_DAYS = 7
_NOISE_DEVIATIONS = 3
_MIN_REPORTING_SHARE = 0.25
_NEGLIGIBLE_SHARE = 0.01


def inspection_ranking(readings: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Return each meter's `FAULT_INDICATORS`, anomaly `score`, `inspection_rank` and top indicator (`main_sign`).

    There are no fault labels, so scoring is unsupervised. An indicator's rarity is the negative log of the fraction
    of meters with an equal or higher value (Li et al., 2022), which needs no scaling or threshold. Some meter ranks
    first even on pure noise, so rarity is down-weighted unless the value is non-negligible and well above the mean.
    The score is the L2 norm of the rarities, so one rare indicator outweighs several common ones.
    Indicators from short histories are less reliable, so they are shrunk towards 0.
    """
    days = checkpoint(with_regression_terms(daypart_matrix(readings), temperatures))
    fleet_dates = _fleet_reporting_dates(days)
    schema = "day_count int, " + ", ".join(
        f"{name} double" for name in FAULT_INDICATORS
    )
    meters = fit_per_meter(
        days, lambda *history: _compute_fault_indicators(fleet_dates, *history), schema
    )
    indicators = with_rank(
        meters.unpivot(
            ["meter_id", "day_count"], list(FAULT_INDICATORS), "sign", "value"
        ),
        "value",
        ["sign"],
    )
    weight = F.col("value") / (
        F.col("value")
        + F.col("overall_sum") / F.col("overall_rows")
        + _NEGLIGIBLE_SHARE
    )
    rarity = F.log(F.col("overall_rows") / F.col("running_rows")) * F.round(weight, 9)

    def pivot_indicator(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("sign") == name, value))

    scored = indicators.groupBy("meter_id", "day_count").agg(
        F.sqrt(
            sum(pivot_indicator(name, rarity * rarity) for name in FAULT_INDICATORS)
        ).alias("score"),
        F.max(F.when(rarity > 0, F.struct(rarity, "value", "sign")))["sign"].alias(
            "main_sign"
        ),
        *(
            pivot_indicator(name, F.col("value")).alias(name)
            for name in FAULT_INDICATORS
        ),
    )
    return with_rank(scored, "score").select(
        "meter_id",
        F.col("rank").alias("inspection_rank"),
        "score",
        "main_sign",
        "day_count",
        *FAULT_INDICATORS,
    )


def _fleet_reporting_dates(days: DataFrame) -> np.ndarray:
    """Return the sorted dates on which enough meters reported. Collects only one row per date to the driver."""
    meter_counts = dict(days.groupBy(F.unix_date("usage_date")).count().collect())
    min_meters = _MIN_REPORTING_SHARE * max(meter_counts.values(), default=0)
    return np.sort(
        [day for day, meter_count in meter_counts.items() if meter_count >= min_meters]
    )


def _compute_fault_indicators(
    fleet_dates: np.ndarray,
    dates: np.ndarray,
    curves: np.ndarray,
    flags: np.ndarray,
    terms: np.ndarray,
) -> tuple:
    """Return one meter's day count, followed by its `FAULT_INDICATORS` values in order."""
    has_reading = np.isfinite(curves)
    is_unchanged = np.diff(curves.ravel()) == 0
    is_unchanged[DAYPARTS - 1 :: DAYPARTS] &= np.diff(dates) == 1
    is_complete = has_reading.all(axis=1)
    indicators = [
        1 - "".join(flags).count(ACTUAL) / has_reading.sum(),
        *_missing_data_shares(fleet_dates, dates, has_reading.sum(axis=1)),
        sliding_window_view(is_unchanged, _MIN_STUCK_READINGS - 1).all(axis=1).sum()
        / has_reading.sum(),
        (curves[:, _NIGHT_DAYPARTS] < 0).mean(),
        *_weather_residual_metrics(terms[is_complete], curves[is_complete]),
    ]
    return len(dates), *(
        np.array(indicators) * len(dates) / (len(dates) + _MIN_SUSTAINED_DAYS)
    ).round(6)


def _missing_data_shares(
    fleet_dates: np.ndarray, dates: np.ndarray, reading_counts: np.ndarray
) -> tuple[float, float]:
    """Return the share of intervals missing while the meter was active and the share of days since it last reported."""
    is_fleet_date = np.isin(dates, fleet_dates)
    if not is_fleet_date.any():
        return 1.0, 0.0
    first, last = np.searchsorted(fleet_dates, dates[is_fleet_date][[0, -1]])
    missing_share = 1 - reading_counts[is_fleet_date].sum() / (
        (last - first + 1) * DAYPARTS
    )
    return missing_share, (len(fleet_dates) - 1 - last) / (len(fleet_dates) - first)


def _weather_residual_metrics(
    terms: np.ndarray, curves: np.ndarray
) -> tuple[float, float]:
    if len(curves) < MIN_DAYS or not curves.any():
        return 0.0, 0.0
    usage = curves.sum(axis=1)
    residuals = (usage - terms @ (response_weights(terms, usage) @ usage)) / np.abs(
        curves
    ).sum(axis=1).mean()
    # Clip the residuals so that a single spike is not mistaken for a level shift.
    cumulative = np.cumsum(residuals.clip(-1, 1))
    n_before = np.arange(_MIN_SUSTAINED_DAYS, len(usage) - _MIN_SUSTAINED_DAYS + 1)
    n_after = len(usage) - n_before
    level_drops = (
        cumulative[n_before - 1] / n_before
        - (cumulative[-1] - cumulative[n_before - 1]) / n_after
    )
    noise_margin = (
        _NOISE_DEVIATIONS
        * np.median(np.abs(np.diff(residuals)))
        * np.sqrt(1 / n_before + 1 / n_after)
    )
    return max((level_drops - noise_margin).max(), 0.0), np.median(np.abs(residuals))

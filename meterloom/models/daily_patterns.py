"""Daily usage baselines and outlier detection, based on each meter's own history or on all meters together."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import sorted_median
from meterloom.models.arrays import sum_over_batches
from meterloom.models.degree_days import MIN_DAYS
from meterloom.operators.readings import METER_DAY, complete_days
from meterloom.workspace import checkpoint

_EFFECT_TOLERANCE = 1e-10
_TILE_DATES = 256


def find_outlier_days(daily: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Return complete days more than `mad_threshold` median absolute deviations from their meter's median."""
    day = F.struct("usage_kwh", "usage_date")
    meters = (
        complete_days(daily)
        .groupBy("meter_id")
        .agg(F.sort_array(F.collect_list(day)).alias("days"))
    )
    median = F.col("median_kwh")
    usage = F.col("usage_kwh")
    return (
        meters.filter(F.size("days") >= MIN_DAYS)
        .withColumn("median_kwh", sorted_median(F.col("days.usage_kwh")))
        .withColumn(
            "distances",
            F.sort_array(
                F.transform("days.usage_kwh", lambda kwh: F.abs(kwh - median))
            ),
        )
        .withColumn("mad_kwh", sorted_median(F.col("distances")))
        .select("meter_id", F.inline("days"), median, "mad_kwh")
        .filter(F.abs(usage - median) > F.col("mad_kwh") * mad_threshold)
        .select(*METER_DAY, usage, median, "mad_kwh")
        .withColumn("direction", F.when(usage > median, "high").otherwise("low"))
    )


def smoothed_usage(
    daily: DataFrame, level_rate: float = 0.3, weekday_rate: float = 0.1
) -> DataFrame:
    """Apply exponential smoothing to each meter's complete days, with a level and additive weekday offsets."""
    day = F.struct("usage_date", F.col("usage_kwh").cast("double").alias("usage_kwh"))
    meters = (
        complete_days(daily)
        .groupBy("meter_id")
        .agg(F.sort_array(F.collect_list(day)).alias("days"))
    )

    def make_state(level: Column, offsets: Column, results: Column) -> Column:
        return F.struct(level, offsets, results).cast(
            "struct<level: double, offsets: array<double>, "
            "done: array<struct<usage_date: date, usage_kwh: double, expected_kwh: double, level_kwh: double>>>"
        )

    def update_state(state: Column, day: Column) -> Column:
        weekday = F.weekday(day["usage_date"])
        expected = state["level"] + state["offsets"][weekday]
        error = day["usage_kwh"] - expected
        level = state["level"] + level_rate * error
        offsets = F.transform(
            state["offsets"],
            lambda offset, i: F.when(
                i == weekday, offset + weekday_rate * error
            ).otherwise(offset),
        )
        result = day.withField("expected_kwh", expected).withField("level_kwh", level)
        return make_state(level, offsets, F.array_append(state["done"], result))

    initial_state = make_state(
        F.col("days")[0]["usage_kwh"], F.lit([0.0] * 7), F.array()
    )
    return meters.select(
        "meter_id", F.inline(F.aggregate("days", initial_state, update_state)["done"])
    )


def fixed_effects_usage(daily: DataFrame) -> DataFrame:
    """Estimate expected usage as a meter factor times a date factor, for complete days with positive usage.

    This is a least-squares fit of log usage with meter and date fixed effects. Demeaning by meter eliminates the meter
    effects and leaves one equation per date, so the system size is independent of the number of meters. Its matrix has
    an entry for each pair of dates that share a meter, and is aggregated in a single pass over the data.
    """
    days = (
        complete_days(daily)
        .filter(F.col("usage_kwh") > 0)
        .withColumn("day", F.unix_date("usage_date"))
    )
    point = F.struct("day", F.col("usage_kwh").cast("double").alias("usage_kwh"))
    meters = checkpoint(
        days.groupBy("meter_id").agg(F.collect_list(point).alias("points"))
    )
    effects = _fit_date_effects(meters.select("points.day", "points.usage_kwh"))
    meter_effect = F.avg(F.log("usage_kwh") - F.col("date_effect")).over(
        Window.partitionBy("meter_id")
    )
    return (
        meters.select("meter_id", F.inline("points"))
        .join(F.broadcast(effects), "day")
        .select(
            "meter_id",
            F.date_from_unix_date("day").alias("usage_date"),
            "usage_kwh",
            F.exp(meter_effect + F.col("date_effect")).alias("expected_kwh"),
        )
    )


def _fit_date_effects(meters: DataFrame) -> DataFrame:
    """Fit date effects from each meter's `day` and `usage_kwh` arrays. The result is small: one row per date."""
    dates = np.sort(meters.select(F.explode("day")).distinct().toArrow()[0].to_numpy())
    num_dates = len(dates)

    def index_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        meter_idx = batch["day"].value_parent_indices().to_numpy()
        return (
            meter_idx,
            np.searchsorted(dates, batch["day"].flatten().to_numpy()),
            1 / np.bincount(meter_idx)[meter_idx],
        )

    def sum_demeaned(
        values: np.ndarray,
        meter_idx: np.ndarray,
        date_idx: np.ndarray,
        day_weights: np.ndarray,
    ) -> np.ndarray:
        return np.bincount(
            date_idx,
            values - np.bincount(meter_idx, values * day_weights)[meter_idx],
            num_dates,
        )

    def compute_rhs_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        meter_idx, date_idx, day_weights = index_batch(batch)
        log_usage = np.log(batch["usage_kwh"].flatten().to_numpy())
        return np.stack(
            [
                sum_demeaned(log_usage, meter_idx, date_idx, day_weights),
                np.bincount(date_idx, minlength=num_dates),
            ]
        )

    def compute_couplings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _date_couplings(*index_batch(batch))

    partial_sums = meters.select("day").mapInArrow(
        compute_couplings, "row bigint, column bigint, weight double"
    )
    rows, columns, weights = (
        array.to_numpy()
        for array in partial_sums.groupBy("row", "column").sum("weight").toArrow()
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows, weights * (effects[rows] - effects[columns]), num_dates
        )

    rhs, counts = sum_over_batches(meters, compute_rhs_and_counts, (2, num_dates))
    effects = pa.table(
        {"day": dates, "date_effect": _conjugate_gradients(matvec, rhs, counts)}
    )
    return meters.sparkSession.createDataFrame(effects, "day int, date_effect double")


def _date_couplings(
    meter_idx: np.ndarray, date_idx: np.ndarray, day_weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each pair of dates, sum the weights of the meters that have both. Tiling limits the cost of sparse dates."""
    tile_ids, tile_offsets = np.divmod(date_idx, _TILE_DATES)
    days_by_tile = {
        tile_id: np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)
    }
    meters_by_tile = {
        tile_id: np.unique(meter_idx[days]) for tile_id, days in days_by_tile.items()
    }

    def build_dense_tile(tile_id: int, meters: np.ndarray) -> np.ndarray:
        days = days_by_tile[tile_id][np.isin(meter_idx[days_by_tile[tile_id]], meters)]
        matrix = np.zeros((len(meters), _TILE_DATES))
        matrix[np.searchsorted(meters, meter_idx[days]), tile_offsets[days]] = np.sqrt(
            day_weights[days]
        )
        return matrix

    for row_tile, column_tile in itertools.product(days_by_tile, repeat=2):
        if len(
            common_meters := np.intersect1d(
                meters_by_tile[row_tile], meters_by_tile[column_tile]
            )
        ):
            sums = build_dense_tile(row_tile, common_meters).T @ build_dense_tile(
                column_tile, common_meters
            )
            rows, columns = sums.nonzero()
            entries = {
                "row": row_tile * _TILE_DATES + rows,
                "column": column_tile * _TILE_DATES + columns,
            }
            yield pa.record_batch({**entries, "weight": sums[rows, columns]})


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` with diagonal preconditioner `scale`, until all scaled residuals are within tolerance."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    for _ in range(10 * len(rhs) + 1):
        if np.all(np.abs(residual / scale) < _EFFECT_TOLERANCE):
            return solution
        squared_norm = residual @ (residual / scale)
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / scale + residual @ (residual / scale) / squared_norm * direction
        )
    raise ArithmeticError("The date effects did not converge.")

"""Maintain the tables derived from the readings: daily summary, totals, averages and hourly loads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero
from meterloom.operators.baselines import weekday_baseline
from meterloom.operators.customers import (
    MeterSelection,
    listed_meters,
    filter_listed_accounts,
    filter_meters,
)
from meterloom.operators.joins import hint_shuffle_join
from meterloom.operators.lookback import LookBack, lookback_usage
from meterloom.operators.readings import (
    METER_DAY,
    daily_totals,
    rounded_daily_totals,
    affected_daily_totals,
)
from meterloom.operators.settlement import hourly_load
from meterloom.operators.summary import apply_temperatures
from meterloom.operators.weather import (
    METER_PERIOD,
    daily_temperatures,
    weather_between,
)
from meterloom.sources.tables import Store
from meterloom.workspace import checkpoint, written


def build_lookback_summary(
    readings: DataFrame,
    customers: DataFrame,
    lookback: LookBack,
    meters: MeterSelection = None,
) -> DataFrame:
    """Build the lookback summary rows for the listed meters, optionally filtered to `meters`."""
    daily_usage = filter_meters(daily_totals(readings), meters)
    return lookback_usage(
        filter_meters(listed_meters(customers), meters), daily_usage, lookback
    )


def filter_lookback_weather(
    weather: DataFrame, customers: DataFrame, lookback: LookBack
) -> DataFrame:
    """Filter weather rows to the listed accounts and the lookback date range."""
    weather_in_range = weather_between(weather, *lookback.span)
    return filter_listed_accounts(weather_in_range, customers).select(
        weather_in_range.columns
    )


def summarize(
    readings: DataFrame,
    customers: DataFrame,
    lookback: LookBack,
    store: Store,
    meters: MeterSelection = None,
) -> None:
    """Upsert lookback rows into the daily summary, overwriting their step numbers and clearing their temperatures."""
    store.daily_summary.upsert(
        build_lookback_summary(readings, customers, lookback, meters)
    )


def merge_weather(
    weather: DataFrame, customers: DataFrame, lookback: LookBack, store: Store
) -> DataFrame:
    """Update only the temperature of existing summary rows in the lookback date range.

    Returns the rows whose temperature changed, with the previous value in `old_avg_temp`.
    """
    store.daily_summary.recover()
    existing = store.daily_summary.read().filter(
        F.col("period_date").between(*lookback.span)
    )
    merged = apply_temperatures(
        existing,
        daily_temperatures(filter_lookback_weather(weather, customers, lookback)),
        "inner",
    )
    changed = checkpoint(
        merged.filter(~F.col("avg_temp").eqNullSafe(F.col("old_avg_temp")))
    )
    store.daily_summary.upsert(changed)
    return changed


def summarize_with_weather(
    readings: DataFrame,
    customers: DataFrame,
    weather: DataFrame,
    lookback: LookBack,
    store: Store,
    meters: MeterSelection = None,
) -> None:
    """Upsert lookback rows and their meters' temperatures for the whole date range in a single write.

    A temperature for a date with no summary row, such as one between lookback steps, inserts a temperature-only row.
    """
    summary = written(
        build_lookback_summary(readings, customers, lookback, meters), "steps"
    )
    selected_meters = filter_meters(listed_meters(customers), meters)
    temperatures = filter_meters(
        daily_temperatures(filter_lookback_weather(weather, customers, lookback)),
        selected_meters,
    )
    store.daily_summary.recover()
    if store.daily_summary.exists():
        existing = store.daily_summary.read().filter(
            F.col("period_date").between(*lookback.span)
        )
        matched = existing.join(
            hint_shuffle_join(temperatures), METER_PERIOD, "left_semi"
        )
        summary = summary.unionByName(
            matched.join(hint_shuffle_join(summary), METER_PERIOD, "left_anti")
        )
    store.daily_summary.upsert(apply_temperatures(summary, temperatures, "full"))


def store_hourly_load(
    readings: DataFrame,
    customers: DataFrame,
    summary: DataFrame,
    start: date,
    end: date,
    store: Store,
) -> DataFrame:
    """Upsert and return each account's hourly settlement load from `start` to `end`, inclusive."""
    in_range = F.col("usage_date").between(start, end)
    daily = summary.withColumnRenamed("period_date", "usage_date")
    store.hourly_load.upsert(
        hourly_load(
            readings.filter(in_range), daily.filter(in_range), listed_meters(customers)
        )
    )
    return store.hourly_load.read().filter(in_range)


def store_weekday_baseline(
    readings: DataFrame, customers: DataFrame, as_of: date, num_weeks: int, store: Store
) -> DataFrame:
    """Upsert and return each listed meter's same-weekday average over the `num_weeks` weeks before `as_of`."""
    store.weekday_averages.upsert(
        weekday_baseline(
            listed_meters(customers), daily_totals(readings), as_of, num_weeks
        )
    )
    return store.weekday_averages.read().filter(F.col("as_of_date") == as_of)


def store_daily_usage(readings: DataFrame, store: Store) -> None:
    """Upsert the total usage for every meter-day in `readings`."""
    store.daily_usage.upsert(rounded_daily_totals(readings))


def refresh_daily_usage(
    readings: DataFrame, new_readings: DataFrame, store: Store
) -> DataFrame:
    """Incrementally refresh the stored totals for the meter-days affected by `new_readings`.

    `readings` is the history, which may or may not include the new readings. Returns the old and new total for
    each affected meter-day.
    """
    store.daily_usage.recover()
    new_readings = written(
        new_readings.select(*METER_DAY, "start_minute", "kwh"), "new-readings"
    )
    date_filter = store.daily_usage.on_dates_of(new_readings)
    old_totals = (
        store.daily_usage.read()
        .filter(date_filter)
        .select(*METER_DAY, F.col("usage_kwh").alias("old_kwh"))
    )
    refreshed = checkpoint(
        affected_daily_totals(readings.filter(date_filter), new_readings).join(
            old_totals, METER_DAY, "left"
        )
    )
    store.daily_usage.upsert(refreshed)
    return refreshed.select(
        *METER_DAY,
        "old_kwh",
        F.col("usage_kwh").alias("new_kwh"),
        (F.col("usage_kwh") - coalesce_zero("old_kwh")).alias("change_kwh"),
        "file_readings",
    )

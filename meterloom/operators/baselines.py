"""Baselines: a meter's expected usage, estimated from its history.

Unless documented otherwise, a day without readings counts as 0 and is included in the denominator.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAYPARTS,
    date_array,
    day_name,
    daypart,
    is_in_dates,
)
from meterloom.functions.numbers import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    round_amount,
    total,
)
from meterloom.operators.lookback import LookBack
from meterloom.operators.readings import METER_DAY, complete_days
from meterloom.operators.weather import with_temperature

BASELINE_WEEKS = 4


def same_weekday_lookback(as_of: date, weeks: int = BASELINE_WEEKS) -> LookBack:
    """Build a lookback over the same weekday in each of the `weeks` weeks before `as_of`."""
    if weeks < 1:
        raise ValueError(f"An average needs at least one week, not {weeks}.")
    return LookBack(as_of, weeks, increment=7)


def weekday_baseline(
    meters: DataFrame, daily: DataFrame, as_of: date, weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compute each meter's average usage on the same weekday over the `weeks` weeks before `as_of`."""
    totals = (
        same_weekday_lookback(as_of, weeks)
        .on_steps(daily)
        .groupBy("meter_id")
        .agg(*_baseline_aggregates())
    )
    return meters.join(totals, "meter_id", "left").select(
        "meter_id",
        "account_id",
        F.lit(as_of).alias("as_of_date"),
        day_name(F.lit(as_of.weekday())).alias("day_name"),
        *_baseline_average_columns(weeks),
    )


def weekday_profile(
    meters: DataFrame, daily: DataFrame, as_of: date, weeks: int = 8
) -> DataFrame:
    """Compute each meter's average usage for every day of the week over the `weeks` weeks before `as_of`."""
    history = daily.filter(
        F.col("usage_date").between(*same_weekday_lookback(as_of, weeks).span)
    )
    totals = history.groupBy("meter_id", F.weekday("usage_date").alias("weekday")).agg(
        *_baseline_aggregates()
    )
    meter_weekdays = meters.withColumn(
        "weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    return meter_weekdays.join(totals, ["meter_id", "weekday"], "left").select(
        "meter_id",
        "account_id",
        day_name(F.col("weekday")).alias("day_name"),
        *_baseline_average_columns(weeks),
    )


def _baseline_aggregates() -> list[Column]:
    return [
        F.count("*").cast("int").alias("days_found"),
        total("usage_kwh").alias("found_kwh"),
    ]


def _baseline_average_columns(weeks: int) -> list[Column]:
    return [
        coalesce_zero("days_found").alias("days_found"),
        round_amount(coalesce_zero("found_kwh") / weeks).alias("average_kwh"),
    ]


def daypart_baseline(
    readings: DataFrame, as_of: date, weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Return the 96-point baseline curve and actual usage on `as_of` for each meter with baseline readings."""
    baseline_dates = same_weekday_lookback(as_of, weeks).days
    is_baseline_day = F.col("usage_date") < as_of
    point = F.struct(
        F.count_if(is_baseline_day).cast("int").alias("days_found"),
        total(F.when(is_baseline_day, F.col("kwh"))).alias("found_kwh"),
        F.max(F.when(~is_baseline_day, F.col("kwh"))).alias("actual_kwh"),
    )
    curves = (
        readings.filter(is_in_dates("usage_date", [as_of, *baseline_dates]))
        .groupBy("meter_id", daypart().alias("daypart"))
        .agg(point.alias("point"))
        .groupBy("meter_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("daypart", "point"))).alias(
                "points"
            ),
            F.max("point.days_found").alias("most_days"),
        )
    )
    point = F.col("points")[F.col("daypart")]
    return (
        curves.filter(F.col("most_days") > 0)
        .withColumn("daypart", F.explode(F.sequence(F.lit(0), F.lit(DAYPARTS - 1))))
        .select(
            "meter_id",
            "daypart",
            coalesce_zero(point["days_found"]).alias("days_found"),
            safe_divide(coalesce_zero(point["found_kwh"]), weeks).alias("baseline_kwh"),
            point["actual_kwh"].alias("actual_kwh"),
        )
    )


def _lookback_sum_and_count(step_count: int, step_days: int) -> tuple[Column, Column]:
    """Return window expressions for total usage and row count over `step_count` prior dates, `step_days` apart."""
    epoch_day = F.unix_date("usage_date")
    step_window = Window.partitionBy(
        "meter_id", F.pmod(epoch_day, F.lit(step_days))
    ).orderBy(epoch_day)
    # Subtracting two running totals keeps the per-row cost independent of the lookback length.
    preceding = step_window.rangeBetween(Window.unboundedPreceding, -1)
    expired = step_window.rangeBetween(
        Window.unboundedPreceding, -step_count * step_days - 1
    )
    usage = coalesce_zero(F.sum("usage_kwh").over(preceding)) - coalesce_zero(
        F.sum("usage_kwh").over(expired)
    )
    return usage.cast(TOTAL_TYPE), (
        F.count("*").over(preceding) - F.count("*").over(expired)
    ).cast("int")


def baseline_backfill(
    daily: DataFrame, weeks: int = BASELINE_WEEKS, trailing_days: int = 60
) -> DataFrame:
    """Compute the same-weekday and trailing averages for every historical meter-day."""
    weekday_total, weekday_count = _lookback_sum_and_count(weeks, 7)
    trailing_total, trailing_count = _lookback_sum_and_count(trailing_days, 1)
    return daily.repartition("meter_id").select(
        *METER_DAY,
        "usage_kwh",
        safe_divide(weekday_total, weeks).alias("weekday_kwh"),
        weekday_count.alias("weekdays_found"),
        safe_divide(trailing_total, trailing_days).alias("trailing_kwh"),
        trailing_count.alias("trailing_days_found"),
    )


def baseline_accuracy(
    daily: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Backtest (count, increment) settings per meter, on complete days whose steps are all complete too."""

    def build_trial(step_count: int, step_days: int) -> Column:
        lookback_total, day_count = _lookback_sum_and_count(step_count, step_days)
        error = F.when(
            day_count == step_count,
            safe_divide(lookback_total - F.col("usage_kwh") * step_count, step_count),
        )
        return F.struct(
            F.lit(step_count).alias("step_count"),
            F.lit(step_days).alias("step_days"),
            error.alias("error"),
        )

    meter_days = complete_days(daily).repartition("meter_id")
    trials = meter_days.withColumn(
        "trials", F.array(*(build_trial(*setting) for setting in settings))
    )
    error = F.col("error")
    return (
        trials.select("meter_id", F.inline("trials"))
        .filter(error.isNotNull())
        .groupBy("meter_id", "step_count", "step_days")
        .agg(
            F.count("*").cast("int").alias("days_tested"),
            F.avg(error).alias("bias_kwh"),
            F.avg(F.abs(error)).alias("mae_kwh"),
            F.sqrt(F.avg(error * error)).alias("rmse_kwh"),
        )
    )


def weather_matched_baseline(
    daily: DataFrame,
    temperatures: DataFrame,
    event_dates: Sequence[date],
    match_count: int = 4,
    lookback_days: int = 60,
) -> DataFrame:
    """Average each meter's usage over the `match_count` recent days closest in temperature to each event date.

    Only complete, non-event days are eligible, and ties go to the later date. Meters with too few eligible
    days, or with no temperature on the event date, are omitted.
    """
    day = F.col("usage_date")
    event_date = F.col("event_date")
    is_event = is_in_dates("usage_date", event_dates)
    meter_days = with_temperature(daily, temperatures, "right").filter(
        is_event | (F.col("reading_count") == DAYPARTS)
    )
    events_in_range = F.filter(
        date_array(event_dates),
        lambda event: F.datediff(event, day).between(1, lookback_days),
    )
    event_window = Window.partitionBy("event_date", "meter_id")
    on_event_date = day == event_date
    candidates = (
        meter_days.withColumn(
            "event_date",
            F.explode(F.when(is_event, F.array(day)).otherwise(events_in_range)),
        )
        .withColumns(
            {
                "event_temp": F.max(F.when(on_event_date, F.col("avg_temp"))).over(
                    event_window
                ),
                "actual_kwh": F.max(F.when(on_event_date, F.col("usage_kwh"))).over(
                    event_window
                ),
            }
        )
        .withColumn("gap", F.abs(F.col("avg_temp") - F.col("event_temp")))
        .filter(~on_event_date & F.col("gap").isNotNull())
        .withColumn(
            "place", F.row_number().over(event_window.orderBy("gap", day.desc()))
        )
    )
    return (
        candidates.filter(F.col("place") <= match_count)
        .groupBy("event_date", "meter_id")
        .agg(
            F.max("event_temp").alias("avg_temp"),
            safe_divide(total("usage_kwh"), match_count).alias("baseline_kwh"),
            F.max("gap").alias("max_temp_gap"),
            F.max("actual_kwh").alias("actual_kwh"),
            F.count("*").alias("chosen"),
        )
        .filter(F.col("chosen") == match_count)
        .drop("chosen")
    )


def summary_baselines(summary: DataFrame, weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Average stored usage on the same weekday over the `weeks` weeks before each meter-day, if none is missing."""
    target_date = F.explode(
        F.array(*(F.date_add("period_date", 7 * week) for week in range(1, weeks + 1)))
    )
    return (
        summary.filter(F.col("usage_kwh").isNotNull())
        .select("meter_id", target_date.alias("usage_date"), "usage_kwh")
        .groupBy(*METER_DAY)
        .agg(*_baseline_aggregates())
        .filter(F.col("days_found") == weeks)
        .select(*METER_DAY, (F.col("found_kwh") / weeks).alias("baseline_kwh"))
    )

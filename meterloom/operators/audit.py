"""Data quality audits for overwritten readings, late-arriving data and cross-table mismatches."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAY_MINUTES,
    DAYPART_MINUTES,
    DAYPARTS,
    daypart,
    interval_number,
    to_epoch_minutes,
    timestamp_ntz_literal,
)
from meterloom.functions.numbers import coalesce_zero, safe_divide, round_amount, total
from meterloom.operators.customers import valid_listings
from meterloom.operators.joins import broadcast_if_small
from meterloom.operators.ordering import quantile_boundaries, with_previous
from meterloom.operators.readings import (
    ACTUAL,
    ESTIMATED,
    METER_DAY,
    READING_KEY,
    aggregate_per_interval,
)
from meterloom.operators.weather import METER_PERIOD
from meterloom.workspace import checkpoint, written


def reading_corrections(records: DataFrame) -> DataFrame:
    """Return each reading version whose value or flag differs from the previous version."""
    columns = ["load_seq", "received_at", *READING_KEY]
    versions = written(
        _filter_days_with_duplicates(records).select(*columns, "kwh", "read_flag"),
        "versions",
    )
    payload = F.struct("kwh", "read_flag")
    lagged = with_previous(
        versions.distinct(),
        READING_KEY,
        "load_seq",
        payload,
        quantile_boundaries(versions, "load_seq"),
    )
    return lagged.filter(F.col("previous") != payload).select(
        *columns,
        F.col("previous.kwh").alias("old_kwh"),
        F.col("kwh").alias("new_kwh"),
        F.col("previous.read_flag").alias("old_flag"),
        F.col("read_flag").alias("new_flag"),
    )


def _filter_days_with_duplicates(records: DataFrame) -> DataFrame:
    """Filter to meter-days with duplicate intervals. Most days have no duplicates and can skip the sort."""
    half = DAYPARTS // 2
    daypart_bit = F.call_function("shiftleft", F.lit(1).cast("long"), daypart() % half)
    interval_count = sum(
        coalesce_zero(F.bit_count(F.bit_or(F.when(in_half, daypart_bit))))
        for in_half in (daypart() < half, daypart() >= half)
    )
    meter_days = records.groupBy(*METER_DAY).agg(
        (F.count("*") > interval_count).alias("repeats")
    )
    return records.join(
        broadcast_if_small(checkpoint(meter_days.filter("repeats"))),
        METER_DAY,
        "left_semi",
    )


def report_restatements(
    records: DataFrame, meters: DataFrame, reported_at: datetime
) -> DataFrame:
    """Return the daily totals of listed meters that have changed since `reported_at`."""
    before_cutoff = F.col("received_at") < timestamp_ntz_literal(reported_at)
    readings = aggregate_per_interval(
        records,
        final_kwh=lambda in_interval: F.max_by(
            "kwh", F.when(in_interval, F.col("load_seq"))
        ),
        reported_kwh=lambda in_interval: F.max_by(
            "kwh", F.when(in_interval & before_cutoff, F.col("load_seq"))
        ),
    )
    daily_totals = readings.groupBy(
        "meter_id", F.col("usage_date").alias("period_date")
    ).agg(
        *(
            round_amount(coalesce_zero(total(name))).alias(name)
            for name in ("reported_kwh", "final_kwh")
        )
    )
    change = F.col("final_kwh") - F.col("reported_kwh")
    return (
        daily_totals.filter(change != 0)
        .join(meters, "meter_id")
        .select(
            "meter_id",
            "account_id",
            "period_date",
            "reported_kwh",
            "final_kwh",
            change.alias("change_kwh"),
        )
    )


def estimate_accuracy(records: DataFrame) -> DataFrame:
    """Compute estimate counts, bias and mean absolute error for each meter with estimated readings.

    An interval's latest estimate is evaluated only if its current reading is an actual reading. A positive bias
    means that the supplier overestimates.
    """
    flag = F.col("read_flag")
    version = F.col("load_seq")
    intervals = aggregate_per_interval(
        records,
        kwh=lambda in_interval: F.max_by("kwh", F.when(in_interval, version)),
        estimate=lambda in_interval: F.max_by(
            "kwh", F.when(in_interval & (flag == ESTIMATED), version)
        ),
        is_actual=lambda in_interval: F.max_by(
            flag == ACTUAL, F.when(in_interval, version)
        ),
    )
    error = F.when(F.col("is_actual"), F.col("estimate") - F.col("kwh"))
    return (
        intervals.filter(F.col("estimate").isNotNull())
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("estimated_intervals"),
            F.count(error).alias("checked_intervals"),
            safe_divide(total(error), F.count(error)).alias("bias_kwh"),
            safe_divide(total(F.abs(error)), F.count(error)).alias("mae_kwh"),
        )
    )


def delivery_lag(records: DataFrame, late_minutes: int = 2 * DAY_MINUTES) -> DataFrame:
    """Summarize delivery lag per date, in minutes from the end of an interval to its reading's first arrival.

    Percentiles are exact. They use a per-minute histogram whose size doesn't grow with the number of meters.
    """
    arrivals = aggregate_per_interval(
        records,
        arrival=lambda in_interval: F.min(F.when(in_interval, F.col("received_at"))),
    )
    lag_minutes = (
        to_epoch_minutes(F.col("arrival")) - (interval_number() + 1) * DAYPART_MINUTES
    )
    histogram = arrivals.groupBy("usage_date", lag_minutes.alias("lag")).agg(
        F.count("*").alias("readings")
    )
    date_window = Window.partitionBy("usage_date")
    lag = F.col("lag")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("reading_count") * percent, lag)
        )

    return (
        histogram.withColumn(
            "reached", F.sum("readings").over(date_window.orderBy(lag))
        )
        .withColumn("reading_count", F.sum("readings").over(date_window))
        .groupBy("usage_date", "reading_count")
        .agg(
            percentile(50).alias("median_minutes"),
            percentile(95).alias("p95_minutes"),
            F.max(lag).alias("max_minutes"),
            coalesce_zero(F.sum(F.when(lag > late_minutes, F.col("readings")))).alias(
                "late_count"
            ),
        )
    )


def unmatched_meters(
    readings: DataFrame, customers: DataFrame, typed_weather: DataFrame
) -> DataFrame:
    """Return meters present in some but not all of readings, customers and weather, with their total usage."""
    valid_weather = typed_weather.filter(
        F.col("meter_id").isNotNull() & F.col("avg_temp").isNotNull()
    )
    all_sources = (
        readings.select("meter_id", "kwh")
        .unionByName(valid_listings(customers), allowMissingColumns=True)
        .unionByName(
            valid_weather.select("meter_id", "avg_temp"), allowMissingColumns=True
        )
    )
    meters = all_sources.groupBy("meter_id").agg(
        (F.count("kwh") > 0).alias("has_readings"),
        (F.count("account_id") > 0).alias("is_listed"),
        (F.count("avg_temp") > 0).alias("has_weather"),
        total("kwh").alias("total_kwh"),
    )
    return meters.filter(
        ~(F.col("has_readings") & F.col("is_listed") & F.col("has_weather"))
    )


def reconcile_summary(
    summary: DataFrame, daily: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find and classify mismatches between stored usage and readings for each meter-day in the date range."""
    stored_kwh = F.col("stored_kwh")
    readings_kwh = F.col("readings_kwh")
    in_range = F.col("period_date").between(start_date, end_date)
    stored_totals = summary.select(
        *METER_PERIOD, F.col("usage_kwh").alias("stored_kwh")
    )
    reading_totals = daily.select(
        "meter_id",
        F.col("usage_date").alias("period_date"),
        round_amount("usage_kwh").alias("readings_kwh"),
    )
    mismatch_type = (
        F.when(stored_kwh.isNull() & readings_kwh.isNotNull(), "missing")
        .when(readings_kwh.isNull() & (stored_kwh != 0), "no_readings")
        .when(stored_kwh != readings_kwh, "differs")
    )
    return (
        stored_totals.filter(in_range)
        .join(reading_totals.filter(in_range), METER_PERIOD, "full")
        .withColumns(
            {
                "difference_kwh": coalesce_zero(readings_kwh)
                - coalesce_zero(stored_kwh),
                "problem": mismatch_type,
            }
        )
        .filter(F.col("problem").isNotNull())
    )

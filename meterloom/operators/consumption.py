"""Consumption aggregates by account, month, week and temperature, and meter rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import day_type, daypart, is_in_dates
from meterloom.functions.numbers import coalesce_zero, safe_divide, round_amount, total
from meterloom.operators.lookback import LookBack
from meterloom.operators.ordering import (
    exact_medians,
    with_row_number,
    with_rank,
    top_rows,
)
from meterloom.operators.readings import ESTIMATED, METER_DAY, complete_days
from meterloom.operators.weather import with_temperature
from meterloom.workspace import checkpoint


def account_daily_usage(
    meters: DataFrame, daily: DataFrame, temperatures: DataFrame, lookback: LookBack
) -> DataFrame:
    """Compute each account's usage and mean temperature for every lookback date."""
    usage = daily.select(
        "meter_id", F.col("usage_date").alias("period_date"), "usage_kwh"
    )
    daily_stats = (
        usage.unionByName(temperatures, allowMissingColumns=True)
        .filter(is_in_dates("period_date", lookback.days))
        .join(meters, "meter_id")
        .groupBy("account_id", "period_date")
        .agg(
            F.count("usage_kwh").alias("reporting_meters"),
            total("usage_kwh").alias("usage_kwh"),
            safe_divide(F.sum("avg_temp"), F.count("avg_temp")).alias("avg_temp"),
        )
    )
    accounts = meters.groupBy("account_id").agg(F.count("*").alias("meter_count"))
    return (
        lookback.steps_of(accounts)
        .join(daily_stats, ["account_id", "period_date"], "left")
        .select(
            "account_id",
            "period_date",
            "meter_count",
            coalesce_zero("reporting_meters").alias("reporting_meters"),
            round_amount(coalesce_zero("usage_kwh")).alias("usage_kwh"),
            "avg_temp",
        )
    )


def usage_rollup(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Roll up monthly usage per listed meter, with account and month subtotals and a grand total."""
    monthly = readings.groupBy(
        "meter_id", F.trunc("usage_date", "month").alias("month_start")
    ).agg(
        total("kwh").alias("kwh"),
        total(F.when(F.col("read_flag") == ESTIMATED, F.col("kwh"))).alias("estimated"),
    )
    grains = F.lit(["meter", "account", "month", "total"])
    keys = ["month_start", "account_id", "meter_id"]
    return (
        monthly.join(meters, "meter_id")
        .rollup(*keys)
        .agg(
            grains[F.bit_count(F.grouping_id())].alias("grain"),
            total("kwh").alias("usage_kwh"),
            coalesce_zero(total("estimated")).alias("estimated_kwh"),
            F.count_distinct("meter_id").alias("meter_count"),
        )
        .select("grain", *keys, "usage_kwh", "estimated_kwh", "meter_count")
    )


def weekly_usage_change(daily: DataFrame) -> DataFrame:
    """Compute each meter's weekly usage (Monday to Sunday) and its change from the previous calendar week."""
    peak_date = F.min(F.struct(-F.col("usage_kwh"), "usage_date"))["usage_date"]
    weekly = (
        daily.repartition("meter_id")
        .groupBy("meter_id", F.trunc("usage_date", "week").alias("week_start"))
        .agg(
            total("usage_kwh").alias("usage_kwh"),
            F.count("*").cast("int").alias("days_found"),
            peak_date.alias("highest_date"),
        )
    )
    previous_week_window = (
        Window.partitionBy("meter_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_kwh = F.col("previous_kwh")
    return weekly.withColumn(
        "previous_kwh", F.max("usage_kwh").over(previous_week_window)
    ).withColumn(
        "change_ratio",
        F.when(
            previous_kwh > 0,
            safe_divide(F.col("usage_kwh") - previous_kwh, previous_kwh),
        ),
    )


def top_consumers(
    meters: DataFrame, readings: DataFrame, dayparts: tuple[int, int], top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` listed meters by usage in the given daypart range."""
    peaks = (
        readings.filter(daypart().between(*dayparts))
        .groupBy(*METER_DAY)
        .agg(total("kwh").alias("peak_kwh"))
    )
    top_meters = top_rows(
        peaks.join(meters, "meter_id"),
        ["usage_date"],
        [F.desc("peak_kwh"), "meter_id"],
        top_n,
    )
    return top_meters.select(
        "usage_date", "place", "meter_id", "account_id", "peak_kwh"
    )


def typical_usage(daily: DataFrame) -> DataFrame:
    """Compute each meter's rounded mean usage over its complete days."""
    return (
        complete_days(daily)
        .groupBy("meter_id")
        .agg(
            F.count("*").cast("int").alias("day_count"), total("usage_kwh").alias("kwh")
        )
        .select(
            "meter_id",
            "day_count",
            round_amount(F.col("kwh") / F.col("day_count")).alias("mean_kwh"),
        )
    )


def usage_rank(daily: DataFrame) -> DataFrame:
    """Rank meters by typical usage, with the share of lower-ranked meters and the cumulative share of usage."""
    meter_count = F.col("overall_rows")
    return with_rank(typical_usage(daily), "mean_kwh").select(
        "meter_id",
        "day_count",
        "mean_kwh",
        F.col("rank").alias("usage_rank"),
        safe_divide(meter_count - F.col("running_rows"), meter_count).alias(
            "share_below"
        ),
        safe_divide(F.col("running_sum"), F.col("overall_sum")).alias(
            "cumulative_share"
        ),
    )


def stratified_sample(
    daily: DataFrame,
    thresholds: Sequence[int] = (20, 50, 100),
    downsample_factor: int = 10,
) -> DataFrame:
    """Return a stratified sample of meters with sampling weights, selected deterministically by meter ID hash.

    A meter's stratum is 1 plus the number of `thresholds` that its typical usage meets or exceeds.
    """
    stratum = sum(
        ((F.col("mean_kwh") >= threshold).cast("int") for threshold in thresholds),
        F.lit(1),
    )
    stratified = typical_usage(daily).withColumns(
        {"stratum": stratum, "lot": F.sha2("meter_id", 256)}
    )
    sample_size = F.ceil(F.col("group_size") / downsample_factor)
    return (
        with_row_number(stratified, ["lot"], within=["stratum"])
        .filter(F.col("position") <= sample_size)
        .select(
            "meter_id",
            "stratum",
            "mean_kwh",
            safe_divide(F.col("group_size"), sample_size).alias("weight"),
        )
    )


def usage_by_temperature(
    daily: DataFrame, temperatures: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Compute mean and exact median usage of complete days by temperature band (null if unknown) and day type."""
    band_low = (F.floor(F.col("avg_temp") / band_degrees) * band_degrees).cast("int")
    band = F.struct(
        band_low.alias("band_low"), day_type("usage_date").alias("day_type")
    )
    meter_days = with_temperature(complete_days(daily), temperatures)
    meter_days = checkpoint(
        meter_days.select(band.alias("band"), "meter_id", "usage_kwh")
    )
    band_stats = meter_days.groupBy("band").agg(
        F.count("*").alias("day_count"),
        F.count_distinct("meter_id").alias("meter_count"),
        safe_divide(total("usage_kwh"), F.count("*")).alias("mean_kwh"),
    )
    return band_stats.join(
        exact_medians(meter_days, "usage_kwh", within=["band"]), "band"
    ).select(
        "band.*",
        "day_count",
        "meter_count",
        "mean_kwh",
        F.col("median").alias("median_kwh"),
    )

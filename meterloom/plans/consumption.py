"""Queries on energy consumption and demand by meter, account and time period."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.clock import dayparts_between
from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.operators import consumption, demand, readings, sketches
from meterloom.plans.inputs import Inputs
from meterloom.plans.settings import EVENING_PEAK, REPORT_LOOKBACK


def account_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the usage report to account level."""
    inputs = Inputs(spark, data_dir)
    temperatures = inputs.temperatures(*REPORT_LOOKBACK.span)
    return cast_decimals_to_double(
        consumption.account_daily_usage(
            inputs.meters(), inputs.daily(), temperatures, REPORT_LOOKBACK
        )
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage per meter, with subtotals and the portion from estimated readings."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        consumption.usage_rollup(inputs.meters(), inputs.usage())
    )


def weekly_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's week-over-week usage change, for customer notifications."""
    return cast_decimals_to_double(
        consumption.weekly_usage_change(Inputs(spark, data_dir).daily())
    )


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listed meters with the highest evening-peak usage on each day."""
    inputs = Inputs(spark, data_dir)
    peak_usage = inputs.usage(dayparts=dayparts_between(*EVENING_PEAK))
    return cast_decimals_to_double(
        consumption.top_consumers(inputs.meters(), peak_usage, EVENING_PEAK)
    )


def usage_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meters by typical usage on the report days and measure usage concentration."""
    return cast_decimals_to_double(
        consumption.usage_rank(Inputs(spark, data_dir).daily(REPORT_LOOKBACK.days))
    )


def load_research_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of meters, stratified by usage class, with sampling weights."""
    return cast_decimals_to_double(
        consumption.stratified_sample(Inputs(spark, data_dir).daily())
    )


def usage_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily usage across all meters into five-degree temperature bands."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        consumption.usage_by_temperature(inputs.daily(), inputs.temperatures())
    )


def system_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total load per 15-minute interval, ranked as a load-duration curve."""
    return cast_decimals_to_double(
        demand.system_load_curve(Inputs(spark, data_dir).usage())
    )


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's system peak and each account's share of it."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        demand.coincident_peak(inputs.meters(), inputs.usage())
    )


def billing_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly peak, off-peak and exported energy and maximum demand, for time-of-use billing."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        demand.billing_quantities(
            inputs.meters(), inputs.usage_by_meter(), EVENING_PEAK
        )
    )


def peak_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's maximum one-hour demand and load factor per month."""
    return cast_decimals_to_double(
        demand.peak_hour_demand(Inputs(spark, data_dir).usage_by_meter())
    )


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's typical weekday and weekend load profiles."""
    return cast_decimals_to_double(
        demand.load_profile(Inputs(spark, data_dir).usage_by_meter())
    )


def daypart_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one wide row per meter-day, with all 96 values and flags."""
    return readings.daypart_matrix(Inputs(spark, data_dir).usage_by_meter())


def approx_kwh_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper kWh percentiles per daypart, for setting search and alert thresholds."""
    return cast_decimals_to_double(
        sketches.kwh_quantiles(Inputs(spark, data_dir).usage())
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters that reported on each day and in the trailing 7 and 60 days."""
    return sketches.active_meters(Inputs(spark, data_dir).records())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter IDs with an outsized share of a week's rows, such as a default ID shared by many devices."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).table("meter_readings"))

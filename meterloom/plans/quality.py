"""Data quality queries: gaps, flatlines, corrections, delivery lag and mismatches."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.operators import audit, quality
from meterloom.operators.weather import nearest_temperatures, weather_between
from meterloom.plans.inputs import Inputs
from meterloom.plans.settings import REPORT_LOOKBACK, REPORTED_AT


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each report day, to distinguish missing data from zero consumption."""
    inputs = Inputs(spark, data_dir)
    return quality.day_completeness(inputs.meters(), inputs.usage(), REPORT_LOOKBACK)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing 15-minute intervals so they can be requested again."""
    return quality.find_reading_gaps(Inputs(spark, data_dir).records())


def fill_missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings from adjacent readings or from the same weekday in previous weeks."""
    return quality.fill_missing_intervals(Inputs(spark, data_dir).usage_by_meter())


def fill_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temperature for every report day, filling gaps from the meter's nearest observation."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        nearest_temperatures(
            inputs.meters(), inputs.temperatures(), *REPORT_LOOKBACK.span
        )
    )


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical consecutive readings lasting at least two hours."""
    return cast_decimals_to_double(
        quality.find_flatline_runs(Inputs(spark, data_dir).usage_by_meter())
    )


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update that changed a reading's value or flag."""
    return cast_decimals_to_double(
        audit.reading_corrections(Inputs(spark, data_dir).records())
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals changed by late-arriving readings and corrections since the report was published."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        audit.report_restatements(
            inputs.records(REPORT_LOOKBACK.days), inputs.meters(), REPORTED_AT
        )
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of each meter's estimated readings against the actuals that replaced them."""
    return audit.estimate_accuracy(Inputs(spark, data_dir).records())


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival latency of each day's readings, to decide when a report can safely run."""
    return audit.delivery_lag(Inputs(spark, data_dir).records())


def unmatched_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters missing from the readings, the customer list or the weather data."""
    inputs = Inputs(spark, data_dir)
    weather = weather_between(inputs.table("customer_weather"))
    return cast_decimals_to_double(
        audit.unmatched_meters(inputs.usage(), inputs.table("customer_meters"), weather)
    )


def summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report days on which the stored summary is stale, missing or not backed by readings."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        audit.reconcile_summary(inputs.summary(), inputs.daily(), *REPORT_LOOKBACK.span)
    )

"""Queries that ingest raw lines and audit the load results."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.jobs import archiving, erasing, loading, summarizing
from meterloom.operators import readings
from meterloom.operators.records import SUMMARY_RECORD, rejected
from meterloom.plans.inputs import (
    Inputs,
    create_temp_store,
    create_store_with_history,
    create_store_with_summary,
)
from meterloom.plans.settings import REPORT_LOOKBACK
from meterloom.session import run_concurrently
from meterloom.sources.tables import open_hourly_archive
from meterloom.workspace import make_unique_path


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new interval lines into the stored history and return it with each row's outcome."""
    inputs = Inputs(spark, data_dir)
    store, validated_lines = run_concurrently(
        spark,
        lambda: create_store_with_history(inputs),
        lambda: loading.validate_interval_lines(inputs.table("interval_lines")),
    )
    load_result = loading.load_validated_lines(validated_lines, store)
    return cast_decimals_to_double(
        store.readings.read_with_outcomes(load_result.outcomes)
    )


def screen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen incoming meter-days, load the plausible ones into the history and return each screening result."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        loading.screen_interval_lines(
            inputs.table("interval_lines"), create_store_with_history(inputs)
        )
    )


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings older than the report period and return the hourly archive with the remaining readings."""
    readings = create_store_with_history(Inputs(spark, data_dir)).readings
    archive = open_hourly_archive(spark, make_unique_path(spark, "archive"))
    archiving.archive_readings(readings, archive, cutoff=REPORT_LOOKBACK.span[0])
    return cast_decimals_to_double(archiving.read_full_history(readings, archive))


def erase_former_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete meters no longer in the customer list from the stored history and summary, and return the receipt."""
    inputs = Inputs(spark, data_dir)
    tables = run_concurrently(
        spark,
        lambda: create_store_with_history(inputs).readings,
        lambda: create_store_with_summary(inputs).daily_summary,
    )
    return cast_decimals_to_double(
        erasing.erase_former_meters(inputs.table("customer_meters"), *tables).receipt
    )


def interval_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected interval lines with their rejection reasons, to send back to the supplier."""
    return rejected(Inputs(spark, data_dir).checked_lines())


def summary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected daily summary lines with their rejection reasons."""
    return rejected(
        SUMMARY_RECORD.checked_lines(Inputs(spark, data_dir).table("summary_lines"))
    )


def file_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines read, accepted, rejected and stored for each input file, with a breakdown by flag."""
    return readings.file_load_counts(Inputs(spark, data_dir).checked_lines())


def refresh_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical daily totals, then incrementally refresh the meter-days affected by the new lines."""
    inputs = Inputs(spark, data_dir)
    store = create_temp_store(spark)
    summarizing.store_daily_usage(inputs.usage(), store)
    new_readings = readings.file_readings(inputs.checked_lines())
    return cast_decimals_to_double(
        summarizing.refresh_daily_usage(inputs.usage(), new_readings, store)
    )

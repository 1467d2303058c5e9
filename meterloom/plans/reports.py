"""Queries that produce the usage report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.jobs import reporting
from meterloom.operators.summary import (
    apply_temperatures,
    fill_unknown_temperature,
    forward_fill,
    report_line,
    report_lines,
)
from meterloom.operators.weather import METER_PERIOD
from meterloom.plans.inputs import (
    Inputs,
    create_temp_store,
    create_store_with_history,
    create_store_with_summary,
)
from meterloom.plans.settings import (
    SINGLE_FILE_LAYOUT,
    REPORT_LOOKBACK,
    WEEKLY_LAYOUT,
    WEEKLY_REPORT_LOOKBACK,
)
from meterloom.sources.relations import Relation
from meterloom.sources.reports import read_usage_file
from meterloom.workspace import make_unique_path

_REPORT_COLUMNS = [
    "meter_id",
    "account_id",
    "date_key",
    "period_date",
    "usage_kwh",
    "avg_temp",
]


def usage_report(
    spark: SparkSession, data_dir: str, **relations: Relation
) -> DataFrame:
    """Store, export and return the usage and temperature of every listed meter on each report day."""
    inputs = Inputs(spark, data_dir, relations)
    report = reporting.run_usage_report(
        inputs.usage(REPORT_LOOKBACK.days),
        inputs.table("customer_meters"),
        inputs.table("customer_weather"),
        REPORT_LOOKBACK,
        create_temp_store(spark),
        make_unique_path(spark, "export"),
    )
    return cast_decimals_to_double(
        fill_unknown_temperature(report.rows).select(
            *_REPORT_COLUMNS, report_line().alias("line")
        )
    )


def usage_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the usage report as a single named file sorted by account, and read its lines back."""
    inputs = Inputs(spark, data_dir)
    export_dir = make_unique_path(spark, "export")
    sources = (
        inputs.usage(REPORT_LOOKBACK.days),
        inputs.table("customer_meters"),
        inputs.table("customer_weather"),
    )
    reporting.run_usage_report(
        *sources,
        REPORT_LOOKBACK,
        create_temp_store(spark),
        export_dir,
        layout=SINGLE_FILE_LAYOUT,
    )
    return read_usage_file(spark, f"{export_dir}/{SINGLE_FILE_LAYOUT.file_name}")


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new interval lines and return the usage report, flagging the affected meter-days as `reloaded`."""
    inputs = Inputs(spark, data_dir)
    store = create_store_with_history(inputs)
    load_result, report = reporting.load_and_report(
        inputs.table("interval_lines"),
        inputs.table("customer_meters"),
        inputs.table("customer_weather"),
        REPORT_LOOKBACK,
        store,
        make_unique_path(spark, "export"),
    )
    reloaded = load_result.outcomes.select("meter_id", "usage_date", F.lit(True)).toDF(
        *METER_PERIOD, "reloaded"
    )
    joined = fill_unknown_temperature(report.rows).join(
        reloaded.distinct(), METER_PERIOD, "left"
    )
    return cast_decimals_to_double(
        joined.select(*_REPORT_COLUMNS, F.col("reloaded").isNotNull().alias("reloaded"))
    )


def stepped_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary for a weekly-step look-back, with weather between steps, and return its rows and lines."""
    inputs = Inputs(spark, data_dir)
    report = reporting.run_stepped_report(
        inputs.usage(WEEKLY_REPORT_LOOKBACK.days),
        inputs.table("customer_meters"),
        inputs.table("customer_weather"),
        WEEKLY_REPORT_LOOKBACK,
        create_store_with_summary(inputs),
        make_unique_path(spark, "export"),
        layout=WEEKLY_LAYOUT,
    )
    filled = forward_fill(report.rows, F.struct("*").alias("stored"))
    return cast_decimals_to_double(
        filled.select("stored.*", report_line(WEEKLY_LAYOUT).alias("line"))
    )


def export_usage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored summary of the report days, and return the lines that were written."""
    summary = Inputs(spark, data_dir).summary()
    return report_lines(
        reporting.export_summary(
            summary, *REPORT_LOOKBACK.span, make_unique_path(spark, "export")
        ).rows
    )


def account_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored summary of the report days as one file per account, and return the manifest."""
    summary = Inputs(spark, data_dir).summary()
    return reporting.export_account_files(
        summary, *REPORT_LOOKBACK.span, make_unique_path(spark, "export")
    )


def report_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report day with summary or weather data, forward-filling missing values per meter."""
    inputs = Inputs(spark, data_dir)
    summary = inputs.summary().filter(
        F.col("period_date").between(*REPORT_LOOKBACK.span)
    )
    merged = apply_temperatures(
        summary, inputs.temperatures(*REPORT_LOOKBACK.span), how="full"
    )
    return cast_decimals_to_double(fill_unknown_temperature(forward_fill(merged)))

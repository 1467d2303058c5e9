"""Queries that aggregate daily usage, run lookbacks and maintain the daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.jobs import searching, summarizing
from meterloom.operators.joins import hint_shuffle_join
from meterloom.operators.lookback import answer_lookbacks, requested_spans
from meterloom.operators.readings import daily_totals, rounded_daily_totals
from meterloom.operators.summary import SUMMARY_COLUMNS, summary_ranges
from meterloom.operators.weather import METER_PERIOD
from meterloom.plans.inputs import (
    Inputs,
    create_temp_store,
    create_store_with_history,
    create_store_with_summary,
)
from meterloom.plans.settings import REPORT_LOOKBACK
from meterloom.sources.relations import Relation


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total usage per meter and day over the full history."""
    return cast_decimals_to_double(
        rounded_daily_totals(Inputs(spark, data_dir).usage())
    )


def lookback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the standard lookback into the stored daily summary and return the updated table."""
    inputs = Inputs(spark, data_dir)
    store = create_store_with_summary(inputs)
    summarizing.summarize(
        inputs.usage(REPORT_LOOKBACK.days),
        inputs.table("customer_meters"),
        REPORT_LOOKBACK,
        store,
    )
    return cast_decimals_to_double(store.daily_summary.read())


def lookback_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all lookback requests, each with its own meter, date, count and increment."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("lookback_requests")
    return cast_decimals_to_double(
        answer_lookbacks(
            daily_totals(inputs.usage_near(requested_spans(requests))), requests
        )
    )


def stored_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a bucketed store and run all lookback requests on it without shuffling the readings."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        searching.answer_lookbacks(
            inputs.table("lookback_requests"), create_store_with_history(inputs)
        )
    )


def weather_window(
    spark: SparkSession, data_dir: str, **relations: Relation
) -> DataFrame:
    """Return the weather rows required by the standard lookback."""
    inputs = Inputs(spark, data_dir, relations)
    weather = inputs.table("customer_weather")
    customers = inputs.table("customer_meters")
    return cast_decimals_to_double(
        summarizing.filter_lookback_weather(weather, customers, REPORT_LOOKBACK)
    )


def merge_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weather data into the stored daily summary and return it with each row's previous temperature."""
    inputs = Inputs(spark, data_dir)
    store = create_store_with_summary(inputs)
    weather = inputs.table("customer_weather")
    customers = inputs.table("customer_meters")
    updated_rows = summarizing.merge_weather(weather, customers, REPORT_LOOKBACK, store)
    changes = updated_rows.select(
        *METER_PERIOD, "old_avg_temp", F.lit(True).alias("changed")
    )
    old_avg_temp = F.when(F.col("changed"), F.col("old_avg_temp")).otherwise(
        F.col("avg_temp")
    )
    summary = store.daily_summary.read().join(
        hint_shuffle_join(changes), METER_PERIOD, "left"
    )
    return cast_decimals_to_double(
        summary.select(*SUMMARY_COLUMNS, old_avg_temp.alias("old_avg_temp"))
    )


def summary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary rows within the date range of each lookback request."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        summary_ranges(inputs.summary(), inputs.table("lookback_requests"))
    )


def settlement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each account's hourly load on the report days, metered or allocated from daily totals."""
    inputs = Inputs(spark, data_dir)
    sources = (
        inputs.usage(REPORT_LOOKBACK.days),
        inputs.table("customer_meters"),
        inputs.summary(),
    )
    return cast_decimals_to_double(
        summarizing.store_hourly_load(
            *sources, *REPORT_LOOKBACK.span, create_temp_store(spark)
        )
    )

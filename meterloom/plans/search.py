"""Queries that search meter readings."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.clock import (
    dates_between,
    daypart,
    dayparts_between,
    interval_number,
    interval_start,
)
from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.jobs import searching
from meterloom.operators import search
from meterloom.operators.readings import METER_DAY, READING_KEY, current_readings
from meterloom.operators.search import Extreme, Search, SearchType
from meterloom.plans.inputs import Inputs, create_store_with_history
from meterloom.plans.settings import SEARCHES


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current readings as typed rows, with their wall-clock start time and load sequence number."""
    start_col = interval_start(interval_number()).alias("interval_start")
    readings = Inputs(spark, data_dir).readings()
    return cast_decimals_to_double(
        readings.select(
            *READING_KEY, "end_minute", start_col, "kwh", "read_flag", "load_seq"
        )
    )


def search_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of all meters for one day."""
    return _run_standard_search(Inputs(spark, data_dir), SearchType.DAY)


def search_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of all meters within a date range."""
    return _run_standard_search(Inputs(spark, data_dir), SearchType.DATE_RANGE)


def search_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's reading for a single 15-minute interval of one day."""
    return _run_standard_search(Inputs(spark, data_dir), SearchType.DAYPART)


def search_daypart_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of all meters during one day's evening peak."""
    return _run_standard_search(Inputs(spark, data_dir), SearchType.DAYPART_RANGE)


def search_kwh_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of evening-peak readings, filtered to a kWh range."""
    return _run_standard_search(Inputs(spark, data_dir), SearchType.KWH_RANGE)


def daypart_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute interval with the lowest usage for each meter and day."""
    return _daily_extremes(Inputs(spark, data_dir), "lowest")


def daypart_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute interval with the highest usage for each meter and day."""
    return _daily_extremes(Inputs(spark, data_dir), "highest")


def search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-scope and matching readings for each of the eight standard searches."""
    return search.search_counts(Inputs(spark, data_dir).usage(), SEARCHES)


def meter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all pending single-meter search requests."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("search_requests")
    return cast_decimals_to_double(
        search.run_search_requests(
            inputs.usage_near(search.requested_spans(requests)), requests
        )
    )


def stored_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a bucketed store and run all pending searches on it without shuffling the readings."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        searching.answer_searches(
            inputs.table("search_requests"), create_store_with_history(inputs)
        )
    )


def _run_standard_search(inputs: Inputs, search_type: SearchType) -> DataFrame:
    criteria = SEARCHES[search_type]
    readings = inputs.readings(
        dates_between(*criteria.dates), dayparts_between(*criteria.dayparts)
    )
    return cast_decimals_to_double(search.search_readings(readings, criteria))


def _daily_extremes(inputs: Inputs, extreme: Extreme) -> DataFrame:
    # Spark cannot prune columns once records are packed together, so drop the unused ones first.
    readings = current_readings(inputs.records().drop("received_at", "end_minute"))
    matches = search.search_readings(readings, Search(extreme=extreme))
    return cast_decimals_to_double(
        matches.select(*METER_DAY, daypart().alias("daypart"), "kwh", "read_flag")
    )

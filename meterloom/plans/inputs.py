"""Read input tables and convert them to the schemas that operators expect."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.clock import FIRST_DATE, LAST_DATE
from meterloom.jobs.loading import load_history
from meterloom.operators.customers import listed_meters
from meterloom.operators.joins import prefilter_by_spans
from meterloom.operators.readings import current_readings, current_usage, daily_totals
from meterloom.operators.records import INTERVAL_RECORD, Dayparts, Days, valid_records
from meterloom.operators.summary import clean_summary
from meterloom.operators.weather import daily_temperatures, weather_between
from meterloom.sources.catalog import read_table
from meterloom.sources.relations import Relation
from meterloom.sources.tables import Store
from meterloom.workspace import make_unique_path

_RECORDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in `folder`, with per-table source overrides in `relations`.

    All methods are lazy except `usage_by_meter`, which triggers a count. The `days` and `dayparts` filters are
    applied at the scan.
    """

    spark: SparkSession
    folder: str
    relations: Mapping[str, Relation] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        if name in self.relations:
            return self.relations[name].read(self.spark, name)
        return read_table(self.spark, self.folder, name)

    def records(self, days: Days = None, dayparts: Dayparts = None) -> DataFrame:
        """Return all valid versions of each reading."""
        return valid_records(self.table("meter_readings"), days, dayparts)

    def readings(self, days: Days = None, dayparts: Dayparts = None) -> DataFrame:
        """Return the current version of each reading, with all columns."""
        return current_readings(self.records(days, dayparts))

    def usage(self, days: Days = None, dayparts: Dayparts = None) -> DataFrame:
        """Return the current version of each reading, for energy calculations."""
        return current_usage(self.records(days, dayparts))

    def usage_by_meter(self) -> DataFrame:
        """Return `usage` partitioned by meter, scaling the partition count with the row count to bound task size."""
        min_partitions = self.table("meter_readings").count() // _RECORDS_PER_TASK + 1
        num_partitions = max(min_partitions, self.spark.sparkContext.defaultParallelism)
        return current_usage(self.records(), by_meter=True, tasks=num_partitions)

    def usage_near(self, spans: DataFrame) -> DataFrame:
        """Return `usage` for the meter-days in `spans`. Most other records are dropped before deduplication."""
        return current_usage(prefilter_by_spans(self.records(), spans))

    def checked_lines(self) -> DataFrame:
        """Parse and validate the raw interval lines, returning typed fields or a rejection reason for each."""
        return INTERVAL_RECORD.checked_lines(self.table("interval_lines"))

    def daily(self, days: Days = None) -> DataFrame:
        """Return the exact usage total for each meter-day."""
        return daily_totals(self.usage(days))

    def meters(self) -> DataFrame:
        """Return the meters in the customer list, with their accounts."""
        return listed_meters(self.table("customer_meters"))

    def temperatures(
        self, start: date = FIRST_DATE, end: date = LAST_DATE
    ) -> DataFrame:
        """Return the known temperature for each meter-day, regardless of account."""
        return daily_temperatures(
            weather_between(self.table("customer_weather"), start, end)
        )

    def summary(self) -> DataFrame:
        """Return the input daily summary, with unknown temperatures as null."""
        return clean_summary(self.table("daily_summary"))


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store at a path unique to this run."""
    return Store(spark, make_unique_path(spark, "store"))


def create_store_with_history(inputs: Inputs) -> Store:
    """Create a temporary store seeded with the current readings."""
    store = create_temp_store(inputs.spark)
    load_history(inputs.table("meter_readings"), store)
    return store


def create_store_with_summary(inputs: Inputs) -> Store:
    """Create a temporary store seeded with a copy of the input daily summary. The input table is not modified."""
    store = create_temp_store(inputs.spark)
    store.daily_summary.upsert(inputs.summary())
    return store

"""Limit the size of the readings table by rolling up old readings into an hourly archive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAYPARTS_PER_HOUR,
    daypart,
    interval_number,
    interval_start,
)
from meterloom.functions.numbers import coalesce_zero
from meterloom.operators.readings import ESTIMATED, METER_DAY, READING_KEY
from meterloom.sources.tables import KeyedTable

_MEASURES = ["kwh", "max_kwh", "reading_count", "estimated_count"]
_QUARTERS = range(DAYPARTS_PER_HOUR)


def archive_readings(readings: KeyedTable, archive: KeyedTable, cutoff: date) -> None:
    """Upsert readings dated before `cutoff` into the archive by meter and hour, then retire their date partitions.

    Each archived hour retains its `quarters` array, and a reading overwrites only its own element. This makes reruns
    idempotent, merges late-arriving readings into their hour, and lets late corrections replace the original values.
    """
    readings.recover()
    archive.recover()
    expired_df = readings.read().filter(F.col("usage_date") < cutoff)
    archived_df = archive.read_near(expired_df).select(
        *READING_KEY, F.col("quarters").alias("archived")
    )
    merged_quarters = [
        F.coalesce(F.col("quarters")[index], F.col("archived")[index])
        for index in _QUARTERS
    ]
    hourly_df = (
        _group_by_hour(expired_df)
        .join(archived_df, READING_KEY, "left")
        .withColumn("quarters", F.array(*merged_quarters))
    )
    kwh_values = F.col("quarters.kwh")
    estimated_flags = F.col("quarters.estimated")
    measures = (
        sum(coalesce_zero(kwh_values[index]) for index in _QUARTERS),
        F.array_max(kwh_values),
        F.size(F.array_compact(kwh_values)),
        sum(coalesce_zero(estimated_flags[index].cast("int")) for index in _QUARTERS),
    )
    archive.upsert(hourly_df.withColumns(dict(zip(_MEASURES, measures))))
    readings.retire_before(cutoff)


def read_full_history(readings: KeyedTable, archive: KeyedTable) -> DataFrame:
    """Union the hourly archive with the live readings, adding a timezone-naive `period_start` and a `tier`."""
    period_start = interval_start(interval_number()).alias("period_start")
    archived_df = archive.read().select(
        "meter_id", period_start, F.lit("archive").alias("tier"), *_MEASURES
    )
    measures = "kwh", "kwh", F.lit(1), (F.col("read_flag") == ESTIMATED).cast("int")
    return archived_df.union(
        readings.read().select("meter_id", period_start, F.lit("live"), *measures)
    )


def _group_by_hour(readings: DataFrame) -> DataFrame:
    """Group readings by meter and hour into a four-element `quarters` array, with nulls for missing readings."""

    def aggregate_quarter(index: int) -> Column:
        in_quarter = daypart() % DAYPARTS_PER_HOUR == index
        kwh = F.max(F.when(in_quarter, F.col("kwh")))
        is_estimated = F.bool_or(in_quarter & (F.col("read_flag") == ESTIMATED))
        return F.when(
            kwh.isNotNull(), F.struct(kwh.alias("kwh"), is_estimated.alias("estimated"))
        )

    hourly_groups = readings.withColumn(
        "hour", F.col("start_minute") - F.col("start_minute") % 60
    ).groupBy(*METER_DAY, "hour")
    return hourly_groups.agg(
        F.array(*map(aggregate_quarter, _QUARTERS)).alias("quarters")
    ).withColumnRenamed("hour", "start_minute")

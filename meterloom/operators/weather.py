"""Daily temperatures per meter, from a weather view with duplicate, conflicting and missing rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import FIRST_DATE, LAST_DATE
from meterloom.functions.text import format_report_date, to_report_date
from meterloom.operators.joins import hint_shuffle_join

# Sentinel for an unknown temperature in input data and reports.
UNKNOWN_TEMPERATURE = -999

METER_PERIOD = ["meter_id", "period_date"]


def temperature_or_null(temperature: Column) -> Column:
    """Replace the unknown-temperature sentinel with null."""
    return F.when(temperature != UNKNOWN_TEMPERATURE, temperature)


def temperature_or_sentinel(temperature: Column) -> Column:
    """Replace null with the unknown-temperature sentinel."""
    return F.coalesce(temperature, F.lit(UNKNOWN_TEMPERATURE).cast("decimal(7,3)"))


def weather_between(
    weather: DataFrame, start: date = FIRST_DATE, end: date = LAST_DATE
) -> DataFrame:
    """Return typed weather rows with a valid date in the range. Duplicate and conflicting rows are kept."""
    # Valid date strings sort chronologically, and a string range filter can be pushed down to the file or database.
    in_range = F.col("date_string").between(
        format_report_date(F.lit(start)), format_report_date(F.lit(end))
    )
    typed = weather.filter(in_range).select(
        "meter_id",
        "account_id",
        to_report_date("date_string").alias("period_date"),
        temperature_or_null(F.col("avg_temp")).alias("avg_temp"),
    )
    return typed.filter(F.col("period_date").isNotNull())


def daily_temperatures(typed_weather: DataFrame) -> DataFrame:
    """Deduplicate to one non-null temperature per meter-day, taking the maximum so row order doesn't matter."""
    valid_weather = typed_weather.filter(
        F.col("meter_id").isNotNull() & F.col("avg_temp").isNotNull()
    )
    return valid_weather.groupBy(*METER_PERIOD).agg(F.max("avg_temp").alias("avg_temp"))


def with_temperature(
    meter_days: DataFrame, temperatures: DataFrame, how: str = "left"
) -> DataFrame:
    """Add avg_temp by joining on meter_id and usage_date."""
    daily_temps = temperatures.withColumnRenamed("period_date", "usage_date")
    return meter_days.join(
        hint_shuffle_join(daily_temps), ["meter_id", "usage_date"], how
    )


def with_temperature_by_meter(
    meter_days: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Add avg_temp with a left join on meter_id only, to avoid reshuffling wide rows already partitioned by meter.

    Equivalent to a left `with_temperature`. Each meter's temperature map is bounded at one entry per date.
    """
    temp_by_date = F.map_from_entries(
        F.collect_list(F.struct("period_date", "avg_temp"))
    )
    meter_temps = temperatures.groupBy("meter_id").agg(temp_by_date.alias("avg_temp"))
    joined = meter_days.join(hint_shuffle_join(meter_temps), "meter_id", "left")
    return joined.withColumn("avg_temp", F.try_element_at("avg_temp", "usage_date"))


def nearest_temperatures(
    meters: DataFrame, temperatures: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each meter's nearest known temperature for every date in the range. Ties use the earlier date.

    Each observation is exploded only over the dates up to the midpoints to the previous and next observations.
    A meter with no observations gets one null row from the left join, which is exploded over the whole range.
    """
    observations = meters.select("meter_id").join(
        hint_shuffle_join(temperatures), "meter_id", "left"
    )
    window = Window.partitionBy("meter_id").orderBy("period_date")
    epoch_day = F.unix_date("period_date")
    fill_start = F.greatest(
        F.floor((F.lag(epoch_day).over(window) + epoch_day) / 2) + 1,
        F.unix_date(F.lit(start)),
    )
    fill_end = F.least(
        F.floor((epoch_day + F.lead(epoch_day).over(window)) / 2),
        F.unix_date(F.lit(end)),
    )
    fill_ranges = observations.withColumns(
        {"serves_from": fill_start.cast("int"), "serves_to": fill_end.cast("int")}
    )
    exploded = fill_ranges.filter(
        F.col("serves_from") <= F.col("serves_to")
    ).withColumn("served", F.explode(F.sequence("serves_from", "serves_to")))
    return exploded.withColumnRenamed("period_date", "source_date").select(
        "meter_id",
        F.date_from_unix_date("served").alias("period_date"),
        "source_date",
        "avg_temp",
    )

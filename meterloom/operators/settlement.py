"""Hourly settlement load per account, including meters that only have daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPARTS, DAYPARTS_PER_HOUR
from meterloom.functions.numbers import coalesce_zero, safe_divide, total
from meterloom.operators.readings import METER_DAY
from meterloom.workspace import written

_HOURS = [f"hour_{hour}" for hour in range(DAYPARTS // DAYPARTS_PER_HOUR)]


def hourly_load(readings: DataFrame, daily: DataFrame, meters: DataFrame) -> DataFrame:
    """Return 24 hourly rows for each account and date with at least one metered or profiled meter in `meters`.

    A meter-day with any reading is metered, and its gaps are not filled. Otherwise it is profiled if `daily` has
    its usage_kwh. That total is allocated to hours using the load profile of all complete meter-days on that date,
    or evenly if the profile is missing or its total is not positive.
    """
    hour = F.floor(F.col("start_minute") / 60)
    hourly_aggs = (
        F.sum(F.when(hour == index, F.col("kwh"))).alias(name)
        for index, name in enumerate(_HOURS)
    )
    metered = written(
        readings.groupBy(*METER_DAY).agg(F.count("*").alias("readings"), *hourly_aggs),
        "hours",
    )
    hourly_sums = F.array(*(coalesce_zero(total(name)) for name in _HOURS))
    profiles = (
        metered.filter(F.col("readings") == DAYPARTS)
        .groupBy("usage_date")
        .agg(hourly_sums.alias("profile"), sum(map(total, _HOURS)).alias("profile_kwh"))
    )
    account_days = (
        metered.join(daily.select(*METER_DAY, "usage_kwh").dropna(), METER_DAY, "full")
        .join(meters, "meter_id")
        .groupBy("account_id", "usage_date")
        .agg(
            F.count("readings").alias("metered_meters"),
            F.count_if(F.col("readings").isNull()).alias("profiled_meters"),
            hourly_sums.alias("hours"),
            coalesce_zero(
                total(F.when(F.col("readings").isNull(), F.col("usage_kwh")))
            ).alias("unmetered_kwh"),
        )
    )
    measured_share = safe_divide(
        F.col("profile")[F.col("hour_of_day")], F.col("profile_kwh")
    )
    share = F.when(F.col("profile_kwh") > 0, measured_share).otherwise(1 / len(_HOURS))
    # Profiles have one row per date, so they are small enough to broadcast.
    return (
        account_days.join(F.broadcast(profiles), "usage_date", "left")
        .select("*", F.posexplode("hours").alias("hour_of_day", "metered_kwh"))
        .withColumn("profiled_kwh", F.col("unmetered_kwh") * share)
        .drop("hours", "unmetered_kwh", "profile", "profile_kwh")
    )

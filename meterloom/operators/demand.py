"""Demand metrics: system load and peaks, and per-meter peak demand and load profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAYPARTS_PER_HOUR,
    day_type,
    daypart,
    interval_date,
    interval_number,
    interval_start,
)
from meterloom.functions.numbers import coalesce_zero, safe_divide, sorted_median, total
from meterloom.operators.ordering import with_rank, top_rows
from meterloom.operators.readings import INTERVAL_KEY


def _load() -> list[Column]:
    return [
        F.count("*").alias("meter_count"),
        (total("kwh") * DAYPARTS_PER_HOUR).alias("load_kw"),
    ]


def system_load_curve(readings: DataFrame) -> DataFrame:
    """Compute system load per interval, ranked in descending order as in a load-duration curve."""
    return with_rank(readings.groupBy(*INTERVAL_KEY).agg(*_load()), "load_kw").select(
        "usage_date",
        daypart().alias("daypart"),
        "meter_count",
        "load_kw",
        F.col("rank").alias("duration_rank"),
    )


def coincident_peak(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each account's share of the monthly system peak. Unlisted meters are grouped under a null account."""
    system_load = (
        readings.groupBy(*INTERVAL_KEY)
        .agg(*_load())
        .withColumn("month_start", F.trunc("usage_date", "month"))
    )
    peaks = top_rows(
        system_load, ["month_start"], [F.desc("load_kw"), *INTERVAL_KEY], 1
    ).select(*INTERVAL_KEY, "month_start", F.col("load_kw").alias("system_kw"))
    # There is one peak per month, so the supported date range limits the broadcast to 2,400 rows.
    peak_readings = readings.join(F.broadcast(peaks), INTERVAL_KEY).join(
        meters, "meter_id", "left"
    )
    peak_start = interval_start(interval_number()).alias("peak_start")
    return (
        peak_readings.groupBy("month_start", "account_id", peak_start)
        .agg(*_load(), F.max("system_kw").alias("system_kw"))
        .withColumn("peak_share", safe_divide(F.col("load_kw"), F.col("system_kw")))
    )


def billing_quantities(
    meters: DataFrame, readings: DataFrame, peak_dayparts: tuple[int, int]
) -> DataFrame:
    """Compute imported energy, exported energy and maximum demand per account and month for time-of-use billing.

    Peak energy is imported during `peak_dayparts` from Monday to Friday. Each reading counts as either import or
    export, but demand is the net load across all of the account's meters in the same 15-minute interval.
    """
    kwh = F.col("kwh")
    intervals = (
        readings.join(meters, "meter_id")
        .groupBy("account_id", *INTERVAL_KEY)
        .agg(total(F.greatest(kwh, F.lit(0))).alias("drawn"), total(kwh).alias("net"))
    )
    imported_kwh = F.col("drawn")
    net_kwh = F.col("net")
    on_peak = (day_type("usage_date") == "weekday") & daypart().between(*peak_dayparts)
    return intervals.groupBy(
        "account_id", F.trunc("usage_date", "month").alias("month_start")
    ).agg(
        coalesce_zero(total(F.when(on_peak, imported_kwh))).alias("peak_kwh"),
        coalesce_zero(total(F.when(~on_peak, imported_kwh))).alias("off_peak_kwh"),
        total(imported_kwh - net_kwh).alias("fed_in_kwh"),
        (F.max(net_kwh) * DAYPARTS_PER_HOUR).alias("demand_kw"),
    )


def peak_hour_demand(readings: DataFrame) -> DataFrame:
    """Compute each meter's peak demand over complete rolling hours starting in each month, and its load factor."""
    interval = F.col("interval")
    meter_window = Window.partitionBy("meter_id").orderBy(interval)
    lead_offsets = range(1, DAYPARTS_PER_HOUR)
    hour_kw = F.when(
        F.lead(interval, lead_offsets[-1]).over(meter_window)
        == interval + lead_offsets[-1],
        sum(
            (F.lead("kwh", offset).over(meter_window) for offset in lead_offsets),
            F.col("kwh"),
        ),
    )
    rolling_hours = readings.select(
        "meter_id", interval_number().alias("interval"), "kwh"
    ).withColumn("kw", hour_kw)
    monthly = rolling_hours.groupBy(
        "meter_id", F.trunc(interval_date(interval), "month").alias("month_start")
    ).agg(
        F.max(F.struct("kw", (-interval).alias("earliness"))).alias("peak"),
        safe_divide(total("kwh") * DAYPARTS_PER_HOUR, F.count("*")).alias("mean_kw"),
    )
    peak_kw = F.col("peak.kw")
    return monthly.filter(peak_kw.isNotNull()).select(
        "meter_id",
        "month_start",
        interval_start(-F.col("peak.earliness")).alias("peak_start"),
        peak_kw.alias("peak_kw"),
        "mean_kw",
        F.when(peak_kw > 0, safe_divide(F.col("mean_kw"), peak_kw)).alias(
            "load_factor"
        ),
    )


def load_profile(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean, exact median and maximum usage per daypart, for weekdays and weekends."""
    sorted_kwh = F.sort_array(F.collect_list("kwh"))
    # An exact median needs every value, so partial aggregation before the shuffle has no benefit.
    return (
        readings.repartition("meter_id")
        .groupBy(
            "meter_id",
            day_type("usage_date").alias("day_type"),
            daypart().alias("daypart"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            safe_divide(total("kwh"), F.count("*")).alias("mean_kwh"),
            sorted_median(sorted_kwh).alias("median_kwh"),
            F.max("kwh").alias("max_kwh"),
        )
    )

"""Approximate aggregations across all meters, using mergeable sketches to shuffle kilobytes instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import daypart

# The relative rank error is at most 1/2000, and distinct counts have a standard error of 0.8%.
_QUANTILE_ACCURACY = 2000
_HLL_LG_CONFIG_K = 14

# Enough counters to keep the error in each meter's count below 0.1% of all rows.
_SENDER_COUNTERS = 4000


def kwh_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate kWh percentiles and the exact reading count for each daypart."""
    estimates = F.percentile_approx(
        "kwh", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return readings.groupBy(daypart().alias("daypart")).agg(
        F.count("*").alias("reading_count"),
        *(
            estimates[index].alias(f"p{percentile}_kwh")
            for index, percentile in enumerate(percentiles)
        ),
    )


def active_meters(
    records: DataFrame, window_days: Sequence[int] = (1, 7, 60)
) -> DataFrame:
    """For each date with records, estimate the distinct meter count in trailing windows ending on that date."""
    daily_sketches = records.groupBy("usage_date").agg(
        F.hll_sketch_agg("meter_id", _HLL_LG_CONFIG_K).alias("meters")
    )
    age = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("usage_date", age).alias("usage_date"))
        .agg(
            F.min(age).alias("youngest"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age < days, F.col("meters")))
                ).alias(f"meters_{days}d")
                for days in window_days
            ),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def find_heavy_hitters(raw_records: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find meter IDs with an estimated `min_share` or more of a week's rows, counting invalid and duplicate rows."""
    meter_id = F.trim("meter_id")
    top_k = F.call_function(
        "approx_top_k", meter_id, F.lit(int(2 / min_share)), F.lit(_SENDER_COUNTERS)
    )
    weekly_top_k = (
        raw_records.filter(meter_id != "")
        .groupBy(F.trunc(F.col("received_at").cast("date"), "week").alias("week_start"))
        .agg(top_k.alias("heaviest"), F.count("*").alias("week_rows"))
    )
    candidates = weekly_top_k.select(
        "week_start",
        F.inline("heaviest").alias("meter_id", "row_estimate"),
        "week_rows",
    )
    return candidates.filter(F.col("row_estimate") >= F.col("week_rows") * min_share)

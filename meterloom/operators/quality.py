"""Holes and stuck values in the readings, and estimates for the holes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAYPARTS,
    interval_date,
    interval_daypart,
    interval_number,
    interval_start,
)
from meterloom.functions.numbers import coalesce_zero, safe_divide
from meterloom.operators.baselines import BASELINE_WEEKS
from meterloom.operators.lookback import LookBack
from meterloom.operators.readings import FLAG_COUNTS, METER_DAY, flag_class, flag_counts
from meterloom.operators.weather import METER_PERIOD

WEEK_INTERVALS = 7 * DAYPARTS
_MASK_INTERVALS = 64


def _meter_time_window() -> WindowSpec:
    return Window.partitionBy("meter_id").orderBy("interval")


def day_completeness(
    meters: DataFrame, readings: DataFrame, lookback: LookBack
) -> DataFrame:
    """Count the actual, estimated, other and missing readings for each meter and lookback date."""
    daily_counts = readings.groupBy(*METER_DAY).agg(
        *flag_counts(flag_class(F.col("read_flag")))
    )
    counts = {name: coalesce_zero(name).cast("int") for name in FLAG_COUNTS}
    missing = DAYPARTS - sum(counts.values())
    return lookback.steps_with(meters, daily_counts).select(
        *METER_PERIOD,
        *(count.alias(name) for name, count in counts.items()),
        missing.alias("missing_count"),
        F.when(missing == 0, "complete")
        .when(missing == DAYPARTS, "none")
        .otherwise("partial")
        .alias("status"),
    )


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Find every run of missing intervals between two readings of a meter, regardless of length.

    Only the presence of a reading matters, so the input does not need to be deduplicated.
    """
    # Use a bitmask with one bit per interval to reduce contiguous runs to their endpoints before the per-meter sort.
    bit_index = F.pmod(interval_number(), F.lit(_MASK_INTERVALS))
    bitmasks = readings.groupBy(
        "meter_id", (interval_number() - bit_index).alias("first_interval")
    ).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "read"
        )
    )
    read_mask = F.col("read")
    run_starts = read_mask.bitwiseAND(F.bitwise_not(F.shiftleft(read_mask, 1)))
    run_ends = read_mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(read_mask, 1)))
    run_boundaries = (
        bitmasks.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_MASK_INTERVALS - 1)))
        )
        .filter(F.bit_get(run_starts.bitwiseOR(run_ends), "bit") == 1)
        .select(
            "meter_id",
            (F.col("first_interval") + F.col("bit")).alias("interval"),
            (F.bit_get(run_starts, "bit") == 1).alias("opens"),
        )
    )
    first_missing = F.col("first_missing")
    interval = F.col("interval")
    return (
        run_boundaries.withColumn(
            "first_missing", F.lag("interval").over(_meter_time_window()) + 1
        )
        .filter(F.col("opens") & (first_missing < interval))
        .select(
            "meter_id",
            interval_start(first_missing).alias("gap_start"),
            interval_start(interval).alias("gap_end"),
            (interval - first_missing).cast("long").alias("missing_intervals"),
        )
    )


def fill_missing_intervals(
    readings: DataFrame, max_linear_gap: int = 8, max_fill_gap: int = WEEK_INTERVALS
) -> DataFrame:
    """Return imputed values for the missing intervals in gaps of up to `max_fill_gap` intervals.

    Gaps of up to `max_linear_gap` intervals are linearly interpolated. In longer gaps, each interval gets the mean
    of the observed readings at the same weekday and time in the previous four weeks, or is omitted if there are none.
    Imputed values are never used to impute other values.
    """
    interval, prev_interval, kwh, prev_kwh = (
        F.col(name) for name in ("interval", "previous", "kwh", "before")
    )
    lagged = readings.select(
        "meter_id", interval_number().alias("interval"), "kwh"
    ).withColumns(
        {
            "previous": F.lag(interval).over(_meter_time_window()),
            "before": F.lag(kwh).over(_meter_time_window()),
        }
    )
    # Explode missing intervals alongside the observed rows, so looking up earlier weeks needs no extra shuffle.
    distance = interval - prev_interval
    slot = F.col("slot")
    first_slot = F.when(distance - 1 <= max_fill_gap, prev_interval + 1).otherwise(
        interval
    )
    interpolated_kwh = safe_divide(
        prev_kwh * (interval - slot) + kwh * (slot - prev_interval), distance
    )
    slots = lagged.withColumn(
        "slot", F.explode(F.sequence(first_slot, interval))
    ).select(
        "meter_id",
        "slot",
        F.when(slot == interval, kwh).alias("real_kwh"),
        F.when(
            (slot < interval) & (distance - 1 <= max_linear_gap), interpolated_kwh
        ).alias("linear_kwh"),
    )
    baseline_window = (
        Window.partitionBy("meter_id", F.pmod(slot, F.lit(WEEK_INTERVALS)))
        .orderBy(slot)
        .rangeBetween(-BASELINE_WEEKS * WEEK_INTERVALS, -1)
    )
    weekday_mean = safe_divide(
        F.sum("real_kwh").over(baseline_window),
        F.count("real_kwh").over(baseline_window),
    )
    return (
        slots.withColumn("weekday_kwh", weekday_mean)
        .filter(F.col("real_kwh").isNull())
        .select(
            "meter_id",
            interval_date(slot).alias("usage_date"),
            interval_daypart(slot).alias("daypart"),
            F.coalesce("linear_kwh", "weekday_kwh").alias("kwh"),
            F.when(F.col("linear_kwh").isNull(), "weekday")
            .otherwise("linear")
            .alias("fill_rule"),
        )
        .filter(kwh.isNotNull())
    )


def find_flatline_runs(readings: DataFrame, min_run_length: int = 8) -> DataFrame:
    """Find runs of at least `min_run_length` equal readings in consecutive intervals (outages or stuck meters)."""
    interval, kwh = F.col("interval"), F.col("kwh")

    def matches_neighbour(offset: int) -> Column:
        neighbour = [
            F.lead(column, offset).over(_meter_time_window())
            for column in (interval, kwh)
        ]
        return neighbour[0].eqNullSafe(interval + offset) & neighbour[1].eqNullSafe(kwh)

    run_boundaries = (
        readings.select("meter_id", interval_number().alias("interval"), "kwh")
        .withColumns({"opens": ~matches_neighbour(-1), "closes": ~matches_neighbour(1)})
        .filter(F.col("opens") | F.col("closes"))
    )
    run_start = F.when(F.col("opens"), interval).otherwise(
        F.lag(interval).over(_meter_time_window())
    )
    run_length = interval - F.col("first") + 1
    return (
        run_boundaries.withColumn("first", run_start)
        .filter(F.col("closes") & (run_length >= min_run_length))
        .select(
            "meter_id",
            interval_start(F.col("first")).alias("run_start"),
            interval_start(interval + 1).alias("run_end"),
            run_length.cast("long").alias("reading_count"),
            "kwh",
        )
    )

"""Curtailment events: load reduction measured against a same-weekday baseline."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    DAYPART_MINUTES,
    DAYPARTS,
    DAYPARTS_PER_HOUR,
    FIRST_DATE,
    LAST_DATE,
    daypart,
    interval_date,
    interval_daypart,
)
from meterloom.functions.numbers import (
    coalesce_zero,
    safe_divide,
    round_amount,
    sorted_median,
    total,
)
from meterloom.operators.baselines import BASELINE_WEEKS
from meterloom.operators.joins import broadcast_if_small, lookup_join
from meterloom.operators.ordering import with_rank, running_totals
from meterloom.operators.readings import INTERVAL_KEY

# Two hours before and after an event, used to measure the baseline adjustment and the rebound.
MARGIN_INTERVALS = 8


def valid_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null date and a valid daypart range."""
    start = F.col("first_daypart")
    end = F.col("last_daypart")
    return events.filter(
        F.col("event_date").isNotNull()
        & (start >= 0)
        & end.between(start, DAYPARTS - 1)
    )


def event_dates(events: DataFrame) -> list[date]:
    """Return the sorted distinct dates of valid events."""
    return sorted(
        day for (day,) in valid_events(events).select("event_date").distinct().collect()
    )


def event_intervals(
    events: DataFrame, weeks: int = BASELINE_WEEKS, margin: int = 0
) -> DataFrame:
    """Explode each event into its intervals on the event date (`weeks_back` 0) and in each baseline week.

    `step` is the offset from the event's first daypart. `margin` adds intervals on both sides and may cross midnight.
    """
    start = F.col("first_daypart")
    duration = F.col("last_daypart") - F.col("first_daypart") + 1
    interval = (
        (F.unix_date("event_date") - F.col("weeks_back") * 7) * DAYPARTS
        + start
        + F.col("step")
    )
    return (
        valid_events(events)
        .withColumn("weeks_back", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
        .withColumn(
            "step", F.explode(F.sequence(F.lit(-margin), duration + margin - 1))
        )
        .select(
            "event_id",
            "weeks_back",
            "step",
            duration.alias("event_dayparts"),
            interval_date(interval).alias("usage_date"),
            (interval_daypart(interval) * DAYPART_MINUTES).alias("start_minute"),
        )
        .filter(F.col("usage_date").between(FIRST_DATE, LAST_DATE))
    )


def days_and_dayparts(intervals: DataFrame) -> tuple[list[date], list[int]]:
    """Collect the distinct dates and dayparts from `event_intervals`, used to prune the records scan."""
    days, dayparts = intervals.agg(
        F.collect_set("usage_date"), F.collect_set(daypart())
    ).first()
    return days, dayparts


def meter_performance(
    readings: DataFrame, events: DataFrame, weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compare each meter's usage during each event with its baseline. Overlapping events are measured separately."""
    is_event_day = F.col("weeks_back") == 0
    metrics = (
        readings.join(broadcast_if_small(event_intervals(events, weeks)), INTERVAL_KEY)
        .groupBy("event_id", "meter_id")
        .agg(
            total(F.when(is_event_day, F.col("kwh"))).alias("actual_kwh"),
            F.count_if(is_event_day).cast("int").alias("event_readings"),
            (coalesce_zero(total(F.when(~is_event_day, F.col("kwh")))) / weeks).alias(
                "baseline_kwh"
            ),
            F.count_if(~is_event_day).cast("int").alias("baseline_readings"),
            (F.count("*") == F.max("event_dayparts") * (weeks + 1)).alias(
                "fully_metered"
            ),
        )
    )
    reduction = (F.col("baseline_kwh") - F.col("actual_kwh")).alias("reduction_kwh")
    return metrics.filter(F.col("event_readings") > 0).select(
        *metrics.columns[:-1], reduction, "fully_metered"
    )


def adjusted_performance(
    readings: DataFrame,
    events: DataFrame,
    weeks: int = BASELINE_WEEKS,
    margin: int = MARGIN_INTERVALS,
) -> DataFrame:
    """Compute each meter's reduction and rebound against a baseline with an additive day-of adjustment.

    Events are called on extreme-weather days, when an unadjusted baseline is too low. To compensate, the mean
    excess over the baseline in the `margin` intervals before the event is added to every later baseline interval.
    The rebound is the usage above the adjusted baseline in the `margin` intervals after the event. Only meters
    with all of these readings on the event day and every baseline day are included.
    """
    step = F.col("step")
    duration = F.col("event_dayparts")
    is_event_day = F.col("weeks_back") == 0
    during_event = step.between(0, duration - 1)

    def excess_over_baseline(in_period: Column) -> Column:
        weighted_kwh = F.col("kwh") * F.when(is_event_day, weeks).otherwise(-1)
        return total(F.when(in_period, weighted_kwh)) / weeks

    metrics = (
        readings.join(
            broadcast_if_small(event_intervals(events, weeks, margin)), INTERVAL_KEY
        )
        .groupBy("event_id", "meter_id", duration)
        .agg(
            F.count("*").alias("readings"),
            total(F.when(is_event_day & during_event, F.col("kwh"))).alias(
                "actual_kwh"
            ),
            excess_over_baseline(step < 0).alias("before"),
            excess_over_baseline(during_event).alias("during"),
            excess_over_baseline(step >= duration).alias("after"),
        )
    )
    adjustment = safe_divide(F.col("before"), margin) * duration
    return metrics.filter(
        F.col("readings") == (duration + 2 * margin) * (weeks + 1)
    ).select(
        "event_id",
        "meter_id",
        "actual_kwh",
        (F.col("actual_kwh") - F.col("during")).alias("baseline_kwh"),
        adjustment.alias("adjustment_kwh"),
        (adjustment - F.col("during")).alias("reduction_kwh"),
        (F.col("after") - F.col("before")).alias("rebound_kwh"),
    )


def account_performance(performance: DataFrame, meters: DataFrame) -> DataFrame:
    """Rank accounts within each event by verified reduction, counting only meters with complete readings."""
    accounts = (
        performance.filter("fully_metered")
        .join(meters, "meter_id")
        .groupBy("event_id", "account_id")
        .agg(
            F.count("*").alias("meter_count"),
            *(
                F.sum(name).alias(name)
                for name in ("actual_kwh", "baseline_kwh", "reduction_kwh")
            ),
        )
    )
    return with_rank(accounts, "reduction_kwh", within=["event_id"]).select(
        *accounts.columns,
        F.col("rank").alias("reduction_rank"),
        F.col("overall_sum").alias("event_reduction_kwh"),
    )


def dispatch_order(
    performance: DataFrame,
    events: DataFrame,
    meters: DataFrame,
    readings: DataFrame,
    peak_share: Decimal,
) -> DataFrame:
    """Rank `meters` for dispatch and flag those needed to reduce the system peak by `peak_share`.

    A meter's `expected_kw` is its median reduction across its fully metered events. Dispatching the largest
    first minimizes the number of meters called. Meters without a positive expected reduction are never called.
    """
    durations = valid_events(events).selectExpr(
        "event_id", "last_daypart - first_daypart + 1 AS length"
    )
    reduction_kw = round_amount(
        (F.col("reduction_kwh") * DAYPARTS_PER_HOUR).cast("decimal(24,8)")
        / F.col("length")
    )
    expected_reductions = (
        lookup_join(performance.filter("fully_metered"), durations, ["event_id"])
        .groupBy("meter_id")
        .agg(
            F.count("*").cast("int").alias("events_measured"),
            sorted_median(F.sort_array(F.collect_list(reduction_kw))).alias(
                "expected_kw"
            ),
        )
    )
    system_load = readings.groupBy(*INTERVAL_KEY).agg(total("kwh").alias("kwh"))
    target_kw = system_load.agg(
        F.max("kwh") * F.lit(DAYPARTS_PER_HOUR * peak_share)
    ).scalar()
    expected_kw = F.col("expected_kw")
    cumulative_kw = F.col("running_kw")
    candidates = meters.join(expected_reductions, "meter_id")
    ordered = running_totals(
        candidates,
        [expected_kw.desc(), "meter_id"],
        {"rows": F.lit(1), "kw": expected_kw},
    )
    return ordered.withColumn("target_kw", target_kw).select(
        *candidates.columns,
        F.col("running_rows").alias("call_order"),
        cumulative_kw.alias("cumulative_kw"),
        "target_kw",
        ((expected_kw > 0) & (cumulative_kw - expected_kw < F.col("target_kw"))).alias(
            "called"
        ),
    )

"""Queries on baselines and on the curtailment events that are measured against them."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.jobs.summarizing import store_weekday_baseline
from meterloom.models.responders import load_impacts
from meterloom.operators import baselines, curtailment
from meterloom.plans.inputs import Inputs, create_temp_store
from meterloom.plans.settings import (
    AS_OF,
    BASELINE_BACKTEST_SETTINGS,
    PEAK_REDUCTION_SHARE,
)

_WEEKDAYS = baselines.same_weekday_lookback(AS_OF)


def weekday_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each listed meter's average usage on the four matching weekdays before the as-of date."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.usage(_WEEKDAYS.days)
    customers = inputs.table("customer_meters")
    return cast_decimals_to_double(
        store_weekday_baseline(
            readings, customers, AS_OF, _WEEKDAYS.count, create_temp_store(spark)
        )
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed meter's average usage per weekday over the eight weeks before the as-of date."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        baselines.weekday_profile(inputs.meters(), inputs.daily(), AS_OF)
    )


def daypart_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's 15-minute baseline and actual usage for the as-of date."""
    readings = Inputs(spark, data_dir).usage([AS_OF, *_WEEKDAYS.days])
    return cast_decimals_to_double(baselines.daypart_baseline(readings, AS_OF))


def baseline_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four-week and 60-day look-back averages for every meter-day in the history."""
    return cast_decimals_to_double(
        baselines.baseline_backfill(Inputs(spark, data_dir).daily())
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each look-back setting against each meter's daily usage."""
    return baselines.baseline_accuracy(
        Inputs(spark, data_dir).daily(), BASELINE_BACKTEST_SETTINGS
    )


def weather_matched_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline per meter and curtailment day from the four recent days with the most similar weather."""
    inputs = Inputs(spark, data_dir)
    dates = curtailment.event_dates(inputs.table("curtailment_events"))
    return cast_decimals_to_double(
        baselines.weather_matched_baseline(inputs.daily(), inputs.temperatures(), dates)
    )


def curtailment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's usage reduction during each event."""
    return cast_decimals_to_double(_meter_performance(Inputs(spark, data_dir)))


def curtailment_rebound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's reduction against a day-of adjusted baseline, and its post-event rebound."""
    inputs = Inputs(spark, data_dir)
    readings = _usage_around_events(inputs, curtailment.MARGIN_INTERVALS)
    return cast_decimals_to_double(
        curtailment.adjusted_performance(readings, inputs.table("curtailment_events"))
    )


def curtailment_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's verified reduction and rank in each event."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        curtailment.account_performance(_meter_performance(inputs), inputs.meters())
    )


def curtailment_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fewest listed meters whose demonstrated reductions meet the system peak reduction target."""
    inputs = Inputs(spark, data_dir)
    performance = _meter_performance(inputs)
    events = inputs.table("curtailment_events")
    return cast_decimals_to_double(
        curtailment.dispatch_order(
            performance, events, inputs.meters(), inputs.usage(), PEAK_REDUCTION_SHARE
        )
    )


def curtailment_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's load impact across all events, with its standard error and a significance flag."""
    inputs = Inputs(spark, data_dir)
    return load_impacts(inputs.usage_by_meter(), inputs.table("curtailment_events"))


def _meter_performance(inputs: Inputs) -> DataFrame:
    return curtailment.meter_performance(
        _usage_around_events(inputs), inputs.table("curtailment_events")
    )


def _usage_around_events(inputs: Inputs, margin: int = 0) -> DataFrame:
    intervals = curtailment.event_intervals(
        inputs.table("curtailment_events"), margin=margin
    )
    return inputs.usage(*curtailment.days_and_dayparts(intervals))

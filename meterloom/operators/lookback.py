"""Lookback windows: a meter's usage on evenly spaced dates before an as-of date."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import is_in_dates
from meterloom.functions.numbers import TOTAL_TYPE, coalesce_zero, round_amount
from meterloom.operators.joins import salted_join
from meterloom.operators.weather import METER_PERIOD

MAX_REQUEST_STEPS = 90
MAX_REQUEST_STEP_DAYS = 366


@dataclass(frozen=True)
class LookBack:
    """A window of `count` steps of `increment` days before `as_of` (exclusive). Step 1 is the most recent."""

    as_of: date
    count: int = 60
    increment: int = 1

    def __post_init__(self):
        if self.increment < 1:
            raise ValueError(
                f"The increment must be at least one day, not {self.increment}."
            )
        if self.count < 0:
            raise ValueError(f"The count must not be negative, but is {self.count}.")

    @property
    def days(self) -> list[date]:
        """The date of each step, newest first."""
        return [
            self.as_of - timedelta(step * self.increment)
            for step in range(1, self.count + 1)
        ]

    @property
    def span(self) -> tuple[date, date]:
        """The inclusive date range from the oldest step to the day before the as-of date."""
        return self.as_of - timedelta(
            self.count * self.increment
        ), self.as_of - timedelta(1)

    def on_steps(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose usage_date is one of the step dates."""
        return df.filter(is_in_dates("usage_date", self.days))

    def steps_of(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per step, adding date_key (the step number) and period_date."""
        return _explode_steps(
            df, F.lit(self.as_of), F.lit(self.count), F.lit(self.increment)
        )

    def steps_with(self, meters: DataFrame, daily: DataFrame) -> DataFrame:
        """Return one row per meter and step, left-joined to the matching meter-day in `daily`."""
        step_rows = self.on_steps(daily).withColumnRenamed("usage_date", "period_date")
        return self.steps_of(meters).join(step_rows, METER_PERIOD, "left")


def _explode_steps(
    df: DataFrame, as_of: Column, count: Column, increment: Column
) -> DataFrame:
    steps = df.withColumn(
        "date_key", F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))
    )
    return steps.withColumn(
        "period_date", F.date_sub(as_of, F.col("date_key") * increment)
    )


def lookback_usage(
    meters: DataFrame, daily: DataFrame, lookback: LookBack
) -> DataFrame:
    """Return a daily summary row per meter and step. Missing usage defaults to 0, and avg_temp is always null."""
    return lookback.steps_with(meters, daily).select(
        *METER_PERIOD,
        "date_key",
        round_amount(coalesce_zero("usage_kwh")).alias("usage_kwh"),
        F.lit(None).cast("decimal(7,3)").alias("avg_temp"),
        "account_id",
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Filter to lookback requests that have all required fields and are within the step limits."""
    return requests.filter(
        F.col("meter_id").isNotNull()
        & F.col("as_of_date").isNotNull()
        & F.col("step_count").between(1, MAX_REQUEST_STEPS)
        & F.col("step_days").between(1, MAX_REQUEST_STEP_DAYS)
    )


def request_span() -> tuple[Column, Column]:
    """Return the date bounds of a valid request: its oldest step and the day before its as-of date."""
    return F.date_sub(
        "as_of_date", F.try_multiply("step_count", "step_days")
    ), F.date_sub("as_of_date", 1)


def requested_spans(requests: DataFrame) -> DataFrame:
    """Return a single-day date range for each step of each valid request."""
    return _explode_request_steps(requests).withColumns(
        dict.fromkeys(["first_date", "last_date"], F.col("period_date"))
    )


def _explode_request_steps(requests: DataFrame) -> DataFrame:
    return _explode_steps(
        valid_requests(requests),
        F.col("as_of_date"),
        F.col("step_count"),
        F.col("step_days"),
    )


def answer_lookbacks(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the usage for each step of each valid request, along with the request's average across all steps."""
    usage = daily.select(
        "meter_id", F.col("usage_date").alias("period_date"), "usage_kwh"
    )
    request_total = (
        F.sum(coalesce_zero("usage_kwh"))
        .over(Window.partitionBy("request_id"))
        .cast(TOTAL_TYPE)
    )
    return (
        salted_join(_explode_request_steps(requests), usage, METER_PERIOD, "left")
        .withColumn("average_kwh", round_amount(request_total / F.col("step_count")))
        .withColumn("usage_kwh", round_amount(coalesce_zero("usage_kwh")))
        .select("request_id", "date_key", *METER_PERIOD, "usage_kwh", "average_kwh")
    )

"""Timezone-naive date and time helpers. Every day has 96 quarter-hour dayparts, even on DST transitions.

An interval number counts quarter-hours since 1970-01-01, so it is continuous across midnight. Values are never
converted to timezone-aware timestamps, which keeps results independent of the session time zone.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYPARTS = 96
DAYPARTS_PER_HOUR = 4
DAYPART_MINUTES = 15
DAY_MINUTES = 1440

# Readings outside this range are rejected, which bounds the size of any group with one row per date.
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = datetime(1970, 1, 1)


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def dayparts_between(start: int | None, end: int | None) -> range:
    """Return all dayparts from `start` to `end`, inclusive. A bound of None is open-ended."""
    return range(start or 0, DAYPARTS if end is None else end + 1)


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether a date column is in `dates`, using literals to enable partition pruning."""
    return (
        F.expr(f"`{column}` IN ({_format_date_literals(dates)})")
        if dates
        else F.lit(False)
    )


def date_array(dates: Collection[date]) -> Column:
    """Return `dates` as an array literal."""
    return F.expr(f"array({_format_date_literals(dates)})").cast("array<date>")


def _format_date_literals(dates: Collection[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)


def daypart() -> Column:
    """Return a reading's quarter-hour index within the day, from 0 to 95."""
    return (F.col("start_minute") / DAYPART_MINUTES).cast("int")


def interval_number() -> Column:
    """Return a reading's interval number, in quarter-hours since the epoch."""
    return F.unix_date("usage_date") * DAYPARTS + daypart()


def interval_date(interval: Column) -> Column:
    """Convert an interval number to its start date."""
    return F.date_from_unix_date(F.floor(interval / DAYPARTS).cast("int"))


def interval_daypart(interval: Column) -> Column:
    """Convert an interval number to its daypart."""
    return F.pmod(interval, F.lit(DAYPARTS)).cast("int")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a timestamp_ntz literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_start(interval: Column) -> Column:
    """Convert an interval number to its timezone-naive start timestamp."""
    return timestamp_ntz_literal(_EPOCH) + interval * F.expr(
        f"INTERVAL {DAYPART_MINUTES} MINUTES"
    )


def to_epoch_minutes(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole minutes since 1970-01-01."""
    epoch_days = F.unix_date(timestamp.cast("date")).cast("long")
    return epoch_days * DAY_MINUTES + F.hour(timestamp) * 60 + F.minute(timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 to a timezone-naive timestamp."""
    return timestamp_ntz_literal(_EPOCH) + micros * F.expr("INTERVAL '0.000001' SECOND")


def day_name(weekday: Column) -> Column:
    """Return the English name for a weekday number, where 0 is Monday."""
    return F.lit(list(DAY_NAMES))[weekday]


def day_type(date_col: Column | str) -> Column:
    """Return 'weekend' for Saturday and Sunday, otherwise 'weekday'."""
    return F.when(F.weekday(date_col) >= 5, "weekend").otherwise("weekday")

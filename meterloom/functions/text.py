"""Validators and parsers for raw supplier text. Each takes the name of a string column.

Validation is separate from parsing for times and numbers, so a query only parses the fields it uses.
Parsers never raise, but their results are only meaningful for input that passed validation.
"""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.clock import DAY_MINUTES, DAYPART_MINUTES, DAYPARTS


def _format_start_times(dayparts: Iterable[int]) -> list[str]:
    """Format each daypart's start time, both with and without a zero-padded hour."""
    start_times = [divmod(daypart * DAYPART_MINUTES, 60) for daypart in dayparts]
    return sorted(
        {
            f"{hour:0{width}d}:{minute:02d}"
            for hour, minute in start_times
            for width in (1, 2)
        }
    )


def _is_in_literals(sql_expr: str, values: Iterable[str]) -> Column:
    literals = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"{sql_expr} IN ({literals})") if literals else F.lit(False)


def to_reading_date(column: str) -> Column:
    """Parse a month/day/year date with optional zero padding. Return null if invalid or outside 1900-2099."""
    month_and_day = F.replace(F.substring_index(column, "/", 2), F.lit("/"), F.lit("-"))
    parsed_date = F.concat_ws(
        "-", F.substring_index(column, "/", -1), month_and_day
    ).try_cast("date")
    return F.when(F.col(column).rlike(r"^\d\d?/\d\d?/(?:19|20)\d\d\z"), parsed_date)


def may_match_dates(column: str, dates: Collection[date]) -> Column:
    """Build a prefilter on the month, day and year substrings of `dates`. It allows false positives but no misses.

    The number of predicates is bounded by the distinct date parts, however many dates there are. They apply to
    untrimmed text, so Parquet can evaluate them against a row group's dictionary and skip the group.
    """
    substring_sets = (
        {f"{day.day}/{day.year // 100}" for day in dates},
        {f"{day.month}/" for day in dates},
        {f"/{day.year}" for day in dates},
    )
    return reduce(
        and_,
        (
            reduce(or_, map(F.col(column).contains, sorted(substrings)), F.lit(False))
            for substrings in substring_sets
        ),
    )


def is_quarter_hour(column: str) -> Column:
    """Check for a quarter-hour time from 0:00 to 23:45. An IN lookup is much cheaper than a regex match."""
    return _is_in_literals(f"`{column}`", _format_start_times(range(DAYPARTS)))


def is_daypart_start(column: str, dayparts: Iterable[int]) -> Column:
    """Check whether the value is the start time of one of `dayparts`, ignoring surrounding spaces."""
    return _is_in_literals(f"trim(`{column}`)", _format_start_times(dayparts))


def is_end_time(column: str) -> Column:
    """Check for a time from 0:00 to 24:00. Nearly all values are quarter-hours, so the regex is rarely evaluated."""
    return is_quarter_hour(column) | F.col(column).rlike(
        r"^(?:(?:[01]?\d|2[0-3]):[0-5]\d|24:00)\z"
    )


def to_minute(column: str) -> Column:
    """Parse a time as minutes since midnight."""
    hhmm = F.replace(column, F.lit(":")).try_cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def to_end_minute(column: str) -> Column:
    """Parse an end time as minutes since midnight, mapping midnight itself to 1440."""
    return F.pmod(to_minute(column) - 1, F.lit(DAY_MINUTES)) + 1


def is_plain_number(column: str, decimals: int) -> Column:
    """Check for an optional minus, up to nine integer and `decimals` fractional digits, and no exponent or unit."""
    fraction_pattern = rf"\.\d{{1,{decimals}}}"
    return F.col(column).rlike(
        rf"^-?(?:\d{{1,9}}(?:{fraction_pattern})?|{fraction_pattern})\z"
    )


def is_whole_number(column: str, digits: int) -> Column:
    """Check for an unsigned integer with 1 to `digits` digits."""
    return F.col(column).rlike(rf"^\d{{1,{digits}}}\z")


def to_report_date(column: str) -> Column:
    """Parse a strict yyyy/MM/dd date. Return null if invalid or outside 1900-2099."""
    parsed_date = F.replace(column, F.lit("/"), F.lit("-")).try_cast("date")
    return F.when(F.col(column).rlike(r"^(?:19|20)\d\d/\d\d/\d\d\z"), parsed_date)


def format_report_date(date_col: Column) -> Column:
    """Format a date as yyyy/MM/dd."""
    return F.replace(date_col.cast("string"), F.lit("-"), F.lit("/"))

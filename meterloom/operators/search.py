"""Searches in the readings: one search over all meters, or a whole table of searches for single meters."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from enum import IntEnum
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import DAYPART_MINUTES, FIRST_DATE, LAST_DATE, daypart
from meterloom.functions.numbers import coalesce_zero
from meterloom.operators.customers import MeterSelection, filter_meters
from meterloom.operators.joins import date_range_join
from meterloom.operators.readings import METER_DAY, day_arrays

Extreme = Literal["lowest", "highest"]


class SearchType(IntEnum):
    """Search types. Values match the search_type column of a request."""

    ALL = 0
    DAY = 1
    DATE_RANGE = 2
    DAYPART = 3
    DAYPART_RANGE = 4
    LOWEST = 5
    HIGHEST = 6
    KWH_RANGE = 7


@dataclass(frozen=True)
class Search:
    """Inclusive (lower, upper) range filters for readings. Each range and each bound is optional.

    If `extreme` is set, only the lowest or highest matching reading per meter-day is returned.
    """

    dates: tuple[date | None, date | None] = (None, None)
    dayparts: tuple[int | None, int | None] = (None, None)
    kwh: tuple[Decimal | None, Decimal | None] = (None, None)
    extreme: Extreme | None = None

    def condition(self) -> Column:
        """Build a predicate that is true for readings within all ranges."""
        ranges = (
            (F.col("usage_date"), *self.dates),
            (daypart(), *self.dayparts),
            (F.col("kwh"), *self.kwh),
        )
        predicates = [
            column >= F.lit(lower) for column, lower, _ in ranges if lower is not None
        ]
        predicates += [
            column <= F.lit(upper) for column, _, upper in ranges if upper is not None
        ]
        return reduce(and_, predicates, F.lit(True))


def search_readings(
    readings: DataFrame, criteria: Search, meters: MeterSelection = None
) -> DataFrame:
    """Return the readings matching `criteria`. Only current values are searched, never superseded versions."""
    matches = filter_meters(readings, meters).filter(criteria.condition())
    if criteria.extreme:
        best_match = F.min(
            F.struct(*_extreme_sort_order(criteria.extreme), "kwh", "read_flag")
        )
        matches = _extreme_per_flag(matches, criteria.extreme)
        matches = (
            matches.groupBy(*METER_DAY)
            .agg(best_match.alias("best"))
            .select(*METER_DAY, "best.*")
        )
    return matches.select(*METER_DAY, "start_minute", "kwh", "read_flag")


def _extreme_per_flag(readings: DataFrame, extreme: Extreme) -> DataFrame:
    """Return the lowest or highest reading per meter-day and flag. A numeric key avoids a sort-based aggregation."""
    signed_kwh, start_minute = _extreme_sort_order(extreme)
    # Readings have six decimal places, so the scaled start minute only breaks ties.
    sort_key = signed_kwh + start_minute * F.lit(Decimal("1e-10"))
    agg_exprs = (
        F.min_by(name, sort_key).alias(name) for name in ("start_minute", "kwh")
    )
    return readings.groupBy(*METER_DAY, "read_flag").agg(*agg_exprs)


def _extreme_sort_order(extreme: Extreme) -> list[Column]:
    """Return sort keys that put the lowest or highest reading first, breaking ties by earliest start."""
    signed_kwh = {"lowest": F.col("kwh"), "highest": -F.col("kwh")}[extreme]
    return [signed_kwh.alias("preference"), F.col("start_minute")]


def search_counts(readings: DataFrame, searches: Mapping[int, Search]) -> DataFrame:
    """Count the scanned and matched readings for each search type in a single pass."""
    daily_counts = readings.groupBy(*METER_DAY).agg(
        F.count("*").alias("scanned"),
        *(
            F.count_if(criteria.condition()).alias(f"found_{type_id:d}")
            for type_id, criteria in searches.items()
        ),
    )

    def count_matches(type_id: int, criteria: Search) -> Column:
        daily_matches = F.col(f"found_{type_id:d}")
        count = (
            F.count_if(daily_matches > 0)
            if criteria.extreme
            else coalesce_zero(F.sum(daily_matches))
        )
        return F.struct(
            F.lit(int(type_id)).alias("search_type"), count.alias("matched_count")
        )

    counts = daily_counts.agg(
        coalesce_zero(F.sum("scanned")).alias("scanned_count"),
        F.array(
            *(
                count_matches(type_id, criteria)
                for type_id, criteria in searches.items()
            )
        ).alias("matches"),
    )
    return counts.select("scanned_count", F.inline("matches")).select(
        "search_type", "scanned_count", "matched_count"
    )


def _is_search_type(*search_types: SearchType) -> Column:
    return F.col("search_type").isin(*map(int, search_types))


def requested_spans(requests: DataFrame) -> DataFrame:
    """Return the valid search requests, with first_date and last_date set to the date range each one covers."""
    last_date = F.when(
        _is_search_type(SearchType.DATE_RANGE, SearchType.KWH_RANGE), F.col("last_date")
    )
    return (
        requests.filter(_is_search_type(*set(SearchType) - {SearchType.ALL}))
        .withColumn("last_date", last_date.otherwise(F.col("first_date")))
        .filter(F.col("first_date") <= F.col("last_date"))
        .withColumn("first_date", F.greatest("first_date", F.lit(FIRST_DATE)))
        .withColumn("last_date", F.least("last_date", F.lit(LAST_DATE)))
    )


def run_search_requests(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per search request and matching reading. Invalid requests produce no rows.

    Requests are joined to meter-day arrays, which have 96x fewer rows than the readings, then exploded and filtered.
    """
    curve = F.col("curve")
    daypart_col = F.col("daypart")
    daily_curves = day_arrays(readings, curve=F.col("kwh")).withColumns(
        {
            "lowest_daypart": F.array_position(curve, F.array_min(curve)) - 1,
            "highest_daypart": F.array_position(curve, F.array_max(curve)) - 1,
        }
    )
    in_daypart_range = daypart_col.between(
        F.col("first_daypart"), F.col("last_daypart")
    )
    in_kwh_range = F.col("kwh").between(F.col("kwh_low"), F.col("kwh_high"))
    is_match = (
        F.when(
            _is_search_type(SearchType.DAYPART), daypart_col == F.col("first_daypart")
        )
        .when(_is_search_type(SearchType.DAYPART_RANGE), in_daypart_range)
        .when(
            _is_search_type(SearchType.LOWEST), daypart_col == F.col("lowest_daypart")
        )
        .when(
            _is_search_type(SearchType.HIGHEST), daypart_col == F.col("highest_daypart")
        )
        .when(_is_search_type(SearchType.KWH_RANGE), in_daypart_range & in_kwh_range)
        .otherwise(True)
    )
    return (
        date_range_join(requested_spans(requests), daily_curves, "usage_date")
        .select("*", F.posexplode(curve).alias("daypart", "kwh"))
        .filter(F.col("kwh").isNotNull() & is_match)
        .select(
            "request_id",
            *METER_DAY,
            (daypart_col * DAYPART_MINUTES).alias("start_minute"),
            "kwh",
        )
    )

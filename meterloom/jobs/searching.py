"""Run per-meter queries against the stored tables, scanning as little data as possible."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import date_array, is_in_dates
from meterloom.operators import lookback, search
from meterloom.operators.customers import MeterSelection, filter_meters
from meterloom.operators.readings import daily_totals
from meterloom.sources.tables import KeyedTable, Store
from meterloom.workspace import written


def search_readings(
    store: Store, criteria: search.Search, meters: MeterSelection = None
) -> DataFrame:
    """Return stored readings that match `criteria`, optionally restricted to `meters`."""
    return search.search_readings(_read_for_meters(store.readings, meters), criteria)


def answer_searches(requests: DataFrame, store: Store) -> DataFrame:
    """Return the matching readings for each search request."""
    return search.run_search_requests(
        read_readings_in_spans(search.requested_spans(requests), store), requests
    )


def answer_lookbacks(requests: DataFrame, store: Store) -> DataFrame:
    """Return the usage at each step of each lookback request."""
    readings = read_readings_in_spans(lookback.requested_spans(requests), store)
    return lookback.answer_lookbacks(daily_totals(readings), requests)


def fetch_summary(
    store: Store, start_date: date, end_date: date, meters: MeterSelection = None
) -> DataFrame:
    """Return all six summary columns for the selected meters from `start_date` to `end_date`, inclusive."""
    return _read_for_meters(store.daily_summary, meters).filter(
        F.col("period_date").between(start_date, end_date)
    )


def read_readings_in_spans(spans: DataFrame, store: Store) -> DataFrame:
    """Return only the stored readings dated within one of their meter's `spans` (first_date to last_date, inclusive).

    Only the required buckets of the requested dates are scanned. Spans are shuffled to match the table's bucketing and
    collected into one date list per meter, so readings need no shuffle for the join or for grouping by meter-day.
    Nothing is broadcast, so this scales to any number of spans.
    """
    table = store.readings
    requested_days = written(
        _expand_spans_to_stored_days(spans, table.dates()), "requested-days"
    )
    date_col = F.col("usage_date")
    meter_col = F.col("meter_id")
    num_buckets = table.bucket_count()
    partitioned_df = (
        requested_days.repartition(num_buckets, meter_col)
        if num_buckets > 1
        else requested_days
    )
    dates_by_meter = (
        partitioned_df.groupBy(meter_col)
        .agg(F.collect_list(date_col))
        .toDF("wanted_meter", "wanted_dates")
        .hint("shuffle_hash")
    )
    # Min/max bounds on date and meter enable catalog partition pruning and row group skipping.
    date_bounds, meter_bounds = requested_days.agg(
        F.array(F.min(date_col), F.max(date_col)),
        F.array(F.min(meter_col), F.max(meter_col)),
    ).first()
    pruned_df = table.read_for_join(requested_days).filter(
        date_col.between(*date_bounds) & meter_col.between(*meter_bounds)
    )
    return pruned_df.join(
        dates_by_meter,
        (meter_col == F.col("wanted_meter"))
        & F.array_contains("wanted_dates", date_col),
        "left_semi",
    )


def _expand_spans_to_stored_days(
    spans: DataFrame, stored_dates: list[date]
) -> DataFrame:
    """Explode spans into distinct (meter_id, usage_date) pairs, restricted to `stored_dates`."""
    start_date = F.col("first_date")
    end_date = F.col("last_date")
    dates_in_span = F.filter(
        date_array(stored_dates), lambda day: day.between(start_date, end_date)
    )
    usage_date = F.explode(
        F.when(start_date == end_date, F.array(start_date)).otherwise(dates_in_span)
    ).alias("usage_date")
    return (
        spans.select("meter_id", usage_date)
        .filter(is_in_dates("usage_date", stored_dates))
        .dropna()
        .distinct()
    )


def _read_for_meters(table: KeyedTable, meters: MeterSelection) -> DataFrame:
    if meters is None or isinstance(meters, DataFrame):
        return filter_meters(table.read(), meters)
    return table.read_meters(meters)

"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterloom.plans import baselines, consumption, models, quality
from tests.support import make_raw_record, collect_sorted_rows, write_tables

THURSDAY = date(2012, 3, 1)
SATURDAY = date(2012, 3, 3)
WEEKS_BEFORE = [THURSDAY - timedelta(weeks=weeks) for weeks in range(1, 5)]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that takes (meter, date, daypart, kWh, ...) readings in load order, plus other tables."""

    def run_query(query, readings, **tables) -> list[tuple]:
        records = [
            make_raw_record(load_seq, *reading)
            for load_seq, reading in enumerate(readings)
        ]
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, meter_readings=records, **tables))
        )

    return run_query


def make_complete_day(day: date, kwh: int) -> list[tuple]:
    return [("m", day, daypart, 0 if daypart else kwh) for daypart in range(96)]


def test_billing_nets_meters_within_account_only_for_demand(answer):
    readings = [
        ("house", THURSDAY, 67, 1),
        ("house", THURSDAY, 68, 5),
        ("panels", THURSDAY, 68, -3),
        ("house", SATURDAY, 70, 4),
        ("house", date(2012, 2, 29), 79, 2),
        ("unlisted", THURSDAY, 68, 99),
    ]
    assert answer(
        consumption.billing_quantities,
        readings,
        customer_meters=[("house", 7), ("panels", 7)],
    ) == [
        (7, date(2012, 2, 1), 2, 0, 0, 8),
        (7, date(2012, 3, 1), 5, 5, 3, 16),
    ]


def test_rebound_is_measured_from_pre_event_level(answer):
    baseline_readings = [
        ("m", day, daypart, 2) for day in WEEKS_BEFORE for daypart in range(32, 50)
    ]
    event_readings = [
        ("m", THURSDAY, daypart, kwh)
        for daypart, kwh in enumerate([3] * 8 + [1, 1] + [3.5] * 8, 32)
    ]
    result = answer(
        baselines.curtailment_rebound,
        baseline_readings + event_readings,
        curtailment_events=[(1, THURSDAY, 40, 41)],
    )
    assert result == [(1, "m", 2, 4, 2, 4, 4)]


def test_estimate_accuracy_uses_only_last_estimate_before_actual_reading(answer):
    versions = [
        (0, 9, "E"),
        (0, 5, "E"),
        (0, 2, "A"),
        (1, 1, "E"),
        (1, 2, "A"),
        (2, 4, "A"),
        (2, 7, "E"),
        (3, 1, "A"),
    ]
    assert answer(
        quality.estimate_accuracy, [("m", THURSDAY, *version) for version in versions]
    ) == [("m", 3, 2, 1, 2)]


def test_short_gaps_are_interpolated_and_long_gaps_imputed_from_prior_weeks(answer):
    readings = [
        ("m", date(2012, 2, 29), 94, 1),
        ("m", THURSDAY, 1, 4),
        ("m", THURSDAY, 11, 0),
    ]
    readings += [("m", WEEKS_BEFORE[1], 5, 6), ("m", WEEKS_BEFORE[3], 5, 9)]
    assert answer(quality.fill_missing_intervals, readings) == [
        ("m", date(2012, 2, 29), 95, 2, "linear"),
        ("m", THURSDAY, 0, 3, "linear"),
        ("m", THURSDAY, 5, 7.5, "weekday"),
    ]


def test_weather_baseline_uses_four_days_with_closest_temperature(answer):
    temp_by_day = {
        THURSDAY - timedelta(days_ago): temp
        for days_ago, temp in enumerate([50, 53, 70, 49, 50, 52, 47])
    }
    readings = [
        row
        for days_ago, day in enumerate(temp_by_day)
        for row in make_complete_day(day, 10 * days_ago + 1)
    ]
    weather = [
        ("m", 1, f"{day:%Y/%m/%d}", Decimal(temp)) for day, temp in temp_by_day.items()
    ]
    tables = {"customer_weather": weather, "curtailment_events": [(1, THURSDAY, 0, 3)]}
    assert answer(baselines.weather_matched_baseline, readings, **tables) == [
        (THURSDAY, "m", 50, 33.5, 3, 1)
    ]


def test_delivery_lag_is_measured_from_interval_end_to_first_arrival(answer):
    arrivals = [(0, 1, 0, 10), (1, 1, 1, 0), (1, 9, 0, 0), (2, 3, 0, 45), (3, 3, 1, 1)]
    readings = [
        ("m", THURSDAY, daypart, 1, "A", datetime(2012, 3, *time_parts))
        for daypart, *time_parts in arrivals
    ]
    assert answer(quality.delivery_lag, readings) == [(THURSDAY, 4, 30, 2881, 2881, 1)]


def test_peak_hour_is_assigned_to_its_start_month(answer):
    readings = [
        ("m", date(2012, 2, 29), daypart, kwh)
        for daypart, kwh in [(90, 6), (93, 1), (94, 2), (95, 3)]
    ]
    readings += [("m", THURSDAY, 0, 4), ("m", THURSDAY, 1, 7)]
    assert answer(consumption.peak_hour_demand, readings) == [
        ("m", date(2012, 2, 1), datetime(2012, 2, 29, 23, 30), 16, 12, 0.75)
    ]


def test_smoothing_updates_level_and_weekday_offset(answer):
    readings = (
        make_complete_day(THURSDAY, 10)
        + make_complete_day(SATURDAY, 20)
        + make_complete_day(SATURDAY + timedelta(7), 4)
    )
    result = [row[2:] for row in answer(models.smoothed_daily_usage, readings)]
    assert result == [(10, 10, 10), (20, 10, 13), (4, 14, 10)]


def test_dispatch_selects_meters_by_largest_past_reduction_until_target_is_met(answer):
    event_kwh = {"a": 8, "b": 8, "c": "9.999875", "d": 11}
    readings = [(meter, day, 40, 10) for meter in event_kwh for day in WEEKS_BEFORE]
    readings += [
        *((meter, THURSDAY, 40, kwh) for meter, kwh in event_kwh.items()),
        ("unlisted", SATURDAY, 0, 100),
    ]
    tables = {
        "customer_meters": [(meter, 1) for meter in event_kwh],
        "curtailment_events": [(1, THURSDAY, 40, 40)],
    }
    assert answer(baselines.curtailment_dispatch, readings, **tables) == [
        ("a", 1, 1, 8, 1, 8, 12, True),
        ("b", 1, 1, 8, 2, 16, 12, True),
        ("c", 1, 1, 0, 3, 16, 12, False),
        ("d", 1, 1, -4, 4, 12, 12, False),
    ]

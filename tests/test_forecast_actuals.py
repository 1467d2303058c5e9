"""Tests for joining actual readings to an interval forecast. Meters are synthetic."""

import re
from datetime import date
from decimal import Decimal

from meterloom.models.forecasts import with_interval_actuals
from tests.support import make_df, get_query_plan, make_readings_df, collect_sorted_rows


def test_joins_actuals_without_shuffling_or_sorting_forecast_intervals(
    spark, many_tasks
):
    first_day = date(2012, 3, 1)
    second_day = date(2012, 3, 2)
    keys = [
        (meter, day, daypart)
        for meter in "mn"
        for day in (first_day, second_day)
        for daypart in (0, 1, 95)
    ]
    forecast = make_df(
        spark, "meter_id string, forecast_date date, daypart int", keys
    ).repartition("meter_id")
    readings = make_readings_df(
        spark,
        {("m", first_day): [0.000001, *[None] * 94, -2], ("other", second_day): [5]},
    )
    joined = with_interval_actuals(forecast, readings)
    plan = get_query_plan(joined)
    assert not re.search(r"hashpartitioning\(.*daypart|SortMergeJoin", plan)
    expected_kwh = {("m", first_day, 0): Decimal("0.000001"), ("m", first_day, 95): -2}
    assert collect_sorted_rows(joined) == [
        (*key, expected_kwh.get(key)) for key in keys
    ]

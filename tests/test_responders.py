"""Test load impacts against a least squares dummy variable regression, using synthetic meters."""

from datetime import date

import numpy as np
import pytest

from meterloom.functions.clock import dates_between
from meterloom.models.responders import load_impacts
from tests.support import make_df, make_readings_df, collect_sorted_rows

WEEKDAYS = [
    day
    for day in dates_between(date(2012, 1, 2), date(2012, 1, 20))
    if day.weekday() < 5
]
SATURDAY = date(2012, 1, 7)

# Two events overlap, one lasts all day, one falls on a weekend and one has a null end daypart.
EVENTS = [
    (1, WEEKDAYS[0], 68, 75),
    (2, WEEKDAYS[0], 72, 79),
    (3, WEEKDAYS[1], 28, 35),
    (4, WEEKDAYS[2], 68, 71),
    (5, WEEKDAYS[3], 0, 95),
    (6, SATURDAY, 10, 20),
    (7, WEEKDAYS[4], 10, None),
]


def reference_impact(kwh: np.ndarray, curtailed: np.ndarray) -> float:
    num_days = len(kwh)
    daypart_dummies = np.tile(np.eye(96), (len(kwh), 1))
    design = np.column_stack(
        [
            -curtailed.ravel(),
            np.eye(num_days).repeat(96, axis=0),
            daypart_dummies[:, 1:],
        ]
    )
    return np.linalg.solve(design.T @ design, design.T @ (4 * kwh.ravel()))[0]


def test_impacts_and_standard_errors_match_jackknife_reference(spark):
    curtailed = np.zeros((15, 96))
    rng = np.random.default_rng(0)
    for _, day, start, end in EVENTS[:5]:
        curtailed[WEEKDAYS.index(day), start : end + 1] = 1
    baseline = (rng.random((15, 1)) + rng.random(96)).round(3)
    noisy = (baseline + rng.normal(0, 0.05, baseline.shape)).round(3)
    kwh_by_meter = {
        "cuts": noisy - 0.25 * curtailed,
        "flat": np.ones_like(baseline),
        "ignores": noisy,
    }
    curves = {
        (meter, day): curve
        for meter, kwh in kwh_by_meter.items()
        for day, curve in zip(WEEKDAYS, kwh)
    }
    curves |= {("cuts", SATURDAY): [9] * 96, ("cuts", date(2012, 1, 23)): [9] * 95}
    curves |= {("few events", day): baseline[0] for day in WEEKDAYS[1:]}
    curves |= {("few plain days", day): baseline[0] for day in WEEKDAYS[:13]}

    def build_expected_row(meter: str) -> tuple:
        kwh = kwh_by_meter[meter]
        refits = [
            reference_impact(np.delete(kwh, day, 0), np.delete(curtailed, day, 0))
            for day in range(15)
        ]
        estimates = reference_impact(kwh, curtailed), np.std(refits) * np.sqrt(14)
        return (
            meter,
            15,
            3,
            *(pytest.approx(estimate, abs=1e-9) for estimate in estimates),
            meter == "cuts",
        )

    impacts_df = load_impacts(
        make_readings_df(spark, curves), make_df(spark, "curtailment_events", EVENTS)
    )
    assert collect_sorted_rows(impacts_df) == list(
        map(build_expected_row, kwh_by_meter)
    )

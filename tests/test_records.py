"""Test validation and parsing of raw records. All input lines, including malformed ones, are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom.functions.clock import interval_number, interval_start
from meterloom.functions.numbers import round_amount, format_decimal
from meterloom.operators.readings import (
    READING_KEY,
    current_readings,
    current_usage,
    file_readings,
)
from meterloom.operators.records import (
    INTERVAL_RECORD,
    accepted,
    rejected,
    valid_records,
)
from tests.support import make_df, make_lines_df, make_raw_record, collect_sorted_rows

REJECT_REASONS = {
    "": "missing_field",
    "m,1/1/2012": "missing_field",
    "m,1/1/2012, 00:15,,0.5,A,A": "missing_field",
    "m;1/1/2012;0:15;0:30;0.5;A": "missing_field",
    "Meter,Day,From,To,Energy,Flag": "bad_date",
    "m,2/30/2012,0:15,0:30,0.5,A": "bad_date",
    "m,2/29/1900,0:15,0:30,0.5,A": "bad_date",
    "m,1/1/2100,9:99,0:30,abc,A": "bad_date",
    "m,1/1/2012,0:20,0:30,0.5,A": "bad_time",
    "m,1/1/2012,24:00,0:15,0.5,A": "bad_time",
    "m,1/1/2012,0:15,24:01,abc,A": "bad_time",
    "m,1/1/2012,0:15,0:30,NaN,A": "bad_kwh",
    "m,1/1/2012,0:15,0:30,1e3,A": "bad_kwh",
    "m,1/1/2012,0:15,0:30,0.5\t,A": "bad_kwh",
    "m,2/29/2000,0:15,7:07,-.5,?,extra": None,
}


def checked(spark, **files):
    return INTERVAL_RECORD.checked_lines(make_lines_df(spark, **files))


def test_invalid_lines_are_rejected_with_first_failed_check(spark):
    lines_df = checked(spark, delivery=list(REJECT_REASONS))
    reasons = dict(collect_sorted_rows(rejected(lines_df), "line", "reason"))
    assert reasons == {
        line: reason for line, reason in REJECT_REASONS.items() if reason
    }
    assert collect_sorted_rows(accepted(lines_df).drop("file_name", "line_no")) == [
        ("m", date(2000, 2, 29), 15, 427, Decimal("-0.5"), "?")
    ]


def test_keeps_latest_valid_line_regardless_of_format_or_flag(spark):
    lines_df = checked(
        spark,
        b=["m,02/09/2012,09:00,09:15,2,E", "m,2/9/2012,9:00,9:15,oops,A"],
        a=["x", "x", " m ,2/9/2012, 9:00, 9:15,1,A"],
    )
    assert collect_sorted_rows(
        file_readings(lines_df), "meter_id", "kwh", "read_flag"
    ) == [("m", 2, "E")]


def test_midnight_end_time_parses_as_end_of_day(spark):
    lines_df = checked(
        spark, a=[f"m,1/1/2012,23:45,{end},1,A" for end in ("0:00", "00:00", "24:00")]
    )
    assert collect_sorted_rows(accepted(lines_df), "end_minute") == [(1440,)] * 3


def test_preserves_timestamps_in_dst_gap(spark):
    records_df = accepted(checked(spark, a=["m,3/11/2012,2:15,2:30,1,A"]))
    assert records_df.select(interval_start(interval_number())).first()[0] == datetime(
        2012, 3, 11, 2, 15
    )


def test_date_filter_matches_all_formats_without_false_positives(spark):
    date_strings = [
        "1/2/2012",
        " 01/02/2012 ",
        "1/02/2012",
        "01/2/2012",
        "11/2/2012",
        "1/12/2012",
        "1/2/20121",
    ]
    rows = [
        (n, datetime(2012, 1, 3), "m", day, "0:00", "0:15", "1", "A")
        for n, day in enumerate(date_strings)
    ]
    filtered_df = valid_records(
        make_df(spark, "meter_readings", rows), [date(2012, 1, 2)]
    )
    assert collect_sorted_rows(filtered_df, "load_seq") == [(0,), (1,), (2,), (3,)]


def test_daypart_filter_matches_all_formats(spark):
    start_times = ["9:15", " 09:15 ", "19:15", "9:30"]
    rows = [
        (n, datetime(2012, 1, 3), "m", "1/2/2012", start, "0:15", "1", "A")
        for n, start in enumerate(start_times)
    ]
    raw_df = make_df(spark, "meter_readings", rows)
    assert collect_sorted_rows(valid_records(raw_df, dayparts=[37]), "load_seq") == [
        (0,),
        (1,),
    ]
    assert valid_records(raw_df, dayparts=[]).isEmpty()


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.integers(-(10**9), 10**9).map(lambda n: Decimal(n) / 4000),
        min_size=50,
        max_size=200,
    )
)
def test_amounts_round_half_even_and_format_without_trailing_zeros(spark, amounts):
    result = make_df(spark, "kwh decimal(18,6)", zip(amounts)).select(
        "kwh", format_decimal(round_amount(F.col("kwh")))
    )
    for kwh, formatted in result.collect():
        assert (
            formatted
            == f"{kwh.quantize(Decimal('0.001'), ROUND_HALF_EVEN).normalize() + 0:f}"
        )


VERSIONS = st.tuples(
    st.sampled_from("ab"),
    st.sampled_from([date(1969, 12, 31), date(2012, 2, 29)]),
    st.sampled_from([0, 1, 7, 8, 95]),
    st.integers(-3, 3),
    st.sampled_from("AE"),
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(VERSIONS, min_size=30, max_size=80), st.randoms())
def test_current_readings_and_usage_ignore_row_order_and_duplicates(
    spark, versions, rng
):
    rows = [
        make_raw_record(load_seq, *version) for load_seq, version in enumerate(versions)
    ] * 2
    rng.shuffle(rows)
    latest_by_key = {
        (meter, day, daypart * 15): (kwh, flag)
        for meter, day, daypart, kwh, flag in versions
    }
    expected = sorted(key + values for key, values in latest_by_key.items())
    records_df = valid_records(make_df(spark, "meter_readings", rows))
    for deduplicate in (current_readings, current_usage):
        assert (
            collect_sorted_rows(
                deduplicate(records_df), *READING_KEY, "kwh", "read_flag"
            )
            == expected
        )

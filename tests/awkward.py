"""Small synthetic input tables covering ties, boundary values and malformed records."""

import itertools
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from meterloom.functions.clock import dates_between
from tests.support import to_decimal, make_raw_record, write_tables

DAYS = dates_between(date(2011, 12, 29), date(2012, 3, 12))
METERS = [
    "heated",
    "007",
    "7",
    "solar",
    "stuck",
    "Z\u00e4hler",
    "\U0001f50c",
    "\uffee",
    "unlisted",
]

# Deliberately malformed or unusual values for each of the six fields of an interval record.
EDGE_CASE_FIELDS = [
    [None, "", "  ", " 007 ", "\t7", "x" * 300, "\ufeff7"],
    [
        None,
        "",
        "2/30/2012",
        "2/29/2011",
        "2/29/2000",
        "2/29/1900",
        "0/1/2012",
        "13/1/2012",
        "1/0/2012",
        "1/1/1899",
    ]
    + [
        "1/1/1900",
        "12/31/2099",
        "1/1/2100",
        "01/12/2012 ",
        "11/12/2012",
        "1/12/12",
        "1/12/2012\t",
        "\u0661/12/2012",
    ]
    + [
        "12/31/1969",
        "2012-01-12",
        "1/12/2012 0:00",
        "001/12/2012",
        "+1/12/2012",
        "1/ 2/2012",
        "02/02/2012",
    ],
    [
        None,
        "",
        "24:00",
        "17:20",
        "9:00",
        "09:00",
        "009:00",
        "9:0",
        "17:15:00",
        "-1:00",
        "17.15",
        "\uff117:15",
    ],
    [
        None,
        "",
        "24:00",
        "24:01",
        "0:00",
        "7:07",
        "23:59",
        "23:60",
        "25:00",
        "1715",
        "99999999999:00",
    ],
    [
        None,
        "",
        "NaN",
        "1e3",
        "1.",
        ".",
        "-",
        "-.5",
        "+1",
        "-0",
        "0.1234567",
        "999999999.999999",
        "1234567890",
    ]
    + ["-999999999.999999", "0 .5", "\u0663", "000000001.500000"],
    [None, "", " ", "a", " E ", "\u0410", "check meter", "O"],
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    temperatures = {day: rng.choice(range(60, 160)) / 2 for day in DAYS}
    records = _make_raw_records(rng, temperatures)
    return write_tables(
        folder,
        meter_readings=records,
        interval_lines=_make_interval_lines(rng, records),
        customer_meters=_make_customers(),
        customer_weather=_make_weather(rng, temperatures),
        daily_summary=_make_summary_rows(rng),
        summary_lines=_make_summary_lines(rng),
        search_requests=_make_searches(rng),
        lookback_requests=_make_lookbacks(rng),
        curtailment_events=_make_events(),
    )


def _kwh(rng: random.Random, meter: str, daypart: int, temperature: float) -> str:
    if meter == "stuck":
        return rng.choice(["0.25", ".250"])
    if meter == "solar":
        return f"{rng.choice([0.05, 0.1]) - (0.4 if 36 < daypart < 64 else 0):.3f}"
    heating = (
        max(0, 62 - temperature) / 50 * METERS.index(meter) % 3
        + max(0, 62 - temperature) / 40
    )
    return f"{rng.randrange(200, 210) * 0.0005 * (1 + daypart // 32) + heating:.4f}"


def _make_raw_records(rng: random.Random, temperatures: dict) -> list[tuple]:
    record_ids = itertools.count(-50, 3)
    records = []
    for meter, day in itertools.product(METERS, DAYS):
        gap = range(0)
        if meter != "heated" and rng.random() < 0.2:
            start = rng.choice([0, 0, 40, 88, 95])
            gap = range(start, start + rng.choice([1, 8, 9, 30, 96]))
        for daypart in range(96):
            if daypart not in gap:
                kwh = _kwh(rng, meter, daypart, temperatures[day])
                flag = rng.choice("AAAAAAAAEx")
                records.append(
                    make_raw_record(next(record_ids), meter, day, daypart, kwh, flag)
                )
    # Add multiple versions of a few readings, received around the report cutoff and in the hour skipped by DST.
    timestamps = [
        datetime(2012, 3, 1, 12),
        datetime(2012, 3, 1, 11, 59, 59, 999999),
        datetime(2012, 3, 11, 2, 30),
    ]
    for _ in range(900):
        key = rng.choice(["007", "7"]), rng.choice(DAYS[13:17]), rng.choice([0, 69, 95])
        received_at = rng.choice(
            [
                *timestamps,
                datetime(2012, 1, 11, 0, 0, 30),
                datetime(1969, 12, 31, 23, 59),
            ]
        )
        value = rng.choice(["0.5", ".50", "2", "2.000001"]), rng.choice("AAEe")
        records.append(make_raw_record(next(record_ids), *key, *value, received_at))
    for field_index, raw_values in enumerate(EDGE_CASE_FIELDS):
        for daypart, raw_value in enumerate([*raw_values, "1\n"], 60):
            record = list(
                make_raw_record(
                    next(record_ids), "damaged", DAYS[14 + field_index], daypart, "0.7"
                )
            )
            record[2 + field_index] = raw_value
            records.append(tuple(record))
    records += rng.sample(records, 500)
    rng.shuffle(records)
    return records


def _add_line_numbers(rng: random.Random, lines: list[str]) -> list[tuple]:
    file_names = ["a.csv", "a.csv.1", "B" * 250, "_b c+d%20.csv", "\u00e9.csv"]
    rng.shuffle(lines)
    return [
        (file_names[i % len(file_names)], i // len(file_names) + 1, line)
        for i, line in enumerate(lines)
    ]


def _make_interval_lines(rng: random.Random, records: list[tuple]) -> list[tuple]:
    lines = [
        "",
        " ",
        ",,,,,",
        "Meter,Day,From,To,Energy,Flag",
        "7;1/12/2012;0:00;0:15;1;A",
        '"7","1/12/2012"',
    ]
    for record in rng.sample(records, 300):
        fields = [field or "" for field in record[2:6]]
        lines += [
            ",".join([*fields, str(kwh), rng.choice("AE")])
            for kwh in range(rng.randint(1, 3))
        ]
    for field_index, raw_values in enumerate(EDGE_CASE_FIELDS):
        for raw_value in raw_values:
            fields = ["new", "2/3/2012", " 17:15", " 17:30", "0.0005", "A", "extra", ""]
            fields[field_index] = raw_value or ""
            lines.append(",".join(fields[: rng.randint(6, 8)]))
    return _add_line_numbers(rng, [line for line in lines if "\n" not in line])


def _make_customers() -> list[tuple]:
    base_rows = [(meter, 10 + i % 3) for i, meter in enumerate(METERS[:-1])]
    chain = [
        (f"link{i}", 100 + (i + offset) * 7 % 41)
        for i in range(40)
        for offset in (0, 1)
    ]
    edge_cases = [
        (None, 50),
        ("unlisted", None),
        (None, None),
        ("7", 99),
        (" 7", -1),
        ("", 2**62),
        ("damaged", 0),
    ]
    return base_rows + base_rows[:2] + chain + edge_cases


def _make_weather(rng: random.Random, temperatures: dict) -> list[tuple]:
    rows = []
    for meter, day in itertools.product([*METERS[:-2], "unlisted", None], DAYS):
        temperature = to_decimal(temperatures[day], 3)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            value = rng.choice(
                [temperature] * 12
                + [temperature + 1, None, Decimal(-999), Decimal("-0.1")]
            )
            rows.append(
                (
                    meter,
                    rng.choice([10, 10, 10, 11, 50, None]),
                    f"{day:%Y/%m/%d}",
                    value,
                )
            )
    dates = [
        None,
        "",
        "2012/1/12",
        "2012/02/30",
        "2012/01/12 ",
        "2012/01/12\n",
        "1900/01/01",
        "2100/01/01",
    ]
    return rows + [
        (meter, 10, text, Decimal(120)) for meter in ("7", "link1") for text in dates
    ]


def _make_summary_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            meter,
            day,
            rng.choice([None, 1, 10, 60]),
            rng.choice(
                [
                    None,
                    Decimal(0),
                    Decimal(16),
                    Decimal(16),
                    Decimal("-0.5"),
                    Decimal("30.24"),
                ]
            ),
            rng.choice([None, Decimal(-999), Decimal(100), Decimal("0.001")]),
            rng.choice([None, 10, 10, 11, -1]),
        )
        for meter, day in itertools.product([*METERS, " 7", "link1"], DAYS)
        if rng.random() < 0.95
    ]


def _make_summary_lines(rng: random.Random) -> list[tuple]:
    field_values = [
        ["7", " 007", "new", ""],
        [
            "2012/01/05",
            "2012/01/06 ",
            "2099/12/31",
            "1900/01/01",
            "2012/1/5",
            "2012/02/30",
        ],
        ["1", "000000007", "999999999", "0", "1234567890", "-1"],
        ["30.24", "-.5", "999999999.999", "0", "0.0001", "1e3"],
        ["-999", "-999.000", "9999.999", "00000061.5", "10000", "-10000"],
        ["10", "9" * 18, "007", "11,extra", "9" * 19, "1.0"],
    ]
    lines = [",".join(map(rng.choice, field_values)) for _ in range(400)]
    return _add_line_numbers(rng, [*lines, "", "7,2012/01/05,1,2,3"])


def _make_searches(rng: random.Random) -> list[tuple]:
    dates = [None, date.min, date.max, *DAYS[12:18], DAYS[60]]
    dayparts = [None, -5, 0, 0, 69, 69, 95, 2**31 - 1]
    limits = [None, Decimal(-1), Decimal("0.25"), Decimal(2)]
    field_values = [
        [None, 0, 8, *range(1, 8), 7, 7],
        [None, " 7", "7", *METERS[:5]],
        dates,
        dates,
    ]
    field_values += [dayparts, dayparts, limits, limits]
    return [(request_id, *map(rng.choice, field_values)) for request_id in range(600)]


def _make_lookbacks(rng: random.Random) -> list[tuple]:
    meters = [None, " 7", "7", "link1", "nobody", *METERS[:5]]
    dates = [
        None,
        date(2012, 3, 1),
        date(2012, 1, 2),
        date(2013, 1, 15),
        date(9999, 12, 31),
    ]
    field_values = [
        meters,
        dates,
        [None, 0, 1, 2, 4, 7, 90, 91, 2**31 - 1],
        [None, -1, 1, 1, 7, 366, 367, 2**31 - 1],
    ]
    return [(request_id, *map(rng.choice, field_values)) for request_id in range(300)]


def _make_events() -> list[tuple]:
    day = date(2012, 2, 9)
    valid = [
        (day, 68, 79),
        (day, 69, 69),
        (day + timedelta(7), 0, 95),
        (date(2012, 1, 5), 90, 95),
    ]
    valid += [(date(1, 3, 1), 0, 3), (date.max, 0, 3)]
    invalid = [
        (None, 1, 2),
        (DAYS[50], 5, 4),
        (DAYS[51], -1, 4),
        (DAYS[52], 5, 96),
        (DAYS[53], 5, None),
    ]
    return [(event_id, *event) for event_id, event in enumerate(valid + invalid)]

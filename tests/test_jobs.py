"""End-to-end job tests on a worked example with synthetic meters and accounts."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from meterloom import cli
from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.jobs import archiving, loading, reporting, searching, summarizing
from meterloom.operators.lookback import LookBack
from meterloom.operators.readings import rounded_daily_totals
from meterloom.operators.summary import apply_temperatures, forward_fill, report_lines
from meterloom.operators.weather import daily_temperatures
from meterloom.plans.inputs import Inputs
from meterloom.plans.sql import definition, with_shared_ctes
from meterloom.sources import reports
from meterloom.sources.tables import KeyedTable, open_hourly_archive
from tests.support import (
    assert_matches_sql,
    make_df,
    make_lines_df,
    make_raw_record,
    make_readings_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

AS_OF = date(2012, 3, 1)
HEADER = "DateKey, PeriodDate, Usage, AvgTemp, AccountID"
INTERVALS = [
    "Meter,Day,From,To,Energy,Flag",
    "m1,2/27/2012, 00:00, 00:15,0.250,A",
    "m1,2/27/2012, 00:15, 00:30,0.500,E",
    "m1,2/27/2012, 00:15, 00:30,0.750,A",
    "m1,2/29/2012, 17:15, 17:30,30.000,A",
    "m1,2/29/2012, 23:45, 00:00,0.240,a",
    "m1,3/1/2012, 00:00, 00:15,9.000,A",
    "m2,2/28/2012, 9:00, 9:15,1.0005,E",
    "m2,2/29/2012, 10:00, 10:15,1.0015,A",
]
CUSTOMERS = [("m1", 101), ("m2", 100), ("m2", 102), ("m3", 103)]
WEATHER = [
    ("m1", 101, "2012/02/27", Decimal(61)),
    ("m1", 101, "2012/02/29", Decimal(85)),
    ("m1", 101, "2012/03/01", Decimal(70)),
    ("m2", 102, "2012/02/28", Decimal("58.5")),
]
REPORTS = [
    "3, 2012/02/27, 1, 61, 101\n2, 2012/02/28, 0, -999, 101\n1, 2012/02/29, 30.24, 85, 101\n",
    "3, 2012/02/27, 0, -999, 102\n2, 2012/02/28, 1, 58.5, 102\n1, 2012/02/29, 1.002, -999, 102\n",
    "3, 2012/02/27, 0, -999, 103\n2, 2012/02/28, 0, -999, 103\n1, 2012/02/29, 0, -999, 103\n",
]


@pytest.fixture
def delivery(tmp_path) -> str:
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery" / "intervals.csv").write_text("\n".join(INTERVALS))
    return str(tmp_path / "delivery")


@pytest.fixture
def customers(spark):
    return make_df(spark, "customer_meters", CUSTOMERS)


@pytest.fixture
def weather(spark):
    return make_df(spark, "customer_weather", WEATHER)


def assert_exported(
    output_dir: Path, expected_blocks: list[str], header: str = HEADER
) -> None:
    """Assert that every CSV has the header and that together they contain exactly these contiguous blocks of lines."""
    headers, bodies = zip(
        *(path.read_text().split("\n", 1) for path in output_dir.rglob("*.csv"))
    )
    assert set(headers) == {header}
    assert all(any(block in body for body in bodies) for block in expected_blocks)
    assert len("".join(bodies)) == len("".join(expected_blocks))


def test_load_reports_line_counts_and_is_idempotent(store, delivery):
    load_stats = loading.load_interval_files(delivery, store)
    assert (load_stats.lines_read, load_stats.accepted, load_stats.rejected) == (
        9,
        8,
        1,
    )
    assert (
        load_stats.actual_count,
        load_stats.estimated_count,
        load_stats.other_count,
    ) == (5, 2, 1)
    stored_rows = collect_sorted_rows(store.readings.read())
    assert len(stored_rows) == 7
    assert loading.load_interval_files(delivery, store) == load_stats
    assert collect_sorted_rows(store.readings.read()) == stored_rows
    assert collect_sorted_rows(store.interval_rejects.read()) == [
        ("intervals.csv", 1, INTERVALS[0], "bad_date")
    ]


def test_pipeline_writes_report_and_rerun_overwrites_it(
    spark, store, customers, weather, tmp_path
):
    output_dir = tmp_path / "out"
    lines = make_lines_df(spark, delivery=INTERVALS)
    report_args = customers, weather, LookBack(AS_OF, count=3), store, str(output_dir)
    _, report = reporting.load_and_report(lines, *report_args)
    assert report.lines_saved == 9
    assert_exported(output_dir, REPORTS)
    summary = collect_sorted_rows(store.daily_summary.read())
    assert summary == collect_sorted_rows(report.rows)

    (output_dir / "notes.txt").write_text("not ours")
    assert (
        reporting.run_usage_report(
            store.readings.read(), *report_args, meters=["m2"]
        ).lines_saved
        == 3
    )
    assert_exported(output_dir, REPORTS[1:2])
    assert (output_dir / "notes.txt").exists()
    assert collect_sorted_rows(store.daily_summary.read()) == summary


def test_empty_lookback_exports_header_only(spark, store, customers, weather, tmp_path):
    sources = make_readings_df(spark, {}), customers, weather
    assert (
        reporting.run_usage_report(
            *sources, LookBack(AS_OF, 0), store, str(tmp_path)
        ).lines_saved
        == 0
    )
    assert_exported(tmp_path, [])


@pytest.mark.parametrize("count, increment", [(-1, 1), (1, 0)])
def test_lookback_rejects_invalid_count_or_increment(count, increment):
    with pytest.raises(ValueError):
        LookBack(AS_OF, count, increment)


def test_lookback_crosses_year_boundary():
    assert LookBack(date(2012, 1, 2), 3).days == [
        date(2012, 1, 1),
        date(2011, 12, 31),
        date(2011, 12, 30),
    ]


def test_summarize_rerun_updates_date_keys_and_resets_temperatures(
    spark, store, customers, weather
):
    readings = make_readings_df(spark, {("m1", date(2012, 2, 29)): [0.315] * 96})
    summarizing.summarize(readings, customers, LookBack(AS_OF, 3), store, meters=["m1"])
    changed_df = summarizing.merge_weather(
        weather, customers, LookBack(AS_OF, 3), store
    )
    assert collect_sorted_rows(changed_df, "avg_temp", "old_avg_temp") == [
        (61, None),
        (85, None),
    ]
    assert summarizing.merge_weather(
        weather, customers, LookBack(AS_OF, 3), store
    ).isEmpty()
    summarizing.summarize(
        readings, customers, LookBack(date(2012, 3, 4), 2, 2), store, meters=["m1"]
    )
    assert collect_sorted_rows(
        store.daily_summary.read(), "period_date", "date_key", "usage_kwh", "avg_temp"
    ) == [
        (date(2012, 2, 27), 3, 0, 61),
        (date(2012, 2, 28), 2, 0, None),
        (date(2012, 2, 29), 2, Decimal("30.24"), None),
        (date(2012, 3, 2), 1, 0, None),
    ]


def test_weather_between_lookback_steps_adds_forward_filled_rows(
    spark, customers, weather
):
    lookback = LookBack(AS_OF, count=2, increment=2)
    summary = summarizing.build_lookback_summary(
        make_readings_df(spark, {}), customers, lookback
    )
    temperatures = daily_temperatures(
        summarizing.filter_lookback_weather(weather, customers, lookback)
    )
    lines = report_lines(
        forward_fill(apply_temperatures(summary, temperatures, how="full"))
    )
    assert collect_sorted_rows(lines.where("meter_id = 'm1'"), "line_no", "line") == [
        (1, "2, 2012/02/26, 0, -999, 101"),
        (2, "2, 2012/02/27, 0, 61, 101"),
        (3, "1, 2012/02/28, 0, -999, 101"),
        (4, "1, 2012/02/29, 0, 85, 101"),
    ]


def test_weekday_baseline_overwrites_only_its_as_of_date(spark, store, customers):
    thursday_curves = {
        ("m1", date(2012, 2, day)): [kwh] for day, kwh in [(23, 10), (16, 20), (2, 30)]
    }
    for as_of, weeks in [(AS_OF, 1), (date(2012, 2, 23), 3), (AS_OF, 4)]:
        summarizing.store_weekday_baseline(
            make_readings_df(spark, thursday_curves), customers, as_of, weeks, store
        )
    baselines = store.weekday_averages.read().where("meter_id = 'm1'")
    assert collect_sorted_rows(
        baselines, "as_of_date", "day_name", "days_found", "average_kwh"
    ) == [
        (date(2012, 2, 23), "Thursday", 2, Decimal("16.667")),
        (AS_OF, "Thursday", 3, 15),
    ]


def test_incremental_refresh_matches_full_recomputation(spark, store):
    day = date(2012, 2, 1)
    curves = {("a", day): [1, 2], ("b", day): [3], ("a", AS_OF): [4]}
    history = make_readings_df(spark, curves)
    updates = make_readings_df(spark, {("a", day): [None, 5, 6], ("c", day): [7]})
    merged = make_readings_df(spark, curves | {("a", day): [1, 5, 6], ("c", day): [7]})
    summarizing.store_daily_usage(history, store)
    for expected_changes in ([("a", 9), ("c", 7)], [("a", 0), ("c", 0)]):
        refreshed = summarizing.refresh_daily_usage(history, updates, store)
        assert (
            collect_sorted_rows(refreshed, "meter_id", "change_kwh") == expected_changes
        )
        assert collect_sorted_rows(store.daily_usage.read()) == collect_sorted_rows(
            rounded_daily_totals(merged)
        )


def test_requests_against_stored_history_match_reference_sql(
    spark, store, awkward_tables
):
    inputs = Inputs(spark, awkward_tables)
    loading.load_history(inputs.table("meter_readings"), store)
    searches = searching.answer_searches(inputs.table("search_requests"), store)
    lookbacks = searching.answer_lookbacks(inputs.table("lookback_requests"), store)
    assert_matches_sql(
        cast_decimals_to_double(searches), definition("meter_search"), awkward_tables
    )
    assert_matches_sql(
        cast_decimals_to_double(lookbacks),
        definition("lookback_by_request"),
        awkward_tables,
    )


def test_account_split_across_tasks_exports_one_file_matching_manifest_size(
    spark, tmp_path, many_tasks, monkeypatch
):
    days = [date(2012, 2, 2), date(2012, 2, 1)]
    numbers = range(100, 400)
    rows = [
        (f"m{number}", day, None, Decimal(number), None, 1)
        for number in reversed(numbers)
        for day in days
    ]
    summary = make_df(
        spark, "daily_summary", [*rows, ("d", AS_OF, 7, None, Decimal("0.5"), 2)]
    ).repartition(7)
    large_csv = f"{HEADER}\n" + "".join(
        f", 2012/02/0{day}, {kwh}, -999, 1\n" for kwh in numbers for day in (1, 2)
    )
    small_csv = f"{HEADER}\n7, 2012/03/01, , 0.5, 2\n"
    for chunk_bytes in (200, 2**20):
        monkeypatch.setattr(reports, "_PIECE_BYTES", chunk_bytes)
        manifest = reports.write_account_csvs(summary, str(tmp_path))
        files = sorted(tmp_path.rglob("*.csv"))
        assert [(file.parent.name, file.read_text()) for file in files] == [
            ("report=1", large_csv),
            ("report=2", small_csv),
        ]
        sizes = [file.stat().st_size for file in files]
        assert collect_sorted_rows(
            manifest, "account_id", "line_count", "byte_count"
        ) == [(1, 600, sizes[0]), (2, 1, sizes[1])]


def test_exported_lines_match_reference_sql_in_order(
    spark, tables, tmp_path, many_tasks
):
    summary = Inputs(spark, tables).summary()
    span = LookBack(AS_OF).span
    lines = run_sql(
        with_shared_ctes("SELECT * FROM exported_lines"), tables
    ).to_pandas()
    lines = lines.sort_values(["meter_id", "period_date"]).assign(
        text=lines["line"] + "\n"
    )
    assert reporting.export_summary(
        summary, *span, f"{tmp_path}/all"
    ).lines_saved == len(lines)
    assert_exported(tmp_path / "all", list(lines.groupby("meter_id")["text"].sum()))
    reporting.export_account_files(summary, *span, f"{tmp_path}/each")
    assert sorted(
        (path.parent.name, path.read_text())
        for path in (tmp_path / "each").rglob("*.csv")
    ) == sorted(
        (f"report={account}", f"{HEADER}\n{account_lines.sum()}")
        for account, account_lines in lines.groupby("account_id")["text"]
    )


def test_cli_runs_individual_jobs(spark, store, delivery, tmp_path):
    request = (1, 6, "m1", date(2012, 2, 29), *[None] * 5)
    write_tables(
        tmp_path,
        customer_meters=CUSTOMERS,
        customer_weather=WEATHER,
        search_requests=[request],
    )
    source_config = {
        "format": "parquet",
        "options": {"path": f"{tmp_path}/customer_weather.parquet"},
    }
    (tmp_path / "weather.json").write_text(json.dumps(source_config))
    (tmp_path / "summary.txt").write_text(
        "m3,2012/02/26,4,2.50,-999,103\nm3,26 Feb,4,1,1,103\n"
    )
    lookback_args = f"--customers {tmp_path}/customer_meters.parquet --as-of {AS_OF}"
    for command in (
        f"load-intervals --input {delivery}",
        f"summarize {lookback_args} --count 3",
        f"merge-weather {lookback_args} --count 3 --weather {tmp_path}/weather.json",
        f"load-summaries --input {tmp_path}/summary.txt",
        f"export --dates 2012-01-01 {AS_OF} --output {tmp_path}/stored",
        f"report {lookback_args} --count 3 --weather {tmp_path}/weather.json --output {tmp_path}/fresh",
        f"search --dates 2012-02-27 2012-02-28 --kwh 0.5 2 --extreme lowest --output {tmp_path}/found",
        f"answer-searches --requests {tmp_path}/search_requests.parquet --output {tmp_path}/answers",
    ):
        cli.main([*command.split(), "--store", store.root])
    assert_exported(
        tmp_path / "stored",
        [*REPORTS[:2], "4, 2012/02/26, 2.5, -999, 103\n" + REPORTS[2]],
    )
    assert_exported(tmp_path / "fresh", REPORTS)
    assert collect_sorted_rows(store.summary_rejects.read(), "line_no", "reason") == [
        (2, "bad_date")
    ]
    search_results, request_results = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("found", "answers")
    )
    assert collect_sorted_rows(search_results, "meter_id", "start_minute") == [
        ("m1", 15),
        ("m2", 540),
    ]
    assert collect_sorted_rows(request_results, "request_id", "kwh") == [(1, 30)]


def test_cli_runs_full_pipeline_on_loaded_history(spark, store, delivery, tmp_path):
    history = [
        make_raw_record(1, "m1", date(2012, 2, 23), 0, 8),
        make_raw_record(2, "m1", date(2012, 2, 27), 0, 99),
    ]
    requests = [(1, "m1", AS_OF, 1, 7)]
    inputs = {"customer_meters": CUSTOMERS, "customer_weather": WEATHER}
    write_tables(tmp_path, meter_readings=history, lookback_requests=requests, **inputs)
    lookback_args = f"--customers {tmp_path}/customer_meters.parquet --as-of {AS_OF}"
    weather_args = f"--weather {tmp_path}/customer_weather.parquet"
    for command in (
        f"load-history --records {tmp_path}/meter_readings.parquet",
        f"load-and-report --input {delivery} {lookback_args} {weather_args} --count 3 --output {tmp_path}/all",
        f"export-accounts --dates 2012-01-01 {AS_OF} --output {tmp_path}/each",
        f"baseline {lookback_args} --weeks 2",
        f"answer-lookbacks --requests {tmp_path}/lookback_requests.parquet --output {tmp_path}/answers",
    ):
        cli.main([*command.split(), "--store", store.root])
    assert_exported(tmp_path / "all", REPORTS)
    assert_exported(tmp_path / "each", REPORTS)
    assert collect_sorted_rows(
        store.weekday_averages.read(), "meter_id", "average_kwh"
    ) == [("m1", 4), ("m2", 0), ("m3", 0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/answers"), "request_id", "usage_kwh"
    ) == [(1, 8)]


def test_cli_reports_between_steps_with_custom_layout_and_fetches_summary(
    spark, store, delivery, tmp_path
):
    write_tables(tmp_path, customer_meters=CUSTOMERS, customer_weather=WEATHER)
    source_args = f"--customers {tmp_path}/customer_meters.parquet --weather {tmp_path}/customer_weather.parquet"
    layout_args = "--labels Step Day kWh F Customer --date-format M/d/yyyy"
    report_command = f"report {source_args} --as-of 2012-03-02 --count 2 --increment 2 --between-steps --meters m1 {layout_args}"
    for command in (
        f"load-intervals --input {delivery}",
        *[f"{report_command} --output {tmp_path}/report"] * 2,
        f"fetch-summary --dates 2012-02-28 2012-03-05 --meters m1 --output {tmp_path}/fetched",
    ):
        cli.main([*command.split(), "--store", store.root])
    expected_lines = "2, 2/27/2012, 1, 61, 101\n1, 2/29/2012, 30.24, 85, 101\n1, 3/1/2012, 30.24, 70, 101\n"
    assert_exported(
        tmp_path / "report", [expected_lines], header="Step, Day, kWh, F, Customer"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/fetched")) == [
        ("m1", date(2012, 2, 29), 1, Decimal("30.24"), 85, 101),
        ("m1", AS_OF, None, None, 70, None),
    ]


def test_screening_quarantines_anomalous_days_and_loads_the_rest(
    spark, store, tmp_path
):
    store.readings.upsert(
        make_readings_df(
            spark, {("m", date(2012, 1, day)): [day] for day in range(1, 9)}
        )
    )
    kwh_by_day = {1: "16.1", 2: "9.1", 3: "9", 4: "2.25", 5: "2.24"}
    lines = [
        *(f"m,2/{day}/2012,0:00,0:15,{kwh},A" for day, kwh in kwh_by_day.items()),
        "m,1/1/2012,1:00,1:15,99,A",
        "?",
    ]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    cli.main(
        f"screen-intervals --input {tmp_path}/new.csv --output {tmp_path}/verdicts --store {store.root}".split()
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/verdicts"))
    ] == [
        (None, "unchecked", 100),
        (4.5, "spike", None),
        (4.5, "high", None),
        (4.5, "passed", 9),
        (4.5, "passed", 2.25),
        (4.5, "low", None),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "verdict") == [
        ("high",),
        ("low",),
        ("spike",),
    ]
    assert collect_sorted_rows(store.interval_rejects.read(), "line_no") == [(7,)]


def test_archiving_recovers_from_interruption_and_merges_late_readings(
    spark, store, tmp_path, monkeypatch
):
    archived_date = date(2012, 2, 29)
    archive = open_hourly_archive(spark, str(tmp_path / "archive"))
    store.readings.upsert(
        make_readings_df(
            spark, {("m", archived_date): [1, None, 2, None, -3], ("m", AS_OF): [4]}
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "retire_before", lambda *_: None)
        archiving.archive_readings(store.readings, archive, AS_OF)
    store.readings.upsert(make_readings_df(spark, {("m", archived_date): [None, 5]}))
    for _ in range(2):
        cli.main(
            f"archive --archive {archive.path} --before {AS_OF} --store {store.root}".split()
        )
        assert collect_sorted_rows(
            archiving.read_full_history(store.readings, archive)
        ) == [
            ("m", datetime(2012, 2, 29, 0), "archive", 8, 5, 3, 0),
            ("m", datetime(2012, 2, 29, 1), "archive", -3, -3, 1, 0),
            ("m", datetime(2012, 3, 1, 0), "live", 4, 4, 1, 0),
        ]


def test_late_correction_replaces_archived_interval(spark, store, tmp_path):
    archive = open_hourly_archive(spark, str(tmp_path / "archive"))
    initial_lines = [
        "m,2/29/2012,0:00,0:15,1,A",
        "m,2/29/2012,0:15,0:30,20,E",
        "other,2/29/2012,0:00,0:15,3,E",
    ]
    for lines in (initial_lines, ["m,2/29/2012,0:15,0:30,9,A"]):
        loading.load_interval_lines(make_lines_df(spark, delivery=lines), store)
        archiving.archive_readings(store.readings, archive, AS_OF)
    history = archiving.read_full_history(store.readings, archive).drop("period_start")
    assert collect_sorted_rows(history) == [
        ("m", "archive", 10, 9, 2, 0),
        ("other", "archive", 3, 3, 1, 1),
    ]


def test_settlement_allocates_daily_totals_using_load_profile_of_complete_days(
    spark, store, tmp_path
):
    write_tables(tmp_path, customer_meters=[("metered", 1), ("profiled", 1)])
    curves = {
        ("unlisted", AS_OF): [3] * 4 + [1] * 4 + [0] * 88,
        ("metered", AS_OF): [7],
    }
    store.readings.upsert(make_readings_df(spark, curves))
    totals = [
        (meter, AS_OF, 1, Decimal(20), None, 9) for meter in ("metered", "profiled")
    ]
    store.daily_summary.upsert(make_df(spark, "daily_summary", totals))
    customer_args = f"--customers {tmp_path}/customer_meters.parquet"
    cli.main(
        f"settle {customer_args} --dates {AS_OF} {AS_OF} --store {store.root}".split()
    )
    expected_loads = [(7, 15), (0, 5), *[(0, 0)] * 22]
    assert collect_sorted_rows(store.hourly_load.read()) == [
        (1, AS_OF, hour, 1, 1, *load) for hour, load in enumerate(expected_loads)
    ]

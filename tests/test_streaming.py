"""Test live tables with small handwritten batches, stopping and restarting the stream between them."""

import itertools
import struct
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from meterloom import cli
from meterloom.jobs.reporting import run_usage_report
from meterloom.operators.lookback import LookBack
from meterloom.sources.tables import Store
from meterloom.streaming import feed, silences
from meterloom.streaming.loads import LiveReadings
from meterloom.streaming.tables import UpsertTable, build_sum_table
from tests.feeds import Feed
from tests.support import (
    make_df,
    make_raw_record,
    make_readings_df,
    collect_sorted_rows,
    stopped_after_moves,
)

DAY = date(2012, 3, 11)
WEEKS_BEFORE = [DAY - timedelta(weeks=weeks) for weeks in range(1, 5)]


@pytest.fixture
def records(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "meter_readings")


@pytest.fixture
def path(tmp_path, configure) -> str:
    configure({"spark.sql.shuffle.partitions": "2"})
    return str(tmp_path / "live")


def test_out_of_order_line_does_not_overwrite_and_rejects_are_deduplicated(
    spark, tmp_path, store
):
    interval_feed = Feed(spark, tmp_path, "interval_lines")
    first_batch = [("b.csv", 1, "m,3/11/2012,2:00,2:15,2,E"), ("b.csv", 2, "too,short")]
    for batch in (
        first_batch,
        [("a.csv", 9, "m,03/11/2012,02:00,02:15,1,A")],
        first_batch,
    ):
        interval_feed.deliver(*batch)
        table = LiveReadings(interval_feed.stream, store)
        table.catch_up()
        for _ in ("before folding again", "after"):
            assert collect_sorted_rows(store.readings.read()) == [
                ("m", DAY, 120, 135, 2, "E")
            ]
            assert collect_sorted_rows(store.interval_rejects.read()) == [
                ("b.csv", 2, "too,short", "missing_field")
            ]
            table.fold()


def test_streamed_correction_is_visible_in_reopened_store_and_report(
    spark, tmp_path, store
):
    store.readings.upsert(make_readings_df(spark, {("m", DAY): [1, 2]}))
    interval_feed = Feed(spark, tmp_path, "interval_lines")
    source_dfs = make_df(spark, "customer_meters", [("m", 1)]), make_df(
        spark, "customer_weather", []
    )

    def get_reported_usage() -> list[tuple]:
        reopened_store = Store(spark, store.root)
        lookback = LookBack(DAY + timedelta(1), count=1)
        report = run_usage_report(
            reopened_store.readings.read(),
            *source_dfs,
            lookback,
            reopened_store,
            f"{tmp_path}/report",
        )
        return collect_sorted_rows(report.rows, "usage_kwh")

    interval_feed.deliver(("a.csv", 1, "m,3/11/2012,0:15,0:30,20,E"))
    cli.main(["load-feed", "--feed", str(interval_feed.folder), "--store", store.root])
    assert get_reported_usage() == [(21,)]
    interval_feed.deliver(("a.csv", 2, "m,3/11/2012,0:15,0:30,30,A"))
    assert [
        get_reported_usage()
        for _ in LiveReadings(interval_feed.stream, store).follow(availableNow=True)
    ] == [[(31,)]]
    store.readings.upsert(make_readings_df(spark, {("m", DAY): [None, 40]}))
    assert get_reported_usage() == [(41,)]


def test_files_listed_per_read_stays_constant_over_fifty_batches(spark, records, path):
    counts_df = records.stream.selectExpr(
        "meter_id", "DATE '2012-03-11' AS day", "load_seq AS revision", "1L AS records"
    )
    sum_table = build_sum_table(
        f"{path}/sums",
        counts_df.select("meter_id", "records"),
        ["meter_id"],
        lambda df: df,
    )
    upsert_table = UpsertTable(
        f"{path}/latest",
        counts_df.withColumn("records", counts_df.revision),
        ["day", "meter_id"],
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    queries = [table.start() for table in (sum_table, upsert_table)]
    listed_file_counts = set()
    try:
        for batch_no in range(1, 51):
            records.deliver(make_raw_record(batch_no, "m", DAY, 0, 1))
            for table, query in zip((sum_table, upsert_table), queries):
                query.processAllAvailable()
                if batch_no % 7 == 1:
                    table.fold()
            if batch_no % 7 == 1:
                # Stop the streams first: they keep listing their source directory, which would inflate the metric.
                for query in queries:
                    query.stop()
                count_before = files_discovered.getCount()
                assert [
                    collect_sorted_rows(table.read(), "records")
                    for table in (sum_table, upsert_table)
                ] == [[(batch_no,)]] * 2
                listed_file_counts.add(files_discovered.getCount() - count_before)
                queries = [table.start() for table in (sum_table, upsert_table)]
    finally:
        for query in queries:
            query.stop()
    assert listed_file_counts == {2}
    assert {
        file.name
        for file in Path(path).rglob("*")
        if file.is_file() and not file.stat().st_size
    } == {"_SUCCESS"}


def summed_records(stream_df, path):
    return build_sum_table(
        path,
        stream_df.selectExpr("meter_id", "1L AS record_count"),
        ["meter_id"],
        lambda df: df,
    )


# fold() performs four file moves per table it writes. LiveFlagCounts writes two tables.
@pytest.mark.parametrize(
    "live, moves_done, share",
    [
        *(
            (summed_records, *failure_point)
            for failure_point in [(1, 0), (1, 1), (2, 1), (3, 1)]
        ),
        *((feed.LiveFlagCounts, moves_done, 1) for moves_done in (2, 4, 6)),
    ],
)
def test_interrupted_fold_counts_records_exactly_once(
    records, path, live, moves_done, share
):
    table = live(records.stream, path)
    assert collect_sorted_rows(table.read()) == []
    records.deliver(make_raw_record(1, "m", DAY, 0, 1))
    table.catch_up()
    records.deliver(make_raw_record(2, "m", DAY, 0, 1))
    with stopped_after_moves(moves_done, share):
        table.catch_up()
    for _ in ("the stopped fold", "another"):
        table.fold()
        assert collect_sorted_rows(table.read(), "record_count") == [(2,)]


def test_start_raises_when_clock_is_behind_last_batch(records, path, monkeypatch):
    table = feed.LiveFlagCounts(records.stream, path)
    time_before_batch = time.time()
    records.deliver(make_raw_record(1, "m", DAY, 0, 1))
    table.catch_up()
    monkeypatch.setattr(time, "time", lambda: time_before_batch)
    with pytest.raises(RuntimeError, match="clock"):
        table.start()


def test_flag_counts_deduplicate_records_across_batches(records, path):
    table = feed.LiveFlagCounts(records.stream, path)
    received_at = datetime(2012, 3, 11, 2, 59, 59)
    flags = ["A", "E", "a", "", "A"]
    rows = [
        make_raw_record(load_seq, "m", DAY, 0, 1, flag, received_at)
        for load_seq, flag in enumerate(flags)
    ]
    for batch, expected_counts in [
        (rows[:4] * 2, (4, 1, 1, 1, 1)),
        (rows, (5, 1, 2, 1, 1)),
    ]:
        records.deliver(*batch)
        assert collect_sorted_rows(table.catch_up()) == [
            (datetime(2012, 3, 11, 2), *expected_counts)
        ]


def test_flag_counts_store_one_bitmap_word_per_64_consecutive_records(records, path):
    table = feed.LiveFlagCounts(records.stream, path)
    records.deliver(
        *(
            make_raw_record(load_seq, "m", DAY, 0, 1)
            for load_seq in [*range(-500, 500), 2**16, 2**62]
        )
    )
    (progress,) = table.follow(availableNow=True)
    assert collect_sorted_rows(table.read(), "record_count") == [(1002,)]
    assert table.seen.read().count() == 16 + 2 and not progress.stateOperators


def test_gap_opens_as_feed_time_advances_closes_and_is_retracted_by_late_data(
    records, path
):
    table = silences.build_live_gaps_table(records.stream, path)
    load_seqs = itertools.count()

    def make_ts(hours: float, microseconds: int = 0) -> datetime:
        return datetime(2012, 3, 10) + timedelta(hours=hours, microseconds=microseconds)

    def get_gaps_after(*arrivals: tuple[str, datetime]) -> list[tuple]:
        records.deliver(
            *(
                make_raw_record(next(load_seqs), meter, DAY, 0, 1, "A", ts)
                for meter, ts in arrivals
            )
        )
        return collect_sorted_rows(table.catch_up())

    assert (
        get_gaps_after(
            ("quiet", make_ts(0)), ("busy", make_ts(0)), ("busy", make_ts(36))
        )
        == []
    )
    assert get_gaps_after(("busy", make_ts(36, 1))) == [
        ("quiet", make_ts(0), None, pytest.approx(36))
    ]
    assert get_gaps_after(("quiet", make_ts(70))) == [
        ("quiet", make_ts(0), make_ts(70), 70)
    ]
    assert get_gaps_after(("quiet", make_ts(10)), ("quiet", make_ts(40))) == []
    assert get_gaps_after(("quiet", make_ts(3e6)), ("busy", make_ts(3e6 + 40))) == [
        ("busy", make_ts(36, 1), make_ts(3e6 + 40), pytest.approx(3e6 + 4)),
        ("quiet", make_ts(70), make_ts(3e6), 3e6 - 70),
        ("quiet", make_ts(3e6), None, 40),
    ]

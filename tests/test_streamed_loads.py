"""Compare streaming loads with batch loads and a line-by-line reference implementation, using synthetic data."""

import gzip
import os
import random
from collections import Counter, defaultdict
from dataclasses import astuple
from datetime import date
from decimal import Decimal

import pytest

from meterloom import cli
from meterloom.jobs.loading import load_interval_files
from meterloom.operators.readings import FLAG_COUNTS, LINE_COUNTS, line_counts
from meterloom.operators.records import INTERVAL_RECORD
from meterloom.sources.lines import Delivery, SkippedFilesError, read_lines
from meterloom.sources.tables import Store
from meterloom.streaming.loads import JournaledReadings, WatchedFolder, batch_counts
from tests.feeds import Feed
from tests.support import make_readings_df, collect_sorted_rows, stopped_after_moves

DAY = date(2012, 3, 11)
HEADER = "Meter,Day,From,To,Energy,Flag"


def generate_random_lines(seed: int, count: int) -> list[str]:
    """Generate CSV lines with frequent duplicate keys and some invalid records."""
    rng = random.Random(seed)

    def generate_line() -> str:
        hour = rng.randrange(6)
        kwh = rng.randrange(-50, 999) / 100
        meter = rng.randrange(4)
        day = rng.choice([11, 12])
        flag = rng.choice("AAEx")
        return f"m{meter},3/{day}/2012, {hour}:00,{hour}:15,{kwh},{flag}"

    return [
        (
            generate_line()
            if rng.random() < 0.85
            else rng.choice([HEADER, "", "too,short"])
        )
        for _ in range(count)
    ]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def test_watcher_matches_batch_load_readings_rejects_and_counts(
    spark, tmp_path, store, inbox, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    deliveries = [
        {
            "b [1]+%20.csv": "\n".join(generate_random_lines(1, 400)).encode(),
            "d.csv": "\r".join(generate_random_lines(2, 90)).encode(),
        },
        {
            "a.csv": "\r\n".join([HEADER, *generate_random_lines(3, 200), ""]).encode(
                "utf-8-sig"
            ),
            "c.csv.gz": gzip.compress(
                "\n".join(generate_random_lines(4, 100)).encode()
            ),
            "e=late/f.csv": "\n".join(generate_random_lines(5, 9)).encode(),
            "empty.csv": b"",
        },
        {},
    ]
    reported_counts = []
    for delivery_index, delivery in enumerate(deliveries):
        for name, content in delivery.items():
            (inbox / name).parent.mkdir(exist_ok=True)
            (inbox / name).write_bytes(content)
            if delivery_index:
                os.utime(inbox / name, (0, 1_000_000_000))
        watcher = WatchedFolder(str(inbox), store, files_per_batch=2)
        reported_counts += map(batch_counts, watcher.follow(availableNow=True))
        configure({"spark.sql.files.maxPartitionBytes": "2500"})

    batch_store = Store(spark, str(tmp_path / "at once"))
    batch_result = load_interval_files(str(inbox), batch_store)
    assert collect_sorted_rows(store.readings.read()) == collect_sorted_rows(
        batch_store.readings.read()
    )
    assert collect_sorted_rows(store.interval_rejects.read()) == collect_sorted_rows(
        batch_store.interval_rejects.read()
    )
    assert len(reported_counts) == 3
    assert list(map(sum, zip(*map(astuple, reported_counts)))) == [
        getattr(batch_result, name) for name in LINE_COUNTS
    ]
    validated_df = read_lines(spark, str(inbox), INTERVAL_RECORD.checked_lines)
    assert collect_sorted_rows(watcher.file_counts()) == collect_sorted_rows(
        line_counts(validated_df, "file_name")
    )
    assert watcher.skipped_files() == []


def test_watcher_commits_each_batch_before_reporting_and_tracks_lineage(
    spark, store, inbox
):
    def deliver_file(batch_index: int) -> None:
        (inbox.parent / "new").write_text(
            "\n" * batch_index + f"m,3/11/2012,0:00,0:15,{batch_index},A\n"
        )
        (inbox.parent / "new").rename(inbox / f"{batch_index}.csv")

    deliver_file(0)
    watcher = WatchedFolder(str(inbox), store)
    for batch_index, progress in enumerate(watcher.follow()):
        assert astuple(batch_counts(progress)) == (
            batch_index + 1,
            1,
            batch_index,
            1,
            0,
            0,
        )
        assert collect_sorted_rows(
            spark.read.parquet(f"{store.root}/readings"), "kwh"
        ) == [(batch_index,)]
        if batch_index == 1:
            break
        deliver_file(batch_index + 1)
    assert not spark.streams.active
    assert collect_sorted_rows(
        watcher.traced_lines(), "file_name", "line_no", "reason", "kwh"
    ) == [
        ("1.csv", 1, "missing_field", None),
        ("1.csv", 2, None, 1),
    ]


def test_watcher_reports_hidden_and_modified_files_or_raises_in_strict_mode(
    store, inbox, caplog
):
    for name in ("a.csv", "b.csv", "_c.csv"):
        (inbox / name).write_text(HEADER)
    watcher = WatchedFolder(str(inbox), store)
    watcher.catch_up()
    os.utime(inbox / "a.csv", (0, 1_000_000_000))
    assert watcher.catch_up().isEmpty()
    assert watcher.skipped_files() == ["_c.csv", "a.csv"]
    assert [
        message.split()[1]
        for message in caplog.messages
        if message.startswith("Skipped")
    ] == ["_c.csv", "a.csv"]
    with pytest.raises(SkippedFilesError, match="_c.csv"):
        WatchedFolder(Delivery(str(inbox), strict=True), store)
    (inbox / "_c.csv").rename(inbox / "c.csv")
    with pytest.raises(SkippedFilesError, match="a.csv"):
        cli.main(["watch-intervals", "--input", str(inbox), "--store", store.root])
    assert collect_sorted_rows(store.interval_rejects.read(), "file_name") == [
        ("a.csv",),
        ("b.csv",),
        ("c.csv",),
    ]


def test_batch_load_reports_skipped_files_or_raises_before_writing(store, inbox):
    for name in ("a.csv", "_b.csv", ".c.csv"):
        (inbox / name).write_text("m,3/11/2012,0:00,0:15,1,A")
    command = ["load-intervals", "--input", str(inbox), "--store", store.root]
    with pytest.raises(SkippedFilesError, match=".c.csv, _b.csv"):
        cli.main(command)
    assert not store.readings.exists()
    result = load_interval_files(str(inbox), store)
    assert (result.lines_read, result.skipped_files) == (1, (".c.csv", "_b.csv"))
    cli.main([*command, "--allow-skipped"])


def reference_journal(initial_readings: dict, lines: list[tuple]) -> list[tuple]:
    """Compute the expected per-file journal by upserting the lines one at a time into a dict."""
    kwh_by_key = dict(initial_readings)
    entries = defaultdict(Counter)
    for file_name, _, line in lines:
        entry, fields = entries[file_name], line.split(",")
        entry["read"] += 1
        if len(fields) < 6 or line == HEADER:
            entry["rejected"] += 1
        else:
            key, kwh = tuple(fields[:3]), Decimal(fields[4])
            entry.update(
                {
                    fields[5]: 1,
                    "added": key not in kwh_by_key,
                    "change": kwh - kwh_by_key.get(key, 0),
                }
            )
            kwh_by_key[key] = kwh
        entry["readings"], entry["kwh"] = len(kwh_by_key), sum(kwh_by_key.values())
    columns = "read", "rejected", "A", "E", "x", "added", "change", "readings", "kwh"
    return [
        (file_name, *(entry[name] for name in columns))
        for file_name, entry in entries.items()
    ]


@pytest.fixture
def history(spark, store) -> dict:
    store.readings.upsert(
        make_readings_df(spark, {("m0", DAY): [70], ("other", DAY): [500]})
    )
    return {("m0", "3/11/2012", " 0:00"): 70, ("other", "3/11/2012", " 0:00"): 500}


def make_numbered_lines() -> list[tuple]:
    lines_by_file = {
        "a": generate_random_lines(1, 40),
        "b": [HEADER],
        "c": generate_random_lines(2, 60),
        "d": generate_random_lines(3, 30),
    }
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_journal_matches_reference_after_each_batch(spark, tmp_path, store, history):
    feed = Feed(spark, tmp_path, "interval_lines")
    lines = make_numbered_lines()
    # Batches end mid-file and contain duplicate lines; the last two also overlap the preceding batch.
    for start, end in [(0, 25), (20, 70), (30, len(lines))]:
        feed.deliver(*lines[start:end], lines[start])
        cli.main(
            [
                "load-feed",
                "--feed",
                str(feed.folder),
                "--journal",
                "--store",
                store.root,
            ]
        )
        loader = JournaledReadings(feed.stream, store)
        assert collect_sorted_rows(loader.journal()) == reference_journal(
            history, lines[:end]
        )
    assert collect_sorted_rows(loader.discrepancy()) == [(0, 0)]
    store.readings.upsert(make_readings_df(spark, {("other", DAY): [501, 2]}))
    assert collect_sorted_rows(loader.discrepancy()) == [(1, 3)]


def test_batch_counts_sum_to_journal_totals_without_existing_table(
    spark, tmp_path, store
):
    feed = Feed(spark, tmp_path, "interval_lines", files_per_batch=1)
    lines = make_numbered_lines()
    for start in range(0, len(lines), 50):
        feed.deliver(*lines[start : start + 50])
    loader = JournaledReadings(feed.stream, store)
    reported_counts = list(map(batch_counts, loader.follow(availableNow=True)))
    assert [counts.lines_read for counts in reported_counts] == [50, 50, 31]
    assert collect_sorted_rows(loader.journal()) == reference_journal({}, lines)
    for name in ("lines_read", "rejected", *FLAG_COUNTS):
        assert (
            sum(getattr(counts, name) for counts in reported_counts)
            == loader.journal().groupBy().sum(name).first()[0]
        )


# fold() writes the journal, readings and counts tables, with four file moves per table.
@pytest.mark.parametrize("moves_done", [2, 4, 6, 8, 10])
def test_interrupted_fold_does_not_double_count_lines(
    spark, tmp_path, store, history, moves_done
):
    feed = Feed(spark, tmp_path, "interval_lines")
    lines = make_numbered_lines()
    loader = JournaledReadings(feed.stream, store)
    feed.deliver(*lines[:50])
    with stopped_after_moves(moves_done):
        loader.catch_up()
    feed.deliver(*lines[50:])
    loader.start(availableNow=True).awaitTermination()
    loader.fold()
    expected = reference_journal(history, lines)
    assert collect_sorted_rows(loader.journal()) == expected
    assert collect_sorted_rows(
        loader.file_counts(), "file_name", "lines_read", "rejected"
    ) == [entry[:3] for entry in expected]
    assert store.interval_rejects.read().count() == sum(entry[2] for entry in expected)
    assert collect_sorted_rows(loader.discrepancy()) == [(0, 0)]

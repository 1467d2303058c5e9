"""Tests for meter bucketing: files rewritten by upserts, and scans and shuffles in lookups. Meters are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterloom import cli
from meterloom.jobs import searching, summarizing
from meterloom.operators.lookback import LookBack
from meterloom.operators.readings import daily_totals
from meterloom.operators.search import Search
from meterloom.sources import tables
from meterloom.sources.tables import Store
from tests.support import (
    make_df,
    get_query_plan,
    make_readings_df,
    collect_sorted_rows,
    get_scan_metrics,
    stopped_after_moves,
)

DAYS = [date(2012, 1, 2) + timedelta(days) for days in range(3)]
MONDAY, TUESDAY, _ = DAYS
METERS = [f"{random.Random(seed).getrandbits(40):013}" for seed in range(200)]
SPANS_SCHEMA = "meter_id string, first_date date, last_date date"


@pytest.fixture
def fleet(spark, tmp_path) -> Store:
    """Store two readings per day for 200 meters over three days, in eight buckets at a path with special characters."""
    store = Store(spark, str(tmp_path / "it's a store%20"), buckets=8)
    store.readings.upsert(
        make_readings_df(
            spark, {(meter, day): [1, 2] for meter in METERS for day in DAYS}
        )
    )
    return store


def get_file_mtimes(table) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(table.path).glob("[!_]*/**/*.parquet")
    }


def test_each_bucket_is_one_sorted_file_and_bucket_assignment_is_stable_across_dates(
    fleet,
):
    meters_by_file = {
        file: pq.ParquetFile(file).read()["meter_id"].to_pylist()
        for file in get_file_mtimes(fleet.readings)
    }
    assert len(meters_by_file) == len({file.parent for file in meters_by_file}) == 8 * 3
    assert all(meters == sorted(meters) for meters in meters_by_file.values())
    assert len(
        {
            (meter, file.parent.name)
            for file, meters in meters_by_file.items()
            for meter in meters
        }
    ) == len(METERS)


def test_single_meter_upsert_rewrites_only_its_bucket(spark, fleet):
    table = Store(spark, fleet.root, buckets=3).readings
    mtimes_before = get_file_mtimes(fleet.readings)
    outcomes = table.upsert(
        make_readings_df(spark, {(METERS[0], MONDAY): [None, 5, 6]})
    )
    removed = mtimes_before.items() - get_file_mtimes(table).items()
    added = get_file_mtimes(table).items() - mtimes_before.items()
    assert len(removed) == 1 and [file.parent for file, _ in added] == [
        file.parent for file, _ in removed
    ]
    result = table.read_with_outcomes(outcomes)
    assert collect_sorted_rows(
        result.filter("outcome != 'kept'"), "kwh", "outcome"
    ) == [(5, "replaced"), (6, "added")]
    assert result.count() == 200 * 3 * 2 + 1


def test_oversized_bucket_is_split_across_files_and_remains_joinable(
    spark, fleet, monkeypatch, many_tasks
):
    monkeypatch.setattr(tables, "_ROWS_PER_FILE", 20)
    large_batch = {(meter, MONDAY): [3] * 4 for meter in METERS}
    fleet.readings.upsert(
        make_readings_df(spark, large_batch | {(METERS[0], TUESDAY): [3]})
    )
    files_per_date = Counter(
        file.parents[1].name for file in get_file_mtimes(fleet.readings)
    )
    assert (
        files_per_date[f"usage_date={MONDAY}"] > 16
        and files_per_date[f"usage_date={TUESDAY}"] == 8
    )
    spans = make_df(spark, SPANS_SCHEMA, [(meter, MONDAY, MONDAY) for meter in METERS])
    assert collect_sorted_rows(
        searching.read_readings_in_spans(spans, fleet)
    ) == collect_sorted_rows(make_readings_df(spark, large_batch))


def test_initial_write_splits_large_bucket_by_meter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_ROWS_PER_FILE", 100)
    table = Store(spark, str(tmp_path), buckets=1).readings
    table.upsert(make_readings_df(spark, {(meter, MONDAY): [1, 2] for meter in METERS}))
    meters_per_file = [
        set(pq.ParquetFile(file).read()["meter_id"].to_pylist())
        for file in get_file_mtimes(table)
    ]
    assert len(meters_per_file) == 4 and sum(map(len, meters_per_file)) == len(METERS)


def test_temperature_update_rewrites_one_summary_bucket(spark, fleet):
    customers = make_df(spark, "customer_meters", [(meter, 1) for meter in METERS])
    lookback = LookBack(DAYS[-1] + timedelta(1), count=3)
    summary = fleet.daily_summary
    summarizing.summarize(fleet.readings.read(), customers, lookback, fleet)
    mtimes_before = get_file_mtimes(summary)
    weather = make_df(
        spark, "customer_weather", [(METERS[7], 1, "2012/01/03", Decimal(40))]
    )
    summarizing.merge_weather(weather, customers, lookback, fleet)
    assert (
        len(mtimes_before),
        len(mtimes_before.items() - get_file_mtimes(summary).items()),
    ) == (24, 1)
    assert collect_sorted_rows(
        summary.read().dropna(), "meter_id", "period_date", "avg_temp"
    ) == [(METERS[7], TUESDAY, 40)]
    assert summary.read().count() == 600


@pytest.mark.parametrize("moves_done", [1, 2, 3])
@pytest.mark.parametrize("share", [0.5, 1], ids=["midway", "after"])
def test_interrupted_bucket_replacement_recovers_without_data_loss(
    spark, tmp_path, moves_done, share
):
    table = Store(spark, str(tmp_path), buckets=4).readings
    curves = {(meter, MONDAY): [1] for meter in METERS[:20]}
    corrections = {
        (meter, day): [5] for meter in METERS[:10] for day in (MONDAY, TUESDAY)
    }
    table.upsert(make_readings_df(spark, curves))
    with stopped_after_moves(moves_done, share):
        table.upsert(make_readings_df(spark, corrections))
    with pytest.raises(RuntimeError, match="was stopped"):
        table.read()
    table.recover()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_readings_df(spark, curves | corrections)
    )


def test_rebucket_changes_bucket_count_and_preserves_rows(spark, fleet):
    original_rows = collect_sorted_rows(fleet.readings.read())
    spans = make_df(spark, SPANS_SCHEMA, [(METERS[0], MONDAY, MONDAY)])
    for num_buckets in (1, 3, 8):
        cli.main(
            [
                "rebucket",
                "--table",
                "readings",
                "--buckets",
                str(num_buckets),
                "--store",
                fleet.root,
            ]
        )
        assert (
            fleet.readings.bucket_count(),
            len(get_file_mtimes(fleet.readings)),
        ) == (num_buckets, 3 * num_buckets)
        assert collect_sorted_rows(fleet.readings.read()) == original_rows
        assert searching.read_readings_in_spans(spans, fleet).count() == 2


def test_search_for_one_meter_and_day_scans_one_file(fleet):
    result = searching.search_readings(
        fleet, Search((MONDAY, MONDAY)), meters=METERS[:1]
    )
    assert len(result.collect()) == 2
    assert get_scan_metrics(result, "kwh")["numFiles"] == 1


def test_lookup_of_first_and_last_meter_prunes_intermediate_buckets_and_dates(
    spark, fleet
):
    spans = [(min(METERS), DAYS[0], DAYS[0]), (max(METERS), DAYS[-1], date(9999, 1, 1))]
    result = searching.read_readings_in_spans(
        make_df(spark, SPANS_SCHEMA, spans), fleet
    )
    assert sorted(row[:2] for row in result.collect()) == [
        span[:2] for span in spans for _ in range(2)
    ]
    scan_metrics = get_scan_metrics(result, "kwh")
    assert scan_metrics["numFiles"] == 2 and scan_metrics["numOutputRows"] < 200


def test_bulk_lookup_does_not_shuffle_readings(spark, fleet, many_tasks):
    rng = random.Random(0)
    requests = [(meter, rng.choice(DAYS)) for meter in METERS]
    invalid_spans = [
        (None, MONDAY, MONDAY),
        (METERS[0], None, TUESDAY),
        (METERS[0], DAYS[-1], DAYS[0]),
        ("?", *DAYS[:2]),
    ]
    spans = [
        (meter, day, day) for meter, day in requests + requests[:1] * 5000
    ] + invalid_spans
    totals = daily_totals(
        searching.read_readings_in_spans(make_df(spark, SPANS_SCHEMA, spans), fleet)
    )
    assert collect_sorted_rows(totals) == sorted(
        (meter, day, 3, 2) for meter, day in requests
    )
    plan_tree, plan_details = get_query_plan(totals).split("\n\n", 1)
    assert "Bucketed: true" in plan_details and "Broadcast" not in plan_tree
    # The first scan in the plan tree is the readings table, so all its downstream operators are printed above it.
    assert "Exchange" not in plan_tree[: plan_tree.index("Scan parquet")]


def test_lookup_reflects_partitions_added_or_retired_since_previous_lookup(
    spark, fleet
):
    new_date = date(2012, 5, 1)
    spans = make_df(spark, SPANS_SCHEMA, [(METERS[0], MONDAY, new_date)])
    assert searching.read_readings_in_spans(spans, fleet).count() == 6
    fleet.readings.upsert(
        make_readings_df(spark, {(METERS[0], day): [9] for day in (DAYS[-1], new_date)})
    )
    fleet.readings.retire_before(DAYS[-1])
    expected = [(DAYS[-1], 2), (DAYS[-1], 9), (new_date, 9)]
    assert (
        collect_sorted_rows(
            searching.read_readings_in_spans(spans, fleet), "usage_date", "kwh"
        )
        == expected
    )

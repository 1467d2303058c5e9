"""Tests for erasing former meters from stored tables. Meters and accounts are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterloom import cli
from meterloom.jobs.erasing import erase_former_meters
from meterloom.sources.tables import Store
from tests.support import (
    make_df,
    make_readings_df,
    collect_sorted_rows,
    stopped_after_moves,
)

MONDAY = date(2012, 1, 2)
TUESDAY = date(2012, 1, 3)
CUSTOMERS = [("listed", 1), ("listed", 1), ("gone", None), (None, 2)]
RETAINED_CURVES = {
    (meter, TUESDAY): [1, 2] for meter in ["listed", *(f"new {i}" for i in range(8))]
}
RETAINED_SUMMARIES = [
    ("listed", TUESDAY, 1, Decimal(3), None, 1),
    ("new 0", TUESDAY, None, None, Decimal(40), None),
]


def make_populated_store(spark, directory: Path, buckets: int) -> Store:
    """Build a store where only the former meter has Monday data, with a temperature-only summary for that day."""
    store = Store(spark, str(directory / "store"), buckets)
    store.readings.upsert(
        make_readings_df(
            spark, RETAINED_CURVES | {("gone", MONDAY): [5], ("gone", TUESDAY): [6, 7]}
        )
    )
    former_meter_rows = [
        ("gone", MONDAY, None, None, Decimal(41), None),
        ("gone", TUESDAY, 1, Decimal(13), None, 2),
    ]
    store.daily_summary.upsert(
        make_df(spark, "daily_summary", RETAINED_SUMMARIES + former_meter_rows)
    )
    return store


def run_erasure(store: Store):
    return erase_former_meters(
        make_df(store.spark, "customer_meters", CUSTOMERS),
        store.readings,
        store.daily_summary,
    )


def assert_only_retained_meters_remain(store: Store) -> None:
    assert collect_sorted_rows(store.readings.read()) == collect_sorted_rows(
        make_readings_df(store.spark, RETAINED_CURVES)
    )
    assert collect_sorted_rows(store.daily_summary.read()) == RETAINED_SUMMARIES
    assert store.readings.dates() == store.daily_summary.dates() == [TUESDAY]


def meters_by_file(store: Store) -> dict[Path, list[str]]:
    return {
        file: pq.ParquetFile(file).read()["meter_id"].to_pylist()
        for file in Path(store.root).rglob("*.parquet")
    }


def test_erasure_rewrites_only_affected_buckets_and_lists_all_files_to_purge(
    spark, tmp_path
):
    store = make_populated_store(spark, tmp_path, buckets=4)
    unaffected_files = {
        file for file, meters in meters_by_file(store).items() if "gone" not in meters
    }
    erasure = run_erasure(store)
    expected = [
        ("gone", True, 3, 2, 0, 0, 0),
        ("listed", False, 0, 0, 2, 1, 3),
        ("new 0", False, 0, 0, 2, 1, 3),
    ]
    assert collect_sorted_rows(erasure.receipt) == expected + [
        (f"new {i}", False, 0, 0, 2, 0, 3) for i in range(1, 8)
    ]
    assert_only_retained_meters_remain(store)

    files = meters_by_file(store)
    assert (
        unaffected_files
        and unaffected_files < files.keys()
        and store.readings.bucket_count() == 4
    )
    assert all(
        str(file).startswith(erasure.to_purge)
        for file, meters in files.items()
        if "gone" in meters
    )
    run_erasure(store)
    assert meters_by_file(store) == files


@pytest.mark.parametrize(
    "moves_done",
    [2, 5, 8],
    ids=["in the readings", "between the tables", "in the summary"],
)
def test_cli_resumes_interrupted_erasure(spark, tmp_path, moves_done):
    store = make_populated_store(spark, tmp_path, 1)
    customers_path = str(tmp_path / "customers")
    receipt_path = str(tmp_path / "receipt")
    with stopped_after_moves(moves_done, share=0.5):
        run_erasure(store)
    make_df(spark, "customer_meters", CUSTOMERS).write.parquet(customers_path)
    cli.main(
        [
            "erase-former",
            "--store",
            store.root,
            "--customers",
            customers_path,
            "--output",
            receipt_path,
        ]
    )
    assert_only_retained_meters_remain(store)
    assert sum(pq.read_table(receipt_path)["readings_left"].to_pylist()) == 2 * len(
        RETAINED_CURVES
    )

"""Tests for loading historical records with load sequence numbers. Meters are synthetic."""

from datetime import date

import pytest

from meterloom.jobs.loading import load_history
from meterloom.operators.records import valid_records
from meterloom.sources import tables
from meterloom.sources.tables import Store
from tests.support import make_df, get_query_plan, make_raw_record, collect_sorted_rows

DAYS = [date(2012, 1, 2), date(2012, 1, 3)]
KEYS = [(f"m{i:02}", day) for i in range(20) for day in DAYS]


@pytest.fixture
def archive(spark):
    """Return three versions of each reading (the latest is invalid), plus one record with an unparseable date."""
    versions = [(key, kwh) for kwh in (1, 2, "none") for key in KEYS]
    rows = [
        make_raw_record(load_seq, *key, 0, kwh)
        for load_seq, (key, kwh) in enumerate(versions)
    ]
    return make_df(
        spark,
        "meter_readings",
        [*reversed(rows), (999, *rows[0][1:3], "2/30/2012", *rows[0][4:])],
    )


@pytest.mark.parametrize("buckets", [1, 3])
def test_initial_history_load_shuffles_once_and_writes_once(
    spark, archive, tmp_path, monkeypatch, buckets
):
    plans = []
    original_write = tables.KeyedTable._write

    def capture_plan_and_write(table, df, *args):
        plans.append(get_query_plan(df).split("\n\n")[0])
        original_write(table, df, *args)

    monkeypatch.setattr(tables.KeyedTable, "_write", capture_plan_and_write)
    monkeypatch.setattr(
        tables,
        "written",
        lambda *_: pytest.fail("The history was copied before it was stored."),
    )
    monkeypatch.setattr(tables, "_ROWS_PER_FILE", 15)
    store = Store(spark, str(tmp_path), buckets)
    load_history(archive, store)
    assert [plan.count(" Exchange") for plan in plans] == [1]
    assert store.readings.bucket_count() == buckets
    assert collect_sorted_rows(
        store.readings.read(), "meter_id", "usage_date", "kwh"
    ) == [(*key, 2) for key in KEYS]


def test_subsequent_history_load_upserts_into_existing_table(spark, archive, store):
    store.readings.fill(valid_records(archive), "load_seq", per_date={})
    load_history(
        make_df(spark, "meter_readings", [make_raw_record(0, *KEYS[0], 0, 7)]), store
    )
    expected = [(*KEYS[0], 7), *((*key, 2) for key in KEYS[1:])]
    assert (
        collect_sorted_rows(store.readings.read(), "meter_id", "usage_date", "kwh")
        == expected
    )
    with pytest.raises(ValueError, match="has rows already"):
        store.readings.fill(valid_records(archive), "load_seq", per_date={})

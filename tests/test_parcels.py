"""Test Arrow serialization and deduplication before and after a shuffle, using synthetic meters."""

import itertools
import random
from datetime import date

import pyarrow as pa

from meterloom.operators import readings
from meterloom.operators.parcels import (
    deserialize_tables,
    latest_per_key,
    serialize_table,
)
from meterloom.operators.records import valid_records
from tests.support import make_df, make_raw_record


def test_latest_per_key_handles_null_keys_and_extreme_versions():
    keys = list(itertools.product([None, "", "a", "ä"], [-(2**63), 0, 2**63 - 1]))
    rows = [
        (*key, version)
        for key in keys
        for version in (None, -(2**63), 2**63 - 1, 2**63 - 1, 2**63 - 2)
    ]
    random.Random(0).shuffle(rows)
    table = pa.table(list(map(list, zip(*rows))), ["text", "number", "version"])
    deserialized = deserialize_tables(
        [serialize_table(table.slice(0, 7)), serialize_table(table.slice(7))]
    )
    latest = latest_per_key(deserialized, ["text", "number"], ["version"])
    assert list(zip(*latest.to_pydict().values())) == [
        (*key, 2**63 - 1) for key in keys
    ]


def test_only_latest_reading_version_per_partition_is_shuffled(spark, monkeypatch):
    monkeypatch.setattr(readings, "regroup", lambda serialized_df, *_: serialized_df)
    raw_df = make_df(
        spark,
        "meter_readings",
        [make_raw_record(seq, "m", date(2012, 1, 2), 0, 1) for seq in range(50)],
    )
    shuffled = readings.current_readings(valid_records(raw_df.coalesce(1))).collect()
    assert deserialize_tables(row.parcel for row in shuffled)[
        "load_seq"
    ].to_pylist() == [49]


def test_serialization_compresses_repeated_strings():
    meters = [f"meter {i // 96:011}" for i in range(9600)]
    table = pa.table(
        {
            "meter_id": meters,
            "flag": ["A", None] * 4800,
            "file": pa.nulls(9600, pa.string()),
        }
    )
    assert len(serialize_table(table)) < len(table)
    assert deserialize_tables(
        [serialize_table(table.slice(0, 3)), serialize_table(table.slice(3))]
    ).equals(table)

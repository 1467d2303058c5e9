"""Tests for file and JDBC sources, keyed tables, session config and the shared checkpoint directory."""

import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from meterloom.operators.weather import weather_between
from meterloom.plans.summaries import weather_window
from meterloom.session import build_session
from meterloom.sources import tables
from meterloom.sources.lines import Delivery, read_lines
from meterloom.sources.relations import Relation
from meterloom.sources.tables import Store
from meterloom.workspace import get_shared_folder
from tests.support import (
    make_df,
    get_query_plan,
    make_readings_df,
    collect_sorted_rows,
    stopped_after_moves,
    write_tables,
)

MONDAY = date(2012, 1, 2)
TUESDAY = date(2012, 1, 3)


def test_read_lines_numbers_lines_across_splits_and_uses_relative_paths(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    input_dir = tmp_path / "in box"
    (input_dir / "late").mkdir(parents=True)
    long_file_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2000)
    ]
    (input_dir / "a b+c%20.csv").write_text("\n".join(long_file_lines) + "\n")
    (input_dir / "late" / "windows.csv").write_bytes(b"one\r\ntwo")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"three\n"))
    assert collect_sorted_rows(read_lines(spark, str(input_dir))) == [
        *(
            ("a b+c%20.csv", line_no, line)
            for line_no, line in enumerate(long_file_lines, 1)
        ),
        ("late/windows.csv", 1, "one"),
        ("late/windows.csv", 2, "two"),
        ("packed.csv.gz", 1, "three"),
    ]
    assert collect_sorted_rows(read_lines(spark, str(input_dir / "packed.csv.gz"))) == [
        ("packed.csv.gz", 1, "three")
    ]


def test_manifest_maps_parts_to_original_file_name_and_line_numbers(spark, tmp_path):
    for name, text in {
        "x1": "one\ntwo\n",
        "x2": "three\n",
        "whole.csv": "four\n",
    }.items():
        (tmp_path / name).write_text(text)
    manifest_df = make_df(
        spark,
        "part string, file_name string, lines_before int",
        [("x1", "_a/b", 0), ("x2", "_a/b", 2)],
    )
    lines_df = read_lines(spark, Delivery(str(tmp_path), manifest=manifest_df))
    assert collect_sorted_rows(lines_df) == [
        ("_a/b", 1, "one"),
        ("_a/b", 2, "two"),
        ("_a/b", 3, "three"),
        ("whole.csv", 1, "four"),
    ]


def test_read_lines_skips_and_logs_hidden_files(spark, tmp_path, caplog):
    for name, text in {
        "a.csv": "x",
        "_b.csv": "x",
        "late/.c.csv": "x",
        "_more/d.csv": "x",
        "_SUCCESS": "",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [("a.csv", 1, "x")]
    assert [message.split()[1] for message in caplog.messages] == [
        "_b.csv",
        "_more",
        "late/.c.csv",
    ]


def test_reading_missing_input_or_table_raises(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "nowhere"))
    with pytest.raises(AnalysisException):
        store.readings.read()


def test_jdbc_relation_renames_columns_and_pushes_down_filters(spark, tmp_path):
    # Use an in-process Derby database with dummy credentials.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    options = {
        "url": "jdbc:derby:memory:w;create=true",
        "dbtable": "w",
        "user": "app",
        "password": "made-up",
    }
    rows = [("m", 1, "2012/01/02", Decimal("61.5")), ("m", 1, "2011/01/02", Decimal(3))]
    source_df = make_df(spark, "customer_weather", rows).withColumnRenamed(
        "date_string", "day_text"
    )
    source_df.write.options(
        **options, createTableColumnTypes="day_text VARCHAR(10)"
    ).save(format="jdbc")
    relation = Relation("jdbc", options, columns={"date_string": "day_text"})
    weather_df = weather_between(
        relation.read(spark, "customer_weather"), MONDAY, TUESDAY
    )
    assert collect_sorted_rows(weather_df) == [("m", 1, MONDAY, Decimal("61.5"))]
    assert "GreaterThanOrEqual(day_text,2012/01/02)" in get_query_plan(weather_df)
    assert "made-up" not in repr(relation)
    tables_dir = write_tables(tmp_path, customer_meters=[("m", 1)])
    assert collect_sorted_rows(
        weather_window(spark, tables_dir, customer_weather=relation)
    ) == [("m", 1, MONDAY, 61.5)]


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(spark, store):
    table = store.readings
    table.upsert(
        make_readings_df(
            spark, {("a", MONDAY): [1, 2], ("b", MONDAY): [3], ("a", TUESDAY): [4]}
        )
    )
    tuesday_files = set(Path(table.path, f"usage_date={TUESDAY}").iterdir())
    outcomes = table.upsert(make_readings_df(spark, {("a", MONDAY): [None, 5, 6]}))
    assert collect_sorted_rows(
        table.read_with_outcomes(outcomes), "kwh", "outcome"
    ) == [
        (1, "kept"),
        (3, "kept"),
        (4, "kept"),
        (5, "replaced"),
        (6, "added"),
    ]
    assert set(Path(table.path, f"usage_date={TUESDAY}").iterdir()) == tuesday_files
    assert not list(Path(table.path).glob("_staged/*"))


def test_upsert_writes_each_partition_once_and_splits_large_ones_by_meter(
    spark, tmp_path, monkeypatch, many_tasks
):
    monkeypatch.setattr(tables, "_BYTES_PER_FILE", 200)
    store = Store(spark, str(tmp_path), buckets=1)
    store.readings.upsert(
        make_readings_df(spark, {(f"m{i}", MONDAY): [1, 2] for i in range(40)})
    )
    old_file_names = {
        file.name for file in Path(store.readings.path).rglob("*.parquet")
    }
    store.readings.upsert(make_readings_df(spark, {("m1", MONDAY): [3]}))
    new_files = [
        file
        for file in Path(store.readings.path).rglob("*.parquet")
        if file.name not in old_file_names
    ]
    assert len(new_files) > 1 and {file.parent.parent for file in new_files} == {
        Path(store.readings.path)
    }
    meter_ids_per_file = [
        pq.read_table(file)["meter_id"].to_pylist() for file in new_files
    ]
    assert (
        all(ids == sorted(ids) for ids in meter_ids_per_file)
        and sum(len(set(ids)) for ids in meter_ids_per_file) == 40
    )


@pytest.mark.parametrize("moves_done", [1, 2, 3])
def test_interrupted_partition_swap_loses_no_data(spark, tmp_path, moves_done):
    table = Store(spark, str(tmp_path), buckets=1).readings
    correction_df = make_readings_df(spark, {("a", MONDAY): [5]})
    table.upsert(make_readings_df(spark, {("a", MONDAY): [1], ("b", MONDAY): [2]}))
    with stopped_after_moves(moves_done):
        table.upsert(correction_df)
    with pytest.raises(RuntimeError, match="was stopped"):
        table.read()
    table.upsert(correction_df)
    assert collect_sorted_rows(table.read(), "meter_id", "kwh") == [("a", 5), ("b", 2)]

    # Recovery must not overwrite newer writes with stale data from the interrupted run.
    table.upsert(make_readings_df(spark, {("b", MONDAY): [7]}))
    table.recover()
    assert collect_sorted_rows(table.read(), "meter_id", "kwh") == [("a", 5), ("b", 7)]


def test_build_session_preserves_existing_config(configure):
    configure({"spark.sql.files.openCostInBytes": "7m"})
    assert build_session().conf.get("spark.sql.files.openCostInBytes") == "7m"


def _mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", folders=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_on_cluster_uses_configured_checkpoint_dir():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.folders == ["hdfs:///shared"]


def test_shared_folder_on_cluster_raises_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_cluster_session({}))

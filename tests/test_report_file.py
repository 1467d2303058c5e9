"""Test exporting the usage report to a single named file, using synthetic meters and accounts."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterloom import cli
from meterloom.operators.summary import ReportLayout
from meterloom.sources.reports import read_usage_file, write_usage_file
from tests.support import make_df, make_readings_df, collect_sorted_rows, write_tables

HEADER = "DateKey, PeriodDate, Usage, AvgTemp, AccountID\n"
DAY = date(2012, 2, 1)


@pytest.fixture(params=["mounted", "concatenating", "sequential"])
def outbox(request, tmp_path, configure) -> str:
    """Return the path to `out/box` under `tmp_path` for each file system type."""
    if request.param == "concatenating":
        configure(
            {
                "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                "fs.file.impl.disable.cache": "true",
            }
        )
    if request.param == "sequential":
        configure(
            {
                "fs.viewfs.mounttable.tests.link./data": tmp_path.as_uri(),
                "fs.viewfs.impl.disable.cache": "true",
            }
        )
        return "viewfs://tests/data/out/box"
    return f"{tmp_path}/out/box"


def test_export_merges_partitions_in_account_order_and_overwrites_file(
    spark, tmp_path, outbox, many_tasks
):
    # Most meters share one account. Accounts 9 and 10 verify that the sort is numeric, not lexicographic.
    meters = sorted(([-5, 9, 10, 10, 10][i % 5], f"m{i}", i) for i in range(300))
    rows = [
        (meter, date(2012, 2, d), 3 - d, Decimal(kwh), None, acct)
        for acct, meter, kwh in meters
        for d in (2, 1)
    ]
    lines = [
        f"{3 - d}, 2012/02/0{d}, {kwh}, -999, {acct}\n"
        for acct, _, kwh in meters
        for d in (1, 2)
    ]
    report_path = tmp_path / "out" / "box" / "Usage.CSV"
    for count in (600, 0, 2):
        summary = make_df(spark, "daily_summary", rows[:count]).repartition(5)
        assert write_usage_file(summary, outbox, report_path.name) == count
        assert report_path.read_bytes() == (HEADER + "".join(lines[:count])).encode()
        assert [
            path.name for path in report_path.parent.iterdir() if path.suffix != ".crc"
        ] == [report_path.name]
        assert spark.read.text(f"{outbox}/{report_path.name}").count() == count + 1


def test_read_usage_file_returns_lines_with_byte_offsets(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    summary = make_df(
        spark,
        "daily_summary",
        [(f"m{i}", DAY, 1, Decimal(7), None, 1) for i in range(50)],
    )
    write_usage_file(
        summary,
        str(tmp_path),
        "für sie.csv",
        ReportLayout(("Nr", "Tag", "kWh", "°F", "Kunde")),
    )
    content = (tmp_path / "für sie.csv").read_bytes()
    lines = collect_sorted_rows(read_usage_file(spark, f"{tmp_path}/für sie.csv"))
    assert [line[:2] for line in lines] == [
        ("für sie.csv", line_no) for line_no in range(1, 52)
    ]
    assert [offset for _, _, offset, _ in lines] == [
        0,
        *(i + 1 for i, byte in enumerate(content[:-1]) if byte == 10),
    ]
    assert "".join(f"{line}\n" for *_, line in lines).encode() == content


def test_failed_export_preserves_existing_files(spark, tmp_path):
    for name in ("Usage.CSV", "notes.txt"):
        (tmp_path / name).write_text("earlier")
    summary = make_df(spark, "daily_summary", [("m", DAY, 1, Decimal(7), None, 1)])
    with pytest.raises(PySparkException):
        write_usage_file(
            summary.withColumn("date_key", F.raise_error("broken")),
            str(tmp_path),
            "Usage.CSV",
        )
    remaining_files = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert remaining_files == {"Usage.CSV": "earlier", "notes.txt": "earlier"}


@pytest.mark.parametrize("name", ["", "..", "../up.csv", "folder"])
def test_export_rejects_invalid_file_names(spark, tmp_path, name):
    (tmp_path / "folder").mkdir()
    with pytest.raises((ValueError, IsADirectoryError)):
        write_usage_file(make_df(spark, "daily_summary", []), str(tmp_path), name)


def test_cli_writes_part_files_unless_file_name_is_given(spark, store, tmp_path):
    write_tables(tmp_path, customer_meters=[("a", 2), ("b", 1)])
    store.readings.upsert(make_readings_df(spark, {("a", DAY): [1.5]}))
    source_args = f"--customers {tmp_path}/customer_meters.parquet --weather {tmp_path}/customer_weather.parquet"
    argv = f"report {source_args} --as-of 2012-02-02 --count 1 --store {store.root} --output {tmp_path}/out".split()
    cli.main(argv)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["usage_report"]
    cli.main([*argv, "--file-name", "Usage.CSV"])
    lines = "1, 2012/02/01, 0, -999, 1\n1, 2012/02/01, 1.5, -999, 2\n"
    assert (tmp_path / "out" / "Usage.CSV").read_text() == HEADER + lines
